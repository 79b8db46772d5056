"""Grouping of spelling variants: words of a corpus that differ by one letter from a far more frequent one.

Near words are found with an FM-index over the vocabulary. One error leaves one half of a word
untouched, so each word is searched twice: its first half exactly and onwards across the rest with
one error, and the same from its end backwards. For the two directions there are two
indexes, over the words as they read and over the words reversed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.components import stored

#: Words are runs of these letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: So many times as often must a word occur to be the form of a near one.
FORM_RATIO = 5
#: Words of one index, and words searched in it at once.
INDEX_WORDS = 1 << 15

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PAIRS = "word string, n long, other string, other_n long"


def fold_case(word: Column) -> Column:
    """A-Z as a-z; other letters stay."""
    return F.translate(word, _UPPER, _LOWER)


def vocabulary(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of all texts and how often each occurs: (word, n)."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text}`").cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = words.groupBy("word").count().groupBy(fold_case(F.col("word")).alias("word")).agg(F.sum("count").alias("n"))
    return counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count))


class SuffixRanks:
    """FM-index of a list of different words: intervals of suffix ranks for beginnings of words.

    The indexed text holds the words reversed, with a delimiter (0) around each. A search adds
    letters in front of what it has found there, and so reads words from their beginning.
    """

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        """``letters`` has the words end to end, as numbers from 1."""
        ends = np.cumsum(lengths)
        self.starts = np.concatenate(([0], ends)) + np.arange(len(lengths) + 1)
        text = np.zeros(len(letters) + len(lengths) + 1, np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths)
        text[self.starts[word + 1] - 1 - (np.arange(len(letters)) - (ends - lengths)[word])] = letters
        self.size, ranks, step = len(text), text, 1
        most = max(self.size, int(text.max()) + 1)
        while True:  # order of suffixes by 1, 2, 4, ... letters
            keys = ranks * most + np.roll(ranks, -step)
            self.order = np.argsort(keys, kind="stable")
            new = np.diff(keys[self.order], prepend=-1) != 0
            ranks = np.empty(self.size, np.int64)
            ranks[self.order] = np.cumsum(new) - 1
            step *= 2
            if new.all():
                break
        self.before = text[self.order - 1]
        self.places = np.sort(self.before * (self.size + 1) + np.arange(self.size))

    def add(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after one more letter."""
        at = letter * (self.size + 1)
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def following(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For separate intervals: (interval, letter, low, high) for each letter with which a word goes on."""
        width = high - low
        owner = np.repeat(np.arange(len(low)), width)
        letter = self.before[np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width) + low[owner]]
        top = int(letter.max(initial=0)) + 1
        keys, n = np.unique((owner * top + letter)[letter > 0], return_counts=True)
        owner, letter = keys // top, keys % top
        first, _ = self.add(letter, low[owner], low[owner])
        return owner, letter, first, first + n

    def words(self, low: np.ndarray) -> np.ndarray:
        """Number of the word of each interval that reaches from delimiter to delimiter."""
        return np.searchsorted(self.starts, self.order[low])


def _spread(first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers first, first + 1, ... (n of them) for each row, and the row of each."""
    row = np.repeat(np.arange(len(n)), n)
    return np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + first[row], row


def near_words(index: SuffixRanks, letters: np.ndarray, lengths: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word searched, word indexed) that differ by one letter after the first ``exact`` ones.

    All words are searched side by side, a letter at a time. Where letters repeat, only the last
    of the equal places is tried for a missing or an additional letter.
    """
    start = np.cumsum(lengths) - lengths
    letters = np.append(letters, 0)  # after the last word
    zero = np.zeros(len(lengths), np.int64)
    low, high = index.add(zero, zero, zero + index.size)
    for at in range(int(exact.max(initial=0))):
        go = np.flatnonzero((exact > at) & (high > low))
        low[go], high[go] = index.add(letters[start[go] + at], low[go], high[go])
    found, wrong = [], tuple(np.empty(0, np.int64) for _ in range(3))
    for at in range(int(exact.min(initial=0)), int(lengths.max(initial=0)) + 1):
        go = np.flatnonzero((exact <= at) & (at <= lengths) & (high > low))
        if not len(go) and not len(wrong[0]):
            continue
        more = at < lengths[go]
        own = np.where(more, letters[start[go] + at], 0)
        one, of = np.unique(low[go], return_inverse=True)
        one_high = np.empty_like(one)
        one_high[of] = high[go]
        owner, letter, next_low, next_high = index.following(one, one_high)
        first = np.searchsorted(owner, np.arange(len(one) + 1))
        branch, row = _spread(first[of], np.diff(first)[of])
        other = letter[branch] != own[row]
        branch, row = branch[other], row[other]
        added = (go[row], next_low[branch], next_high[branch])
        query, a, b = (np.concatenate(x) for x in zip(wrong, added, strict=True))
        ends = lengths[query] == at
        last_low, last_high = index.add(zero[0], a[ends], b[ends])
        hit = last_high > last_low
        found.append((query[ends][hit], index.words(last_low[hit])))
        query, a, b = query[~ends], a[~ends], b[~ends]
        a, b = index.add(letters[start[query] + at], a, b)
        replaced = more[row]
        following = np.where(at + 1 < lengths[go], letters[np.minimum(start[go] + at + 1, len(letters) - 1)], 0)
        left_out = more & (following != own)
        parts = [(query, a, b), tuple(x[replaced] for x in added), (go[left_out], low[go[left_out]], high[go[left_out]])]
        query, a, b = (np.concatenate(x) for x in zip(*parts, strict=True))
        wrong = tuple(x[b > a] for x in (query, a, b))
        go, own = go[more], own[more]
        low[go], high[go] = index.add(own, low[go], high[go])
    if not found:
        return zero[:0], zero[:0]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words.to_pylist()
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64), np.fromiter(map(len, words), np.int64, len(words))


def _search_cell(cell: pa.Table) -> pa.Table:
    """Near words between the indexed and the searched words of a cell, as rows of _PAIRS."""
    cell = cell.combine_chunks()
    indexed, searched = cell.filter(cell["indexed"]), cell.filter(cell["searched"])
    backwards = bool(len(cell) and cell["backwards"][0].as_py())
    own, own_lengths = _letters_of(indexed["word"])
    asked, asked_lengths = _letters_of(searched["word"])
    alphabet, numbers = np.unique(np.concatenate((own, asked)), return_inverse=True)
    own, asked = numbers[: len(own)] + 1, numbers[len(own) :] + 1
    if backwards:
        own, asked = _reversed(own, own_lengths), _reversed(asked, asked_lengths)
    exact = asked_lengths // 2
    if len(own_lengths) and len(asked_lengths):
        query, word = near_words(SuffixRanks(own, own_lengths), asked, asked_lengths, asked_lengths - exact if backwards else exact)
        query, word = np.unique(np.stack((query, word)), axis=1) if len(query) else (query, word)
    else:
        query = word = np.empty(0, np.int64)
    a, b = searched.take(pa.array(query)), indexed.take(pa.array(word))
    return pa.table({"word": a["word"], "n": a["n"], "other": b["word"], "other_n": b["n"]})


def _reversed(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    word = np.repeat(np.arange(len(lengths)), lengths)
    return letters[ends[word] - 1 - (np.arange(len(letters)) - (ends - lengths)[word])]


def near_pairs(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """All ordered pairs of words that differ by exactly one inserted, deleted or replaced letter.

    ``words`` has different words of at least ``least_letters`` letters, and n. Returns (word, n,
    other, other_n). Near words share their first or their last half, so they meet in a
    group of words with equal first or last letters. A group with more words than an index
    holds is cut into parts, and each part is searched in the index of each.
    """
    half = max(1, least_letters // 2)
    n_groups = 1 + 2 * words.count() // INDEX_WORDS
    group = lambda letters: F.pmod(F.xxhash64(letters), F.lit(n_groups))
    sides = F.array(F.struct(F.lit(False).alias("backwards"), group(F.substring("word", 1, half)).alias("group")), F.struct(F.lit(True).alias("backwards"), group(F.substring("word", -half, half)).alias("group")))
    dealt = words.select("word", "n", F.inline(sides))
    parts = dealt.groupBy("backwards", "group").agg(F.ceil(F.count("*") / INDEX_WORDS).cast("int").alias("parts"))
    dealt = dealt.join(parts, ["backwards", "group"]).withColumn("part", F.pmod(F.xxhash64("word", F.lit("part")), "parts").cast("int"))
    as_cell = lambda k: F.filter(F.array(
        F.struct(F.col("part").alias("row"), k.alias("column"), F.lit(True).alias("indexed"), (k == F.col("part")).alias("searched")),
        F.struct(k.alias("row"), F.col("part").alias("column"), F.lit(False).alias("indexed"), F.lit(True).alias("searched")),
    ), lambda c: c["indexed"] | (k != F.col("part")))
    cells = dealt.select("word", "n", "backwards", "group", F.inline(F.flatten(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), as_cell))))
    return cells.groupBy("backwards", "group", "row", "column").applyInArrow(_search_cell, _PAIRS).distinct()


def _last_forms(links: DataFrame) -> DataFrame:
    """(word, root): the form at the end of each word's chain of forms. Each step doubles the links' reach."""
    links = links.select("word", F.col("form").alias("root"))
    while True:
        links = stored(links)
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))


def variant_forms(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """The usual form of each word: (word, form, root, n, n_near, form_n).

    Words are runs of LETTERS in ``text``, with A-Z as a-z, of at least ``least_letters`` letters (2 or
    more) and ``least_count`` occurrences; n counts them, n_near the words that differ by one letter. form is
    the most frequent of these, the first in code-point order among equals, if it occurs ``ratio``
    times as often, else null. root is the form's form and so on, or the word itself. Null texts
    have no words; other columns are not read.
    """
    if least_letters < 2 or ratio < 2:
        raise ValueError("least_letters and ratio must be at least 2")
    words = stored(vocabulary(docs, text, least_letters, least_count))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form")))
    near = near_pairs(words, least_letters).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    forms = words.join(near, "word", "left")
    enough = -F.col("best.less") >= ratio * F.col("n")
    forms = stored(forms.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n")))
    roots = _last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
