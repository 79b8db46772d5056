"""Language-model scores from a log-frequency Bloom filter of n-gram counts.

Counts of words and word pairs are quantised to powers of two, and an n-gram of level q is
entered q times, once with each level up to its own. A count is read back by probing level
after level until one is missing. The filter is built in segments, one for each group of
n-grams and as large as these need, so it grows with the corpus and holds all of them.

No worker needs the whole filter: the distinct n-grams of each piece of text are dealt out to
the segments that may hold them, and what the segments answer comes together again by piece.
Beside the model's score, each text gets that of plain smoothed word frequencies. These come
from exact word counts, which are looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.components import stored
from orchard.llm.language import held_out
from orchard.llm.matching import runs
from orchard.llm.words import groups, mix, pack, pieces, split_words, unpack

#: Bits of a segment for each entry.
BITS_PER_ENTRY = 12
PROBES = 4
#: What pairs weigh in an estimate; the rest comes from word counts.
PAIR_WEIGHT = 0.1
#: Text whose n-grams are dealt out at once; more of them are the same then.
DEALT_BYTES = 16 << 20
#: Pairs are known by 40 bits. Of a billion pairs one in a thousand shares its key, fewer than the filter itself mistakes.
_PAIR_SHIFT = np.uint64(24)
_END, _START = np.uint64(1), np.uint64(2)


def _tokens(texts: pa.Array) -> np.ndarray:
    """Word codes of all texts, with one end after each text."""
    words = split_words(texts, fold_case=True)
    n = np.bincount(words.text, minlength=len(texts)) + 1
    code = np.full(n.sum(), _END)
    inner = np.ones(len(code), bool)
    inner[np.cumsum(n) - 1] = False
    code[inner] = words.hashes
    return code


def _pairs(code: np.ndarray) -> np.ndarray:
    """Key of each token with the one before it, which for the first of a text is a start."""
    before = np.concatenate(([_END], code[:-1]))
    return mix(np.where(before == _END, _START, before) * np.uint64(3) + code) >> _PAIR_SHIFT


def _by_group(keys: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts keys of a group side by side, and where each group starts and ends in it."""
    group = (keys % np.uint64(n_groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    return order, np.searchsorted(group[order], np.arange(n_groups + 1))


def _counted(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    start, n = runs(keys)
    return keys[start], n if weights is None or not len(keys) else np.add.reduceat(weights[order], start)


class CountFilter:
    """Approximate counts of 64-bit keys."""

    def __init__(self, bits: bytes) -> None:
        self.bits = np.frombuffer(bits, np.uint8)

    @staticmethod
    def _places(keys: np.ndarray, level: np.ndarray | int, size: int) -> Iterator[np.ndarray]:
        code = mix(keys + np.asarray(level).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        step = (code >> np.uint64(32)) | np.uint64(1)
        for k in range(PROBES):
            yield (code + np.uint64(k) * step & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        """A filter with room for all of some distinct keys."""
        levels = np.floor(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1
        bits = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 8 + 8, np.uint8)
        for level in range(1, levels.max(initial=0) + 1):
            for place in cls._places(keys[levels >= level], level, len(bits) * 8):
                np.bitwise_or.at(bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
        return cls(bits.tobytes())

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Level that each key is found with, 0 if it isn't."""
        level = np.zeros(len(keys), np.uint8)
        left = np.arange(len(keys) if len(self.bits) else 0)
        while len(left):
            hit = np.ones(len(left), bool)
            for place in self._places(keys[left], level[left] + 1, len(self.bits) * 8):
                hit &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            left = left[hit]
            level[left] += 1
        return level


def _mean_count(level: np.ndarray) -> np.ndarray:
    """Mean of the counts that have a level."""
    return np.where(level > 1, 0.75 * 2.0**level - 0.5, level)


def count_ngrams(docs: DataFrame, n_groups: int) -> DataFrame:
    """Learn from the texts of ``docs``: a row per group of n-grams.

    Returns group, words and counts (packed, exact), n_all and n_distinct (their sum and
    number), and segment, the filter of the group's words and pairs.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=DEALT_BYTES):
            code = _tokens(piece.column("text"))
            dealt = []
            for keys in (code, _pairs(code)):
                keys, n = _counted(keys)
                order, at = _by_group(keys, n_groups)
                dealt.append((keys[order], n[order].astype(np.uint32), at))
            rows = [(g, *(x for keys, n, at in dealt for x in (pack(keys[at[g] : at[g + 1]], True), pack(n[at[g] : at[g + 1]])))) for g in range(n_groups)]
            yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["group", "words", "n_words", "pairs", "n_pairs"])

    def total(table: pa.Table) -> pa.Table:
        rows, sums = table.to_pylist(), []
        for name in ("words", "pairs"):
            keys = np.concatenate([unpack(r[name], np.uint64, True) for r in rows])
            sums.append(_counted(keys, np.concatenate([unpack(r[f"n_{name}"], np.uint32) for r in rows]).astype(np.int64)))
        (words, n), (pairs, n_pairs) = sums
        segment = CountFilter.of(np.concatenate((words, pairs)), np.concatenate((n, n_pairs))).bits.tobytes()
        return pa.table({"group": [rows[0]["group"]], "words": [pack(words, True)], "counts": [pack(n.astype(np.uint64))], "n_all": [int(n.sum())], "n_distinct": [len(n)], "segment": [segment]})

    dealt = docs.mapInArrow(deal, "group long, words binary, n_words binary, pairs binary, n_pairs binary")
    return dealt.groupBy("group").applyInArrow(total, "group long, words binary, counts binary, n_all long, n_distinct long, segment binary")


def _look_up(docs: DataFrame, learned: DataFrame, n_groups: int) -> DataFrame:
    """What the model knows of each piece of ``docs``: a row per piece and group of n-grams.

    words has the codes of the piece's distinct words in that group, counts their exact counts,
    word_levels and pair_levels what the filter says. One row of each piece has doc_ids and
    tokens as well: the place of each token's word among the words of all groups.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for k, piece in enumerate(pieces(batches, limit=DEALT_BYTES)):
            code = _tokens(piece.column("text"))
            words, word_at = np.unique(code, return_inverse=True)
            pairs = np.unique(_pairs(code))
            (order, at), (pair_order, pair_at) = _by_group(words, n_groups), _by_group(pairs, n_groups)
            place = np.empty(len(words), np.uint32)
            place[order] = np.arange(len(words))
            dealt = [[pack(x[a:b], True) for a, b in pairwise(ends)] for x, ends in ((words[order], at), (pairs[pair_order], pair_at))]
            home = (task + k) % n_groups
            own = [[x if g == home else None for g in range(n_groups)] for x in (piece.column("doc_id").to_pylist(), pack(place[word_at]))]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            columns = [[task << 32 | k] * n_groups, range(n_groups), *dealt, *own]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["piece", "group", "words", "pairs", "doc_ids", "tokens"])

    def answer(asked: pa.Table, learned: pa.Table) -> pa.Table:
        model, known, n = CountFilter(b""), np.empty(0, np.uint64), np.zeros(1, np.uint64)
        for row in learned.to_pylist():
            model, known, n = CountFilter(row["segment"]), unpack(row["words"], np.uint64, True), np.append(unpack(row["counts"], np.uint64), np.uint64(0))
        found = {}
        for name in ("word", "pair"):
            lists = [unpack(x.as_py(), np.uint64, True) for x in asked.column(f"{name}s")]
            keys, at = np.concatenate([known[:0], *lists]), np.cumsum([0, *map(len, lists)])
            values = {f"{name}_levels": model.levels(keys)}
            if name == "word":
                place = np.searchsorted(known, keys)
                place[~np.isin(keys, known)] = len(known)
                values["counts"] = n[place]
            found |= {c: pa.array([pack(x[a:b]) for a, b in pairwise(at)], pa.binary()) for c, x in values.items()}
        return pa.table({c: asked.column(c) for c in ("piece", "group", "doc_ids", "tokens", "words")} | found)

    asked = docs.mapInArrow(ask, "piece long, group long, words binary, pairs binary, doc_ids array<long>, tokens binary")
    return asked.groupBy("group").cogroup(learned.groupBy("group")).applyInArrow(answer, "piece long, group long, doc_ids array<long>, tokens binary, words binary, word_levels binary, counts binary, pair_levels binary")


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` by what ``training`` holds; both have doc_id and text.

    Returns one row per doc_id (rows that share one count as one document): n_tokens, words
    and an end for each text; n_known, those seen in training; train_tokens, all tokens there;
    base_score, the log10 probability by smoothed word frequencies; and score, that of the
    model. A null or empty text is just an end. Without training rows all words are unseen.
    """
    docs, training = (d.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) for d in (docs, training))
    n_groups = max(groups(docs), groups(training))
    learned = stored(count_ngrams(training, n_groups))
    n_all, n_distinct = (x or 0 for x in learned.agg(F.sum("n_all"), F.sum("n_distinct")).first())
    whole = n_all + 0.5 * (n_distinct + 1)

    def score(piece: pa.Table) -> pa.Table:
        rows = piece.sort_by("group")
        doc_ids, tokens = (next(x.as_py() for x in rows.column(c) if x.is_valid) for c in ("doc_ids", "tokens"))

        def found(name: str, kind: type, ascending: bool = False) -> np.ndarray:
            return np.concatenate([unpack(x.as_py(), kind, ascending) for x in rows.column(name)])

        at = unpack(tokens, np.uint32)
        code, seen, n = found("words", np.uint64, True)[at], _mean_count(found("word_levels", np.uint8)), found("counts", np.uint64)[at]
        pairs, pair_at = np.unique(_pairs(code), return_inverse=True)
        pair = np.empty(len(pairs))
        pair[_by_group(pairs, n_groups)[0]] = _mean_count(found("pair_levels", np.uint8))
        context = seen[np.concatenate((at[-1:], at[:-1]))]  # before a text stands an end, and there are as many starts as ends
        pair = np.minimum(pair[pair_at], np.minimum(context, seen[at]))
        weight = np.where(context > 0, PAIR_WEIGHT, 0)
        chance = np.log10(weight * pair / np.maximum(context, 1) + (1 - weight) * (seen[at] + 0.5) / whole)
        text = np.cumsum(code == _END) - (code == _END)
        known, base, model = (np.bincount(text, x) for x in (n > 0, np.log10(n + 0.5), chance))
        return pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": np.bincount(text), "n_known": known.astype(np.int64), "base": base, "score": model})

    scored = _look_up(docs, learned, n_groups).groupBy("piece").applyInArrow(score, "doc_id long, n_tokens long, n_known long, base double, score double")
    total = scored.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")))
    base = F.col("base") - F.col("n_tokens") * float(np.log10(whole))
    return total.select("doc_id", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents by a model of four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    tested = held_out(folds=5)
    found = score_texts(docs, docs.where(~tested))
    return found.select("doc_id", tested.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
