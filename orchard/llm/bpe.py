"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of a piece of the input lie in one array of symbols. An index maps
each adjacent pair that the vocabulary can merge to all its positions; ranks that occur are
applied in ascending order, each to all its positions at once, and the lists of the pairs to
the left and right are updated. The work is that of the distinct words, not of the text.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.matching import runs
from orchard.llm.words import pieces

#: How byte-level vocabularies of this kind cut a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A lone blank between two words always starts a pre-token, which lies within its word.
WORD_STARTS = r"(?<=\S)(?= \S)"
#: Distinct words that a task remembers before it starts afresh, and bytes of text it takes at once.
REMEMBERED = 200_000
PIECE_BYTES = 1 << 20
#: A pair with so few places is merged place by place, which is quicker there than whole arrays are.
FEW_PLACES = 48


class _Numbers(dict):
    """Numbers keys as they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


class ByteBpe:
    """Encoder and decoder for a vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, model: str) -> None:
        spec = json.loads(model)
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")) or spec["normalizer"]:
            raise ValueError("normalizers and added tokens that take in neighbouring text are not supported")
        vocab = spec["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # printable bytes stand for themselves, the others for the characters from U+0100 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *self.added.values()]))
        for token, i in (vocab | self.added).items():
            known = all(c in shown for c in token)
            self.bytes_of[i] = bytes(map(shown.__getitem__, token)) if known else token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in shown.items():
            self.byte_ids[byte] = vocab[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.pairs, self.by_pair = pairs, np.argsort(pairs, kind="stable")
        self.sorted_pairs = pairs[self.by_pair]
        self.rank_of = {pair: rank for rank, pair in enumerate(pairs.tolist())}
        self.cut, self.words = regex.compile(PRE_TOKENS), re.compile(WORD_STARTS)
        self.special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids, self.at = _Numbers(), np.empty(0, np.int32), np.zeros(1, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.sorted_pairs, pair), len(self.sorted_pairs) - 1)
        return np.where((self.sorted_pairs[at] == pair) & (left >= 0) & (right >= 0), self.by_pair[at], -1)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and how many each has."""
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([0, *(len(w) + 1 for w in words)])[1 if words else 0 :]
        symbol = np.full(ends[-1] + 1, -1, np.int32)  # -1 stands before, between and after words
        inside = np.ones(len(symbol), bool)
        inside[0] = inside[ends] = False
        symbol[inside] = self.byte_ids[raw]
        after, before = np.arange(1, len(symbol) + 1, dtype=np.int32), np.arange(-1, len(symbol) - 1, dtype=np.int32)
        symbol_at, after_at, before_at = map(memoryview, (symbol, after, before))
        index: dict[int, array] = {}
        active: list[int] = []

        def places(rank: int) -> array:
            if rank not in index:
                index[rank] = array("i")
                heapq.heappush(active, rank)
            return index[rank]

        def note(at: np.ndarray) -> None:
            rank = self._ranks(symbol[at], symbol[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            start, n = runs(rank)
            for r, a, k in zip(rank[start].tolist(), start.tolist(), n.tolist(), strict=True):
                places(r).frombytes(at[a : a + k].tobytes())

        note(np.flatnonzero(inside).astype(np.int32))
        while active:
            rank = heapq.heappop(active)
            found = index.pop(rank)
            left, right, made = int(self.pairs[rank]) >> 32, int(self.pairs[rank]) & 0xFFFFFFFF, int(self.made[rank])
            if len(found) <= FEW_PLACES:
                for at in sorted(found):
                    gone = after_at[at]
                    if symbol_at[at] == left and symbol_at[gone] == right:
                        symbol_at[at], symbol_at[gone] = made, -2
                        after_at[at] = following = after_at[gone]
                        before_at[following] = at
                        for k in (before_at[at], at):
                            new = self.rank_of.get(symbol_at[k] << 32 | symbol_at[after_at[k]])
                            if new is not None:
                                places(new).append(k)
                continue
            at = np.sort(np.frombuffer(found, np.int32))
            at = at[np.diff(at, prepend=-1) > 0]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # of overlapping pairs every other one, from the left
                chained = np.concatenate(([False], after[at[:-1]] == at[1:]))
                k = np.arange(len(at))
                at = at[(k - np.maximum.accumulate(np.where(chained, 0, k))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = made, -2
            after[at] = after[gone]
            before[after[at]] = at
            note(np.concatenate((before[at], at)))
        word = np.cumsum(~inside) - 1
        left = symbol >= 0
        return symbol[left].astype(np.int32), np.bincount(word[left], minlength=len(words))[: len(words)]

    def _numbered(self, text: str) -> np.ndarray:
        number = self.numbers.__getitem__
        if self.special is None or not self.special.search(text):
            return np.fromiter(map(number, self.words.split(text)), np.int32)
        out = []
        for k, part in enumerate(self.special.split(text)):
            # an added token is told from the same text elsewhere by its type
            out += [number((part,))] if k % 2 else map(number, self.words.split(part))
        return np.array(out, np.int32)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        numbered = [self._numbered(t or "") for t in texts]
        new = list(islice(self.numbers, len(self.at) - 1, None))
        if new:
            parts, ends = [], []
            for word in new:
                if isinstance(word, str):
                    parts += map(str.encode, self.cut.findall(word))
                ends.append(len(parts))
            ids, n = self._merge(parts)
            n = np.diff(np.concatenate(([0], np.cumsum(n)))[ends], prepend=0)
            for k in [k for k, w in enumerate(new) if isinstance(w, tuple)]:
                ids, n[k] = np.insert(ids, n[:k].sum(), self.added[new[k][0]]), 1
            self.ids = np.concatenate((self.ids, ids))
            self.at = np.concatenate((self.at, self.at[-1] + np.cumsum(n)))
        out = []
        for words in numbered:
            n = self.at[words + 1] - self.at[words]
            out.append(self.ids[np.repeat(self.at[words] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of some token ids, added tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


def load_model(path: str | None = None) -> str:
    """The vocabulary file at ``path``, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], ByteBpe]]:
    bpe = ByteBpe(model)
    for piece in pieces(batches, limit=PIECE_BYTES):
        yield piece, bpe.encode(piece.column("text").to_pylist()), bpe


def _texts(docs: DataFrame, *others: Column) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *others)


def encode_documents(docs: DataFrame, model: str, position: Column | None = None) -> DataFrame:
    """Token ids of each text: (doc_id, ids), and position if that is given, a long for each row of ``docs``.

    ``docs`` has doc_id and text; other columns are not read. A null or empty text has no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    placed = position is not None
    places = [position.cast("long").alias("position")] if placed else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, ids, _ in _encoded(batches, shared.value):
            at = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            columns = {"doc_id": piece.column("doc_id"), "ids": pa.ListArray.from_arrays(at, np.concatenate(ids))}
            yield pa.record_batch(columns | ({"position": piece.column("position")} if placed else {}))

    return _texts(docs, *places).mapInArrow(encode, "doc_id long, ids array<int>" + ", position long" * placed)


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode all documents and decode them again: token counts and digests of ids and text."""
    shared = spark.sparkContext.broadcast(load_model())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, ids, bpe in _encoded(batches, shared.value):
            hashes = [sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids]
            decoded = [sha256(bpe.decode(x).encode()).hexdigest() for x in ids]
            yield pa.record_batch([piece.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(hashes), pa.array(decoded)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    docs = _texts(spark.read.parquet(f"{tables}/documents.parquet"))
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
