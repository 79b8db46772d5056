"""Vectorised word handling over Arrow text columns, and packed arrays for shuffles.

A word is a maximal run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. Word identities are 64-bit hashes computed from a
running polynomial over the bytes, so no Python object is made per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text handled at once in a task; a longer document is handled alone.
PIECE_BYTES = 4 << 20
PIECE_ROWS = 1 << 16
#: Words hashed at once, so that what is held for each byte stays small.
WORDS_AT_ONCE = 1 << 13

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class Words(NamedTuple):
    """Words of some texts in order: hash and text number of each, byte range of each."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over all positions."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts and ends; null counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or at[-1] == at[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """All words of a column of texts. ``fold_case`` hashes A-Z as a-z."""
    raw, at = text_bytes(texts)
    if not len(raw):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    inside = ~_IS_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (np.concatenate((~inside[1:], [True])) | edge[1:])) + 1
    codes, hashes = _FOLDED_CODES if fold_case else _BYTE_CODES, np.empty(len(start), np.uint64)
    parts = [(slice(k, k + WORDS_AT_ONCE), start[k], end[k : k + WORDS_AT_ONCE][-1]) for k in range(0, len(start), WORDS_AT_ONCE)]
    longest = max((last - first for _, first, last in parts), default=0)
    powers, inverses = _powers(_BASE, longest), _powers(pow(_BASE, -1, 1 << 64), longest)
    for words, first, last in parts:
        total = np.zeros(last - first + 1, np.uint64)
        np.cumsum(codes[raw[first:last]] * powers[: last - first], out=total[1:])
        hashes[words] = mix((total[end[words] - first] - total[start[words] - first]) * inverses[start[words] - first])
    return Words(hashes, np.searchsorted(at, start, "right") - 1, start, end)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` neighbouring words, one per start; empty when there are fewer."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k : k + count]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most ``limit`` bytes of text, or one longer text, and PIECE_ROWS rows.

    The column ``text`` may also hold lists of 64-bit numbers.
    """
    for batch in batches:
        column = batch.column(text)
        at = column.offsets.to_numpy().astype(np.int64) * 8 if pa.types.is_list(column.type) else text_bytes(column)[1]
        first = 0
        while first < len(batch):
            last = max(first + 1, min(int(np.searchsorted(at, at[first] + limit, "right")) - 1, first + PIECE_ROWS))
            yield batch.slice(first, last - first)
            first = last


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compress an array of unsigned integers; ascending ones are stored as differences."""
    if ascending and len(values):
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    size = np.array([planes.size], np.int64).tobytes()
    return size + pa.Codec("zstd", compression_level=1).compress(np.ascontiguousarray(planes), asbytes=True)


def unpack(data: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    """The array that :func:`pack` compressed, with elements of type ``kind``."""
    size = int(np.frombuffer(data, np.int64, 1)[0])
    raw = pa.Codec("zstd").decompress(memoryview(data)[8:], size, asbytes=True) if size else b""
    item = np.dtype(kind).itemsize
    values = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(item, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if ascending else values


def give_back() -> None:
    """Return freed memory to the system. Spark keeps Python workers for later tasks, beside the JVM and each other."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def groups(docs: DataFrame, text: str = "text", bytes_each: int = 16 << 20) -> int:
    """How many groups the words of a table need so that each stems from about ``bytes_each`` of text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + total // bytes_each
