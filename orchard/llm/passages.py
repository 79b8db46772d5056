"""Removal of passages that repeat across documents, by hashes of all spans of some words.

A span starts at each word that has enough words after it. Spans are dealt out by their
first words, the prefix, so that each group can be held in memory; those of a prefix too
frequent for one group are dealt out by all their words. A group sorts its spans by hash, so
equal ones lie side by side, and those from several documents are the repeats. Longer repeats
are runs of such spans, so covering the words of the spans covers those too.

A hash, called path here, has 24 bits for the prefix and 40 for the whole span. Two different
spans fall together with a chance of 2^-64, or 2^-40 if they begin alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.matching import find_matches, runs
from orchard.llm.words import groups, mix, pieces, run_hashes, split_words, text_bytes

SPAN_WORDS = 13
PREFIX_WORDS = 6
_REST_BITS = np.uint64(40)
#: Stands for a missing id: such rows count as one last document.
_LAST_ID = (1 << 63) - 1


def _paths(texts: pa.Array, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Path code of the span that starts at each word, the text it is in, and its first word's number."""
    words = split_words(texts)
    n = max(0, len(words.hashes) - span + 1)
    lead = min(PREFIX_WORDS, span)
    head = run_hashes(words.hashes, lead)[:n] >> _REST_BITS << _REST_BITS
    whole = run_hashes(words.hashes, span)
    at = np.flatnonzero(words.text[:n] == words.text[span - 1 :])
    return (head | whole >> np.uint64(24))[at], words.text[at], at


def _leaves(batches: Iterator[pa.RecordBatch], span: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct (path, document) of each piece, in order."""
    for piece in pieces(batches):
        path, text, _ = _paths(piece.column("text"), span)
        ids = piece.column("doc_id").to_numpy()[text]
        order = np.lexsort((ids, path))
        path, ids = path[order], ids[order]
        new = (np.diff(path, prepend=~path[:1]) != 0) | (np.diff(ids, prepend=ids[:1]) != 0)
        yield path[new], ids[new]


def _heavy_prefixes(docs: DataFrame, span: int, n_groups: int) -> np.ndarray:
    """Prefixes that hold more than a quarter of a group's share of the suffixes; at most four a group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, _ in _leaves(batches, span):
            prefix, n = np.unique(path[runs(path)[0]] >> _REST_BITS, return_counts=True)
            large = n * 8 * n_groups >= n.sum()
            yield pa.record_batch([pa.array([-1, *prefix[large].astype(np.int64)], pa.int64()), pa.array([n.sum(), *n[large]], pa.int64())], ["prefix", "n"])

    # -1 counts all suffixes, so it comes first; no more than 4 * n_groups prefixes can hold such a share
    counts = docs.mapInArrow(count, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    total, *largest = counts.orderBy(F.desc("n"), "prefix").limit(4 * n_groups + 1).collect() or [None]
    return np.array(sorted(r.prefix for r in largest if r.n * 4 * n_groups >= total.n), np.uint64)


def repeated_spans(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Spans of ``docs`` (doc_id long, text) that also start in a document with a smaller doc_id.

    Returns (doc_id, keys), the path codes of such spans, for each document that has any.
    """
    n_groups = groups(docs)
    heavy = _heavy_prefixes(docs, span, n_groups)

    def subtree(path: np.ndarray) -> np.ndarray:
        prefix = path >> _REST_BITS
        group = (prefix * np.uint64(n_groups) >> np.uint64(24)).astype(np.int64)
        longer = np.isin(prefix, heavy)
        group[longer] = (mix(path[longer]) % np.uint64(n_groups)).astype(np.int64)
        return group

    return find_matches(docs, lambda batches: _leaves(batches, span), subtree, n_groups, smaller_only=True)


def drop_repeated_passages(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Remove the words of each ``span``-word passage that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id and text; other columns are not read. Returns one row per row of
    ``docs``: doc_id, n_words, n_removed and kept, the words left, joined by one blank.
    Passages are judged on the input, not on what is left. A null or empty text gives 0, 0
    and an empty text. Rows with one doc_id count as one document, so they do not lose words
    to each other; rows without doc_id count together as the last document.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    repeats = repeated_spans(rows, span).withColumnRenamed("keys", "paths")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield _cut(piece, span)

    kept = rows.join(repeats, "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != _LAST_ID, F.col("doc_id")))


def _cut(piece: pa.RecordBatch, span: int) -> pa.RecordBatch:
    words = split_words(piece.column("text"))
    path, text, at = _paths(piece.column("text"), span)
    lists = piece.column("paths")
    gone = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    salt = mix(np.arange(1, len(piece) + 1, dtype=np.uint64))
    gone = gone ^ np.repeat(salt, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    hit = at[np.isin(path ^ salt[text], gone)]
    step = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(step, hit, 1)
    np.add.at(step, hit + span, -1)
    keep = np.cumsum(step[:-1]) == 0

    raw, bounds = text_bytes(piece.column("text"))
    raw, start, end, text = np.append(raw, np.uint8(32)), words.start[keep], words.end[keep], words.text[keep]
    inner = end[:-1][text[:-1] == text[1:]]
    mark = np.zeros(len(raw) + 1, np.int8)
    mark[start] += 1
    mark[end] -= 1
    inside = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
    inside[inner] = True
    raw[inner] = 32
    length = np.concatenate(([0], np.cumsum(inside)))[bounds]
    kept = pa.Array.from_buffers(pa.string(), len(piece), [None, pa.py_buffer(length.astype(np.int32)), pa.py_buffer(raw[inside])])
    n = np.bincount(words.text, minlength=len(piece))
    return pa.record_batch([piece.column("doc_id"), pa.array(n), pa.array(n - np.bincount(text, minlength=len(piece))), kept], ["doc_id", "n_words", "n_removed", "kept"])


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the removal to all documents: words, removed words and a digest of what is kept."""
    out = drop_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
