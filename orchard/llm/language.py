"""Language identification with a small convolutional network over bytes.

A text's UTF-8 bytes are cut into windows of fixed length. Filters of several widths run over
each window, the strongest answer of each filter is kept, and a softmax layer turns these into
a probability per language. The windows of a text vote in proportion to their length. Training
and application are plain matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.words import text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
#: Stands for texts without letters.
UNDETERMINED = "und"


class Network(NamedTuple):
    """Languages, byte embedding (256 x e), filters by offset (w x e x f) and the output layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def _filter_mask() -> np.ndarray:
    """Which offsets each filter covers: FILTERS of each width."""
    widths = np.repeat(WIDTHS, FILTERS)
    return (np.arange(max(WIDTHS))[:, None] < widths).astype(np.float32)


def _responses(net: Network, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedded windows, and the answer of each filter at each place (window, place, filter)."""
    x = net.embedding[windows]
    width, n_filters = len(net.filters), len(net.bias)
    seen = np.lib.stride_tricks.sliding_window_view(x.reshape(len(x), -1), width * EMBEDDING, 1)[:, ::EMBEDDING]
    answer = seen.reshape(-1, width * EMBEDDING) @ net.filters.reshape(-1, n_filters)
    return x, answer.reshape(len(x), -1, n_filters)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def train_network(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, batch: int = 128, seed: int = 1) -> Network:
    """Fit the network to labelled windows (bytes, zero where a text is shorter) with Adam."""
    rng = np.random.default_rng(seed)
    mask = _filter_mask()[:, None, :]
    n_filters, n_out = mask.shape[2], len(languages)
    weights = [
        rng.normal(0, 0.5, (256, EMBEDDING)),
        rng.normal(0, 0.3, (max(WIDTHS), EMBEDDING, n_filters)) * mask,
        np.zeros(n_filters),
        rng.normal(0, 0.1, (n_filters, n_out)),
        np.zeros(n_out),
    ]
    weights = [w.astype(np.float32) for w in weights]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(windows), batch)
        w, y = windows[rows].copy(), labels[rows]
        cut = rng.integers(8, WINDOW, batch // 2)  # half of them as if the text ended early
        w[: batch // 2][np.arange(WINDOW) >= cut[:, None]] = 0
        net = Network(languages, *weights)
        x, answer = _responses(net, w)
        top = answer.argmax(1)
        pooled = np.maximum(np.take_along_axis(answer, top[:, None], 1)[:, 0] + net.bias, 0)
        error = _softmax(pooled @ net.out + net.out_bias)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ net.out.T) * (pooled > 0)
        grad_filters, grad_embedding = np.zeros_like(net.filters), np.zeros_like(net.embedding)
        for k in range(max(WIDTHS)):
            at = x[np.arange(batch)[:, None], top + k]  # window, filter, embedding
            grad_filters[k] = np.einsum("bfe,bf->ef", at, back)
            np.add.at(grad_embedding, w[np.arange(batch)[:, None], top + k], back[:, :, None] * net.filters[k].T)
        grads = [grad_embedding, grad_filters * mask, back.sum(0), pooled.T @ error, error.sum(0)]
        for i, g in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] -= (0.01 * (1 - step / steps) * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return Network(languages, *weights)


def text_scores(net: Network, texts: pa.Array, at_once: int = 64) -> np.ndarray:
    """Probability of each language for each whole text, a row per text."""
    raw, at = text_bytes(texts)
    n = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(texts)), n)
    start = at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    size = np.minimum(WINDOW, at[text + 1] - start)
    raw = np.concatenate((raw, np.zeros(WINDOW, np.uint8)))
    total = np.zeros((len(texts), len(net.languages)))
    for k in range(0, len(text), at_once):
        rows = slice(k, k + at_once)
        windows = raw[start[rows, None] + np.arange(WINDOW)]
        windows[np.arange(WINDOW) >= size[rows, None]] = 0
        pooled = np.maximum(_responses(net, windows)[1].max(1) + net.bias, 0)
        np.add.at(total, text[rows], np.log(_softmax(pooled @ net.out + net.out_bias) + 1e-9) * size[rows, None])
    return _softmax(total / np.maximum(np.diff(at), 1)[:, None])


def learn_languages(docs: DataFrame, per_language: int = 500, languages: int = 200) -> Network | None:
    """Train on the texts of ``docs`` whose lang is known; None if there are none.

    The sample is bounded: of each of the ``languages`` most frequent languages the
    ``per_language`` texts with the smallest hash, and of each text up to four windows.
    """
    labelled = docs.where("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    frequent = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    part = F.length("text") / 4
    snippets = F.array(*(F.substring("text", (part * k + 1).cast("int"), F.lit(WINDOW)) for k in range(4)))
    parts = labelled.join(F.broadcast(frequent), "lang").select("lang", F.xxhash64("text").alias("hash"), snippets.alias("parts"))
    ranked = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "parts"))).where(F.col("rank") <= per_language)
    rows = sorted((r.lang, r.hash, r.parts) for r in ranked.collect())
    names = sorted({r[0] for r in rows})
    texts = [(t.encode()[:WINDOW].ljust(WINDOW, b"\0"), names.index(lang)) for lang, _, parts in rows for t in parts if t.strip()]
    if not texts:
        return None
    windows = np.frombuffer(b"".join(t for t, _ in texts), np.uint8).reshape(-1, WINDOW)
    return train_network(windows, np.array([y for _, y in texts]), names)


def identify_languages(docs: DataFrame, net: Network | None, name: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and its probability, in columns ``name`` and ``score``.

    Only text is read. A text that is null or has no letters gives ``und`` and 0, as does
    every text if nothing could be learned.
    """

    @F.arrow_udf("struct<name: string, score: double>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = text_scores(net, texts)
            yield pa.StructArray.from_arrays([pa.array(net.languages).take(pa.array(scores.argmax(1))), pa.array(scores.max(1))], ["name", "score"])

    text = F.col("text").cast("string")
    if net is None:
        return docs.withColumns({name: F.lit(UNDETERMINED), score: F.lit(0.0)})
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    rows = docs.withColumn("language_found", apply(text))
    lang = F.when(letters, F.col("language_found.name")).otherwise(UNDETERMINED)
    return rows.withColumns({name: lang, score: F.when(letters, F.col("language_found.score")).otherwise(0.0)}).drop("language_found")


def held_out(doc_id: str = "doc_id", folds: int = 3) -> F.Column:
    """Whether a document belongs to the part that models are tested on and never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of all documents with a network that learned from two thirds of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
