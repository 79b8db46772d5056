"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

Each paragraph (line) is hashed to a wide vector, and a text's fingerprint is the sum of its
paragraphs' vectors modulo powers of two. So the order of paragraphs doesn't matter, and a
paragraph is inserted or deleted by one addition or subtraction, without the rest of the text.
A vector has two parts: EXACT words of 64 bits from a cryptographic hash of the paragraph,
which make different multisets differ; and LIKENESS words of 32 bits, in which each run of up
to three words of the paragraph counts +1 or -1 in one place, so that the inner product of two
fingerprints estimates what the texts share.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.words import groups, mix, split_words

EXACT, LIKENESS = 8, 256
RUN_WORDS = 3
_FIRST_ID = -(1 << 63)


def fingerprint_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of each text's fingerprint, a row per text. Blank lines don't count."""
    lines, owner = [], []
    for k, text in enumerate(texts):
        own = [line for line in text.split("\n") if line]
        lines += own
        owner += [k] * len(own)
    owner = np.array(owner, np.int64)
    exact = np.zeros((len(texts), EXACT), np.uint64)
    like = np.zeros((len(texts), LIKENESS), np.uint32)
    if not lines:
        return exact, like
    hashes = np.frombuffer(b"".join(blake2b(x.encode(), digest_size=8 * EXACT).digest() for x in lines), np.uint64).reshape(-1, EXACT)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    exact[owner[first]] = np.add.reduceat(hashes, first)
    words = split_words(pa.array(lines, pa.large_string()))
    code = np.zeros(len(words.hashes), np.uint64)
    for k in range(min(RUN_WORDS, len(code))):
        here = words.text[: len(code) - k] == words.text[k:]
        code[: len(code) - k][here] = mix(code[: len(code) - k][here] * np.uint64(3) + words.hashes[k:][here])
    place = owner[words.text] * LIKENESS + (code % np.uint64(LIKENESS)).astype(np.int64)
    count = np.bincount(place, np.where(code >> np.uint64(63), 1.0, -1.0), len(texts) * LIKENESS)
    return exact, count.astype(np.int64).astype(np.uint32).reshape(like.shape)


def written(exact: np.ndarray, like: np.ndarray) -> list[str]:
    """Fingerprints as text."""
    return [b64encode(a.tobytes() + b.tobytes()).decode() for a, b in zip(exact, like, strict=True)]


def combined(one: str, other: str, remove: bool = False) -> str:
    """Fingerprint of a text after the paragraphs of another are inserted, or deleted."""
    (a, b), (c, d) = ((np.frombuffer(raw, np.uint64, EXACT), np.frombuffer(raw, np.uint32, offset=8 * EXACT)) for raw in map(b64decode, (one, other)))
    return written(*((x[None] - y if remove else x[None] + y) for x, y in ((a, c), (b, d))))[0]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Share of word runs, 0 to 1, that texts have in common by their fingerprints, row by row."""
    x, y = a[1].view(np.int32).astype(np.float64), b[1].view(np.int32).astype(np.float64)
    size = (x * x + y * y).sum(1)
    share = np.clip(2 * (x * y).sum(1) / np.maximum(size, 1), 0, 1)
    return np.where((a[0] == b[0]).all(1), 1.0, share)


def with_next(docs: DataFrame, n_groups: int) -> DataFrame:
    """Lay ``docs`` (doc_id long, text) out so that each row is followed by the next smaller doc_id.

    Returns (range, guest, doc_id, text), sorted within partitions: the ids are cut into
    ranges, and each range ends with a guest, the first row of the next one (after the last
    range: of the first). Only one id per range passes through the driver.
    """
    at = [k / n_groups for k in range(1, n_groups)]
    bounds = np.array(docs.agg(F.percentile_approx("doc_id", at, 10 * n_groups)).first()[0] or [] if at else [], np.int64)

    @F.pandas_udf("long")
    def range_of(ids):
        return ids.map(lambda i: -int(np.searchsorted(bounds, i)))

    placed = docs.withColumn("range", range_of("doc_id"))
    heads = sorted(tuple(r) for r in docs.select("doc_id").withColumn("range", range_of("doc_id")).groupBy("range").agg(F.max("doc_id")).collect())
    before = [(head, heads[k - 1][0]) for k, (_, head) in enumerate(heads)]
    guests = docs.sparkSession.createDataFrame(before, "doc_id long, range long")
    guests = docs.join(F.broadcast(guests), "doc_id").select("range", F.lit(True).alias("guest"), "doc_id", "text")
    rows = placed.select("range", F.lit(False).alias("guest"), "doc_id", "text").union(guests)
    return rows.repartition(n_groups, "range").sortWithinPartitions("range", "guest", F.desc("doc_id"), "text")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint all documents, and each again after an edit, to see how fingerprints follow texts.

    The edit replaces the last third of a text by the beginning of the next document, in
    descending order of doc_id.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_FIRST_ID)).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        for batch in batches:
            for k in range(0, len(batch), 256):
                rows = kept + list(zip(*(c.to_pylist() for c in batch.slice(k, 256).columns), strict=True))
                own = [i for i in range(len(rows) - 1) if not rows[i][1]]
                kept = rows[-1:]
                if own:
                    yield _compared([r[2] for r in rows], [r[3] for r in rows], own)

    found = with_next(docs, groups(docs)).mapInArrow(follow, "doc_id long, n_chars long, fingerprint string, edited_fingerprint string, near_edited double, near_next double, edited string")
    return found.select(F.nullif("doc_id", F.lit(_FIRST_ID)).alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def _compared(ids: list[int], texts: list[str], own: list[int]) -> pa.RecordBatch:
    edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in own]
    exact, like = fingerprint_vectors(texts)
    at = np.array(own)
    mine, following, changed = (exact[at], like[at]), (exact[at + 1], like[at + 1]), fingerprint_vectors(edited)
    columns = {
        "doc_id": pa.array([ids[i] for i in own], pa.int64()),
        "n_chars": pa.array([len(texts[i]) for i in own], pa.int64()),
        "fingerprint": pa.array(written(*mine)),
        "edited_fingerprint": pa.array(written(*changed)),
        "near_edited": pa.array(likeness(mine, changed)),
        "near_next": pa.array(likeness(mine, following)),
        "edited": pa.array(edited, pa.string()),
    }
    return pa.record_batch(list(columns.values()), list(columns))
