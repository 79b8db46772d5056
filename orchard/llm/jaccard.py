"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Overlaps come from a sparse matrix product of the document by n-gram incidence with its
transpose, computed in blocks. What enters the product is cut down by bounds that lose no
link: two linked documents share one of the first few n-grams of either, in any order that
holds for all; of a document's n-grams enough must occur in another document, too; and linked
documents also share one of the rarest few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm.components import connected_components, stored
from orchard.llm.matching import distinct, find_matches, runs
from orchard.llm.words import give_back, groups, mix, pieces, run_hashes, split_words

#: Documents on either side of a block of the product, and n-grams taken at once.
BLOCK_DOCS = 512
BLOCK_GRAMS = 4096
#: N-grams are known by 48 bits; above them stands the number of their text in a piece.
_GRAM_BITS = np.uint64(48)


def _sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, n-gram) in order. A text of fewer than ``n`` words has all of them as its only n-gram."""
    words = split_words(texts, fold_case=True)
    grams = run_hashes(words.hashes, n)
    text = words.text[: len(grams)]
    whole = text == words.text[n - 1 :]
    count = np.bincount(words.text, minlength=len(texts))
    first = np.cumsum(count) - count
    keys = [text[whole].astype(np.uint64) << _GRAM_BITS | grams[whole] >> np.uint64(16)]
    for k in range(1, n):
        short = np.flatnonzero(count == k)
        code = np.full(len(short), k, np.uint64)
        for i in range(k):
            code = mix(code + words.hashes[first[short] + i])
        keys.append(short.astype(np.uint64) << _GRAM_BITS | code >> np.uint64(16))
    keys = distinct(np.concatenate(keys))
    return (keys >> _GRAM_BITS).astype(np.int64), keys & ((np.uint64(1) << _GRAM_BITS) - np.uint64(1))


def _set_sizes(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Number of distinct n-grams of each document, two sums over them that tell different sets apart, and the lowest ones.

    The lowest are as many as a document may have alone in a link, and a twentieth of all, so that two linked
    documents share at least that twentieth of the smaller one.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text, grams = _sets(piece.column("text"), n)
            size = np.bincount(text, minlength=len(piece))
            at = np.concatenate(([0], np.cumsum(size)))
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(k)))))[at] for k in (1, 1 << 50)]
            n_lowest = np.minimum(size, size - -(-percent * size // 100) + size // 20 + 1)
            lowest = grams[np.arange(len(text)) - at[text] < n_lowest[text]].view(np.int64)
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(n_lowest))).astype(np.int32), lowest)
            yield pa.record_batch([piece.column("doc_id"), pa.array(size), *(pa.array(np.diff(x).view(np.int64)) for x in sums), lists], ["doc_id", "size", "sum_a", "sum_b", "lowest"])
            del text, grams, sums, lowest, lists
            give_back()

    return docs.mapInArrow(measure, "doc_id long, size long, sum_a long, sum_b long, lowest array<long>")


def _shared_grams(docs: DataFrame, n: int, n_groups: int, percent: int | None = None) -> DataFrame:
    """(doc_id, grams): the n-grams of each document that occur in another document as well.

    With ``percent`` only the lowest n-grams of each document are looked at, see :func:`_set_sizes`, whose rows
    ``docs`` may be already.
    """
    if percent is not None and "lowest" not in docs.columns:
        docs = _set_sizes(docs, n, percent)
    column = "text" if percent is None else "lowest"

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for piece in pieces(batches, column):
            given = piece.column(column)
            if percent is None:
                text, grams = _sets(given, n)
            else:
                text, grams = np.repeat(np.arange(len(piece)), given.value_lengths()), given.flatten().to_numpy().view(np.uint64)
            order = np.argsort(grams, kind="stable")
            yield grams[order], piece.column("doc_id").to_numpy()[text[order]]

    def group_of(grams: np.ndarray) -> np.ndarray:
        return (mix(grams) % np.uint64(n_groups)).astype(np.int64)

    return find_matches(docs.select("doc_id", column), pairs, group_of, n_groups, smaller_only=False).withColumnRenamed("keys", "grams")


def _marked(docs: DataFrame, ids: DataFrame, n_ids: int) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few others.

    Ids are marked as bits of a table that every task gets, about four for each of ``n_ids``, so no text is shuffled.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(64 * (1 + n_ids // 16)))
    place, bit = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    marks = ids.select(place.alias("place"), bit.alias("bit")).groupBy("place").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    return docs.join(F.broadcast(marks), place == F.col("place")).where(F.getbit("bits", bit) == 1).select(*docs.columns)


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component): groups of documents such that no link leads out of a group.

    N-grams are ordered by how many documents have them. A document of n n-grams, m of them
    shared, must share at least ``percent`` of n with a partner, so it meets each partner in
    the first m - percent * n / 100 + 1 shared ones.
    """
    grams = sets.select("doc_id", "size", F.explode("grams").alias("gram"))
    count = grams.groupBy("gram").agg(F.count("*").alias("n"), F.min("doc_id").alias("least")).where("n > 1")
    shared = grams.join(count, "gram").groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "gram", "least"))).alias("shared"))
    spare = F.size("shared") - F.ceil(F.col("size") * percent / 100)
    rarest = shared.where(spare >= 0).select("doc_id", F.explode(F.slice("shared", F.lit(1), (spare + 1).cast("int"))).alias("gram"))
    return connected_components(rarest.select(F.col("doc_id").alias("a"), F.col("gram.least").alias("b")))


def _links(left: tuple, right: tuple, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of linked documents: ``left`` and ``right`` hold sizes, and (document, n-gram) entries."""
    (n_left, doc_left, gram_left), (n_right, doc_right, gram_right) = left, right
    both = np.intersect1d(distinct(gram_left), distinct(gram_right), assume_unique=True)
    overlap = np.zeros((len(n_left), len(n_right)), np.float32)
    for k in range(0, len(both), BLOCK_GRAMS):
        block = both[k : k + BLOCK_GRAMS]
        sides = []
        for n, doc, gram in ((len(n_left), doc_left, gram_left), (len(n_right), doc_right, gram_right)):
            at = np.minimum(np.searchsorted(block, gram), len(block) - 1)
            here = block[at] == gram
            side = np.zeros((n, len(block)), np.float32)
            side[doc[here], at[here]] = 1
            sides.append(side)
        overlap += sides[0] @ sides[1].T
    return np.nonzero((100 + percent) * overlap.astype(np.int64) >= percent * (n_left[:, None] + n_right[None, :]))


def _product(table: pa.Table, percent: int) -> pa.Table:
    """Links within the families of a bundle, or between two parts of a large one, as edges to a least document."""
    table = table.sort_by([("family", "ascending"), ("size", "ascending")])
    family, part, size, ids = (table.column(k).to_numpy() for k in ("family", "part", "size", "doc_id"))
    lists = table.column("grams").combine_chunks()
    at = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    grams = lists.flatten().to_numpy()
    edges = [np.empty((0, 2), np.int64)]
    for a, k in zip(*runs(family), strict=True):
        def side(rows: np.ndarray) -> tuple:
            return size[rows], np.repeat(np.arange(len(rows)), at[rows + 1] - at[rows]), np.concatenate([grams[at[r] : at[r + 1]] for r in rows])

        own = np.arange(a, a + k)
        parts = np.unique(part[own])
        left, right = own[part[own] == parts[0]], own[part[own] == parts[-1]]
        x, y = _links(side(left), side(right), percent)
        x, y = left[x], right[y]
        root = np.arange(a, a + k)
        while True:  # the least position that links reach
            low = np.minimum(root[x - a], root[y - a])
            new = root.copy()
            np.minimum.at(new, root[x - a] - a, low)
            np.minimum.at(new, root[y - a] - a, low)
            new = new[new - a]
            if (new == root).all():
                break
            root = new
        edges.append(np.stack((ids[own], ids[root]), 1)[root != own])
    edges = np.concatenate(edges)
    del lists, grams
    give_back()
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that links of Jaccard similarity ``percent`` / 100 or more connect.

    ``docs`` has doc_id and text; other columns are not read. Words are folded to lower case
    in A-Z. Returns one row per row of ``docs``: doc_id, n_shingles (distinct runs of ``n``
    words; a shorter text is one run) and component_id, the smallest doc_id reachable by
    links, itself included. A text without words, or null, has no runs and no links. A row
    without doc_id gets null in all columns. Rows that share a doc_id stand for one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id is not null")
    n_groups = groups(known)
    measured = stored(_set_sizes(known, n, percent))
    sizes = stored(measured.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in ("size", "sum_a", "sum_b"))))
    classes = sizes.where("size > 0").groupBy("size", "sum_a", "sum_b").agg(F.min("doc_id").alias("least"))
    # equal sets are one document from here on, and only those with enough shared n-grams can have links
    firsts = classes.select(F.col("least").alias("doc_id"), "size")
    lowest = _shared_grams(measured, n, n_groups, percent)
    likely = stored(firsts.join(lowest, "doc_id").where(F.size("grams") > F.floor(F.col("size") * percent / 2000)).drop("grams"))
    shared = _shared_grams(_marked(known, likely, sizes.count()), n, n_groups)
    sets = stored(likely.join(shared, "doc_id").where(100 * F.size("grams") >= percent * F.col("size")))
    families = _families(sets, percent).withColumnsRenamed({"node": "doc_id", "component": "family"})
    members = families.groupBy("family").agg(F.count("*").alias("members"))
    placed = sets.join(families, "doc_id").join(members, "family")
    n_parts = F.ceil(F.col("members") / BLOCK_DOCS).cast("int")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), n_parts).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    pair = F.xxhash64("family", F.least("part", "other"), F.greatest("part", "other"))
    bundle = F.when(n_parts > 1, pair).otherwise(F.pmod(F.xxhash64("family"), F.lit(n_groups)))
    blocks = placed.select(bundle.alias("bundle"), "family", "part", "size", "doc_id", "grams")
    links = blocks.groupBy("bundle").applyInArrow(lambda table: _product(table, percent), "a long, b long")
    roots = connected_components(links).withColumnsRenamed({"node": "least", "component": "root"})
    found = sizes.join(classes.join(roots, "least", "left"), ["size", "sum_a", "sum_b"], "left")
    found = found.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "least", "doc_id").alias("component_id"))
    return docs.select("doc_id").join(found, "doc_id", "left")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of all documents under runs of four words and a similarity of 0.85."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"), n=4, percent=85)
