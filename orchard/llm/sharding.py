"""Dealing texts out to shards of near equal size, with equal texts kept together.

Longest processing time first: the groups of equal texts, largest first, go to the shard with the
least load, which a heap finds. Groups too small to matter on their own are bundled by hash, so
that the heap takes a number of items that depends on the shards alone, not on the texts.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.llm.components import stored

#: What a text takes in a shard besides its bytes.
ROW_BYTES = 8
SHARDS = 24
#: Bundles of small groups, and at most as many large groups, for each shard.
ITEMS_PER_SHARD = 256
#: Rows numbered together in a shard.
ROWS_PER_PART = 500_000
LEAST_PARTS = 64


def longest_first(sizes: list[int], n_shards: int) -> list[int]:
    """Shard of each item: the largest items first, each to the shard with the least load so far."""
    loads, shard = [(0, k) for k in range(n_shards)], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, shard[item] = loads[0]
        heapq.heapreplace(loads, (load + sizes[item], shard[item]))
    return shard


def _text_of(docs: DataFrame, text: str) -> Column:
    return F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))


def _group(text: Column) -> Column:
    return F.xxhash64(text)


def _bundle(group: Column, n: int) -> Column:
    """Bundle of a group: of ``n``, each somewhat larger than the one before, so that the last items level the loads."""
    share = F.shiftrightunsigned(F.xxhash64(group, F.lit("bundle")), 11) / float(1 << 53)
    return F.floor(F.sqrt(share) * n)


def plan_shards(sizes: DataFrame, n_shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """The shard of each large group (own_group, own_shard) and of each bundle of the others (bundle, bundle_shard).

    ``sizes`` has a group and size for each text. A group counts as large from the mean size
    of a bundle on, so there are at most n_shards * ITEMS_PER_SHARD of them: the two tables
    have a fixed bound, whatever the number of texts.
    """
    n = n_shards * ITEMS_PER_SHARD
    groups = sizes.groupBy("group").agg(F.sum("size").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") * F.lit(float(n)) > F.lit(float(total))
    items = groups.select(large.alias("large"), F.when(large, F.col("group")).otherwise(_bundle(F.col("group"), n)).alias("item"), "size")
    items = sorted(tuple(r) for r in items.groupBy("large", "item").agg(F.sum("size")).collect())
    placed = list(zip(items, longest_first([size for *_, size in items], n_shards), strict=True))
    frame = lambda flag, names: sizes.sparkSession.createDataFrame([(item, shard) for (is_large, item, _), shard in placed if is_large == flag], names)
    return frame(True, "own_group long, own_shard int"), frame(False, "bundle long, bundle_shard int")


def _place(rows: DataFrame, plan: tuple[DataFrame, DataFrame], group: Column, n_shards: int, name: str) -> DataFrame:
    own, bundles = plan
    rows = rows.join(F.broadcast(own), group == F.col("own_group"), "left")
    rows = rows.join(F.broadcast(bundles), _bundle(group, n_shards * ITEMS_PER_SHARD) == F.col("bundle"), "left")
    return rows.withColumn(name, F.coalesce("own_shard", "bundle_shard"))


def assign_shards(docs: DataFrame, n_shards: int = SHARDS, text: str = "text") -> DataFrame:
    """Place of each text: (doc_id, size, text_crc32, shard, slot).

    size is the UTF-8 bytes of the text and ROW_BYTES; slot counts the rows of a shard from 0
    without gaps. Equal texts share a shard, null counting as the empty text, so a text that
    alone exceeds a shard's share makes that shard larger. Rows that repeat doc_id and
    text get a slot each. An empty table gives no rows. Other columns are not read.
    """
    value = _text_of(docs, text)
    sized = stored(docs.select("doc_id", (F.octet_length(value) + ROW_BYTES).cast("long").alias("size"), F.crc32(value).alias("text_crc32"), _group(value).alias("group")))
    parts = max(LEAST_PARTS, sized.count() // (n_shards * ROWS_PER_PART))
    rows = _place(sized, plan_shards(sized, n_shards), F.col("group"), n_shards, "shard")
    rows = rows.select("doc_id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("doc_id", "size"), F.lit(parts)).alias("part"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32")
    rows = rows.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "part"])
    return rows.select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, folder: str, n_shards: int = SHARDS, text: str = "text") -> str:
    """Write ``docs`` as Parquet with a folder per shard, and return the name of the shard column.

    All columns and rows are kept. The column is named shard, with underscores after it
    while the input has one of that name.
    """
    name = "shard"
    while name in docs.columns:
        name += "_"
    value = _text_of(docs, text)
    sizes = docs.select(_group(value).alias("group"), (F.octet_length(value) + ROW_BYTES).cast("long").alias("size"))
    helper = "group_of_text"
    while helper in docs.columns:
        helper += "_"
    rows = _place(docs.withColumn(helper, _group(value)), plan_shards(sizes, n_shards), F.col(helper), n_shards, name)
    rows.select(*(f"`{c}`" for c in docs.columns), name).hint("rebalance", name).write.partitionBy(name).parquet(folder)
    return name


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents out to shards of near equal bytes: shard and place in it of each document."""
    placed = assign_shards(spark.read.parquet(f"{tables}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
