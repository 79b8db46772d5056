"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate results that all executors share: what spark.checkpoint.dir names.

    Where it is not set, as on a single machine, the session gets a new temporary folder.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="orchard-"))
    return spark.sparkContext.getCheckpointDir()


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared folder until no longer used."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores after it while ``rows`` has such a column."""
    while name.lower() in (c.lower() for c in rows.columns):
        name += "_"
    return name


def connected_components(edges: DataFrame) -> DataFrame:
    """Least node reachable from each node. ``edges`` has the long columns a and b.

    Returns (node, component) for each node of an edge between two different nodes.
    Alternating star contraction: every node hands its neighbours to the least of them,
    first the larger ones, then the smaller ones, until only stars are left. Each step is
    one grouped minimum and one join, so no node's neighbours have to meet in one task,
    and takes a checkpoint in the folder that the session names.
    """
    stars = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (state := tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = state
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        stars = stored(small.where("a != b").distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
