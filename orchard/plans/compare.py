"""Differences between two daily exports, found by digests so that only differing days are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import col
from orchard.operators.fs import HadoopFS, join
from orchard.operators.units import hashable_columns, write_sealed
from orchard.plans.daily import read_daily

#: Parts of a day, by key, that have a digest of their own.
PARTS = 64
_PART = "__orchard_part"


def _digest_folder(root: str, name: str) -> str:
    return join(root, name, "_digests")


def _part(key: str) -> F.Column:
    return F.pmod(F.xxhash64(col(key)), F.lit(PARTS)).cast("int")


def store_digests(spark: SparkSession, root: str, name: str, days: Sequence, row_key: str, *, key: str = "dt",
                  fmt: str = "orc") -> None:
    """Put a digest of each day's rows beside a finished daily export.

    A digest adds up the hashes of a day's rows, apart for PARTS groups of ``row_key``, so it needs no
    order and one pass with partial results. Digests made earlier must go before new ones are stored.
    """
    rows = read_daily(spark, root, name, days, key=key, fmt=fmt)
    columns = hashable_columns(rows, [key])
    row = F.xxhash64(F.lit(",".join(rows.columns)), *columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    digests = rows.groupBy(col(key), _part(row_key).alias(_PART)).agg(F.count("*").alias("n"), F.sum(row).alias("total"))
    write_sealed(digests.withColumnRenamed(_PART, "part").withColumnRenamed(key, "unit"), _digest_folder(root, name), max_files=1, fmt=fmt)


def compare_exports(spark: SparkSession, old: tuple[str, str], new: tuple[str, str], row_key: str, *, key: str = "dt",
                    fmt: str = "orc") -> DataFrame:
    """Rows added, removed or changed between two daily exports, each given as (root, name).

    Both need digests (:func:`store_digests`), whose differences tell which days, and which rows in
    them, are compared at all. Returns a row for each ``row_key`` that differs: its day, ``change``
    (added, removed or changed) and ``columns``, the names of those that changed, in their order.
    Null equals null; repeated rows count once, and of different rows with one key the greatest
    counts. Map columns are not compared. Neither export is written to.
    """
    digests = [spark.read.format(fmt).load(_digest_folder(*side)) for side in (old, new)]
    differing = digests[0].exceptAll(digests[1]).union(digests[1].exceptAll(digests[0])).select("unit", "part").distinct().collect()
    days = sorted({r.unit for r in differing})
    parts = sorted({r.part for r in differing})

    def side(export: tuple[str, str]) -> DataFrame | None:
        fs = HadoopFS(spark, export[0])
        held = [d for d in days if fs.exists(join(*export, f"{key}={d}"))]
        return read_daily(spark, *export, held, key=key, fmt=fmt).where(_part(row_key).isin(parts)) if held else None

    before, after = side(old), side(new)
    known = before if before is not None else after
    if known is None:
        return spark.createDataFrame([], f"`{row_key}` string, `{key}` string, change string, columns array<string>")
    columns = [c for c, kind in known.dtypes if c not in (row_key, key) and "map<" not in kind]
    shape = lambda rows, is_new: rows.select(col(row_key), F.lit(is_new).alias("is_new"), F.struct(col(key), *[col(c) for c in columns]).alias("row"))
    frames = [shape(rows, is_new) for rows, is_new in ((before, False), (after, True)) if rows is not None]
    both = frames[0].unionByName(frames[1]) if len(frames) == 2 else frames[0]
    both = both.groupBy(col(row_key)).agg(*[F.max(F.when(F.col("is_new") == is_new, F.col("row"))).alias(name) for name, is_new in (("old", False), ("new", True))])
    changed = F.filter(F.array(*[F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.where(~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", change)
    none = F.array().cast("array<string>")
    return found.select(col(row_key), F.coalesce(F.col("new")[key], F.col("old")[key]).alias(key), "change", F.when(F.col("change") == "changed", changed).otherwise(none).alias("columns"))
