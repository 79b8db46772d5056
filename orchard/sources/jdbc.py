"""Relational tables read in parallel ranges, and copied to a sealed ORC folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from orchard.functions.columns import widen_ints
from orchard.operators.units import write_sealed


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of an integer ``column``.

    The bounds come from one ``min``/``max`` query run in the database. Spark's
    JDBC reader then issues one query per range; its first range also takes
    values below the lower bound and nulls, and its last takes values above
    the upper bound, so every row is read exactly once even if rows arrive
    between the two steps.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be positive")
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).collect()[0]
    if bounds.lo is None:
        return spark.read.jdbc(url, table, properties=props)
    upper = bounds.hi + 1 if bounds.hi == bounds.lo else bounds.hi
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds.lo), upperBound=int(upper),
                           numPartitions=num_partitions, properties=props)


def jdbc_to_orc(spark: SparkSession, url: str, table: str, path: str, column: str,
                num_partitions: int = 8, properties: Mapping[str, str] | None = None,
                max_files: int = 0) -> DataFrame:
    """Copy a database table to ``path`` as ORC, ints widened; ``_SUCCESS`` marks it complete."""
    df = widen_ints(read_jdbc_ranges(spark, url, table, column, num_partitions, properties))
    write_sealed(df, path, max_files=max_files)
    return spark.read.orc(path)
