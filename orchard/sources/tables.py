"""Table sources: rows of a named table, from the catalog or a folder of files."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

TableReader = Callable[[str], DataFrame]


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a catalog table or view; column pruning and filters push down."""
    return spark.table(name)


def catalog_reader(spark: SparkSession) -> TableReader:
    """Resolve table names through the session catalog."""
    return lambda name: scan_table(spark, name)


def path_reader(spark: SparkSession, locations: Mapping[str, str], fmt: str = "parquet",
                options: Mapping[str, str] | None = None) -> TableReader:
    """Resolve table names to file locations, for tables that are not in a catalog.

    An unknown name raises ``KeyError``; a location that does not exist raises
    Spark's own path error when resolved. Either counts as a missing table.
    """
    def read(name: str) -> DataFrame:
        if name not in locations:
            raise KeyError(f"unknown table {name!r}")
        return spark.read.format(fmt).options(**dict(options or {})).load(locations[name])
    return read
