"""Which rows share a data file: files that hold small ranges of several columns, and files of even size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import col
from orchard.operators.units import hashable_columns

_CELL, _UNIT, _CUTS = "__orchard_cell", "__orchard_unit", "__orchard_cuts"
#: A task gets about this many rows at least, so that small exports take few tasks.
ROWS_PER_TASK = 1_000_000


def _splits(n_files: int, n_columns: int) -> list[int]:
    """Into how many ranges each column is cut, so that all together give at most ``n_files`` cells."""
    out = []
    for left in range(n_columns, 0, -1):
        out.append(max(1, int(n_files ** (1 / left) + 1e-9)))
        n_files //= out[-1]
    return out


def cluster_rows(rows: DataFrame, key: str, columns: Sequence[str], max_files: int) -> DataFrame:
    """Deal rows out to tasks so that each unit gets at most ``max_files`` files, each with a small range of ``columns``.

    A unit (all rows with one ``key``) is cut by the quantiles of the first column, each part
    by those of the next one, and so on; a lookup of any of the columns then needs few of its
    files. Columns must be numeric; null counts as the smallest value. The quantiles are a
    few rows for each unit and go to all tasks.
    """
    if max_files < 1 or not columns:
        raise ValueError("clustering needs columns and a positive number of files")
    spark, names = rows.sparkSession, rows.columns
    rows = rows.withColumn(_CELL, F.lit(0))
    for column, parts in zip(columns, _splits(max_files, len(columns)), strict=True):
        cuts = F.percentile_approx(col(column), [k / parts for k in range(1, parts)], 1000) if parts > 1 else F.array().cast("array<bigint>")
        found = rows.groupBy(col(key), _CELL).agg(cuts.alias(_CUTS))
        found = spark.createDataFrame(found.collect(), found.schema)
        place = F.coalesce(F.size(F.filter(_CUTS, lambda cut: cut < col(column))), F.lit(0))
        rows = rows.join(F.broadcast(found), [key, _CELL], "left").withColumn(_CELL, F.col(_CELL) * parts + place).drop(_CUTS)
    sizes = sorted(tuple(r) for r in rows.groupBy(col(key)).count().collect())
    waves = max(1, min(len(sizes), sum(n for _, n in sizes) // (max_files * ROWS_PER_TASK)))
    numbers = spark.createDataFrame([(value, n % waves) for n, (value, _) in enumerate(sizes)], f"`{key}` string, {_UNIT} int")
    rows = rows.join(F.broadcast(numbers), key)
    return rows.repartitionById(max_files * waves, F.col(_UNIT) * max_files + F.col(_CELL)).select(*[col(c) for c in names])


def split_evenly(rows: DataFrame, key: str, n_files: dict[str, int]) -> DataFrame:
    """Deal rows out to tasks so that the unit of each ``key`` gets exactly as many files as ``n_files`` says.

    A row's file depends on its values, so a repeated task writes the same rows.
    """
    first, table = 0, []
    for value, n in sorted(n_files.items()):
        table.append((value, first, n))
        first += n
    known = rows.sparkSession.createDataFrame(table, f"`{key}` string, {_UNIT} int, {_CUTS} int")
    row = F.xxhash64(*hashable_columns(rows, [key]))
    place = (F.col(_UNIT) + F.pmod(row, F.col(_CUTS))).cast("int")
    return rows.join(F.broadcast(known), key).repartitionById(max(first, 1), place).select(*[col(c) for c in rows.columns])
