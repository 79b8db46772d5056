"""Maintenance of existing exports: compaction, refreshing stale days, merging changes, and retries."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import col
from orchard.functions.ranges import day_text
from orchard.operators.units import (Layout, count_units, data_files_per_unit, hashable_columns, read_units, unit_states,
                                     write_sealed, write_units)
from orchard.plans.daily import daily_rows, plan_daily


def compact_units(spark: SparkSession, root: str, layout: Layout, units: Sequence[Sequence[str]],
                  max_files: int, fmt: str = "orc") -> DataFrame:
    """Rewrite complete unit folders into at most ``max_files`` data files each.

    Units are read and written again in one job for each schema among them, so
    no column is lost. Nothing is replaced unless the new files hold as many
    rows, and a former folder goes only after the new one is sealed. Units
    that are not complete are left alone. Returns the unit values, ``n_rows``
    and ``n_files`` after.
    """
    if max_files < 1:
        raise ValueError("compaction needs a positive file cap")
    states = unit_states(spark, root, layout, units)
    done = [s.values for s in states if s.state == "complete"]
    keys = list(layout.keys)
    if not done:
        return spark.createDataFrame([], ", ".join(f"`{k}` string" for k in keys)
                                     + ", n_rows bigint, n_files bigint")
    before = count_units(spark, root, layout, done, fmt)
    by_schema: dict[str, list] = {}
    for u in done:
        by_schema.setdefault(spark.read.format(fmt).load(layout.leaf(root, u)).schema.json(), []).append(u)
    for units_alike in by_schema.values():
        rows = read_units(spark, root, layout, units_alike, fmt=fmt)
        write_units(rows, root, layout, units_alike, max_files=max_files, fmt=fmt, expected=before)
    files = data_files_per_unit(spark, root, layout, done)
    table = [(*u, before.get(tuple(u), 0), files[tuple(u)]) for u in done]
    return spark.createDataFrame(table, ", ".join(f"`{k}` string" for k in keys)
                                 + ", n_rows bigint, n_files bigint")


def refresh_daily(source: DataFrame, ranges, root: str, name: str, *, schema=None, key: str = "dt", max_files: int = 0,
                  overlap: str = "any", time_zone: str | None = None, fmt: str = "orc") -> DataFrame:
    """Rewrite the days of a daily export whose rows are no longer those of ``source``.

    Rows are compared as wholes, repeats counted and null equal to null, in one grouping of
    both sides; days that are not complete are written as well. Returns ``dt``, ``status``
    (``kept`` or ``refreshed``), and the rows in the folder before and after. The files of kept
    days are not touched. Map columns can't be compared. The settings are those of the export.
    """
    req = plan_daily(source, ranges, root, name, schema=schema, key=key, max_files=max_files, overlap=overlap)
    spark, units = source.sparkSession, [(day_text(d),) for d in req.days()]
    done = [s.values for s in unit_states(spark, req.target, req.layout, units) if s.state == "complete"]
    stale = set(units) - set(done)

    def rows_of(days) -> DataFrame:
        return daily_rows(source, req, sorted(dt.date.fromisoformat(d) for d, in days), time_zone)

    before = count_units(spark, req.target, req.layout, done, fmt)
    if done:
        wanted = rows_of(done)
        found = read_units(spark, req.target, req.layout, done, schema=wanted.schema, fmt=fmt)
        copies = "__orchard_copies"
        both = wanted.withColumn(copies, F.lit(1)).unionByName(found.withColumn(copies, F.lit(-1)))
        differing = both.groupBy(*[col(c) for c in wanted.columns]).agg(F.sum(copies).alias(copies)).where(F.col(copies) != 0)
        stale |= {tuple(r) for r in differing.select(col(key)).distinct().collect()}  # at most the requested days
    if stale:
        write_units(rows_of(stale), req.target, req.layout, sorted(stale), max_files=max_files, fmt=fmt)
    after = before | {u: 0 for u in stale} | count_units(spark, req.target, req.layout, sorted(stale), fmt)
    table = [(*u, "refreshed" if u in stale else "kept", before.get(u, 0), after.get(u, 0)) for u in units]
    return spark.createDataFrame(table, "dt string, status string, n_before bigint, n_after bigint")


def merge_changes(snapshot: DataFrame, changes: DataFrame, key: str, folder: str, fmt: str = "orc") -> None:
    """Write ``snapshot`` with ``changes`` folded in as a new complete folder; the old one stays as it is.

    Both have the same columns. A key found in ``changes`` takes all its values from there,
    nulls included. Of several rows of a key on one side, that with the greatest values, in
    the order of the columns without maps, stands. One grouping with partial results does it all.
    """
    others = [c for c in snapshot.columns if c != key]
    state = F.struct(*[col(c) for c in others]).alias("state")
    sides = [rows.select(col(key), F.struct(F.lit(n), *hashable_columns(rows.select(*[col(c) for c in snapshot.columns]), [key])).alias("rank"), state) for n, rows in enumerate((snapshot, changes))]
    newest = sides[0].union(sides[1]).groupBy(col(key)).agg(F.max_by("state", "rank").alias("state"))
    write_sealed(newest.select(*[col(c) if c == key else F.col("state")[c].alias(c) for c in snapshot.columns]), folder, fmt=fmt)


def retry_until_complete(run: Callable[[], DataFrame], attempts: int = 3, wait_seconds: float = 0.0,
                         status_col: str = "status") -> DataFrame:
    """Run an export until no unit is ``failed``, at most ``attempts`` times.

    Exports skip complete units and rebuild partial ones, so each retry only
    redoes what is still missing. Returns the last report with an
    ``attempt`` column; a run that raises counts as an attempt.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    last_error = None
    for attempt in range(1, attempts + 1):
        try:
            report = run()
        except Exception as exc:
            last_error = exc
        else:
            if report.where(F.col(status_col) == "failed").limit(1).count() == 0 or attempt == attempts:
                return report.withColumn("attempt", F.lit(attempt))
        if wait_seconds:
            time.sleep(wait_seconds)
    raise RuntimeError(f"export still failing after {attempts} attempts") from last_error
