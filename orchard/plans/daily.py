"""Daily export: one table, one or more time ranges, one sealed folder per day.

The whole request is one Spark plan: scan with the ranges pushed down, label
each row with its day(s), project and widen, then a single partitioned write
of every pending day (see :mod:`orchard.operators.units`). Days already
complete are never touched, and their runs are cut out of the scan
predicate, so a resumed backfill reads only what it still has to write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import col, is_malformed_wallclock, project_schema, schema_names, widen_ints
from orchard.functions.ranges import DayRange, as_ranges, assign_day, day_text, parse_day, requested_days
from orchard.operators.fs import HadoopFS, check_name, join
from orchard.operators.placement import cluster_rows
from orchard.operators.units import MARKER, Layout, count_units, read_units, unit_states, write_sealed, write_units

_TMP_KEY = "__orchard_unit_day"


@dataclass(frozen=True)
class DailyRequest:
    """A validated daily export request; building one performs every check."""

    ranges: tuple[DayRange, ...]
    root: str
    name: str
    key: str
    names: tuple[str, ...]
    max_files: int
    overlap: str

    @property
    def target(self) -> str:
        return join(self.root, self.name)

    @property
    def layout(self) -> Layout:
        return Layout((self.key,))

    def days(self) -> list[dt.date]:
        return requested_days(self.ranges)


def plan_daily(source: DataFrame, ranges, root: str, name: str, *, schema=None, key: str = "dt",
               max_files: int = 0, overlap: str = "any") -> DailyRequest:
    """Check a daily export request without writing anything.

    Raises on reversed or malformed bounds, a partition key that clashes with
    a projected column, a schema naming unknown columns, an unsafe target
    name or a negative file cap.
    """
    rs = tuple(as_ranges(ranges))
    if not rs:
        raise ValueError("no ranges given")
    check_name(name, "target name")
    check_name(key, "partition key")
    if overlap not in ("any", "first"):
        raise ValueError(f"overlap must be 'any' or 'first': {overlap!r}")
    if isinstance(max_files, bool) or not isinstance(max_files, int) or max_files < 0:
        raise ValueError(f"max_files must be 0 (no cap) or a positive integer: {max_files!r}")
    names = schema_names(schema)
    projected = project_schema(source, names).columns
    if key in projected:
        raise ValueError(f"partition key {key!r} clashes with a projected column")
    for r in rs:
        if r.column not in source.columns:
            raise ValueError(f"range column {r.column!r} not in source")
    return DailyRequest(rs, root, name, key, tuple(names), max_files, overlap)


def daily_rows(source: DataFrame, req: DailyRequest, days: Sequence[dt.date] | None = None,
               time_zone: str | None = None) -> DataFrame:
    """Rows to write, labelled with their day, projected and widened."""
    labelled = assign_day(source, req.ranges, key=_TMP_KEY, overlap=req.overlap,
                          days=days, time_zone=time_zone)
    names = list(req.names) or [c for c in source.columns]
    shaped = labelled.select(*[col(n) for n in names], col(_TMP_KEY))
    return widen_ints(shaped, names).withColumnRenamed(_TMP_KEY, req.key)


def export_daily(source: DataFrame, ranges, root: str, name: str, *, schema=None, key: str = "dt",
                 max_files: int = 0, overlap: str = "any", time_zone: str | None = None,
                 fmt: str = "orc", options: dict | None = None,
                 quarantine: bool = False, only_days: Sequence | None = None,
                 cluster_by: Sequence[str] = ()) -> DataFrame:
    """Export ``source`` into ``<root>/<name>/<key>=<yyyy-MM-dd>/``, one sealed folder per day.

    Every requested day ends complete, empty days included. Complete days
    are skipped, partial ones replaced, absent ones written. Returns the
    outcome per requested day: ``dt``, ``status`` (``skipped``, ``rebuilt``
    or ``written``) and ``n_rows`` read back from the target (null when
    skipped). Equal bounds request no day and write nothing.

    With ``quarantine=True``, rows that no range can place because the range
    columns are null or hold unparseable text are written, with a reason, to
    ``<root>/<name>_quarantine/``. ``only_days`` limits the run to a subset
    of the requested days; ownership between ranges is still decided on the
    full ranges. With ``cluster_by``, the numeric columns by which rows are
    looked up, each of a day's at most ``max_files`` files holds a small range
    of every one of them.
    """
    req = plan_daily(source, ranges, root, name, schema=schema, key=key,
                     max_files=max_files, overlap=overlap)
    if cluster_by and not max_files:
        raise ValueError("cluster_by needs max_files")
    spark = source.sparkSession
    days = req.days()
    if only_days is not None:
        subset = {parse_day(d) for d in only_days}
        days = [d for d in days if d in subset]
    units = [(day_text(d),) for d in days]
    states = unit_states(spark, req.target, req.layout, units)
    pending = [s for s in states if s.state != "complete"]
    if pending:
        pend_days = [dt.date.fromisoformat(s.values[0]) for s in pending]
        rows = daily_rows(source, req, pend_days, time_zone)
        if cluster_by:
            rows = cluster_rows(rows, req.key, cluster_by, max_files)
        write_units(rows, req.target, req.layout, [s.values for s in pending],
                    max_files=None if cluster_by else max_files, fmt=fmt, options=options)
    if quarantine:  # a folder for each requested window, written once
        window = "_".join([day_text(min(r.start for r in req.ranges)), day_text(max(r.end for r in req.ranges))])
        folder = join(root, f"{name}_quarantine", f"window={window}")
        if not HadoopFS(spark, folder).exists(join(folder, MARKER)):
            write_sealed(unplaceable_rows(source, req.ranges), folder, fmt=fmt, options=options)
    status = {"partial": "rebuilt", "absent": "written", "complete": "skipped"}
    report = spark.createDataFrame([(s.values[0], status[s.state]) for s in states],
                                   "dt string, status string")
    if not pending:
        return report.withColumn("n_rows", F.lit(None).cast("bigint"))
    counts = count_units(spark, req.target, req.layout, [s.values for s in pending], fmt)
    counts = spark.createDataFrame([(*u, n) for u, n in counts.items()], "dt string, n bigint")
    return (report.join(F.broadcast(counts), "dt", "left")
            .select("dt", "status",
                    F.when(F.col("status") == "skipped", F.lit(None).cast("bigint"))
                    .otherwise(F.coalesce(F.col("n"), F.lit(0).cast("bigint"))).alias("n_rows"))
            .orderBy("dt"))


def read_daily(spark: SparkSession, root: str, name: str, days: Sequence, *, key: str = "dt",
               typed: bool = False, fmt: str = "orc") -> DataFrame:
    """Rows stored in the given day folders of a daily export.

    Only those folders are listed and read. With ``typed=True`` the day
    column is a ``date``; otherwise ``yyyy-MM-dd`` text.
    """
    units = [(day_text(parse_day(d)),) for d in days]
    df = read_units(spark, join(root, name), Layout((key,)), units, fmt=fmt)
    if typed:
        df = df.withColumn(key, F.col(key).cast(T.DateType()))
    return df


def unplaceable_rows(source: DataFrame, ranges) -> DataFrame:
    """Rows no range column can place: every range column null or malformed text.

    Adds ``reason``: which columns were null or unparseable.
    """
    rs = as_ranges(ranges)
    cols = list(dict.fromkeys(r.column for r in rs))
    problems = []
    for c in cols:
        is_text = isinstance(source.schema[c].dataType, T.StringType)
        null = col(c).isNull()
        bad = is_malformed_wallclock(col(c)) if is_text else F.lit(False)
        problems.append((c, null, bad))
    unplaceable = reduce(lambda a, b: a & b, [n | b for _, n, b in problems])
    reason = F.concat_ws(" and ", *[
        F.when(n, F.lit(f"{c} is null")).when(b, F.lit(f"{c} is malformed")) for c, n, b in problems
    ])
    return source.where(unplaceable).withColumn("reason", reason)


def malformed_rows(source: DataFrame, column: str) -> DataFrame:
    """Rows whose text time is present but does not parse."""
    if not isinstance(source.schema[column].dataType, T.StringType):
        raise TypeError(f"{column!r} is not a text column")
    return source.where(is_malformed_wallclock(col(column)))


def backfill_in_batches(source: DataFrame, ranges, root: str, name: str, *, batch_days: int = 7,
                        **kwargs) -> DataFrame:
    """Run a long daily export as successive batches of days, newest first.

    Each batch is sealed before the next starts, so a stop loses at most one
    batch and a rerun resumes at the first batch that is not complete.
    Returns ``dt``, ``batch`` (1 = newest) and ``n_rows`` per requested day,
    read back from the target.
    """
    if batch_days <= 0:
        raise ValueError("batch_days must be positive")
    rs = as_ranges(ranges)
    req = plan_daily(source, rs, root, name, schema=kwargs.get("schema"), key=kwargs.get("key", "dt"),
                     max_files=kwargs.get("max_files", 0), overlap=kwargs.get("overlap", "any"))
    days = sorted(req.days(), reverse=True)
    batches = [days[i:i + batch_days] for i in range(0, len(days), batch_days)]
    spark = source.sparkSession
    batch_of = []
    for number, batch in enumerate(batches, start=1):
        export_daily(source, rs, root, name, only_days=batch, **kwargs)
        batch_of += [(day_text(d), number) for d in batch]
    key = req.key
    table = spark.createDataFrame(batch_of, "dt string, batch int")
    counts = (read_daily(spark, root, name, [d for d, _ in batch_of], key=key)
              .groupBy(F.col(key).alias("dt")).agg(F.count(F.lit(1)).alias("n_rows")))
    return (table.join(F.broadcast(counts), "dt", "left")
            .select("dt", "batch", F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"))
            .orderBy("dt"))
