"""Checks on extracted source rows and on finished exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import col

MICROS_PER_HOUR = 3_600_000_000


def _comparable(name: str, dtype: T.DataType) -> Column:
    """A groupable form of a column: maps become their entries sorted by key."""
    c = col(name)
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows occurring more than once, all columns equal: ``key`` and ``copies``.

    Nulls match nulls, in the key too, and lists and maps match element by
    element (maps by their sorted entries). Counting is a partial aggregate,
    so a row copied very many times costs one row per task.
    """
    groups = [_comparable(f.name, f.dataType).alias(f"__c{i}") for i, f in enumerate(df.schema.fields)]
    counted = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where("copies >= 2").select(F.col(f"__c{df.columns.index(key)}").alias(key), "copies")


def wallclock_micros_utc(c: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC, independent of the session."""
    days = F.unix_date(F.to_date(c)).cast("long")
    secs = (F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)).cast("long")
    frac = F.date_format(c, "SSSSSS").cast("long")
    return days * F.lit(86_400_000_000) + secs * F.lit(1_000_000) + frac


def late_rows(df: DataFrame, event: str, arrival: str, start: str, end: str, grace_days: int = 2) -> DataFrame:
    """Per event day, rows that arrived only after the day would have been sealed.

    A row with wall-clock ``event`` on day D is late when its ``arrival``
    instant is at or after D + ``grace_days`` at 00:00 UTC. Only events in
    ``[start, end)`` count. Returns ``dt``, ``n_late`` and ``max_delay_hours``
    (largest arrival minus event among the late rows).
    """
    from orchard.functions.ranges import filter_time_range
    rows = filter_time_range(df, event, start, end)
    day = F.to_date(col(event))
    sealed_micros = (F.unix_date(day).cast("long") + F.lit(grace_days)) * F.lit(86_400_000_000)
    arrival_micros = F.unix_micros(col(arrival))
    delay = (arrival_micros - wallclock_micros_utc(col(event))) / F.lit(MICROS_PER_HOUR)
    late = rows.where(arrival_micros >= sealed_micros)
    return late.groupBy(F.date_format(day, "yyyy-MM-dd").alias("dt")).agg(
        F.count(F.lit(1)).alias("n_late"), F.max(delay).cast("double").alias("max_delay_hours"))


def approx_distinct_per_unit(rows: DataFrame, unit: Column, value: str, log_entries: int = 14) -> DataFrame:
    """Approximate distinct ``value`` per unit: ``dt`` and ``approx_users``.

    One pass with a theta sketch per unit. A sketch keeps up to
    ``2 ** log_entries`` hashes and is exact as long as they suffice; beyond
    that its relative error is about ``1 / sqrt(2 ** log_entries)``.
    """
    sketch = F.theta_sketch_agg(col(value), log_entries)
    return (rows.where(col(value).isNotNull()).groupBy(unit.alias("dt"))
            .agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("approx_users")))


def sample_rows(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Bernoulli sample: each row occurrence kept independently with ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be in [0, 1]")
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def daily_members(df: DataFrame, day: Column, value: str, log_entries: int = 14) -> DataFrame:
    """A summary of the distinct non-null values of each day: (day, members), of bounded size each.

    Summaries of several days can be merged, so any period can be answered from them alone;
    see :func:`approx_returning`.
    """
    rows = df.where(day.isNotNull() & col(value).isNotNull())
    return rows.groupBy(day.alias("day")).agg(F.theta_sketch_agg(col(value), log_entries).alias("members"))


def approx_returning(summaries: DataFrame, periods: Sequence[tuple[str, Sequence[str]]], log_entries: int = 14) -> DataFrame:
    """About how many values two periods have in common, for each pair of ``periods``.

    A period is (name, days as yyyy-MM-dd). ``summaries`` come from :func:`daily_members`; nothing else is
    read. Returns first_period, second_period and approx_members, for each two in the order given, with 0 if
    a period has no summary. The error is about 1% of the values in either period.
    """
    spark = summaries.sparkSession
    days = spark.createDataFrame([(name, day) for name, own in periods for day in own], "period string, day string")
    merged = summaries.join(F.broadcast(days), "day").groupBy("period").agg(F.theta_union_agg("members", log_entries).alias("members"))
    names = [name for name, _ in periods]
    pairs = spark.createDataFrame([(a, b) for k, a in enumerate(names) for b in names[k + 1 :]], "first_period string, second_period string")
    side = lambda which: merged.select(F.col("period").alias(f"{which}_period"), F.col("members").alias(which))
    both = pairs.join(side("first"), "first_period", "left").join(side("second"), "second_period", "left")
    common = F.theta_sketch_estimate(F.theta_intersection("first", "second"))
    return both.select("first_period", "second_period", F.greatest(F.coalesce(common, F.lit(0)), F.lit(0)).cast("bigint").alias("approx_members"))
