"""As-of join: each event with the latest entry of a log at or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.columns import col

_TIME, _ENTRY, _SLICE, _KEY = "__orchard_time", "__orchard_entry", "__orchard_slice", "__orchard_key"


def latest_before(events: DataFrame, log: DataFrame, key: str, event_time: str, log_time: str,
                  columns: Sequence[str], slice_seconds: int = 86_400) -> DataFrame:
    """``events`` with ``columns`` of the latest row of ``log`` for the same key at or before their time.

    Every event gives one row, with nulls if there is no such entry or the event's key or time is null.
    Of entries at the same time the greatest, in the order of ``columns``, counts. Both times
    must be of one type.

    Time is cut into slices. An event looks for its entry in its own slice; the last entry
    before the slice comes from one row per key and slice. So a key with very many rows is
    spread over its slices, and no event meets more than the rows of one slice.
    """
    if clash := set(columns) & set(events.columns):
        raise ValueError(f"events already have columns {sorted(clash)}")
    if events.schema[event_time].dataType != log.schema[log_time].dataType:
        raise TypeError(f"{event_time!r} and {log_time!r} differ in type")
    entry = F.struct(col(log_time).alias("at"), *[col(c).alias(f"c{i}") for i, c in enumerate(columns)])
    row = F.struct(*[col(c) for c in events.columns])
    placed = events.select(row.alias("event"), col(key).alias(_KEY), col(event_time).alias(_TIME), F.lit(None).cast(log.select(entry).schema[0].dataType).alias(_ENTRY))
    known = F.col(_KEY).isNotNull() & F.col(_TIME).isNotNull()
    entries = log.select(F.lit(None).cast(placed.schema["event"].dataType).alias("event"), col(key).alias(_KEY), col(log_time).alias(_TIME), entry.alias(_ENTRY))
    # whole seconds of the wall clock, whatever the session's time zone
    second = F.unix_seconds(F.col(_TIME).cast("timestamp")) if dict(events.dtypes)[event_time] == "timestamp" else F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(_TIME).cast("timestamp_ntz"))
    rows = placed.where(known).union(entries.where(known)).withColumn(_SLICE, F.floor(second / slice_seconds))

    slices = rows.groupBy(_KEY, _SLICE).agg(F.max(_ENTRY).alias(_ENTRY))
    earlier = Window.partitionBy(_KEY).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(_KEY, _SLICE, F.last(_ENTRY, ignorenulls=True).over(earlier).alias("carried"))
    order = Window.partitionBy(_KEY, _SLICE).orderBy(F.col(_TIME), F.col(_ENTRY).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("own", F.last(_ENTRY, ignorenulls=True).over(order)).where("event is not null")
    found = found.join(carried, [_KEY, _SLICE], "left").select("event", F.coalesce("own", "carried").alias(_ENTRY))
    found = found.union(placed.where(~known).select("event", _ENTRY))
    return found.select("event.*", *[F.col(_ENTRY)[f"c{i}"].alias(c) for i, c in enumerate(columns)])
