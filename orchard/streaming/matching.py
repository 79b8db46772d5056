"""Streams of which rows wait for each other: matches within a time limit, alerts when nothing happens, repeats left out.

Each works on event time and forgets a row once the watermark says that nothing can concern it any more.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from orchard.functions.columns import col

_KEY, _LEFT, _RIGHT = "__orchard_key", "__orchard_clock", "__orchard_other_clock"
#: Parts in which keys wait for their alerts; a running job's checkpoint holds for one number only.
IDLE_PARTS = 256
_NEVER = (1 << 63) - 1


def clock(rows: DataFrame, time: str) -> Column:
    """A time column as the instant that watermarks need; wall-clock times count as UTC, whatever the session's zone."""
    if dict(rows.dtypes)[time] == "timestamp":
        return col(time)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col(time).cast("timestamp_ntz")))


def without_repeats(stream: DataFrame, keys: Sequence[str], delivered: str, repeated_within: str) -> DataFrame:
    """Rows of ``stream`` with each combination of ``keys`` once, even if a source delivers it again.

    ``delivered`` is the time of the delivery that brought a row; deliveries come in order, so no row
    is ever late. A repeat arrives less than ``repeated_within`` after the first; keys that are older
    are forgotten.
    """
    rows = stream.withColumn(_LEFT, clock(stream, delivered)).withWatermark(_LEFT, repeated_within)
    return rows.dropDuplicatesWithinWatermark(list(keys)).drop(_LEFT)


def match_within(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, within: str,
                 delay: str = "0 seconds") -> DataFrame:
    """Each row of ``left`` with the rows of ``right`` that follow it in time, or alone if none does.

    Rows match if they share ``key`` and left_time <= right_time < left_time + ``within``. A row without
    a match is given out once, with nulls, when its time is over; rows of ``right`` that match nothing
    are left out. Equal rows of a stream count once. Rows may be late by ``delay``. Rows without time
    are left out; those without key only move the clock.
    """
    if clash := (set(left.columns) & set(right.columns)) - {key}:
        raise ValueError(f"both streams have columns {sorted(clash)}")

    def known(rows: DataFrame, time: str, at: str) -> DataFrame:
        rows = rows.withColumn(at, clock(rows, time)).where(F.col(at).isNotNull()).withWatermark(at, delay)
        # naming the time keeps this filter behind the watermark, which all rows move
        return rows.where(col(key).isNotNull() | F.col(at).isNull()).dropDuplicates()

    other = known(right, right_time, _RIGHT).withColumnRenamed(key, _KEY)
    in_time = (F.col(_RIGHT) >= F.col(_LEFT)) & (F.col(_RIGHT) < F.col(_LEFT) + F.expr(f"INTERVAL {within}"))
    return known(left, left_time, _LEFT).join(other, (col(key) == col(_KEY)) & in_time, "left_outer").drop(_KEY, _LEFT, _RIGHT)


def idle_alerts(events: DataFrame, key: str, time: str, starts: str, idle_days: int, early_days: int = 30) -> DataFrame:
    """One alert for each key to which nothing happens in the ``idle_days`` after its start.

    ``events`` has a ``key``, a ``time`` and a boolean ``starts``: true for the event that starts the key,
    false for any other. Another event before the start counts, too, if it comes at most ``early_days``
    before; one exactly at the end of the time is too late. Events arrive in order of time. Returns
    the key, started_at and alert_at, as soon as the watermark reaches alert_at. Events without
    time are left out; those without key only move the clock.

    A key is remembered until its alert is due or something happens, whichever is first. Keys are
    hashed to ``IDLE_PARTS`` parts, and each part keeps its keys together, so that many are handled at once.
    """
    day = 86_400_000_000
    span, early = idle_days * day, early_days * day

    def step(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
        for rows in batches:
            rows = rows[rows["key"].notna() & rows["starts"].notna()]
            if len(rows):
                begins = rows["starts"].astype(bool)
                parts.append(pd.DataFrame({"key": rows["key"], "started": rows["micros"].where(begins, _NEVER), "touched": rows["micros"].where(~begins, _NEVER)}))
        if not parts:
            return
        keys = pd.concat(parts).groupby("key", as_index=False, sort=False).min()
        has_started = keys["started"] != _NEVER
        waits = ~has_started | (keys["touched"] - span >= keys["started"])
        keys, has_started = keys[waits], has_started[waits]
        until = (keys["started"] + span).where(has_started, keys["touched"] + early)
        watermark = state.getCurrentWatermarkMs()
        due = until <= watermark * 1000
        if (due & has_started).any():
            yield keys.loc[due & has_started, ["key", "started"]]
        if not due.all():
            rest = pa.Table.from_pandas(keys[~due], preserve_index=False)
            held = pa.BufferOutputStream()
            with pa.ipc.new_stream(held, rest.schema) as writer:
                writer.write_table(rest)
            state.update((held.getvalue().to_pybytes(),))
            # timers count whole milliseconds and go off once the watermark is past them
            state.setTimeoutTimestamp(max(-(-int(until[~due].min()) // 1000) - 1, watermark + 1))
        elif state.exists:
            state.remove()

    kind, wall = events.schema[key].dataType.simpleString(), dict(events.dtypes)[time] != "timestamp"
    rows = events.where(col(time).isNotNull()).select(col(key).alias("key"), clock(events, time).alias("at"), col(starts).alias("starts"))
    rows = rows.withColumns({"micros": F.unix_micros("at"), "part": F.pmod(F.xxhash64("key"), F.lit(IDLE_PARTS))}).withWatermark("at", "0 seconds")
    found = rows.groupBy("part").applyInPandasWithState(step, f"key {kind}, started long", "waiting binary", "append", GroupStateTimeout.EventTimeTimeout)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    moment = lambda micros: F.timestamp_add("MICROSECOND", micros, epoch) if wall else F.timestamp_micros(micros)
    return found.select(F.col("key").alias(key), moment(F.col("started")).alias("started_at"), moment(F.col("started") + span).alias("alert_at"))
