"""History of a table from its snapshots: which state each key had from when to when."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.columns import col
from orchard.functions.ranges import parse_day

_SEQ, _RUN, _FROM = "__orchard_seq", "__orchard_run", "__orchard_from"


def _check(columns: Sequence[str], key: str) -> None:
    clash = {"valid_from", "valid_to"} & {key, *columns}
    if clash or key in columns or not columns:
        raise ValueError(f"key {key!r} and columns {list(columns)} don't name a state")


def _one_state(rows: DataFrame, key: str, columns: Sequence[str], *groups: str) -> DataFrame:
    """One row per key (and group); of several states the greatest stands."""
    state = F.max(F.struct(*[col(c) for c in columns])).alias("state")
    kept = rows.where(col(key).isNotNull()).groupBy(col(key), *groups).agg(state)
    return kept.select(col(key), *groups, *[F.col("state")[c].alias(c) for c in columns])


def build_history(snapshots: Sequence[tuple[str | dt.date, DataFrame]], key: str, columns: Sequence[str]) -> DataFrame:
    """Intervals of equal state over full snapshots, given as (day, rows) in the order of their days.

    Returns ``key``, ``columns``, ``valid_from`` (day of the first snapshot of an unbroken run that
    hold the key in this state) and ``valid_to`` (day of the first snapshot after the run, null
    if it reaches the last one). Nulls in ``columns`` are equal to each other; rows without a key are
    left out. The snapshots meet in one shuffle by key.
    """
    _check(columns, key)
    days = [parse_day(d) for d, _ in snapshots]
    if not days or days != sorted(set(days)):
        raise ValueError(f"snapshots must have ascending days: {days}")
    rows = None
    for seq, (_, snapshot) in enumerate(snapshots):
        part = snapshot.select(col(key), *[col(c) for c in columns], F.lit(seq).alias(_SEQ))
        rows = part if rows is None else rows.union(part)
    rows = _one_state(rows.repartition(col(key)), key, columns, _SEQ)
    state = [col(key), *[col(c) for c in columns]]
    run = F.col(_SEQ) - F.row_number().over(Window.partitionBy(*state).orderBy(_SEQ))
    runs = rows.withColumn(_RUN, run).groupBy(*state, _RUN).agg(F.min(_SEQ).alias("first"), F.max(_SEQ).alias("last"))
    day = F.array(*[F.lit(d) for d in days])
    return runs.select(*state, F.get(day, F.col("first")).alias("valid_from"), F.get(day, F.col("last") + 1).alias("valid_to"))


def extend_history(history: DataFrame, snapshot: DataFrame, day: str | dt.date, key: str, columns: Sequence[str]) -> DataFrame:
    """``history`` with one more snapshot, taken on a later ``day`` than all before it.

    The result is what :func:`build_history` gives for all snapshots. Ended intervals stay as
    they are; only those still open meet the snapshot.
    """
    _check(columns, key)
    day = parse_day(day)
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and day <= latest:
        raise ValueError(f"the history already reaches {latest}, so a snapshot of {day} can't be added")
    state = [col(key), *[col(c) for c in columns]]
    now = snapshot.select(*state, F.lit(None).cast("date").alias(_FROM), F.lit(True).alias("seen"))
    still_open = history.where("valid_to is null").select(*state, F.col("valid_from").alias(_FROM), F.lit(False).alias("seen"))
    rows = _one_state(still_open.union(now).repartition(col(key)), key, columns, _FROM, "seen")
    met = rows.groupBy(*state).agg(F.max(_FROM).alias(_FROM), F.max("seen").alias("seen"))
    here = F.lit(day)
    met = met.select(*state, F.coalesce(_FROM, here).alias("valid_from"), F.when(~F.col("seen"), here).alias("valid_to"))
    return history.where("valid_to is not null").select(*met.columns).union(met)
