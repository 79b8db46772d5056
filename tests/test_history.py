"""Histories from snapshots and as-of joins, against plain Python over made rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from orchard.operators.asof import latest_before
from orchard.plans.history import build_history, extend_history

DAYS = ["2024-01-01", "2024-01-03", "2024-01-04", "2024-01-09"]


def plain_history(snapshots):
    """Intervals found by walking through the snapshots of each key."""
    found, days = [], [dt.date.fromisoformat(d) for d, _ in snapshots]
    states = [dict(rows) for _, rows in snapshots]
    for key in {k for s in states for k in s}:
        start = None
        for i in range(len(days) + 1):
            now = states[i].get(key, "absent") if i < len(days) else "end"
            if i and start is not None and now != states[i - 1][key]:
                found.append((key, states[i - 1][key], days[start], days[i] if i < len(days) else None))
                start = None
            if start is None and i < len(days) and now != "absent":
                start = i
    return sorted(found, key=str)


def test_history_is_the_same_at_once_and_step_by_step(spark):
    draw = random.Random(1)
    made = [(d, [(k, draw.choice(["a", "a", "b", None])) for k in range(60) if draw.random() < 0.8]) for d in DAYS]
    frames = [(d, spark.createDataFrame([*rows, *rows[:5], (None, "lost")], "id long, state string")) for d, rows in made]
    at_once = build_history(frames, "id", ["state"])
    assert sorted(map(tuple, at_once.collect()), key=str) == plain_history(made)
    stepwise = build_history(frames[:1], "id", ["state"])
    for day, rows in frames[1:]:
        stepwise = extend_history(stepwise, rows, day, "id", ["state"])
    assert sorted(map(tuple, stepwise.collect()), key=str) == plain_history(made)
    with pytest.raises(ValueError):
        extend_history(at_once, frames[-1][1], DAYS[-1], "id", ["state"])
    with pytest.raises(ValueError):
        build_history(frames[::-1], "id", ["state"])


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_latest_entry_at_or_before_each_event(spark, kind):
    draw = random.Random(2)
    moment = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randrange(200), microseconds=draw.randrange(2))
    keys = [1] * 5 + [2, 3, None]  # one key has most of the rows
    events = [(i, draw.choice(keys), draw.choice([moment(), moment(), moment(), None])) for i in range(400)]
    log = [(draw.choice(keys + [4]), draw.choice([moment(), moment(), None]), draw.choice([1, 2, None])) for _ in range(120)]
    shape = lambda rows, names: spark.createDataFrame(rows, names.replace("time", "time timestamp_ntz")).selectExpr("*", f"cast(time as {kind}) as at").drop("time")
    left, right = shape(events + events[:9], "n long, id long, time"), shape(log, "id long, time, state int")
    got = latest_before(left, right.withColumnRenamed("at", "since").selectExpr("*", "since as state_since"), "id", "at", "since", ["state", "state_since"], slice_seconds=7200)

    def entry(key, time):
        before = [(t, s is not None, s) for k, t, s in log if None not in (k, t, time) and k == key and t <= time]
        t, _, s = max(before, default=(None, None, None))
        return s, t

    want = [(i, k, t, *entry(k, t)) for i, k, t in events + events[:9]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
