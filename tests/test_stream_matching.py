"""Streams whose rows wait for each other, over made rows that arrive in parts with a restart before each."""

from __future__ import annotations

import datetime as dt

from orchard.streaming.exports import start_query
from orchard.streaming.matching import IDLE_PARTS, idle_alerts, match_within, without_repeats


def at(text):
    return dt.datetime.fromisoformat(f"2024-01-{text}")


def arrive(spark, folder, rows, schema):
    """Add a part and return the folder as a stream."""
    spark.createDataFrame(rows, schema.replace("timestamp_ntz", "timestamp")).selectExpr(
        *[f"cast({c.split()[0]} as {c.split()[1]}) as {c.split()[0]}" for c in schema.split(", ")]).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def run(rows, scratch):
    """Process what has arrived; returns how many rows each stateful step still remembers."""
    query = start_query(rows, f"{scratch}/out", f"{scratch}/checkpoint", [])
    query.awaitTermination()
    return [s.numRowsTotal for s in query.lastProgress.stateOperators]


def result(spark, scratch):
    return sorted(map(tuple, spark.read.orc(f"{scratch}/out").collect()), key=str)


def test_matches_and_unmatched_rows(spark, scratch):
    left, right = "id long, bought timestamp_ntz", "id long, n long, paid timestamp_ntz"

    def go(orders, payments):
        streams = arrive(spark, f"{scratch}/l", orders, left), arrive(spark, f"{scratch}/r", payments, right)
        return run(match_within(*streams, "id", "bought", "paid", "1 DAY"), scratch)

    go([(1, at("01")), (1, at("01")), (2, at("01")), (3, at("02")), (9, None)], [(1, 10, at("01")), (1, 11, at("01 23:59:59.999999")), (2, 12, at("02"))])
    assert (3, at("02"), None, None) not in result(spark, scratch)
    left_over = go([(None, at("20"))], [(3, 13, at("02 05:00")), (4, 14, at("02 06:00")), (None, None, at("20"))])
    assert result(spark, scratch) == [(1, at("01"), 10, at("01")), (1, at("01"), 11, at("01 23:59:59.999999")), (2, at("01"), None, None), (3, at("02"), 13, at("02 05:00"))]
    assert not any(left_over)


def test_alerts_for_keys_that_stay_idle(spark, scratch):
    def go(rows):
        return run(idle_alerts(arrive(spark, f"{scratch}/in", rows, "id string, time timestamp_ntz, starts boolean"), "id", "time", "starts", idle_days=3, early_days=2), scratch)

    go([("early", at("01"), False), ("early", at("02"), True), ("idle", at("02"), True), ("too late", at("02"), True), ("in time", at("02"), True),
        ("late start", at("02 12:00"), False), ("no time", None, True)])
    go([("too late", at("05"), False), ("in time", at("04 23:59:59.999999"), False)])
    assert result(spark, scratch) == [("idle", at("02"), at("05")), ("too late", at("02"), at("05"))]
    left_over = go([("waiting", at("06"), True), ("waiting", at("06"), True), (None, at("20"), False)])
    assert result(spark, scratch) == [("idle", at("02"), at("05")), ("too late", at("02"), at("05")), ("waiting", at("06"), at("09"))]
    assert not any(left_over)


def test_repeats_across_deliveries_and_bounded_memory(spark, scratch):
    def go(day, ids):
        rows = arrive(spark, f"{scratch}/in", [(i, at(day)) for i in ids], "id long, delivered timestamp")
        return run(without_repeats(rows, ["id"], "delivered", "2 days"), scratch)

    go("01", [1, 2, 2])
    go("02", [2, 3])
    go("09", [4])
    assert sorted(r[0] for r in result(spark, scratch)) == [1, 2, 3, 4]
    assert go("20", [5]) == [1]


def test_keys_wait_together(spark, scratch):
    """Waiting keys take a bounded number of rows in the state, however many there are."""
    def go(rows):
        return run(idle_alerts(arrive(spark, f"{scratch}/in", rows, "id long, time timestamp_ntz, starts boolean"), "id", "time", "starts", idle_days=3), scratch)

    assert sum(go([(i, at("02"), True) for i in range(2000)])) <= IDLE_PARTS
    assert not any(go([(i, at("03"), False) for i in range(0, 2000, 2)] + [(None, at("20"), False)]))
    assert [r[0] for r in sorted(result(spark, scratch))] == list(range(1, 2000, 2))
