"""Refreshing stale days and merging changes, over hand-built rows."""

from __future__ import annotations

import pytest

from orchard.functions.columns import cast_column
from orchard.operators.fs import HadoopFS, join
from orchard.plans.daily import export_daily, read_daily
from orchard.plans.maintenance import merge_changes, refresh_daily
from orchard.plans.workspace import run_sharded_workspace

RANGE = [("t", "2024-01-01", "2024-01-05")]


def rows(spark, values):
    return spark.createDataFrame(values, "id bigint, v string, t string").selectExpr("id", "v", "cast(t as timestamp_ntz) t")


def test_only_changed_days_are_rewritten(spark, scratch):
    old = rows(spark, [(1, None, "2024-01-01"), (2, "a", "2024-01-02"), (2, "a", "2024-01-02"), (3, "b", "2024-01-02"), (4, "c", "2024-01-03")])
    new = rows(spark, [(1, None, "2024-01-01"), (2, "a", "2024-01-02"), (3, "b", "2024-01-02"), (3, "b", "2024-01-02")])
    export_daily(old, RANGE, scratch, "days")
    fs = HadoopFS(spark, scratch)
    kept = {f.path for f in fs.list_files(join(scratch, "days/dt=2024-01-01"))}
    report = [tuple(r) for r in refresh_daily(new, RANGE, scratch, "days").collect()]
    assert report == [("2024-01-01", "kept", 1, 1), ("2024-01-02", "refreshed", 3, 3), ("2024-01-03", "refreshed", 1, 0), ("2024-01-04", "kept", 0, 0)]
    assert {f.path for f in fs.list_files(join(scratch, "days/dt=2024-01-01"))} == kept
    days = [r[0] for r in report]
    assert sorted(r.id for r in read_daily(spark, scratch, "days", days).collect()) == [1, 2, 3, 3]
    assert all(fs.exists(join(scratch, f"days/dt={d}/_SUCCESS")) for d in days)
    assert {r.status for r in refresh_daily(new, RANGE, scratch, "days").collect()} == {"kept"}


def test_merged_changes_win_with_their_nulls(spark, scratch):
    old = rows(spark, [(1, "a", "2024-01-01"), (2, "b", "2024-01-01"), (2, "b", "2024-01-01")])
    changes = rows(spark, [(1, None, None), (3, "c", "2024-01-02"), (3, "c", "2024-01-02")])
    merge_changes(old, changes, "id", join(scratch, "one"))
    once = spark.read.orc(join(scratch, "one"))
    merge_changes(once, changes, "id", join(scratch, "two"))
    for merged in (once, spark.read.orc(join(scratch, "two"))):
        assert sorted((r.id, r.v) for r in merged.collect()) == [(1, None), (2, "b"), (3, "c")]


def test_unknown_schema_key_is_rejected_before_any_write(spark, tables_dir, scratch):
    fs = HadoopFS(spark, scratch)
    for name, text in {"tables.list": "db.a x", "schemas.list": "y struct<>", "etl.properties": f"etl.target.path={scratch}/target"}.items():
        fs.write_bytes(join(scratch, name), text.encode())
    with pytest.raises(KeyError):
        run_sharded_workspace(spark, scratch, RANGE[0], "days")
    assert not fs.exists(join(scratch, "target"))


def test_changes_of_tables_with_maps(spark, scratch):
    made = lambda rows: spark.createDataFrame(rows, "id long, n int, attrs map<string,string>")
    merge_changes(made([(1, 1, {"a": "x"}), (2, 1, None)]), made([(1, None, {"b": "y"}), (1, None, {"b": "y"})]), "id", join(scratch, "maps"))
    assert sorted((r.id, r.n, r.attrs) for r in spark.read.orc(join(scratch, "maps")).collect()) == [(1, None, {"b": "y"}), (2, 1, None)]


def test_refresh_keeps_the_settings_of_the_export(spark, scratch):
    source = spark.createDataFrame([(1, "2024-01-01", "2024-01-02")], "id long, a string, b string").selectExpr("id", "cast(a as timestamp_ntz) a", "cast(b as timestamp_ntz) b")
    ranges = [("a", "2024-01-01", "2024-01-03"), ("b", "2024-01-01", "2024-01-03")]
    export_daily(source, ranges, scratch, "first", overlap="first")
    assert {r.status for r in refresh_daily(source, ranges, scratch, "first", overlap="first").collect()} == {"kept"}


def test_text_times_end_where_they_end(spark):
    texts = spark.createDataFrame([("2024-03-05",), ("2024-03-05\n",), (" 2024-03-05 ",)], "t string")
    assert [r.t is None for r in cast_column(texts, "t", "timestamp_ntz").collect()] == [False, True, False]
