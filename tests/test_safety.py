"""Nothing is lost when tables are folders, keys are null, or a replacement fails half-way."""

import pytest
from pyspark.sql import functions as F

from orchard.operators.fs import HadoopFS
from orchard.operators.quality import approx_distinct_per_unit, duplicate_rows
from orchard.operators.units import Layout, read_units, unit_states, write_sealed, write_units
from orchard.operators.wordcount import heavy_hitters
from orchard.plans.daily import export_daily
from orchard.plans.maintenance import compact_units
from orchard.plans.sharded import export_shards_daily, read_shards_daily
from orchard.warehouse import orders, streams

DAYS = Layout(("dt",))


def test_rows_with_a_null_key_can_be_duplicates(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b"), (2, "c"), (2, "c"), (2, "d")], "k int, v string")
    assert sorted(map(tuple, duplicate_rows(rows, "k").collect()), key=str) == [(2, 2), (None, 2)]


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("day"), (F.col("id") % 1000).alias("user"))
    found = {r.dt: r.approx_users for r in approx_distinct_per_unit(rows, F.col("day"), "user").collect()}
    assert found == {0: 1000, 1: 1000, 2: 1000}


def test_heavy_words_keep_their_bounds(spark):
    rows = spark.range(20000).select(F.when(F.col("id") % 10 == 0, "often").otherwise(F.concat(F.lit("w"), "id")).alias("value"))
    (word, count), = map(tuple, heavy_hitters(rows, support=0.01, error=0.001).collect())
    assert word == "often" and abs(count - 2000) <= 20


@pytest.mark.parametrize("n_files", [1, 3])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, n_files):
    rows = spark.range(100).select(F.col("id").alias("order_id"), F.lit("2024-03-05 10:00:00").cast("timestamp_ntz").alias("created"))
    rows.repartition(n_files).write.parquet(str(tmp_path / "trade_orders.parquet"))
    assert streams.stream_orders_daily(spark, str(tmp_path)).count() == 100


def days(spark, root, *frames):
    for day, rows in frames:
        write_units(rows.withColumn("dt", F.lit(day)), root, DAYS, [(day,)])
    return [(day,) for day, _ in frames]


def test_compaction_keeps_columns_that_only_some_days_have(spark, tmp_path):
    root = str(tmp_path)
    units = days(spark, root, ("2024-03-01", spark.range(5)), ("2024-03-02", spark.range(7).withColumn("note", F.lit("x"))))
    assert {r.dt: r.n_rows for r in compact_units(spark, root, DAYS, units, 1).collect()} == {"2024-03-01": 5, "2024-03-02": 7}
    assert read_units(spark, root, DAYS, units[1:]).where("note = 'x'").count() == 7


def test_a_failed_replacement_leaves_the_former_folder(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    units = days(spark, root, ("2024-03-01", spark.range(5)))
    rename = HadoopFS.rename

    def fail(self, src, dst):
        if "staging" in src:
            raise OSError("no rename today")
        rename(self, src, dst)

    monkeypatch.setattr(HadoopFS, "rename", fail)
    with pytest.raises(OSError):
        compact_units(spark, root, DAYS, units, 1)
    assert unit_states(spark, root, DAYS, units)[0].state == "complete"
    assert read_units(spark, root, DAYS, units).count() == 5


def test_a_stop_between_the_moves_is_mended_by_the_next_run(spark, tmp_path):
    root = str(tmp_path)
    units = days(spark, root, ("2024-03-01", spark.range(5)))
    HadoopFS(spark, root).rename(f"{root}/dt=2024-03-01", f"{root}/_replaced/dt=2024-03-01")
    assert unit_states(spark, root, DAYS, units)[0].state == "complete"
    assert read_units(spark, root, DAYS, units).count() == 5


def test_complete_folders_are_not_overwritten(spark, tmp_path):
    leaf = str(tmp_path / "orders")
    write_sealed(spark.range(3), leaf)
    with pytest.raises(FileExistsError):
        write_sealed(spark.range(4), leaf)
    assert spark.read.orc(leaf).count() == 3


def test_quarantined_rows_of_each_window_stay(spark, tmp_path):
    rows = spark.sql("select 1 id, timestamp_ntz'2024-03-01 10:00:00' t union all select 2, null")
    for start, end in (("2024-03-01", "2024-03-02"), ("2024-03-02", "2024-03-03")):
        export_daily(rows, [("t", start, end)], str(tmp_path), "daily", quarantine=True)
    assert spark.read.orc(f"{tmp_path}/daily_quarantine").groupBy("window").count().count() == 2


def test_shards_have_column_lists_of_their_own(spark, tmp_path):
    at = F.lit("2024-03-05 10:00:00").cast("timestamp_ntz").alias("t")
    tables = {"a": spark.range(2).select("id", F.lit("x").alias("channel"), at), "b": spark.range(3).select("id", at)}
    export = lambda name, schema: export_shards_daily(spark, ["a", "b"], ("t", "2024-03-05", "2024-03-06"), str(tmp_path), name, read=tables.get, schema=schema)
    assert {r.shard: r.n_rows for r in export("one", ["channel", "id"]).collect()} == {"a": 2, "b": 3}
    found = read_shards_daily(spark, str(tmp_path), "one", ["2024-03-05"], ["a", "b"])
    assert found.columns[:2] == ["channel", "id"] and found.where("channel is null").count() == 3
    export("two", {"a": ["channel"], "b": ["id"]})
    found = read_shards_daily(spark, str(tmp_path), "two", ["2024-03-05"], ["a", "b"])
    assert found.where("shard = 'a' and id is not null").count() == 0
    with pytest.raises(ValueError):
        export("three", ["nowhere"])


def test_unsound_requests_write_nothing(spark, tables_dir):
    found = {r.request: (r.outcome, r.n_days) for r in orders.check_requests(spark, tables_dir).collect()}
    assert found == {"r1": ("ok", 3), "r3": ("ok", 0)} | {f"r{k}": ("error", 0) for k in (2, 4, 5, 6, 7, 8)}


def test_new_days_are_written_where_they_stay(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    days(spark, root, ("2024-03-01", spark.range(5)))
    partial = HadoopFS(spark, root)
    partial.write_bytes(f"{root}/dt=2024-03-02/part-old.orc", b"left behind")
    moved = []
    rename = HadoopFS.rename
    monkeypatch.setattr(HadoopFS, "rename", lambda self, src, dst: (moved.append(src), rename(self, src, dst)))
    rows = spark.range(6).select("id", F.concat(F.lit("2024-03-0"), F.col("id") % 3 + 1).alias("dt"))
    units = [("2024-03-02",), ("2024-03-03",), ("2024-03-04",)]
    write_units(rows, root, DAYS, units)
    assert moved == [f"{root}/dt=2024-03-02"]
    assert {s.state for s in unit_states(spark, root, DAYS, units)} == {"complete"}
    found = read_units(spark, root, DAYS, [("2024-03-01",), *units])
    assert sorted((r.dt[-1], r.id) for r in found.collect()) == [("1", k) for k in range(5)] + [("2", 1), ("2", 4), ("3", 2), ("3", 5)]


def test_a_failed_write_brings_partial_folders_back(spark, tmp_path):
    root = str(tmp_path)
    fs = HadoopFS(spark, root)
    fs.write_bytes(f"{root}/dt=2024-03-02/part-old.orc", b"left behind")
    fail = F.when(F.col("id") == 3, F.raise_error(F.lit("bad row"))).otherwise(F.lit("x"))
    with pytest.raises(Exception, match="bad row"):
        write_units(spark.range(5).select("id", fail.alias("v"), F.lit("2024-03-02").alias("dt")), root, DAYS, [("2024-03-02",), ("2024-03-03",)])
    assert [s.state for s in unit_states(spark, root, DAYS, [("2024-03-02",), ("2024-03-03",)])] == ["partial", "absent"]
    assert [f.path.rsplit("/", 1)[1] for f in fs.list_files(f"{root}/dt=2024-03-02")] == ["part-old.orc"]
