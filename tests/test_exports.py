"""Sealed unit writes, restarts, file caps, shards, snapshots and text output."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orchard.functions.words import split_words
from orchard.operators.fs import HadoopFS
from orchard.operators.quality import duplicate_rows
from orchard.operators.wordcount import (heavy_hitters, read_text_lines, top_words, word_count,
                                         write_text_pairs)
from orchard.plans.daily import export_daily, read_daily
from orchard.plans.maintenance import compact_units
from orchard.plans.sharded import export_shards_daily, read_shards_daily
from orchard.plans.snapshot import snapshot_tables
from orchard.operators.units import Layout

F2_ROWS = [(1, "2024-02-27 23:59:59.999999"), (2, "2024-02-28 00:00:00"), (3, "2024-02-28 23:59:59.999999"),
           (4, "2024-02-29 00:00:00"), (4, "2024-02-29 00:00:00"), (5, "2024-03-02 12:00:00"),
           (6, "2024-03-03 00:00:00"), (7, None)]


def f2(spark):
    return spark.createDataFrame(F2_ROWS, "id int, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def listing(root):
    out = {}
    for base, _, files in os.walk(root):
        for f in files:
            p = os.path.join(base, f)
            out[os.path.relpath(p, root)] = (os.path.getsize(p), os.path.getmtime(p))
    return out


def test_daily_export_seals_every_day(spark, scratch):
    report = export_daily(f2(spark), [("ts", "2024-02-28", "2024-03-03")], scratch, "t")
    assert {(r.dt, r.status, r.n_rows) for r in report.collect()} == {
        ("2024-02-28", "written", 2), ("2024-02-29", "written", 2), ("2024-03-01", "written", 0),
        ("2024-03-02", "written", 1)}
    for d in ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-02"]:
        assert os.path.exists(f"{scratch}/t/dt={d}/_SUCCESS")
    back = read_daily(spark, scratch, "t", ["2024-03-01", "2024-02-29"])
    assert sorted((r.id, r.dt) for r in back.collect()) == [(4, "2024-02-29"), (4, "2024-02-29")]
    assert back.schema["id"].dataType.simpleString() == "bigint"
    assert "dt" not in spark.read.orc(f"{scratch}/t/dt=2024-02-28").columns


def test_restart_skips_rebuilds_and_writes(spark, scratch):
    stale = spark.createDataFrame([(99, None)], "id int, ts timestamp_ntz").drop("ts")
    for d, marker in [("2024-02-27", False), ("2024-02-28", True), ("2024-02-29", False), ("2024-03-01", False)]:
        stale.write.orc(f"{scratch}/t/dt={d}")
        if not marker:
            os.remove(f"{scratch}/t/dt={d}/_SUCCESS")
    before = listing(f"{scratch}/t/dt=2024-02-28")
    report = export_daily(f2(spark), [("ts", "2024-02-28", "2024-03-03")], scratch, "t")
    assert {(r.dt, r.status) for r in report.collect()} == {
        ("2024-02-28", "skipped"), ("2024-02-29", "rebuilt"), ("2024-03-01", "rebuilt"), ("2024-03-02", "written")}

    def ids(d):
        return sorted(r.id for r in spark.read.orc(f"{scratch}/t/dt={d}").collect())

    assert ids("2024-02-27") == [99] and ids("2024-02-28") == [99]
    assert ids("2024-02-29") == [4, 4] and ids("2024-03-01") == [] and ids("2024-03-02") == [5]
    assert listing(f"{scratch}/t/dt=2024-02-28") == before
    whole = listing(f"{scratch}/t")
    again = export_daily(f2(spark), [("ts", "2024-02-28", "2024-03-03")], scratch, "t")
    assert {r.status for r in again.collect()} == {"skipped"}
    assert listing(f"{scratch}/t") == whole


def test_bad_requests_write_nothing(spark, scratch):
    df = f2(spark)
    for kwargs in [dict(ranges=[("ts", "2024-03-03", "2024-02-28")]), dict(max_files=-1),
                   dict(key="id"), dict(name=".."), dict(schema=["nope"])]:
        args = {"ranges": [("ts", "2024-02-28", "2024-03-03")], "name": "t", **kwargs}
        with pytest.raises(ValueError):
            export_daily(df, args.pop("ranges"), scratch, args.pop("name"), **args)
    assert not os.path.exists(f"{scratch}/t")
    assert export_daily(df, [("ts", "2024-03-01", "2024-03-01")], scratch, "t").count() == 0


@pytest.mark.parametrize("cap", [1, 2, 100])
def test_file_cap_bounds_files_per_day(spark, scratch, cap):
    rows = spark.range(4000).select(
        F.col("id"), (F.lit("2024-01-05").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                                                    F.col("id") * 64)).alias("ts"),
        F.create_map(F.lit("k"), F.col("id")).alias("m")).repartition(8)
    export_daily(rows, [("ts", "2024-01-05", "2024-01-08")], scratch, "t", max_files=cap)
    for d in ["2024-01-05", "2024-01-06", "2024-01-07"]:
        files = [f for f in os.listdir(f"{scratch}/t/dt={d}") if not f.startswith((".", "_"))]
        assert 1 <= len(files) <= cap
    assert read_daily(spark, scratch, "t", ["2024-01-05", "2024-01-06", "2024-01-07"]).count() == 4000


def test_compaction_keeps_rows_and_seals(spark, scratch):
    rows = spark.range(3000).select("id", F.lit("2024-01-05 01:00:00").cast("timestamp_ntz").alias("ts"))
    export_daily(rows.repartition(8), [("ts", "2024-01-05", "2024-01-06")], scratch, "t", max_files=4)
    out = compact_units(spark, f"{scratch}/t", Layout(("dt",)), [("2024-01-05",)], max_files=1).collect()
    assert [(r.dt, r.n_rows, r.n_files) for r in out] == [("2024-01-05", 3000, 1)]
    assert os.path.exists(f"{scratch}/t/dt=2024-01-05/_SUCCESS")


def shard_reader(spark):
    s0 = spark.createDataFrame([(1, "2024-01-01 12:00:00"), (2, "2024-01-02 12:00:00")], "id int, ts string")
    s2 = spark.createDataFrame([("2024-01-01 12:00:00", 1, "a"), ("2024-01-01 12:00:00", 5000000000, "b")],
                               "ts string, id long, note string")
    frames = {"src.s0": s0, "src.s2": s2}

    def read(name):
        if name not in frames:
            raise KeyError(name)
        return frames[name].withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    return read


@pytest.mark.parametrize("layout", ["keyed", "bare"])
def test_shards_tolerate_a_missing_table(spark, scratch, layout):
    report = export_shards_daily(spark, ["src.s0", "src.s1", "src.s2"], ("ts", "2024-01-01", "2024-01-03"),
                                 scratch, "t", read=shard_reader(spark), layout=layout, on_error="continue")
    got = {(r.dt, r.shard): (r.status, r.n_rows) for r in report.collect()}
    assert got[("2024-01-01", "src.s1")] == ("failed", None)
    assert got[("2024-01-02", "src.s2")] == ("written", 0)
    assert got[("2024-01-01", "src.s2")] == ("written", 2)
    leaf = "src.s1" if layout == "bare" else "shard=src.s1"
    assert not os.path.exists(f"{scratch}/t/dt=2024-01-01/{leaf}")
    back = read_shards_daily(spark, scratch, "t", ["2024-01-01", "2024-01-02"], ["src.s0", "src.s2"],
                             layout=layout)
    assert back.schema["id"].dataType.simpleString() == "bigint"
    assert sorted(((r.id, r.note, r.dt, r.shard) for r in back.collect()), key=repr) == sorted([
        (1, None, "2024-01-01", "src.s0"), (1, "a", "2024-01-01", "src.s2"), (2, None, "2024-01-02", "src.s0"),
        (5000000000, "b", "2024-01-01", "src.s2")], key=repr)
    with pytest.raises(Exception):
        export_shards_daily(spark, ["src.s0", "src.s1"], ("ts", "2024-01-01", "2024-01-03"), scratch, "u",
                            read=shard_reader(spark), layout=layout)


def test_snapshot_reports_and_rejects_unknown_keys(spark, scratch):
    read = shard_reader(spark)
    with pytest.raises(KeyError):
        snapshot_tables(spark, [("src.s0", "v1")], {}, scratch, read=read)
    assert os.listdir(scratch) == []
    report = snapshot_tables(spark, [("src.s0", "all"), ("src.s1", "all"), ("src.s2", "all")],
                             {"all": "struct<>"}, scratch, read=read, on_error="continue")
    assert {(r.table, r.status, r.n_rows) for r in report.collect()} == {
        ("src.s0", "written", 2), ("src.s1", "failed", None), ("src.s2", "written", 2)}
    assert spark.read.orc(f"{scratch}/src.s0").schema["id"].dataType.simpleString() == "bigint"


# Text lines made up for the test: blanks, tabs and a carriage return in odd places.
F6 = ["a b", "a  b", " a", "a  ", "", "   ", "a\tb"]


def test_tokens_follow_single_space_rules(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(F6)], "line_id int, value string")
    toks = {}
    for r in split_words(df, "value", keep=["line_id"]).collect():
        toks.setdefault(r.line_id, []).append((r.pos, r.word))
    got = [[w for _, w in sorted(toks.get(i, []))] for i in range(len(F6))]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"]]
    assert {(r.word, r["count"]) for r in word_count(df).collect()} == {("a", 4), ("b", 2), ("", 3), ("a\tb", 1)}


def test_text_pairs_round_trip(spark, scratch):
    words = ["a,b", "(x)", "t\tab", "cr\r", "", "plain"]
    counts = spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, count long")
    write_text_pairs(counts, f"{scratch}/wc")
    assert os.path.exists(f"{scratch}/wc/_SUCCESS")
    got = sorted(r.line for r in read_text_lines(spark, f"{scratch}/wc").collect())
    assert got == sorted(f"({w},{i + 1})" for i, w in enumerate(words))


def test_heavy_hitters_against_brute_force(spark):
    # A skewed made-up vocabulary: one token is a third of all tokens.
    lines = [" ".join(["hot"] * 10 + [f"w{(i * j) % 97}" for j in range(20)]) for i in range(600)]
    df = spark.createDataFrame([(v,) for v in lines], "value string").repartition(6)
    truth = Counter(w for v in lines for w in v.split(" "))
    n = sum(truth.values())
    got = {r.word: r.approx_count for r in heavy_hitters(df, 0.02, 0.005).collect()}
    for w, c in truth.items():
        if c >= 0.02 * n:
            assert w in got
        if c < 0.015 * n:
            assert w not in got
    for w, c in got.items():
        assert truth[w] - 0.005 * n <= c <= truth[w]


def test_top_words_break_ties_by_text(spark):
    df = spark.createDataFrame([("b a",), ("a b",), ("Ka ka",), ("",)], "value string")
    got = [(r.rank, r.word, r["count"]) for r in top_words(df, 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "Ka", 1)]


def test_duplicate_rows_match_whole_rows(spark):
    rows = [(1, "x", [1, None], {"k": "v"}), (1, "x", [1, None], {"k": "v"}), (1, "y", [1], None),
            (2, None, None, None), (2, None, None, None), (2, None, None, None), (3, "z", [], {})]
    df = spark.createDataFrame(rows, "id long, s string, a array<int>, m map<string,string>")
    assert sorted((r.id, r.copies) for r in duplicate_rows(df, "id").collect()) == [(1, 2), (2, 3)]


def test_fs_helper_writes_and_finds_files(spark, scratch):
    fs = HadoopFS(spark, scratch)
    fs.write_bytes(f"{scratch}/keep/x", b"1")
    assert fs.exists(f"{scratch}/keep/x") and fs.is_file(f"{scratch}/keep/x")
