"""Layouts of exported files, summaries and load reports over the warehouse's tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orchard.operators.fs import HadoopFS, join
from orchard.plans.by_value import export_by_value
from orchard.plans.daily import export_daily, read_daily
from orchard.warehouse import checks, orders
from orchard.warehouse.tables import read_table


def files_read(rows, column):
    """Share of a day's files that a lookup reads, averaged over the looked-up rows."""
    spans, files = {}, {r.file for r in rows}
    for r in rows:
        if r[column] is not None:
            low, high = spans.get(r.file, (r[column], r[column]))
            spans[r.file] = min(low, r[column]), max(high, r[column])
    asked = collections.Counter(r[column] for r in rows if r[column] is not None)
    return sum(n * sum(a <= v <= b for a, b in spans.values()) for v, n in asked.items()) / asked.total() / len(files)


def test_clustered_days_read_few_files(spark, tables_dir):
    larger = os.path.join(os.path.dirname(tables_dir), "sf0.1")
    days = collections.defaultdict(list)
    for r in orders.cluster_orders(spark, larger).collect():
        days[r.dt].append(r)
    plain = read_table(spark, larger, "trade_orders").where("created >= '2024-03-01' and created < '2024-05-01'")
    assert sum(map(len, days.values())) == plain.count()
    big = 0
    for rows in days.values():
        assert 1 < len({r.file for r in rows}) <= 32
        most = max(collections.Counter(r[c] for r in rows if r[c] is not None).most_common(1)[0][1] for c in ("shop_id", "user_id"))
        if len(rows) >= 1000 and most <= len(rows) / 5:
            big += 1
            assert files_read(rows, "shop_id") < 0.5 and files_read(rows, "user_id") < 0.5
    assert big


def test_shop_folders_have_files_of_similar_size(spark, tables_dir):
    got = orders.export_orders_by_shop(spark, tables_dir).collect()
    rows, count = collections.Counter(), collections.Counter()
    for r in got:
        rows[r.shop_id] += r.n_rows
        count[r.shop_id] += 1
    assert rows == {r.shop_id: r["count"] for r in read_table(spark, tables_dir, "trade_orders").groupBy("shop_id").count().collect()}
    share = 0.01 * sum(r.size_bytes for r in got)
    assert max(count.values()) > 1
    assert all(r.n_rows > 0 and (r.size_bytes <= 2 * share or r.n_rows == 1) for r in got)
    assert all(count[r.shop_id] == 1 or r.size_bytes >= share / 4 for r in got)


def test_values_become_complete_folders(spark, scratch):
    rows = spark.createDataFrame([(k, ("a", "b", "007", None)[min(k % 7, 3)]) for k in range(300)], "id long, v string")
    files = export_by_value(rows, scratch, "t", "v", file_bytes=100).collect()
    assert {r.v for r in files} == {"a", "b", "007", "__HIVE_DEFAULT_PARTITION__"} and len(files) > 4
    fs = HadoopFS(spark, scratch)
    assert all(fs.exists(join(scratch, "t", f"v={r.v}", "_SUCCESS")) for r in files)
    assert sorted(r.id for r in spark.read.orc(join(scratch, "t")).collect()) == list(range(300))
    with pytest.raises(Exception, match="(?i)exists"):
        export_by_value(rows, scratch, "t", "v")


def test_returning_buyers_are_close_to_the_exact_number(spark, tables_dir):
    active = collections.defaultdict(set)
    for r in read_table(spark, tables_dir, "trade_orders").where("user_id is not null and created >= '2024-03-01' and created < '2024-05-01'").collect():
        active[(r.created.date() - dt.date(2024, 3, 1)).days // 7].add(r.user_id)
    got = checks.returning_buyers(spark, tables_dir).collect()
    week = lambda day: (dt.date.fromisoformat(day) - dt.date(2024, 3, 1)).days // 7
    assert len({(r.first_period, r.second_period) for r in got}) == len(got) == 36
    for r in got:
        a, b = active[week(r.first_period)], active[week(r.second_period)]
        assert r.first_period < r.second_period and abs(r.approx_buyers - len(a & b)) <= 0.05 * len(a | b)


def test_load_report_counts_rows_and_files(spark, tables_dir):
    got = {r.dt: r for r in orders.load_report(spark, tables_dir).collect()}
    days = F.date_format("created", "yyyy-MM-dd").alias("dt")
    want = {r.dt: r["count"] for r in read_table(spark, tables_dir, "trade_orders").groupBy(days).count().collect()}
    assert list(sorted(got)) == orders.window_days()
    assert all(r.status == "written" and r.n_rows == want.get(d, 0) and r.n_files >= 1 for d, r in got.items())


def test_catalog_table_is_exported_by_name(spark, scratch):
    from orchard.sources.tables import scan_table

    spark.createDataFrame([(1, "2024-01-01"), (2, "2024-01-02")], "id long, t string").selectExpr("id", "cast(t as timestamp_ntz) t").createOrReplaceTempView("listed_orders")
    export_daily(scan_table(spark, "listed_orders"), [("t", "2024-01-01", "2024-01-03")], scratch, "days")
    assert sorted((r.id, r.dt) for r in read_daily(spark, scratch, "days", ["2024-01-01", "2024-01-02"]).collect()) == [(1, "2024-01-01"), (2, "2024-01-02")]
