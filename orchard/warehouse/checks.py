"""Checks over the raw order table and the export inventory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.ranges import DayColumn, assign_day, filter_time_range
from orchard.operators.inventory import unit_states_from_listing
from orchard.operators.fs import join
from orchard.operators.quality import (approx_distinct_per_unit, approx_returning, daily_members, duplicate_rows,
                                       late_rows, sample_rows)
from orchard.operators.units import Layout, write_sealed
from orchard.plans.daily import read_daily
from orchard.warehouse.orders import window_days
from orchard.warehouse.tables import WINDOW_END, WINDOW_START, export_root, read_table

DAILY_PREFIX = "warehouse/trade_orders_daily/"


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_orders")


def duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows occurring more than once (all columns equal), with their copies."""
    return duplicate_rows(orders(spark, tables_dir), "order_id")


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per created day, rows that reached the source two or more days after that day began."""
    return late_rows(orders(spark, tables_dir), "created", "synced", WINDOW_START, WINDOW_END)


def approx_buyers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buyers per created day over the window."""
    src = filter_time_range(orders(spark, tables_dir), "created", WINDOW_START, WINDOW_END)
    return approx_distinct_per_unit(src, DayColumn(src, "created").label(), "user_id")


def estimate_day_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per requested created day, to size file caps before writing.

    Only the ``created`` column is read (columnar formats read it alone), so
    counting exactly costs about what sampling would, and carries no error.
    """
    src = orders(spark, tables_dir).select("created")
    per_day = (assign_day(src, [("created", WINDOW_START, WINDOW_END)])
               .groupBy("dt").agg(F.count(F.lit(1)).alias("n")))
    days = spark.createDataFrame([(d,) for d in window_days()], "dt string")
    return (days.join(F.broadcast(per_day), "dt", "left")
            .select("dt", F.coalesce("n", F.lit(0).cast("bigint")).alias("est_rows")))


def sample_orders(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                  seed: int | None = None) -> DataFrame:
    """A 1% Bernoulli sample of in-window rows, each with its created day."""
    src = orders(spark, tables_dir).select("order_id", "created")
    labelled = assign_day(src, [("created", WINDOW_START, WINDOW_END)])
    return sample_rows(labelled, fraction, seed).select("order_id", "dt")


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "file_listing")


def pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested days of the daily export still to do, from the file inventory: partial or absent."""
    units = [(d,) for d in window_days()]
    states = unit_states_from_listing(spark, listing(spark, tables_dir), DAILY_PREFIX,
                                      Layout(("dt",)), units)
    return states.where(F.col("state") != "complete").select("dt", "state")


def orders_not_yet_exported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-window orders labelled with their day, minus days the inventory shows complete."""
    units = [(d,) for d in window_days()]
    states = unit_states_from_listing(spark, listing(spark, tables_dir), DAILY_PREFIX,
                                      Layout(("dt",)), units)
    complete = {r.dt for r in states.where(F.col("state") == "complete").select("dt").collect()}
    todo = [dt.date.fromisoformat(d) for d, in units if d not in complete]
    src = orders(spark, tables_dir).select("order_id", "created")
    return assign_day(src, [("created", WINDOW_START, WINDOW_END)], days=todo).select("order_id", "dt")


def reconcile_daily(spark: SparkSession, source: DataFrame, root: str, name: str, column: str,
                    start: str, end: str) -> DataFrame:
    """Per requested day: source rows, rows in the day folder, and whether they differ."""
    days = window_days(start, end)
    src = (assign_day(source.select(column), [(column, start, end)])
           .groupBy("dt").agg(F.count(F.lit(1)).alias("source_rows")))
    tgt = read_daily(spark, root, name, days).groupBy("dt").agg(F.count(F.lit(1)).alias("target_rows"))
    frame = spark.createDataFrame([(d,) for d in days], "dt string")
    out = (frame.join(F.broadcast(src), "dt", "left").join(F.broadcast(tgt), "dt", "left")
           .select("dt", F.coalesce("source_rows", F.lit(0).cast("bigint")).alias("source_rows"),
                   F.coalesce("target_rows", F.lit(0).cast("bigint")).alias("target_rows")))
    return out.withColumn("stale", F.col("source_rows") != F.col("target_rows"))


def returning_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many buyers of one week bought again in another, from summaries stored for each day."""
    src = filter_time_range(orders(spark, tables_dir), "created", WINDOW_START, WINDOW_END)
    folder = join(export_root(spark, "returning-buyers"), "members")
    write_sealed(daily_members(src, DayColumn(src, "created").label(), "user_id"), folder)
    days = window_days()
    weeks = [(days[k], days[k : k + 7]) for k in range(0, len(days), 7)]
    return approx_returning(spark.read.orc(folder), weeks).withColumnRenamed("approx_members", "approx_buyers")


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

DUPLICATE_ORDERS_SQL = """
SELECT order_id, COUNT(*) AS copies FROM trade_orders
GROUP BY order_id, user_id, shop_id, order_status, item_count, pay_amount, discount, created, modified,
         synced, pay_time, pay_day, address, tags, attrs, remark, is_deleted
HAVING COUNT(*) >= 2
"""

LATE_ORDERS_SQL = """
SELECT strftime(created, '%Y-%m-%d') AS dt, COUNT(*) AS n_late,
       MAX((epoch_us(synced) - epoch_us(created)) / 3600000000.0) AS max_delay_hours
FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-05-01'
  AND epoch_us(synced) >= epoch_us(CAST(CAST(created AS DATE) + 2 AS TIMESTAMP))
GROUP BY 1
"""

PENDING_DAYS_SQL = """
WITH days AS (SELECT strftime(d, '%Y-%m-%d') AS dt
              FROM generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) t(d))
SELECT dt, CASE WHEN EXISTS (SELECT 1 FROM file_listing
                             WHERE starts_with(path, 'warehouse/trade_orders_daily/dt=' || dt || '/'))
                THEN 'partial' ELSE 'absent' END AS state
FROM days
WHERE NOT EXISTS (SELECT 1 FROM file_listing WHERE path = 'warehouse/trade_orders_daily/dt=' || dt || '/_SUCCESS')
"""

ORDERS_NOT_YET_EXPORTED_SQL = """
SELECT order_id, strftime(created, '%Y-%m-%d') AS dt FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-05-01'
  AND NOT EXISTS (SELECT 1 FROM file_listing
                  WHERE path = 'warehouse/trade_orders_daily/dt=' || strftime(created, '%Y-%m-%d') || '/_SUCCESS')
"""
