"""Row transforms over the source tables: projection, widening, casts, filters, day labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.functions.columns import cast_column, project_schema, widen_ints
from orchard.functions.ranges import (assign_day, filter_any_range, filter_condition,
                                      filter_numeric_range, filter_time_range)
from orchard.warehouse.tables import read_table

TWO_RANGES = [("created", "2024-03-01", "2024-03-16"), ("modified", "2024-03-08", "2024-03-23")]


def project_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_profiles projected by 'struct<city:string,user_id:string,vip:int>'; types kept."""
    return project_schema(read_table(spark, tables_dir, "user_profiles"),
                          "struct<city:string,user_id:string,vip:int>")


def widen_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """user_profiles with every top-level int widened to bigint."""
    return widen_ints(read_table(spark, tables_dir, "user_profiles"))


def cast_pay_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_id, pay_time cast to a wall-clock timestamp (invalid text -> null), pay_day."""
    src = read_table(spark, tables_dir, "trade_orders").select("order_id", "pay_time", "pay_day")
    return cast_column(src, "pay_time", "timestamp_ntz")


def created_in_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders created in [2024-03-10, 2024-03-17), wall-clock."""
    src = read_table(spark, tables_dir, "trade_orders")
    return filter_time_range(src, "created", "2024-03-10", "2024-03-17").select("order_id", "created")


def created_or_modified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders created in the first March week or modified in the first April week."""
    src = read_table(spark, tables_dir, "trade_orders")
    ranges = [("created", "2024-03-01", "2024-03-08"), ("modified", "2024-04-01", "2024-04-08")]
    return filter_any_range(src, ranges).select("order_id", "created", "modified")


def pay_day_codes_in_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with 20240310 <= pay_day < 20240317 as integers."""
    src = read_table(spark, tables_dir, "trade_orders")
    return filter_numeric_range(src, "pay_day", 20240310, 20240317).select("order_id", "pay_day")


def delivered_and_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders passing 'order_status = 4 AND NOT is_deleted'."""
    src = read_table(spark, tables_dir, "trade_orders")
    return filter_condition(src, "order_status = 4 AND NOT is_deleted").select(
        "order_id", "order_status", "is_deleted")


def days_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with every distinct day on which created or modified is in its range."""
    src = read_table(spark, tables_dir, "trade_orders").select("order_id", "created", "modified")
    return assign_day(src, TWO_RANGES, overlap="any").select("order_id", "dt")


def days_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order with its days, each day owned by the first range covering it."""
    src = read_table(spark, tables_dir, "trade_orders").select("order_id", "created", "modified")
    return assign_day(src, TWO_RANGES, overlap="first").select("order_id", "dt")


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

PROFILES_PROJECTED_SQL = "SELECT city, user_id, vip FROM user_profiles"

PROFILES_WIDENED_SQL = """
SELECT user_id, nick, CAST(user_level AS BIGINT) AS user_level, gender, birthday, city, mobile, vip,
       reg_time, updated FROM user_profiles
"""

PAY_TIME_AS_TIMESTAMP_SQL = """
SELECT order_id,
       CASE WHEN regexp_full_match(trim(pay_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?)?')
            THEN try_cast(trim(pay_time) AS TIMESTAMP) END AS pay_time,
       pay_day
FROM trade_orders
"""

CREATED_IN_WEEK_SQL = """
SELECT order_id, created FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-10' AND created < TIMESTAMP '2024-03-17'
"""

CREATED_OR_MODIFIED_SQL = """
SELECT order_id, created, modified FROM trade_orders
WHERE (created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-03-08')
   OR (modified >= TIMESTAMP '2024-04-01' AND modified < TIMESTAMP '2024-04-08')
"""

PAY_DAY_CODES_SQL = "SELECT order_id, pay_day FROM trade_orders WHERE pay_day >= 20240310 AND pay_day < 20240317"

DELIVERED_AND_KEPT_SQL = """
SELECT order_id, order_status, is_deleted FROM trade_orders WHERE order_status = 4 AND NOT is_deleted
"""

DAYS_ANY_SQL = """
SELECT order_id, strftime(created, '%Y-%m-%d') AS dt FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-03-16'
UNION ALL
SELECT order_id, strftime(modified, '%Y-%m-%d') AS dt FROM trade_orders
WHERE modified >= TIMESTAMP '2024-03-08' AND modified < TIMESTAMP '2024-03-23'
  AND NOT COALESCE(created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-03-16'
                    AND CAST(created AS DATE) = CAST(modified AS DATE), FALSE)
"""

DAYS_FIRST_SQL = """
SELECT order_id, strftime(created, '%Y-%m-%d') AS dt FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-03-16'
UNION ALL
SELECT order_id, strftime(modified, '%Y-%m-%d') AS dt FROM trade_orders
WHERE modified >= TIMESTAMP '2024-03-16' AND modified < TIMESTAMP '2024-03-23'
"""
