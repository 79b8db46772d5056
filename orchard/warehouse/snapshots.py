"""Snapshots of the warehouse's source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.operators.fs import join
from orchard.plans.snapshot import snapshot_tables
from orchard.warehouse.tables import ORDERS_V1, export_root, reader

# The snapshot table list: listed name and schema key ("all" keeps every column).
SNAPSHOT_TABLES = [("db.trade_orders", "orders_v1"), ("db.user_profiles", "all"), ("db.shops", "all")]
SNAPSHOT_SCHEMAS = {"orders_v1": ORDERS_V1, "all": "struct<>"}


def snapshot_warehouse(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot orders (orders_v1), user profiles and shops; report per table."""
    root = root or export_root(spark, "snapshot")
    report = snapshot_tables(spark, SNAPSHOT_TABLES, SNAPSHOT_SCHEMAS, root,
                             read=reader(spark, tables_dir))
    return report.select("table", "status", "n_rows")


def snapshot_orders_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trade_orders snapshot folder read back: orders_v1 columns, shop_id widened."""
    root = export_root(spark, "snapshot-orders")
    snapshot_tables(spark, [("db.trade_orders", "orders_v1")], SNAPSHOT_SCHEMAS, root,
                    read=reader(spark, tables_dir))
    return spark.read.orc(join(root, "db.trade_orders"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

SNAPSHOT_REPORT_SQL = """
SELECT 'db.trade_orders' AS "table", 'written' AS status, (SELECT COUNT(*) FROM trade_orders) AS n_rows
UNION ALL SELECT 'db.user_profiles', 'written', (SELECT COUNT(*) FROM user_profiles)
UNION ALL SELECT 'db.shops', 'written', (SELECT COUNT(*) FROM shops)
"""

ORDERS_SNAPSHOT_SQL = """
SELECT order_id, user_id, CAST(shop_id AS BIGINT) AS shop_id, order_status, pay_amount, created, modified,
       pay_time FROM trade_orders
"""
