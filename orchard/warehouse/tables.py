"""The warehouse's source tables, their listed names, and where jobs write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orchard.operators.fs import HadoopFS, join
from orchard.sources.tables import TableReader

# Columns of the order export schema "orders_v1", in their listed order.
ORDERS_V1 = ["order_id", "user_id", "shop_id", "order_status", "pay_amount", "created",
             "modified", "pay_time"]

# The payment-flow shard tables, in their listed order.
PAY_FLOW_SHARDS = ["db.pay_flow_0", "db.pay_flow_1", "db.pay_flow_2"]

# The export window of the warehouse jobs: days 2024-03-01 to 2024-04-30.
WINDOW_START = "2024-03-01"
WINDOW_END = "2024-05-01"

EXPORT_ROOT_CONF = "spark.orchard.exportRoot"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a source table; ``db.`` prefixes name the same table."""
    bare = name.split(".", 1)[1] if name.startswith("db.") else name
    return join(tables_dir, f"{bare}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def reader(spark: SparkSession, tables_dir: str) -> TableReader:
    """Resolve listed names such as ``db.trade_orders`` to the source tables.

    A name with no table behind it fails like a missing catalog table.
    """
    return lambda name: read_table(spark, tables_dir, name)


def export_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, on storage every executor shares.

    Taken from ``spark.orchard.exportRoot`` when set, otherwise from the
    cluster's checkpoint folder (``spark.checkpoint.dir``). Never a
    machine-local temporary folder.
    """
    base = spark.conf.get(EXPORT_ROOT_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(f"set {EXPORT_ROOT_CONF} or spark.checkpoint.dir to a shared folder")
    root = join(base, "orchard-exports", f"{job}-{uuid.uuid4().hex[:12]}")
    HadoopFS(spark, root).mkdirs(root)
    return root
