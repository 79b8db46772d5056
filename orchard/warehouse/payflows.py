"""Consolidation of the payment-flow shard tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.shards import cross_shard_duplicates, schema_drift, union_shards
from orchard.plans.sharded import export_shards_daily, read_shards_daily
from orchard.warehouse.orders import window_days
from orchard.warehouse.tables import (PAY_FLOW_SHARDS, WINDOW_END, WINDOW_START, export_root, read_table,
                                      reader)

SHARDED_NAME = "pay_flow_daily"
PAY_RANGE = ("pay_ts", WINDOW_START, WINDOW_END)


def shard_frames(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame]]:
    return [(name, read_table(spark, tables_dir, name)) for name in PAY_FLOW_SHARDS]


def union_pay_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the three shards, widened, matched by name and tagged with its shard."""
    return union_shards(shard_frames(spark, tables_dir))


def pay_flow_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shard's columns and types against the combined target schema."""
    return schema_drift(spark, shard_frames(spark, tables_dir))


def pay_flow_cross_shard_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows present in two or more shard tables, with their shards and row count."""
    return cross_shard_duplicates(shard_frames(spark, tables_dir), "flow_id")


def export_pay_flows(spark: SparkSession, tables_dir: str, job: str, tables: Sequence[str] = PAY_FLOW_SHARDS,
                     read=None, **kwargs) -> tuple[str, DataFrame]:
    root = export_root(spark, job)
    report = export_shards_daily(spark, tables, PAY_RANGE, root, SHARDED_NAME,
                                 read=read or reader(spark, tables_dir), **kwargs)
    return root, report


def read_back(spark: SparkSession, root: str, shards: Sequence[str] = PAY_FLOW_SHARDS,
              layout: str = "keyed") -> DataFrame:
    return read_shards_daily(spark, root, SHARDED_NAME, window_days(), shards, layout=layout)


def export_pay_flow_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three shards consolidated into dt=<day>/shard=<name>/ units, read back."""
    root, _ = export_pay_flows(spark, tables_dir, "pay-flow-keyed")
    return read_back(spark, root)


def export_pay_flow_shards_bare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same consolidation with bare shard folders, dt=<day>/<name>/, read back."""
    root, _ = export_pay_flows(spark, tables_dir, "pay-flow-bare", layout="bare")
    return read_back(spark, root, layout="bare")


def shard_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per requested day and shard of the consolidated export, zeros included."""
    _, report = export_pay_flows(spark, tables_dir, "pay-flow-counts")
    return report.select("dt", "shard", "n_rows")


def export_shards_tolerant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard list with a table that does not exist: it is reported failed, the rest load."""
    tables = ["db.pay_flow_0", "db.pay_flow_1", "db.pay_flow_3", "db.pay_flow_2"]
    _, report = export_pay_flows(spark, tables_dir, "pay-flow-tolerant", tables=tables,
                                 on_error="continue")
    return report.select("dt", "shard", "status", "n_rows")


def reconcile_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders against the payment flows that name them: amounts in cents, and whether they agree.

    A flow that several shards hold counts once, as its first shard has it; flows without a
    callback failed and don't count. ``state`` is no_order, no_flow, no_amount, equal or different.
    """
    flow = F.min(F.struct("shard", "order_id", "amount_fen", "callback_ts")).alias("flow")
    flows = union_pay_flows(spark, tables_dir).groupBy("flow_id").agg(flow).select("flow.*").where("callback_ts is not null")
    paid = flows.groupBy("order_id").agg(F.count("*").alias("n_flows"), F.sum("amount_fen").alias("flow_fen"))
    ordered = read_table(spark, tables_dir, "trade_orders").groupBy("order_id").agg((F.max("pay_amount") * 100).cast("bigint").alias("order_fen"), F.count("*").alias("n_rows"))
    state = (F.when(F.col("n_rows").isNull(), "no_order").when(F.col("n_flows").isNull(), "no_flow")
             .when(F.col("order_fen").isNull(), "no_amount").when(F.col("order_fen") == F.col("flow_fen"), "equal").otherwise("different"))
    both = ordered.join(paid, "order_id", "full").where("order_fen is not null or n_flows is not null")
    return both.select("order_id", "order_fen", F.coalesce("n_flows", F.lit(0).cast("bigint")).alias("n_flows"), "flow_fen", state.alias("state"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

PAY_FLOWS_UNION_SQL = """
SELECT flow_id, order_id, user_id, CAST(amount_fen AS BIGINT) AS amount_fen, channel, pay_ts, callback_ts,
       CAST(NULL AS VARCHAR) AS memo, 'db.pay_flow_0' AS shard FROM pay_flow_0
UNION ALL
SELECT flow_id, order_id, user_id, amount_fen, channel, pay_ts, callback_ts, memo, 'db.pay_flow_1' FROM pay_flow_1
UNION ALL
SELECT flow_id, order_id, user_id, amount_fen, CAST(NULL AS VARCHAR), pay_ts, callback_ts,
       CAST(NULL AS VARCHAR), 'db.pay_flow_2' FROM pay_flow_2
"""

PAY_FLOWS_IN_WINDOW_SQL = f"""
SELECT flow_id, order_id, user_id, amount_fen, channel, pay_ts, callback_ts, memo,
       strftime(pay_ts, '%Y-%m-%d') AS dt, shard
FROM ({PAY_FLOWS_UNION_SQL})
WHERE pay_ts >= TIMESTAMP '2024-03-01' AND pay_ts < TIMESTAMP '2024-05-01'
"""

ORDER_PAYMENTS_SQL = f"""
WITH flows AS (SELECT DISTINCT ON (flow_id) * FROM ({PAY_FLOWS_UNION_SQL}) ORDER BY flow_id, shard),
     paid AS (SELECT order_id, COUNT(*) AS n_flows, SUM(amount_fen) AS flow_fen
              FROM flows WHERE callback_ts IS NOT NULL GROUP BY order_id),
     ordered AS (SELECT DISTINCT order_id, CAST(pay_amount * 100 AS BIGINT) AS order_fen FROM trade_orders)
SELECT COALESCE(o.order_id, p.order_id) AS order_id, order_fen, COALESCE(n_flows, 0) AS n_flows, flow_fen,
       CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN n_flows IS NULL THEN 'no_flow'
            WHEN order_fen IS NULL THEN 'no_amount' WHEN order_fen = flow_fen THEN 'equal' ELSE 'different' END AS state
FROM ordered o FULL JOIN paid p ON o.order_id = p.order_id
WHERE order_fen IS NOT NULL OR n_flows IS NOT NULL
"""

SHARD_DAYS_SQL = """
SELECT strftime(d, '%Y-%m-%d') AS dt, s.shard
FROM generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) t(d),
     (VALUES ('db.pay_flow_0'), ('db.pay_flow_1'), ('db.pay_flow_2')) s(shard)
"""

ROWS_PER_SHARD_DAY_SQL = f"""
SELECT u.dt, u.shard, COALESCE(c.n, 0) AS n_rows
FROM ({SHARD_DAYS_SQL}) u
LEFT JOIN (SELECT dt, shard, COUNT(*) AS n FROM ({PAY_FLOWS_IN_WINDOW_SQL}) GROUP BY 1, 2) c USING (dt, shard)
"""

TOLERANT_REPORT_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS dt, s.shard,
       CASE WHEN s.shard = 'db.pay_flow_3' THEN 'failed' ELSE 'written' END AS status,
       CASE WHEN s.shard = 'db.pay_flow_3' THEN NULL ELSE COALESCE(c.n, 0) END AS n_rows
FROM generate_series(DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) t(d)
CROSS JOIN (VALUES ('db.pay_flow_0'), ('db.pay_flow_1'), ('db.pay_flow_3'), ('db.pay_flow_2')) s(shard)
LEFT JOIN (SELECT dt, shard, COUNT(*) AS n FROM ({PAY_FLOWS_IN_WINDOW_SQL}) GROUP BY 1, 2) c
  ON c.dt = strftime(d, '%Y-%m-%d') AND c.shard = s.shard
"""

CROSS_SHARD_FLOWS_SQL = f"""
SELECT flow_id, list_sort(list(DISTINCT shard)) AS shards, COUNT(*) AS n_rows
FROM ({PAY_FLOWS_UNION_SQL}) GROUP BY flow_id HAVING COUNT(DISTINCT shard) >= 2
"""
