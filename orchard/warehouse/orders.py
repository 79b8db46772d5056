"""Daily exports of trade_orders and what is read back from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.ranges import DayRange, day_text
from orchard.operators.fs import HadoopFS, join
from orchard.operators.units import MARKER, Layout, data_files_per_unit
from orchard.plans.by_value import export_by_value
from orchard.plans.daily import backfill_in_batches, export_daily, read_daily
from orchard.warehouse.tables import ORDERS_V1, WINDOW_END, WINDOW_START, export_root, read_table

DAILY_NAME = "trade_orders_daily"


def window_days(start: str = WINDOW_START, end: str = WINDOW_END) -> list[str]:
    return [day_text(d) for d in DayRange.of("x", start, end).days()]


def orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_orders")


def export_orders(spark: SparkSession, tables_dir: str, job: str, **kwargs) -> tuple[str, DataFrame]:
    """Export trade_orders by created over the window with schema orders_v1."""
    root = export_root(spark, job)
    kwargs.setdefault("schema", ORDERS_V1)
    report = export_daily(orders(spark, tables_dir), [("created", WINDOW_START, WINDOW_END)],
                          root, DAILY_NAME, **kwargs)
    return root, report


def export_orders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill trade_orders by created into one sealed ORC folder per day; read every day back."""
    root, _ = export_orders(spark, tables_dir, "orders-daily")
    return read_daily(spark, root, DAILY_NAME, window_days())


def daily_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day folder of the daily export, zeros included.

    The export's report already counts the rows read back from each day
    folder it wrote, so no second pass over the target is needed.
    """
    _, report = export_orders(spark, tables_dir, "orders-daily-counts")
    return report.select("dt", "n_rows")


def check_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit sound and unsound export requests; only sound ones may leave day folders.

    Returns ``request``, ``outcome`` (``ok`` or ``error``) and ``n_days``, the
    complete day folders found under the request's own root afterwards.
    """
    sound = {"start": "2024-03-05", "end": "2024-03-08", "schema": "orders_v1", "key": "dt", "name": DAILY_NAME, "max_files": 0}
    changes = {
        "r1": {},
        "r2": {"start": "2024-03-08", "end": "2024-03-05"},
        "r3": {"end": "2024-03-05"},
        "r4": {"start": "2024-3-5"},
        "r5": {"key": "shop_id"},
        "r6": {"schema": "orders_v9"},
        "r7": {"name": ".."},
        "r8": {"max_files": -1},
    }
    rows = []
    for request, change in changes.items():
        r = sound | change
        root = export_root(spark, f"orders-request-{request}")
        try:
            export_daily(orders(spark, tables_dir), [("created", r["start"], r["end"])], root, r["name"],
                         schema={"orders_v1": ORDERS_V1}[r["schema"]], key=r["key"], max_files=r["max_files"])
            outcome = "ok"
        except (KeyError, TypeError, ValueError):
            outcome = "error"
        sealed = [f for f in HadoopFS(spark, root).list_files(root) if f.path.endswith("/" + MARKER)]
        rows.append((request, outcome, len(sealed)))
    return spark.createDataFrame(rows, "request string, outcome string, n_days bigint")


def unit_file_report(spark: SparkSession, root: str, report: DataFrame) -> DataFrame:
    """Add the number of data files in each day folder to a daily report."""
    days = [r.dt for r in report.select("dt").collect()]
    files = data_files_per_unit(spark, join(root, DAILY_NAME), Layout(("dt",)), [(d,) for d in days])
    table = spark.createDataFrame([(d[0], n) for d, n in files.items()], "dt string, n_files bigint")
    return report.join(F.broadcast(table), "dt", "left")


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome per day of a capped daily export: status, rows and data files read back."""
    root, report = export_orders(spark, tables_dir, "orders-load-report", max_files=4)
    return unit_file_report(spark, root, report).select("dt", "status", "n_rows", "n_files")


def orders_daily_capped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily export with at most two data files per day folder: rows and files per day."""
    root, report = export_orders(spark, tables_dir, "orders-capped", max_files=2)
    return unit_file_report(spark, root, report).select("dt", "n_rows", "n_files")


def read_daily_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days 2024-03-10..2024-03-16 read back from the daily export, day typed as a date."""
    root, _ = export_orders(spark, tables_dir, "orders-read-slice")
    days = window_days("2024-03-10", "2024-03-17")
    return read_daily(spark, root, DAILY_NAME, days, typed=True).select("order_id", "created", "dt")


def null_time_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily export that also sets aside rows with a null created, with a reason."""
    root, _ = export_orders(spark, tables_dir, "orders-null-quarantine", quarantine=True)
    return spark.read.orc(join(root, f"{DAILY_NAME}_quarantine")).select("order_id", "reason")


def export_by_pay_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily export keyed on the text column pay_time; unparseable text drops out."""
    root = export_root(spark, "orders-by-pay-text")
    export_daily(orders(spark, tables_dir), [("pay_time", WINDOW_START, WINDOW_END)], root,
                 "trade_orders_by_pay_time", schema=["order_id", "pay_time"])
    return read_daily(spark, root, "trade_orders_by_pay_time", window_days())


def malformed_time_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose pay_time text is present but unparseable, written next to the text-keyed export."""
    root = export_root(spark, "orders-malformed-pay-time")
    src = orders(spark, tables_dir)
    export_daily(src, [("pay_time", WINDOW_START, WINDOW_END)], root, "trade_orders_by_pay_time",
                 schema=["order_id", "pay_time"], quarantine=True)
    return (spark.read.orc(join(root, "trade_orders_by_pay_time_quarantine"))
            .where(F.col("reason").contains("malformed")).select("order_id", "pay_time"))


def export_by_pay_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily export keyed on the integer day code pay_day (yyyyMMdd)."""
    root = export_root(spark, "orders-by-pay-day")
    export_daily(orders(spark, tables_dir), [("pay_day", WINDOW_START, WINDOW_END)], root,
                 "trade_orders_by_pay_day", schema=["order_id", "pay_day"])
    return read_daily(spark, root, "trade_orders_by_pay_day", window_days())


def export_by_synced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily export keyed on the load instant synced, days local to Asia/Shanghai."""
    root = export_root(spark, "orders-by-synced")
    export_daily(orders(spark, tables_dir), [("synced", WINDOW_START, WINDOW_END)], root,
                 "trade_orders_by_synced", schema=["order_id", "synced"], time_zone="Asia/Shanghai")
    return read_daily(spark, root, "trade_orders_by_synced", window_days())


ENRICHED_COLUMNS = ["order_id", "shop_id", "user_id", "pay_amount", "created", "shop_name", "category",
                    "user_level", "user_city"]


def export_enriched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily export of orders with their shop's and buyer's columns, so readers of a day need no joins.

    Orders without a known shop or buyer keep nulls there.
    """
    shops = read_table(spark, tables_dir, "shops").select("shop_id", "shop_name", "category")
    users = read_table(spark, tables_dir, "user_profiles").select("user_id", "user_level", F.col("city").alias("user_city"))
    rows = orders(spark, tables_dir).join(shops, "shop_id", "left").join(users, "user_id", "left")
    root = export_root(spark, "orders-enriched")
    export_daily(rows, [("created", WINDOW_START, WINDOW_END)], root, "trade_orders_enriched", schema=ENRICHED_COLUMNS)
    return read_daily(spark, root, "trade_orders_enriched", window_days())


TWO_RANGES = [("created", "2024-03-01", "2024-03-16"), ("modified", "2024-03-08", "2024-03-23")]


def export_two_columns(spark: SparkSession, tables_dir: str, overlap: str = "any") -> DataFrame:
    root = export_root(spark, f"orders-two-columns-{overlap}")
    export_daily(orders(spark, tables_dir), TWO_RANGES, root, "trade_orders_inc",
                 schema=["order_id", "created", "modified"], overlap=overlap)
    return read_daily(spark, root, "trade_orders_inc", window_days("2024-03-01", "2024-03-23"))


def export_daily_two_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row goes once to each distinct day on which created or modified is in its own range."""
    return export_two_columns(spark, tables_dir, "any")


def export_daily_first_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day belongs to the first listed column whose range covers it."""
    return export_two_columns(spark, tables_dir, "first")


def incremental_day_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows modified on 2024-04-10 into that day's sealed folder; a rerun changes nothing."""
    root = export_root(spark, "orders-incremental")
    src = orders(spark, tables_dir)
    args = ([("modified", "2024-04-10", "2024-04-11")], root, "trade_orders_inc")
    kwargs = {"schema": ["order_id", "created", "modified"]}
    export_daily(src, *args, **kwargs)
    export_daily(src, *args, **kwargs)
    return read_daily(spark, root, "trade_orders_inc", ["2024-04-10"])


def backfill_orders_in_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window backfilled as 7-day batches, newest first: dt, batch and rows."""
    root = export_root(spark, "orders-batches")
    return backfill_in_batches(orders(spark, tables_dir), [("created", WINDOW_START, WINDOW_END)],
                               root, DAILY_NAME, batch_days=7, schema=ORDERS_V1)


def cluster_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily export laid out for lookups by shop or buyer: each exported row with the name of its data file."""
    root, _ = export_orders(spark, tables_dir, "orders-clustered", max_files=32, cluster_by=["shop_id", "user_id"])
    rows = read_daily(spark, root, DAILY_NAME, window_days())
    return rows.select("order_id", "user_id", "shop_id", "dt", F.col("_metadata.file_name").alias("file"))


def export_orders_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One folder of orders for each shop; the data files with their rows and bytes."""
    columns = ["order_id", "user_id", "pay_amount", "created", "remark"]
    files = export_by_value(orders(spark, tables_dir), export_root(spark, "orders-by-shop"), "orders_by_shop", "shop_id", schema=columns)
    return files.withColumn("shop_id", F.col("shop_id").cast("bigint"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

WINDOW_DAYS_SQL = ("SELECT strftime(d, '%Y-%m-%d') AS dt FROM generate_series("
                   "DATE '2024-03-01', DATE '2024-04-30', INTERVAL 1 DAY) t(d)")

ORDERS_DAILY_ROWS_SQL = """
SELECT order_id, user_id, CAST(shop_id AS BIGINT) AS shop_id, order_status, pay_amount, created,
       modified, pay_time, strftime(created, '%Y-%m-%d') AS dt
FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-05-01'
"""

ENRICHED_ORDERS_SQL = """
SELECT o.order_id, CAST(o.shop_id AS BIGINT) AS shop_id, o.user_id, o.pay_amount, o.created, s.shop_name, s.category,
       CAST(u.user_level AS BIGINT) AS user_level, u.city AS user_city, strftime(o.created, '%Y-%m-%d') AS dt
FROM trade_orders o LEFT JOIN shops s ON s.shop_id = o.shop_id LEFT JOIN user_profiles u ON u.user_id = o.user_id
WHERE o.created >= TIMESTAMP '2024-03-01' AND o.created < TIMESTAMP '2024-05-01'
"""

ROWS_PER_DAY_SQL = f"""
SELECT w.dt, COALESCE(c.n, 0) AS n_rows
FROM ({WINDOW_DAYS_SQL}) w
LEFT JOIN (SELECT strftime(created, '%Y-%m-%d') AS dt, COUNT(*) AS n FROM trade_orders
           WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-05-01'
           GROUP BY 1) c USING (dt)
"""

DAY_SLICE_SQL = """
SELECT order_id, created, CAST(created AS DATE) AS dt FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-10' AND created < TIMESTAMP '2024-03-17'
"""

NULL_CREATED_SQL = "SELECT order_id, 'created is null' AS reason FROM trade_orders WHERE created IS NULL"

PAY_TIME_PARSED = ("CASE WHEN regexp_full_match(trim(pay_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}"
                   "( [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?)?') "
                   "THEN try_cast(trim(pay_time) AS TIMESTAMP) END")

ORDERS_BY_PAY_TEXT_SQL = f"""
SELECT order_id, pay_time, strftime({PAY_TIME_PARSED}, '%Y-%m-%d') AS dt FROM trade_orders
WHERE {PAY_TIME_PARSED} >= TIMESTAMP '2024-03-01' AND {PAY_TIME_PARSED} < TIMESTAMP '2024-05-01'
"""

MALFORMED_PAY_TIME_SQL = f"""
SELECT order_id, pay_time FROM trade_orders WHERE pay_time IS NOT NULL AND ({PAY_TIME_PARSED}) IS NULL
"""

ORDERS_BY_PAY_DAY_SQL = """
SELECT order_id, CAST(pay_day AS BIGINT) AS pay_day,
       strftime(try_strptime(CAST(pay_day AS VARCHAR), '%Y%m%d'), '%Y-%m-%d') AS dt
FROM trade_orders
WHERE pay_day >= 20240301 AND pay_day < 20240501
  AND try_strptime(CAST(pay_day AS VARCHAR), '%Y%m%d') IS NOT NULL
"""

TWO_COLUMN_DAYS_SQL = """
SELECT order_id, created, modified, strftime(created, '%Y-%m-%d') AS dt FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-03-16'
UNION ALL
SELECT order_id, created, modified, strftime(modified, '%Y-%m-%d') AS dt FROM trade_orders
WHERE modified >= TIMESTAMP '2024-03-08' AND modified < TIMESTAMP '2024-03-23'
  AND NOT COALESCE(created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-03-16'
                    AND CAST(created AS DATE) = CAST(modified AS DATE), FALSE)
"""

FIRST_OWNER_DAYS_SQL = """
SELECT order_id, created, modified, strftime(created, '%Y-%m-%d') AS dt FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-03-16'
UNION ALL
SELECT order_id, created, modified, strftime(modified, '%Y-%m-%d') AS dt FROM trade_orders
WHERE modified >= TIMESTAMP '2024-03-16' AND modified < TIMESTAMP '2024-03-23'
"""

MODIFIED_ON_DAY_SQL = """
SELECT order_id, created, modified, '2024-04-10' AS dt FROM trade_orders
WHERE modified >= TIMESTAMP '2024-04-10' AND modified < TIMESTAMP '2024-04-11'
"""

BATCHED_DAYS_SQL = f"""
SELECT dt, CAST(date_diff('day', CAST(dt AS DATE), DATE '2024-04-30') // 7 + 1 AS INTEGER) AS batch,
       n_rows
FROM ({ROWS_PER_DAY_SQL})
"""
