"""Streaming versions of the warehouse exports and counts.

Each source table is read as a file stream over its folder (new files
arriving there are picked up by later micro-batches). These jobs run the
stream with an ``availableNow`` trigger: everything present is processed,
then the query stops and the result is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.ranges import DayColumn, filter_time_range
from orchard.operators.fs import HadoopFS, join
from orchard.operators.shards import combine_schemas
from orchard.streaming.counts import read_changelog, running_counts, stream_word_count
from orchard.streaming.exports import read_stream_output, stream_daily_export, stream_shards
from orchard.warehouse.tables import (PAY_FLOW_SHARDS, WINDOW_END, WINDOW_START, export_root, read_table,
                                      table_path)


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A source table as a file stream; its schema is taken from the table as it is now."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(read_table(spark, tables_dir, name).schema)
    if HadoopFS(spark, path).is_file(path):  # a stream reads folders, so pick the one file in its folder
        path, file_name = path.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", file_name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_orders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trade_orders streamed into day folders by created; committed rows read back."""
    root = export_root(spark, "stream-orders-daily")
    q = stream_daily_export(read_stream(spark, tables_dir, "trade_orders"),
                            [("created", WINDOW_START, WINDOW_END)], root, "trade_orders_stream",
                            join(root, "_checkpoint"), schema=["order_id", "created"])
    q.awaitTermination()
    return read_stream_output(spark, root, "trade_orders_stream").select("order_id", "created", "dt")


def stream_pay_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three shard tables streamed, combined and appended into day and shard folders."""
    root = export_root(spark, "stream-pay-flows")
    statics = [(n, read_table(spark, tables_dir, n)) for n in PAY_FLOW_SHARDS]
    fields = combine_schemas(statics).fields
    streams = [(n, read_stream(spark, tables_dir, n)) for n in PAY_FLOW_SHARDS]
    q = stream_shards(streams, fields, ("pay_ts", WINDOW_START, WINDOW_END), root, "pay_flow_stream",
                      join(root, "_checkpoint"))
    q.awaitTermination()
    out = read_stream_output(spark, root, "pay_flow_stream", keys=("dt", "shard"))
    return out.select(*[f.name for f in fields], "dt", "shard")


def stream_review_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running token counts over review lines read as a stream; the final state."""
    root = export_root(spark, "stream-word-count")
    q = stream_word_count(read_stream(spark, tables_dir, "review_lines"), join(root, "changes"),
                          join(root, "_checkpoint"))
    q.awaitTermination()
    return read_changelog(spark, join(root, "changes"), ["word"], ["count"])


def stream_orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running row counts per created day over trade_orders read as a stream."""
    root = export_root(spark, "stream-daily-counts")
    src = read_stream(spark, tables_dir, "trade_orders")
    rows = filter_time_range(src, "created", WINDOW_START, WINDOW_END)
    q = running_counts(rows, DayColumn(rows, "created").label(), "dt", join(root, "changes"),
                       join(root, "_checkpoint"))
    q.awaitTermination()
    return read_changelog(spark, join(root, "changes"), ["dt"], ["count"]).select(
        "dt", F.col("count").alias("n_rows"))


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

STREAMED_ORDERS_SQL = """
SELECT order_id, created, strftime(created, '%Y-%m-%d') AS dt FROM trade_orders
WHERE created >= TIMESTAMP '2024-03-01' AND created < TIMESTAMP '2024-05-01'
"""

STREAMED_ROWS_PER_DAY_SQL = f"SELECT dt, COUNT(*) AS n_rows FROM ({STREAMED_ORDERS_SQL}) GROUP BY dt"
