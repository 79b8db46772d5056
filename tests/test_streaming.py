"""Streaming exports and running counts: restart from a checkpoint, no batch committed twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from orchard.streaming.exports import read_stream_output, stream_daily_export
from orchard.streaming.matching import without_repeats

SCHEMA = "id long, ts timestamp_ntz"


def land(spark, folder, rows, name):
    """Write a batch of rows as one new Parquet file in a watched folder."""
    staged = folder + "_staged_" + name
    spark.createDataFrame(rows, "id long, ts string").withColumn("ts", F.col("ts").cast("timestamp_ntz")) \
        .coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staged, part), os.path.join(folder, f"{name}.parquet"))


def test_stream_export_resumes_from_checkpoint(spark, scratch):
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/ckpt"
    first = [(1, "2024-03-01 10:00:00"), (1, "2024-03-01 10:00:00"), (2, None), (3, "2024-02-01 00:00:00")]
    second = [(4, "2024-03-01 23:59:59.999999"), (5, "2024-03-02 00:00:00")]

    def run():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        stream_daily_export(stream, [("ts", "2024-03-01", "2024-03-03")], scratch, "t",
                            checkpoint).awaitTermination()

    land(spark, landing, first, "a")
    run()
    land(spark, landing, second, "b")
    run()
    run()
    got = sorted((r.id, r.dt) for r in read_stream_output(spark, scratch, "t").collect())
    assert got == [(1, "2024-03-01"), (1, "2024-03-01"), (4, "2024-03-01"), (5, "2024-03-02")]


def test_tasks_gather_their_rows_of_a_day_into_few_files(spark, scratch):
    """Rows dealt out by id spread every day over all tasks; repeats and rows without id or time keep their rules."""
    days = [f"2024-03-{d:02d} 10:00:00" for d in range(1, 5)]
    land(spark, f"{scratch}/landing", [(i, days[i % 4]) for i in range(400)] * 2 + [(None, days[0])] * 2 + [(900, None)], "a")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/landing")
    once = without_repeats(stream.withColumn("delivered", F.lit("2024-03-05").cast("timestamp")), ["id"], "delivered", "2 days")
    stream_daily_export(once, [("ts", "2024-03-01", "2024-03-05")], scratch, "t", f"{scratch}/ckpt", schema=["id", "ts"],
                        tasks_per_file=4).awaitTermination()
    got = read_stream_output(spark, scratch, "t")
    assert sorted(((r.id, r.dt) for r in got.collect()), key=str) == sorted([(i, days[i % 4][:10]) for i in range(400)] + [(None, days[0][:10])], key=str)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len(got.inputFiles()) <= 4 * -(-tasks // 4)
