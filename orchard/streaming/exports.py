"""Continuous exports with Structured Streaming.

Rows are labelled with their day exactly as in the batch export and
appended to day folders by Spark's file sink. The sink records every
committed file in ``_spark_metadata`` together with the checkpointed
offsets, so a micro-batch is committed exactly once even if it is retried
or the query restarts; readers of the folder see only committed files.
Late rows simply land in their own (earlier) day folder; streaming day
folders are never sealed with ``_SUCCESS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orchard.functions.columns import col, project_schema, widen_ints
from orchard.functions.ranges import assign_day
from orchard.operators.fs import check_name, join
from orchard.operators.shards import align

_TMP_KEY = "__orchard_unit_day"


def start_query(rows: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str],
                trigger: dict | None = None, fmt: str = "orc", name: str | None = None) -> StreamingQuery:
    writer = (rows.writeStream.format(fmt).outputMode("append").partitionBy(*partition_by)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def stream_daily_export(stream: DataFrame, ranges, root: str, name: str, checkpoint: str, *,
                        schema=None, key: str = "dt", overlap: str = "any",
                        time_zone: str | None = None, trigger: dict | None = None,
                        fmt: str = "orc", tasks_per_file: int = 1) -> StreamingQuery:
    """Append a streaming source into ``<root>/<name>/<key>=<day>/`` folders.

    Returns the started query; with the default ``availableNow`` trigger it
    processes what is available and stops.

    Each task writes a file for every day it has rows of. Where tasks hold rows of many
    days, as after a step that deals rows out by key, ``tasks_per_file`` saves small files:
    that many tasks shuffle what they have of a day into one file. A large day still gets
    a file for each such group of tasks, so the more tasks there are, the more share it.
    """
    check_name(name, "target name")
    check_name(key, "partition key")
    labelled = assign_day(stream, ranges, key=_TMP_KEY, overlap=overlap, time_zone=time_zone)
    names = [n for n in project_schema(stream, schema).columns]
    if key in names:
        raise ValueError(f"partition key {key!r} clashes with a projected column")
    rows = widen_ints(labelled.select(*[col(n) for n in names], col(_TMP_KEY)), names)
    rows = rows.withColumnRenamed(_TMP_KEY, key)
    if tasks_per_file > 1:
        rows = rows.repartition(col(key), F.floor(F.spark_partition_id() / tasks_per_file))
    return start_query(rows, join(root, name), checkpoint, [key], trigger, fmt)


def stream_shards(streams: Sequence[tuple[str, DataFrame]], fields: Sequence[T.StructField],
                  time_range, root: str, name: str, checkpoint: str, *, key: str = "dt",
                  shard_key: str = "shard", trigger: dict | None = None, time_zone: str | None = None,
                  fmt: str = "orc") -> StreamingQuery:
    """Several shard streams, widened and aligned to ``fields``, appended into day and shard folders.

    One query over the union of the shard streams, so there is one
    checkpoint and each micro-batch (covering all shards) commits once.
    """
    check_name(name, "target name")
    parts = []
    for shard, df in streams:
        labelled = assign_day(widen_ints(df), [time_range], key=_TMP_KEY, time_zone=time_zone)
        parts.append(align(labelled, list(fields) + [labelled.schema[_TMP_KEY]])
                     .withColumnRenamed(_TMP_KEY, key).withColumn(shard_key, F.lit(shard)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.union(p)
    return start_query(rows, join(root, name), checkpoint, [key, shard_key], trigger, fmt)


def read_stream_output(spark: SparkSession, root: str, name: str, fmt: str = "orc",
                       keys: Sequence[str] = ("dt",)) -> DataFrame:
    """Committed rows of a streaming export, partition values as text."""
    df = spark.read.format(fmt).load(join(root, name))
    return df.withColumns({k: F.col(k).cast("string") for k in keys if k in df.columns})
