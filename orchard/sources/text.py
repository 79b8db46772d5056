"""Raw text files as rows of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def scan_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line (``value``) of a file, folder or glob.

    Lines end at a line feed; a carriage return just before it is dropped
    too, as with ``textFile``. Files are split across tasks by byte range.
    """
    return spark.read.text(path)


def scan_text_numbered(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines with their file and 1-based line number within that file.

    Lines end at a line feed only; one carriage return right before it is
    removed, any other carriage return stays part of the line.

    Big files are still read in parallel byte ranges. Each line gets a
    position within its split from ``monotonically_increasing_id`` (rows of
    a split are consecutive and in file order within a task), then the
    number of lines in the earlier splits of the same file is added. Only
    the small table of splits (one row per split) is aggregated and windowed
    per file, and joined back.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"),
                     F.monotonically_increasing_id().alias("row_id"),
                     F.regexp_replace("value", "\r\\z", "").alias("value")))
    splits = (lines.groupBy("file_path", "block_start")
              .agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    per_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("before", F.coalesce(F.sum("n").over(per_file), F.lit(0)))
    numbered = lines.join(offsets, ["file_path", "block_start"])
    return numbered.select("file_path",
                           (F.col("before") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
                           "value")
