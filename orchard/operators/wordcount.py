"""Word counts over text lines, and what is derived from them.

Counting is ``explode`` plus ``groupBy().count()``: the hash aggregate is
partial on the map side, so even a token that makes up a third of all text
is pre-summed in every task and crosses the shuffle as one row per task.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from orchard.functions.columns import col
from orchard.functions.words import split_words, token_count
from orchard.operators.fs import MARKER, HadoopFS, join


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word`` and ``count``: occurrences of each token over all lines."""
    words = split_words(lines, column, pos=None)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by(lines: DataFrame, group: str, column: str = "value") -> DataFrame:
    """Token counts per value of ``group`` (for example per source file)."""
    words = split_words(lines, column, keep=[group], pos=None)
    return words.groupBy(col(group).alias(group), "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, n: int = 20, column: str = "value",
              include_empty: bool = False) -> DataFrame:
    """The ``n`` most frequent tokens: ``rank``, ``word``, ``count``.

    Ordered by count descending, then by the token in code-point order (Spark
    compares strings as UTF-8 bytes, which orders them by code point). The
    ``limit`` after ``orderBy`` plans as a distributed top-k: each partition
    keeps its best ``n`` and only those meet in one task.
    """
    counts = word_count(lines, column)
    if not include_empty:
        counts = counts.where(F.col("word") != "")
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("count"), F.asc("word"))).cast("int"))
    return ranked.select("rank", "word", "count")


def text_totals(lines: DataFrame, column: str = "value") -> DataFrame:
    """``n_lines``, ``n_tokens`` and ``n_distinct`` tokens, the empty token included.

    Two single-row aggregates (a narrow scan sum, and the distinct count of
    the word-count aggregate) folded into one row with ``max``.
    """
    none = F.lit(None).cast("bigint")
    totals = lines.agg(F.count(F.lit(1)).alias("n_lines"),
                       F.coalesce(F.sum(token_count(col(column))), F.lit(0)).cast("bigint").alias("n_tokens"))
    distinct = word_count(lines, column).agg(F.count(F.lit(1)).alias("n_distinct"))
    both = totals.select("n_lines", "n_tokens", none.alias("n_distinct")).union(
        distinct.select(none.alias("n_lines"), none.alias("n_tokens"), "n_distinct"))
    return both.agg(F.max("n_lines").alias("n_lines"), F.max("n_tokens").alias("n_tokens"),
                    F.max("n_distinct").alias("n_distinct"))


def heavy_hitters(lines: DataFrame, support: float, error: float, column: str = "value") -> DataFrame:
    """Tokens whose share of all tokens may reach ``support``, with approximate counts.

    One pass with Spark's frequent-items sketch, which tracks enough items to
    keep counts within ``error`` of all tokens. Reporting estimates of at
    least ``(support - error)`` of all tokens therefore includes every token
    with a true share of ``support`` or more. No more than
    ``1 / (support - error)`` tokens can have such a share.
    """
    if not (0 < error < support <= 1):
        raise ValueError("need 0 < error < support <= 1")
    least = support - error
    tracked = min(1_000_000, math.ceil(20 / error))
    most = min(tracked, math.ceil(1 / least) + 1)
    found = split_words(lines, column, pos=None).agg(
        F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(tracked)).alias("top"),
        F.count("word").alias("total"))
    top = found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(least) * F.col("total"))
    return top.select(F.col("t.item").alias("word"), F.col("t.count").alias("approx_count"))


def write_text_pairs(counts: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write ``(word,count)`` lines as text, no escaping, into a new folder.

    Spark's committer places ``_SUCCESS`` after the files; the folder must
    not exist yet.
    """
    fs = HadoopFS(counts.sparkSession, path)
    if fs.exists(path):
        raise FileExistsError(path)
    line = F.concat(F.lit("("), col(word), F.lit(","), col(count).cast("string"), F.lit(")"))
    counts.select(line.alias("value")).write.text(path)
    if not fs.exists(join(path, MARKER)):
        fs.touch(join(path, MARKER))


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of a text folder, split on line feeds only (carriage returns kept)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


__all__ = ["word_count", "word_count_by", "top_words", "text_totals", "heavy_hitters",
           "write_text_pairs", "read_text_lines"]
