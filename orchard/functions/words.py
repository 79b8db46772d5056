"""Tokens of a text line, split on single spaces the way ``String.split(" ")`` does.

Rules: the separator is the one character U+0020; pieces between separators
are tokens, in order; empty pieces before or between separators stay, but
empty pieces after the last non-empty one are dropped. An empty line gives
one empty token and a line of spaces gives none. Tabs, U+3000, no-break
spaces and carriage returns are ordinary characters.

``split`` alone keeps trailing empty pieces, so the line is first stripped
of trailing U+0020 only (Spark's ``rtrim`` trims nothing else), then split.
A non-empty line that is all spaces becomes empty after that and must give
no token rather than one, so it is mapped to an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import col


def tokens(line: Column) -> Column:
    """``array<string>`` of a line's tokens under the single-space rules."""
    stripped = F.rtrim(line)
    spaces_only = (line != F.lit("")) & (stripped == F.lit(""))
    return F.when(spaces_only, F.array().cast(T.ArrayType(T.StringType()))).otherwise(
        F.split(stripped, " ", -1))


def split_words(df: DataFrame, column: str = "value", keep: list[str] | None = None,
                word: str = "word", pos: str | None = "pos") -> DataFrame:
    """One row per token: the ``keep`` columns, the 1-based position and the token."""
    keep = list(keep or [])
    arr = tokens(col(column))
    if pos is None:
        return df.select(*[col(k) for k in keep], F.explode(arr).alias(word))
    exploded = df.select(*[col(k) for k in keep], F.posexplode(arr).alias("__pos", word))
    return exploded.select(*[col(k) for k in keep], (F.col("__pos") + 1).cast("int").alias(pos),
                           F.col(word))


def token_count(line: Column) -> Column:
    """Number of tokens of a line, without materialising them as rows."""
    return F.size(tokens(line)).cast("bigint")
