"""Unit states from a file inventory: a table of file paths under an export root.

Listing a big export folder file by file is slow on object stores, and many
teams already keep an inventory (a table of paths, sizes and times). These
functions derive unit completion from such a table with Spark: the
inventory is reduced to one row per unit folder before anything is joined,
so its size never reaches the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import col
from orchard.operators.fs import MARKER
from orchard.operators.units import Layout


def unit_folders(listing: DataFrame, prefix: str, layout: Layout, path_col: str = "path") -> DataFrame:
    """One row per unit folder found under ``prefix``: its unit values and ``complete``.

    A folder is complete iff it holds a file named exactly ``_SUCCESS``
    directly inside it; case matters. Paths that do not sit inside a unit
    folder of the layout are ignored.
    """
    base = prefix.rstrip("/") + "/"
    levels = [f"{re.escape(k)}=([^/]+)" for k in layout.keys]
    if layout.style == "bare":
        levels[-1] = "([^/]+)"
    pattern = "^" + re.escape(base) + "/".join(levels) + "/(.+)$"
    p = col(path_col)
    n = len(layout.keys)
    inside = listing.where(p.rlike(pattern)).select(
        *[F.regexp_extract(p, pattern, i + 1).alias(k) for i, k in enumerate(layout.keys)],
        F.regexp_extract(p, pattern, n + 1).alias("__rest"))
    return inside.groupBy(*layout.keys).agg(
        F.max(F.col("__rest") == F.lit(MARKER)).alias("complete"))


def unit_states_from_listing(spark: SparkSession, listing: DataFrame, prefix: str, layout: Layout,
                             units: Sequence[Sequence[str]], path_col: str = "path") -> DataFrame:
    """``complete``, ``partial`` or ``absent`` for each requested unit, from an inventory."""
    requested = spark.createDataFrame([tuple(u) for u in units],
                                      ", ".join(f"`{k}` string" for k in layout.keys))
    found = unit_folders(listing, prefix, layout, path_col)
    state = (F.when(F.col("complete"), F.lit("complete"))
             .when(F.col("complete").isNotNull(), F.lit("partial"))
             .otherwise(F.lit("absent")))
    return requested.join(found, list(layout.keys), "left").select(*layout.keys, state.alias("state"))
