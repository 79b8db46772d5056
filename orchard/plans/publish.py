"""Daily exports for their readers: published by name, and with the data of some persons erased."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import col
from orchard.functions.ranges import parse_day
from orchard.operators.fs import HadoopFS, check_name, join
from orchard.operators.units import MARKER, Layout, count_units, read_units, write_units

_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def complete_days(spark: SparkSession, root: str, name: str, key: str = "dt") -> list[str]:
    """Days whose folder is named ``<key>=<yyyy-MM-dd>`` and holds a marker, in order."""
    fs = HadoopFS(spark, root)
    found = {path.rsplit("/", 2)[1].partition("=")[2] for path in fs.glob(join(root, name, f"{key}=*", MARKER))}
    days = []
    for day in sorted(d for d in found if _DAY.fullmatch(d)):
        try:
            days.append(parse_day(day).isoformat())
        except ValueError:  # such as a 30th of February
            continue
    return days


def publish_complete_days(spark: SparkSession, root: str, name: str, view: str, *, key: str = "dt", fmt: str = "orc") -> list[str]:
    """Make a daily export readable as ``view``, a name in the catalog, and return the days it shows.

    The view reads the export's files as they are, only those of complete days, with ``key`` as a date.
    Publishing again replaces it in one step: new complete days come in, and days that lost their
    marker go. An export without any complete day can't be published.
    """
    for part in view.split("."):
        check_name(part, "view name")
    check_name(key, "partition key")
    days = complete_days(spark, root, name, key)
    if not days:
        raise ValueError(f"{join(root, name)} has no complete day")
    folders = join(root, name, "{" + ",".join(f"{key}={d}" for d in days) + "}")
    if "`" in folders:
        raise ValueError(f"a published path can't hold backquotes: {folders}")
    quoted = ".".join(f"`{part}`" for part in view.split("."))
    spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT *, CAST(regexp_extract(_metadata.file_path, '/{key}=([^/]+)/[^/]+$', 1) AS DATE) AS `{key}` "
              f"FROM {fmt}.`{folders}`")
    return days


def erase_persons(spark: SparkSession, root: str, name: str, persons: DataFrame, person: str, columns: Sequence[str], *,
                  key: str = "dt", fmt: str = "orc") -> list[str]:
    """Set ``columns`` to null in all rows of an export that belong to ``persons``; returns the days rewritten.

    ``person`` names the column that tells whose row it is, in both. Only complete days that hold such
    rows are written again: beside the old folder, counted, exchanged for it and then marked, and the
    old files are deleted. Rows without a person stay as they are. If ``columns`` includes
    ``person``, doing it again finds nothing and changes nothing.
    """
    layout, target = Layout((key,)), join(root, name)
    units = [(day,) for day in complete_days(spark, root, name, key)]
    if not units:
        return []
    asked = persons.where(col(person).isNotNull()).select(col(person)).distinct()
    held = read_units(spark, target, layout, units, fmt=fmt).join(asked, person, "left_semi")
    days = sorted(r[0] for r in held.select(key).distinct().collect())
    if days:
        units = [(day,) for day in days]
        rows = read_units(spark, target, layout, units, fmt=fmt)
        mark = "__orchard_erased"
        marked = rows.join(asked.withColumn(mark, F.lit(True)), person, "left")
        kept = [F.when(F.col(mark).isNull(), col(c)).alias(c) if c in columns else col(c) for c in rows.columns]
        write_units(marked.select(*kept), target, layout, units, fmt=fmt, expected=count_units(spark, target, layout, units, fmt))
    return days
