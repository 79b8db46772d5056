"""Sharded daily export: many shard tables, one range, one sealed folder per day and shard.

Shards are resolved and checked one by one (a missing table or a type
conflict fails only that shard when ``on_error="continue"``), then all
pending (day, shard) units of all good shards go out in one partitioned
write. If that write fails as a whole and errors are tolerated, it is
redone shard by shard so one bad shard cannot block the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import col, schema_names, widen_ints
from orchard.functions.ranges import DayRange, assign_day, day_text
from orchard.operators.fs import check_name, join
from orchard.operators.shards import align, combine_schemas
from orchard.operators.units import Layout, count_units, read_units, unit_states, write_units
from orchard.sources.tables import TableReader, catalog_reader

_TMP_KEY = "__orchard_unit_day"


def export_shards_daily(spark: SparkSession, tables: Sequence[str], time_range, root: str, name: str,
                        *, read: TableReader | None = None, schema=None, key: str = "dt", shard_key: str = "shard", layout: str = "keyed",
                        max_files: int = 0, on_error: str = "raise", time_zone: str | None = None,
                        fmt: str = "orc", options: dict | None = None) -> DataFrame:
    """Consolidate shard tables into ``<root>/<name>/<key>=<day>/<shard>/`` units.

    ``layout="keyed"`` names shard folders ``shard=<name>``; ``"bare"`` uses
    the bare listed name. Returns one row per requested day and listed shard:
    ``dt``, ``shard``, ``status`` (``skipped``, ``rebuilt``, ``written`` or
    ``failed``), ``n_rows`` read back (null when skipped or failed) and
    ``error`` (why a shard failed). Tables are resolved with ``read``, by
    default through the session catalog. ``schema`` lists the columns to keep,
    for all shards or, as a dict, for each; it need not hold the time column,
    and a column that a shard lacks is null there.
    """
    read = read or catalog_reader(spark)
    if on_error not in ("raise", "continue"):
        raise ValueError(f"on_error must be 'raise' or 'continue': {on_error!r}")
    check_name(name, "target name")
    check_name(key, "partition key")
    check_name(shard_key, "shard column")
    if key == shard_key:
        raise ValueError("partition key and shard column must differ")
    if isinstance(max_files, bool) or not isinstance(max_files, int) or max_files < 0:
        raise ValueError(f"max_files must be 0 (no cap) or a positive integer: {max_files!r}")
    tables = list(tables)
    if not tables:
        raise ValueError("no shard tables given")
    if len(set(tables)) != len(tables):
        raise ValueError(f"shard listed twice: {tables}")
    for t in tables:
        check_name(t, "shard name")
    r = time_range if isinstance(time_range, DayRange) else DayRange.of(*time_range)
    lay = Layout((key, shard_key), layout)
    target = join(root, name)

    lists = {t: schema_names(schema.get(t) if isinstance(schema, dict) else schema) for t in tables}
    errors: dict[str, str] = {}
    sources: dict[str, DataFrame] = {}
    resolved: list[tuple[str, DataFrame]] = []
    for t in tables:
        try:
            df = sources[t] = read(t)
            if r.column not in df.columns:  # resolves the table, so a missing one fails here
                raise ValueError(f"range column {r.column!r} not in shard {t!r}")
            resolved.append((t, df.select(*[col(n) for n in lists[t] or df.columns if n in df.columns])))
        except Exception as exc:
            if on_error == "raise":
                raise
            errors[t] = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
    unknown = {n for names in lists.values() for n in names} - {c for df in sources.values() for c in df.columns}
    if unknown and not errors:
        raise ValueError(f"columns in no shard: {sorted(unknown)}")
    combined = combine_schemas(resolved)
    listed = list(dict.fromkeys(n for names in lists.values() for n in names))
    combined.fields.sort(key=lambda f: listed.index(f.name) if f.name in listed else len(listed))
    for t, exc in combined.conflicts.items():
        if on_error == "raise":
            raise exc
        errors[t] = f"ShardConflict: {exc}"
    clash = {key, shard_key} & {f.name for f in combined.fields}
    if clash:
        raise ValueError(f"unit columns {sorted(clash)} clash with source columns")

    days = r.days()
    units = [(day_text(d), t) for d in days for t in tables]
    states = {s.values: s for s in unit_states(spark, target, lay, units)}
    good = [(t, df) for t, df in combined.accepted]
    pending = {t: [d for d in days if states[(day_text(d), t)].state != "complete"] for t, _ in good}

    def rows_of(t: str, df: DataFrame) -> DataFrame:
        labelled = assign_day(sources[t], [r], key=_TMP_KEY, days=pending[t], time_zone=time_zone)
        labelled = widen_ints(labelled.select(*[col(c) for c in df.columns], _TMP_KEY))
        return (align(labelled, combined.fields + [labelled.schema[_TMP_KEY]])
                .withColumnRenamed(_TMP_KEY, key).withColumn(shard_key, F.lit(t)))

    todo = [(t, df) for t, df in good if pending[t]]
    if todo:
        def write(batch):
            parts = [rows_of(t, df) for t, df in batch]
            rows = parts[0]
            for p in parts[1:]:
                rows = rows.union(p)
            write_units(rows, target, lay, [(day_text(d), t) for t, _ in batch for d in pending[t]],
                        max_files=max_files, fmt=fmt, options=options)
        try:
            write(todo)
        except Exception:
            if on_error == "raise":
                raise
            for t, df in todo:
                own = unit_states(spark, target, lay, [(day_text(d), t) for d in pending[t]])
                pending[t] = [d for d, s in zip(pending[t], own) if s.state != "complete"]  # some were sealed
                try:
                    write([(t, df)])
                except Exception as exc:
                    errors[t] = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"

    report_rows = []
    for d in days:
        for t in tables:
            if t in errors:
                report_rows.append((day_text(d), t, "failed", errors[t]))
                continue
            s = states[(day_text(d), t)].state
            status = {"complete": "skipped", "partial": "rebuilt", "absent": "written"}[s]
            report_rows.append((day_text(d), t, status, None))
    report = spark.createDataFrame(report_rows, "dt string, shard string, status string, error string")
    written = [(day_text(d), t) for t, _ in todo if t not in errors for d in pending[t]]
    if not written:
        return report.select("dt", "shard", "status", F.lit(None).cast("bigint").alias("n_rows"), "error")
    counts = count_units(spark, target, lay, written, fmt)
    counts = spark.createDataFrame([(*u, n) for u, n in counts.items()], "dt string, shard string, n bigint")
    n_rows = (F.when(F.col("status").isin("skipped", "failed"), F.lit(None).cast("bigint"))
              .otherwise(F.coalesce("n", F.lit(0).cast("bigint"))))
    return (report.join(F.broadcast(counts), ["dt", "shard"], "left")
            .select("dt", "shard", "status", n_rows.alias("n_rows"), "error"))


def read_shards_daily(spark: SparkSession, root: str, name: str, days: Sequence, shards: Sequence[str], *,
                      key: str = "dt", shard_key: str = "shard", layout: str = "keyed",
                      fmt: str = "orc") -> DataFrame:
    """Rows stored in the given (day, shard) units, with day and shard as text columns."""
    from orchard.functions.ranges import parse_day
    units = [(day_text(parse_day(d)), s) for d in days for s in shards]
    return read_units(spark, join(root, name), Layout((key, shard_key), layout), units, fmt=fmt)
