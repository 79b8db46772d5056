"""Snapshot: copy listed tables, projected and widened, into one sealed ORC folder each.

Each pending table is one Spark job; jobs for different tables are
submitted from a small thread pool so the cluster works on several at once
(Spark schedules their tasks; the pool only submits). A table's folder is
written by Spark's committer, which creates ``_SUCCESS`` after the data, so a
folder without it is partial and is rebuilt on the next run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.columns import project_schema, schema_names, widen_ints
from orchard.operators.fs import MARKER, HadoopFS, check_name, join
from orchard.operators.units import write_sealed
from orchard.sources.tables import TableReader, catalog_reader

ALL_COLUMNS = object()


def plan_snapshot(tables: Sequence[tuple[str, str | None]], schemas: Mapping[str, object],
                  max_files: int, max_concurrent: int) -> list[tuple[str, list[str]]]:
    """Check a snapshot request before any write; return each table's column list.

    An unknown schema key, a repeated or unsafe table name or a bad setting
    raises here, so nothing is written for a malformed request.
    """
    if isinstance(max_files, bool) or not isinstance(max_files, int) or max_files < 0:
        raise ValueError(f"max_files must be 0 (no cap) or a positive integer: {max_files!r}")
    if not isinstance(max_concurrent, int) or max_concurrent < 1:
        raise ValueError(f"max_concurrent must be a positive integer: {max_concurrent!r}")
    names = [t for t, _ in tables]
    if len(set(names)) != len(names):
        raise ValueError(f"table listed twice: {names}")
    out = []
    for name, key in tables:
        check_name(name, "table name")
        if key is None:
            out.append((name, []))
            continue
        if key not in schemas:
            raise KeyError(f"unknown schema key {key!r} for table {name!r}")
        out.append((name, schema_names(schemas[key])))
    return out


def snapshot_tables(spark: SparkSession, tables: Sequence[tuple[str, str | None]],
                    schemas: Mapping[str, object], root: str, *, read: TableReader | None = None,
                    max_files: int = 0, max_concurrent: int = 8, on_error: str = "raise",
                    fmt: str = "orc", options: dict | None = None) -> DataFrame:
    """Copy each listed table into ``<root>/<listed name>/``, projected and widened.

    ``tables`` pairs a table name with a schema key (``None`` for all
    columns); ``schemas`` maps keys to a schema (names, ``StructType`` or DDL;
    empty means all columns). Complete folders are skipped and untouched,
    partial ones deleted and rebuilt. Returns ``table``, ``status``
    (``written``, ``rebuilt``, ``skipped`` or ``failed``), ``n_rows`` read
    back from the folder (null when skipped or failed) and ``error``.
    """
    if on_error not in ("raise", "continue"):
        raise ValueError(f"on_error must be 'raise' or 'continue': {on_error!r}")
    planned = plan_snapshot(tables, schemas, max_files, max_concurrent)
    read = read or catalog_reader(spark)
    fs = HadoopFS(spark, root)
    status: dict[str, str] = {}
    errors: dict[str, str] = {}
    todo = []
    for name, names in planned:
        leaf = join(root, name)
        if fs.exists(join(leaf, MARKER)):
            status[name] = "skipped"
        else:
            status[name] = "rebuilt" if fs.exists(leaf) else "written"
            todo.append((name, names, leaf))

    def copy(item):
        name, names, leaf = item
        df = widen_ints(project_schema(read(name), names))
        write_sealed(df, leaf, max_files=max_files, fmt=fmt, options=options)

    if todo:
        with ThreadPoolExecutor(max_workers=min(max_concurrent, len(todo))) as pool:
            futures = {item[0]: pool.submit(copy, item) for item in todo}
        for name, fut in futures.items():
            exc = fut.exception()
            if exc is not None:
                if on_error == "raise":
                    raise exc
                status[name] = "failed"
                errors[name] = f"{type(exc).__name__}: {str(exc).splitlines()[0] if str(exc) else ''}"
    report = spark.createDataFrame([(n, status[n], errors.get(n)) for n, _ in planned],
                                   "table string, status string, error string")
    done = [(n, leaf) for n, _, leaf in todo if n not in errors]
    if not done:
        return report.select("table", "status", F.lit(None).cast("bigint").alias("n_rows"), "error")
    counts = None
    for n, leaf in done:
        part = spark.read.format(fmt).load(leaf).agg(F.count(F.lit(1)).alias("n")).withColumn(
            "table", F.lit(n))
        counts = part if counts is None else counts.union(part)
    return (report.join(F.broadcast(counts), "table", "left")
            .select("table", "status", "n", "error").withColumnRenamed("n", "n_rows"))
