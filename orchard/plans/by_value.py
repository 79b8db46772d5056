"""Export with one folder for each value of a column, in files of similar size."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.columns import col, project_schema
from orchard.operators.fs import MARKER, HadoopFS, check_name, join
from orchard.operators.placement import split_evenly
from orchard.operators.units import NO_ROOT_MARKER, Layout, count_units, read_units, unit_files, write_units

#: What Spark calls the folder of rows whose value is null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def export_by_value(source: DataFrame, root: str, name: str, key: str, *, schema=None, file_bytes: int | None = None,
                    share: float = 0.01, fmt: str = "orc", options: dict | None = None) -> DataFrame:
    """Write ``source`` to ``<root>/<name>/<key>=<value>/``, one complete folder for each value of ``key``.

    Files get about ``file_bytes``, or ``share`` of all bytes, and no value's rows are cut into smaller
    ones than needed. All rows are written once; then the folders' bytes are measured, and
    only those that need another number of files are written again. Each folder is marked complete
    when its files are final. The target must not exist.

    Returns each data file: ``key`` as text, ``file``, ``n_rows`` and ``size_bytes``.
    """
    check_name(name, "target name")
    if not 0 < share <= 1 or (file_bytes is not None and file_bytes < 1):
        raise ValueError("share must be in (0, 1] and file_bytes positive")
    spark, target, layout = source.sparkSession, join(root, name), Layout((key,))
    names = [c for c in project_schema(source, schema).columns if c != key]
    rows = source.select(*[col(c) for c in names], F.coalesce(col(key).cast("string"), F.lit(NULL_FOLDER)).alias(key))
    rows.hint("rebalance", key).write.format(fmt).options(**{**(options or {}), **NO_ROOT_MARKER}).partitionBy(key).save(target)

    fs, sizes = HadoopFS(spark, target), defaultdict(list)
    for folder in fs.glob(join(target, f"{key}=*")):
        value = folder.rsplit("=", 1)[1]
        layout.segments((value,))
        sizes[value] = [f.size for f in fs.list_files(folder) if f.path.endswith(f".{fmt}")]
    goal = file_bytes or max(1, int(share * sum(map(sum, sizes.values()))))
    wanted = {value: 1 if sum(own) <= 1.5 * goal else -(-sum(own) // goal) for value, own in sizes.items()}
    again = {value: n for value, n in wanted.items() if n != len(sizes[value])}
    if again:
        units = [(value,) for value in sorted(again)]
        staged = read_units(spark, target, layout, units, fmt=fmt)
        write_units(split_evenly(staged, key, again), target, layout, units, max_files=None, fmt=fmt, options=options,
                    expected=count_units(spark, target, layout, units, fmt))
    for value in sizes.keys() - again.keys():
        fs.touch(join(layout.leaf(target, (value,)), MARKER))
    return unit_files(spark, target, layout, [(value,) for value in sorted(sizes)], fmt)
