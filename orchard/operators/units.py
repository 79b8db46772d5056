"""Output units: leaf folders that are absent, partial or complete.

A unit is the leaf folder for one combination of partition values, for
example one day (``dt=2024-03-05/``) or one day and shard
(``dt=2024-03-05/shard=db.pay_flow_1/``). It is complete when it holds a file
named exactly ``_SUCCESS``, partial when it exists without one, and absent
otherwise. A complete unit is never rewritten.

Writing many units is one Spark job, not one job per unit. Units that are not
complete yet are written in place:

1. a partial unit's folder is moved aside, so no stale file can survive;
2. the rows of all units are written straight to their leaves, where Spark's
   commit puts them for good, which matters on object stores, where moving a
   file means copying it; a unit that got no rows receives a schema-only file
   so it stays readable;
3. ``_SUCCESS`` is created in each leaf, as the last step for that unit. A
   marker vouches only for its own unit, so a crash part-way leaves some units
   sealed and the rest unsealed, which the next run rebuilds.

Complete units that are replaced, and bare layouts, which Spark can't write, go
through a hidden staging folder under the target: there the new rows are ready,
and counted, before each leaf is exchanged. It starts with ``_``, so readers of
the target skip it while it exists.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import col
from orchard.operators.fs import MARKER, HadoopFS, check_name, is_data_file, join

_SAFE_VALUE = re.compile(r"^[A-Za-z0-9_.\-]+$")
NO_ROOT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class Layout:
    """How unit columns map to folders.

    ``keyed``: every level is ``name=value`` (what Spark's ``partitionBy``
    writes and its readers discover). ``bare``: the last level is the bare
    value, for example ``dt=2024-03-05/db.pay_flow_1/``.
    """

    keys: tuple[str, ...]
    style: str = "keyed"

    def __post_init__(self):
        if self.style not in ("keyed", "bare"):
            raise ValueError(f"layout must be 'keyed' or 'bare': {self.style!r}")
        if not self.keys:
            raise ValueError("a layout needs at least one unit column")
        for k in self.keys:
            check_name(k, "unit column")

    def segments(self, values: Sequence[str]) -> list[str]:
        if len(values) != len(self.keys):
            raise ValueError(f"unit {values!r} does not match columns {self.keys!r}")
        for v in values:
            if not isinstance(v, str) or not _SAFE_VALUE.match(v) or v in (".", ".."):
                raise ValueError(f"unit value not usable as a folder name: {v!r}")
        segs = [f"{k}={v}" for k, v in zip(self.keys, values)]
        if self.style == "bare":
            segs[-1] = values[-1]
        return segs

    def leaf(self, root: str, values: Sequence[str]) -> str:
        return join(root, *self.segments(values))

    def path_pattern(self) -> str:
        """Regex over a file path that captures the unit values of its leaf."""
        parts = [f"/{re.escape(k)}=([^/]+)" for k in self.keys]
        if self.style == "bare":
            parts[-1] = "/([^/]+)"
        return "".join(parts) + "/[^/]+$"


@dataclass(frozen=True)
class UnitState:
    values: tuple[str, ...]
    leaf: str
    state: str  # "complete", "partial" or "absent"


def _relative(fs: HadoopFS, root: str, paths: list[str]) -> set[str]:
    base = fs.qualify(root).rstrip("/") + "/"
    return {p[len(base):] for p in paths if p.startswith(base)}


def _aside(root: str, layout: Layout, values: Sequence[str]) -> str:
    """Where a unit's former folder waits while the new one is put in place."""
    return join(root, "_replaced", *layout.segments(values))


def unit_states(spark: SparkSession, root: str, layout: Layout,
                units: Sequence[Sequence[str]]) -> list[UnitState]:
    """State of each requested unit; other units are not listed.

    A unit whose replacement was cut short gets its former folder back.
    """
    fs = HadoopFS(spark, root)
    replacing = fs.exists(join(root, "_replaced"))

    def state(values: Sequence[str]) -> UnitState:
        leaf = layout.leaf(root, values)
        if replacing and fs.exists(_aside(root, layout, values)) and not fs.exists(join(leaf, MARKER)):
            fs.delete(leaf)
            fs.rename(_aside(root, layout, values), leaf)
        found = "complete" if fs.exists(join(leaf, MARKER)) else "partial" if fs.exists(leaf) else "absent"
        return UnitState(tuple(values), leaf, found)

    return _run_all(state, units)


def hashable_columns(df: DataFrame, without: Sequence[str] = ()) -> list[Column]:
    """The columns of ``df`` that can be hashed: all but ``without`` and those with maps."""
    return [col(f.name) for f in df.schema.fields if f.name not in without and not _has_map(f.dataType)]


def cap_files(df: DataFrame, keys: Sequence[str], max_files: int | None) -> DataFrame:
    """Shape rows so each unit is written by at most ``max_files`` tasks.

    Rows are hash-partitioned by the unit columns plus a salt in
    ``[0, max_files)`` taken from a hash of the row, so a unit reaches at most
    ``max_files`` tasks and therefore at most that many files. The salt is
    deterministic, which keeps task retries exact. Map columns cannot be
    hashed and are left out of it.

    With no cap (0), rows are rebalanced by unit: adaptive execution then
    splits large units into several files of the advisory size and packs
    small ones, instead of every input task writing a file per unit. With
    None, the rows are already dealt out to their tasks and stay there.
    """
    if max_files is None:
        return df
    if isinstance(max_files, bool) or not isinstance(max_files, int):
        raise TypeError("max_files must be an integer")
    if max_files < 0:
        raise ValueError(f"max_files must be 0 (no cap) or positive: {max_files}")
    key_cols = [col(k) for k in keys]
    if max_files == 0:
        return df.hint("rebalance", *keys)
    if max_files == 1:
        return df.repartition(*key_cols)
    hashable = hashable_columns(df, keys)
    salt = F.pmod(F.xxhash64(*hashable), F.lit(max_files)) if hashable else F.lit(0)
    return df.repartition(*key_cols, salt)


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def _schema_only_file(spark: SparkSession, schema: T.StructType, folder: str, fmt: str,
                      options: dict) -> str:
    """Write an empty frame once and return the path of its single data file."""
    (spark.createDataFrame([], schema).coalesce(1).write.format(fmt)
     .options(**{**options, **NO_ROOT_MARKER}).save(folder))
    fs = HadoopFS(spark, folder)
    files = [e.path for e in fs.list_dir(folder) if not e.is_dir and is_data_file(e.path)]
    if len(files) != 1:
        raise OSError(f"expected one schema-only file in {folder}, found {len(files)}")
    return files[0]


def write_units(df: DataFrame, root: str, layout: Layout, units: Sequence[Sequence[str]], *,
                max_files: int | None = 0, fmt: str = "orc", options: dict | None = None,
                expected: dict[tuple[str, ...], int] | None = None) -> None:
    """Write the rows of ``units`` and seal each unit with ``_SUCCESS``.

    ``df`` must carry the unit columns as strings; they become folder names
    and are not stored in the data files. The caller passes only pending
    units; an existing leaf of a passed unit is replaced as a whole. It is
    moved aside first and deleted once the new one is sealed; on an error it
    comes back. With ``expected`` row counts per unit, nothing is replaced
    unless the new files hold exactly these.
    """
    units = [tuple(u) for u in units]
    if not units:
        return
    keys = list(layout.keys)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"rows lack unit columns {missing}")
    for u in units:
        layout.segments(u)
    spark = df.sparkSession
    opts = dict(options or {})
    fs = HadoopFS(spark, root)
    fs.mkdirs(root)
    if layout.style == "keyed" and expected is None and not any(_run_all(lambda u: fs.exists(join(layout.leaf(root, u), MARKER)), units)):
        _write_in_place(df, root, layout, units, max_files, fmt, opts)
        return
    staging = fs.new_hidden_dir(root, "staging")
    data_schema = T.StructType([f for f in df.schema.fields if f.name not in keys])
    try:
        (cap_files(df, keys, max_files).write.format(fmt)
         .options(**{**opts, **NO_ROOT_MARKER})
         .partitionBy(*keys).save(staging))
        depth = ["*"] * len(keys)
        staged = _relative(fs, staging, fs.glob(join(staging, *depth)))
        if expected is not None:
            present = [u for u in units if "/".join(f"{k}={v}" for k, v in zip(keys, u)) in staged]
            new = count_units(spark, staging, Layout(layout.keys), present, fmt)
            if any(new.get(u, 0) != expected.get(u, 0) for u in units):
                raise OSError(f"rows written to {staging} differ from those expected")
        plan = []
        for values in units:
            staged_rel = "/".join(f"{k}={v}" for k, v in zip(keys, values))
            plan.append((values, staged_rel if staged_rel in staged else None))
        empty_file = None
        if any(src is None for _, src in plan):
            empty_file = _schema_only_file(spark, data_schema, join(staging, "_empty"), fmt, opts)

        def place(item):
            values, src = item
            leaf, aside = layout.leaf(root, values), _aside(root, layout, values)
            if fs.exists(leaf):
                fs.delete(aside)
                fs.rename(leaf, aside)
            try:
                if src is not None:
                    fs.rename(join(staging, src), leaf)
                else:
                    fs.mkdirs(leaf)
                    fs.copy(empty_file, join(leaf, "part-00000-empty." + fmt))
                fs.touch(join(leaf, MARKER))
            except BaseException:
                if fs.exists(aside):
                    fs.delete(leaf)
                    fs.rename(aside, leaf)
                raise
            fs.delete(aside)

        _run_all(place, plan)
    finally:
        fs.delete(staging)


def _write_in_place(df: DataFrame, root: str, layout: Layout, units: list[tuple[str, ...]], max_files: int | None,
                    fmt: str, options: dict) -> None:
    """Write units that are not complete to their leaves and seal them; see the top of this module."""
    spark, keys = df.sparkSession, list(layout.keys)
    fs, empty = HadoopFS(spark, root), None
    leaf, aside = (lambda u: layout.leaf(root, u)), (lambda u: _aside(root, layout, u))
    wanted = spark.createDataFrame(units, ", ".join(f"`{k}` string" for k in keys))
    schema = T.StructType([f for f in df.schema.fields if f.name not in keys])

    def set_aside(u):
        if fs.exists(leaf(u)):
            fs.delete(aside(u))
            fs.rename(leaf(u), aside(u))

    def seal(u):
        if not fs.exists(leaf(u)):
            fs.mkdirs(leaf(u))
            fs.copy(empty, join(leaf(u), "part-00000-empty." + fmt))
        fs.touch(join(leaf(u), MARKER))
        fs.delete(aside(u))

    def restore(u):
        if not fs.exists(join(leaf(u), MARKER)):
            fs.delete(leaf(u))
            if fs.exists(aside(u)):
                fs.rename(aside(u), leaf(u))

    scratch = fs.new_hidden_dir(root, "empty")
    try:
        _run_all(set_aside, units)
        # rows of other units must not get into folders that are complete
        rows = df.join(F.broadcast(wanted), keys, "left_semi")
        (cap_files(rows, keys, max_files).write.format(fmt).mode("append")
         .options(**{**options, **NO_ROOT_MARKER}).partitionBy(*keys).save(root))
        if not all(_run_all(lambda u: fs.exists(leaf(u)), units)):
            empty = _schema_only_file(spark, schema, scratch, fmt, options)
        _run_all(seal, units)
    except BaseException:
        _run_all(restore, units)
        raise
    finally:
        fs.delete(scratch)


def _run_all(fn, items, threads: int = 32) -> list:
    """Apply a metadata operation to every item from a few threads; re-raise the first error.

    Such operations are independent per unit, and on object stores each is a
    round trip, so they are issued concurrently. All items of one call finish
    before the caller moves on.
    """
    items = list(items)
    if not items:
        return []
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return [done.result() for done in [pool.submit(fn, it) for it in items]]


def read_units(spark: SparkSession, root: str, layout: Layout, units: Sequence[Sequence[str]],
               schema: T.StructType | None = None, fmt: str = "orc") -> DataFrame:
    """Rows stored in the given unit folders, with the unit values as string columns.

    Only the named leaves are listed and read, so other folders under the root
    (stray, malformed or in-progress ones) are never touched. Unit values are
    taken from each file's path, which works for both layouts.
    """
    leaves = [layout.leaf(root, u) for u in units]
    keys = list(layout.keys)
    if not leaves:
        if schema is None:
            raise ValueError("no units to read and no schema given")
        fields = [f for f in schema.fields if f.name not in keys]
        fields += [T.StructField(k, T.StringType()) for k in keys]
        return spark.createDataFrame([], T.StructType(fields))
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(T.StructType([f for f in schema.fields if f.name not in keys]))
    df = reader.load(leaves)
    pattern = layout.path_pattern()
    path = F.col("_metadata.file_path")
    return df.withColumns({k: F.regexp_extract(path, pattern, i + 1) for i, k in enumerate(keys)})


def count_units(spark: SparkSession, root: str, layout: Layout, units: Sequence[Sequence[str]],
                fmt: str = "orc") -> dict[tuple[str, ...], int]:
    """Rows stored in each of the given unit folders. Rows are counted per file, so only paths are parsed."""
    if not units:
        return {}
    files = (spark.read.format(fmt).load([layout.leaf(root, u) for u in units])
             .groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("n")))
    values = [F.regexp_extract("path", layout.path_pattern(), i + 1).alias(f"k{i}") for i in range(len(layout.keys))]
    return {tuple(r)[:-1]: r.n for r in files.groupBy(*values).agg(F.sum("n").alias("n")).collect()}


def unit_files(spark: SparkSession, root: str, layout: Layout, units: Sequence[Sequence[str]],
               fmt: str = "orc") -> DataFrame:
    """Data files with rows in the given units: unit values, ``file`` (name), ``n_rows`` and ``size_bytes``."""
    keys = list(layout.keys)
    if not units:
        return spark.createDataFrame([], ", ".join(f"`{k}` string" for k in keys) + ", file string, n_rows bigint, size_bytes bigint")
    meta = [F.col(f"_metadata.{c}").alias(c) for c in ("file_path", "file_name", "file_size")]
    files = (spark.read.format(fmt).load([layout.leaf(root, u) for u in units])
             .groupBy(*meta).agg(F.count(F.lit(1)).alias("n_rows")))
    values = [F.regexp_extract("file_path", layout.path_pattern(), i + 1).alias(k) for i, k in enumerate(keys)]
    return files.select(*values, F.col("file_name").alias("file"), "n_rows", F.col("file_size").alias("size_bytes"))


def data_files_per_unit(spark: SparkSession, root: str, layout: Layout,
                        units: Sequence[Sequence[str]]) -> dict[tuple[str, ...], int]:
    """Number of data files (not markers, checksums or hidden files) in each leaf."""
    fs = HadoopFS(spark, root)
    out = {}
    for u in units:
        leaf = layout.leaf(root, u)
        out[tuple(u)] = sum(1 for e in fs.list_dir(leaf) if not e.is_dir and is_data_file(e.path))
    return out


def write_sealed(df: DataFrame, leaf: str, *, max_files: int = 0, fmt: str = "orc",
                 options: dict | None = None) -> None:
    """Write one unpartitioned unit; Spark's committer creates ``_SUCCESS`` last.

    An unmarked leaf is taken for an interrupted run's and deleted first; a
    complete one is an error. A file cap repartitions instead of
    coalescing, so the read side keeps its parallelism.
    """
    if isinstance(max_files, bool) or not isinstance(max_files, int):
        raise TypeError("max_files must be an integer")
    if max_files < 0:
        raise ValueError(f"max_files must be 0 (no cap) or positive: {max_files}")
    fs = HadoopFS(df.sparkSession, leaf)
    if fs.exists(join(leaf, MARKER)):
        raise FileExistsError(f"{leaf} is complete")
    fs.delete(leaf)
    shaped = df.repartition(max_files) if max_files > 0 else df
    opts = {k: v for k, v in (options or {}).items()
            if k != "mapreduce.fileoutputcommitter.marksuccessfuljobs"}
    shaped.write.format(fmt).options(**opts).save(leaf)
    if not fs.exists(join(leaf, MARKER)):
        fs.touch(join(leaf, MARKER))
