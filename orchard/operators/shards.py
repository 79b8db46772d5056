"""Combining shard tables whose schemas drift.

Each shard is widened first (top-level ``int`` to ``bigint``), then columns are
matched by name. The combined schema takes columns in first-seen order, each
with the type its first shard gives it; a shard that lacks a column gets
nulls. A shard whose type for a column still differs after widening is a
conflict: it is reported and never silently cast, because mixing, say,
``int`` and ``bigint`` ORC files in one folder can turn large values into
nulls on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.functions.columns import col, widen_ints


class ShardConflict(ValueError):
    """A shard's column type cannot be reconciled with the combined schema."""

    def __init__(self, shard: str, column: str, found: T.DataType, expected: T.DataType):
        super().__init__(f"shard {shard!r}: column {column!r} is {found.simpleString()}, "
                         f"combined schema has {expected.simpleString()}")
        self.shard = shard
        self.column = column


@dataclass
class Combined:
    """The combined schema and the shards that fit it."""

    fields: list[T.StructField]
    accepted: list[tuple[str, DataFrame]]
    conflicts: dict[str, ShardConflict]


def combine_schemas(shards: Sequence[tuple[str, DataFrame]]) -> Combined:
    """Combine widened shard schemas in order; later conflicting shards are set aside."""
    fields: dict[str, T.StructField] = {}
    accepted, conflicts = [], {}
    for name, df in shards:
        widened = widen_ints(df)
        clash = None
        for f in widened.schema.fields:
            seen = fields.get(f.name)
            if seen is not None and seen.dataType != f.dataType:
                clash = ShardConflict(name, f.name, f.dataType, seen.dataType)
                break
        if clash is not None:
            conflicts[name] = clash
            continue
        for f in widened.schema.fields:
            fields.setdefault(f.name, T.StructField(f.name, f.dataType, True))
        accepted.append((name, widened))
    return Combined(list(fields.values()), accepted, conflicts)


def align(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Select the combined columns in order, with typed nulls for missing ones."""
    present = set(df.columns)
    return df.select(*[
        col(f.name) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in fields
    ])


def union_shards(shards: Sequence[tuple[str, DataFrame]], shard_col: str = "shard",
                 on_conflict: str = "raise") -> DataFrame:
    """All rows of all shards, widened and matched by name, tagged with the shard name.

    Repeats within a shard and copies across shards are kept. Column order
    is first seen, then ``shard_col``. With ``on_conflict="skip"`` a
    conflicting shard is left out instead of raising.
    """
    if not shards:
        raise ValueError("no shards given")
    names = [n for n, _ in shards]
    if len(set(names)) != len(names):
        raise ValueError(f"shard listed twice: {names}")
    combined = combine_schemas(shards)
    if combined.conflicts and on_conflict == "raise":
        raise next(iter(combined.conflicts.values()))
    if shard_col in {f.name for f in combined.fields}:
        raise ValueError(f"shard column {shard_col!r} clashes with a source column")
    parts = [align(df, combined.fields).withColumn(shard_col, F.lit(name))
             for name, df in combined.accepted]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def schema_drift(spark: SparkSession, shards: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Each shard's columns and types against the combined target schema.

    One row per shard and combined column: ``position`` (1-based in the shard,
    null if absent), ``source_type``, ``target_type`` and ``state``: ``same``,
    ``widened`` (int to bigint), ``missing`` or ``conflict``. The target type
    is the first shard's type after widening, as :func:`union_shards` uses.
    """
    target: dict[str, T.DataType] = {}
    for _, df in shards:
        for f in widen_ints(df).schema.fields:
            target.setdefault(f.name, f.dataType)
    rows = []
    for name, df in shards:
        pos = {f.name: (i + 1, f.dataType) for i, f in enumerate(df.schema.fields)}
        for column, ttype in target.items():
            if column not in pos:
                rows.append((name, column, None, None, ttype.simpleString(), "missing"))
                continue
            p, stype = pos[column]
            if stype == ttype:
                state = "same"
            elif isinstance(stype, T.IntegerType) and isinstance(ttype, T.LongType):
                state = "widened"
            else:
                state = "conflict"
            rows.append((name, column, p, stype.simpleString(), ttype.simpleString(), state))
    return spark.createDataFrame(rows, "shard string, column_name string, position int, "
                                       "source_type string, target_type string, state string")


def cross_shard_duplicates(shards: Sequence[tuple[str, DataFrame]], key: str) -> DataFrame:
    """Keys present in two or more shards: the sorted shard names and all their rows.

    One aggregation with map-side combining; the set of shards per key is
    bounded by the number of shards.
    """
    parts = [df.select(col(key).alias(key)).withColumn("shard", F.lit(name)) for name, df in shards]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.union(p)
    grouped = rows.groupBy(key).agg(F.array_sort(F.collect_set("shard")).alias("shards"),
                                    F.count(F.lit(1)).alias("n_rows"))
    return grouped.where(F.size("shards") >= 2)
