"""Column-level transforms: schema projection, int widening, casts, text times.

All of these are single projections of built-in expressions, so they stay in
whole-stage codegen and let Catalyst prune the scan to the named columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def schema_names(schema: str | T.StructType | Sequence[str] | None) -> list[str]:
    """Column names a schema lists, in order; declared types are discarded.

    Accepts a list of names, a ``StructType`` or Spark DDL such as
    ``struct<a:int,b:decimal(10,2)>`` or ``a int, b string``. Spark's own DDL
    parser handles decimals, maps and nested structs, which a split on commas
    would break. ``None``, ``""``, ``struct<>`` and ``[]`` mean "all columns"
    and give an empty list.
    """
    if schema is None:
        return []
    if isinstance(schema, T.StructType):
        return list(schema.names)
    if isinstance(schema, str):
        text = schema.strip()
        if not text or text.replace(" ", "").lower() == "struct<>":
            return []
        parsed = T._parse_datatype_string(text)
        if not isinstance(parsed, T.StructType):
            raise ValueError(f"schema is not a struct: {schema!r}")
        return list(parsed.names)
    names = list(schema)
    for n in names:
        if not isinstance(n, str) or not n:
            raise ValueError(f"invalid column name in schema: {n!r}")
    return names


def project_schema(df: DataFrame, schema=None) -> DataFrame:
    """Keep the columns a schema names, in its order, ignoring declared types.

    An empty schema keeps every column. A name the frame lacks raises
    instead of producing a null column. Names match exactly (case kept).
    """
    names = schema_names(schema)
    if not names:
        return df
    if len(set(names)) != len(names):
        raise ValueError(f"schema names a column twice: {names}")
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"columns not in source: {missing}")
    return df.select(*[col(n) for n in names])


def widen_ints(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast top-level 32-bit ``int`` columns to ``bigint``; everything else is kept.

    Ints nested in structs, arrays or maps are left alone, as are tinyint and
    smallint. Done as one ``withColumns`` so the plan holds a single projection
    and column order is unchanged.
    """
    wanted = set(columns) if columns is not None else None
    changes = {
        f.name: col(f.name).cast(T.LongType())
        for f in df.schema.fields
        if isinstance(f.dataType, T.IntegerType) and (wanted is None or f.name in wanted)
    }
    if not changes:
        return df
    return df.withColumns(changes)


def cast_column(df: DataFrame, name: str, dtype: str | T.DataType) -> DataFrame:
    """Cast one column in place, keeping its name and position.

    Uses ``try_cast`` so a value that is not valid for the target type becomes
    null instead of failing the job under ANSI mode.
    """
    if name not in df.columns:
        raise ValueError(f"no column {name!r}")
    target = dtype if isinstance(dtype, T.DataType) else T._parse_datatype_string(dtype)
    if isinstance(target, T.TimestampNTZType) and isinstance(df.schema[name].dataType, T.StringType):
        return df.withColumn(name, parse_wallclock(col(name)))
    return df.withColumn(name, col(name).try_cast(target))


# Accepted shapes of a wall-clock time written as text: a day, or a day and a
# time of day with an optional fraction. Surrounding blanks are trimmed first.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def parse_wallclock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.fraction]]`` text to ``timestamp_ntz``.

    The shape is checked strictly first (Spark's cast alone would also accept
    forms such as ``2024-3-5`` or ``2024``), then ``try_cast`` rejects dates
    that do not exist, such as ``0000-00-00`` or ``2024-02-30``. Anything else
    (empty text, ``N/A``, slashed dates) is null; nothing raises.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(WALLCLOCK_PATTERN), trimmed.try_cast(T.TimestampNTZType()))


def is_malformed_wallclock(text: Column) -> Column:
    """True where text is present but does not parse as a wall-clock time."""
    return text.isNotNull() & parse_wallclock(text).isNull()
