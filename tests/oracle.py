"""Compare a Spark result with DuckDB SQL over the same source tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same_rows(df, tables_dir: str, sql: str) -> None:
    got, want = Counter(spark_rows(df)), Counter(duck_rows(tables_dir, sql))
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
