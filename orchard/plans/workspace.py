"""Command-line style entry: a workspace folder of list files drives a snapshot.

A workspace holds three small text files:

* ``tables.list``: ``<table> <schemaKey>`` per line, separated by blanks;
* ``schemas.list``: ``<schemaKey> <struct<name:type,...>>`` per line; a key
  given twice takes its last value; declared types are ignored;
* ``etl.properties``: ``key=value`` settings; ``etl.target.path`` is the
  output root, ``etl.orc.coalesce`` the file cap (0: none) and
  ``etl.threads.num`` how many tables are copied at once (default 8).

The list files are configuration, read with Spark's text source so they can
live on the same shared storage as the data.
"""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orchard.operators.fs import join
from orchard.plans.sharded import export_shards_daily
from orchard.plans.snapshot import snapshot_tables
from orchard.sources.tables import TableReader

TABLES_FILE = "tables.list"
SCHEMAS_FILE = "schemas.list"
SETTINGS_FILE = "etl.properties"


@dataclass(frozen=True)
class Workspace:
    tables: list[tuple[str, str]]
    schemas: dict[str, str]
    settings: dict[str, str]

    @property
    def root(self) -> str:
        root = self.settings.get("etl.target.path", "").strip()
        if not root:
            raise ValueError("etl.target.path is not set")
        return root

    @property
    def max_files(self) -> int:
        return int(self.settings.get("etl.orc.coalesce", "0").strip() or 0)

    @property
    def threads(self) -> int:
        return int(self.settings.get("etl.threads.num", "8").strip() or 8)


def _lines(spark: SparkSession, path: str) -> list[str]:
    return [r.value for r in spark.read.text(path).collect()]


def parse_tables(lines: list[str]) -> list[tuple[str, str]]:
    out = []
    for line in lines:
        parts = line.split()
        if not parts:
            continue
        if len(parts) != 2:
            raise ValueError(f"tables.list line needs a table and a schema key: {line!r}")
        out.append((parts[0], parts[1]))
    return out


def parse_schemas(lines: list[str]) -> dict[str, str]:
    out: dict[str, str] = {}
    for line in lines:
        line = line.strip()
        if not line:
            continue
        parts = re.split(r"\s+", line, maxsplit=1)
        if len(parts) != 2:
            raise ValueError(f"schemas.list line needs a key and a schema: {line!r}")
        out[parts[0]] = parts[1]
    return out


def parse_settings(lines: list[str]) -> dict[str, str]:
    out = {}
    for line in lines:
        line = line.strip()
        if not line or line.startswith("#") or line.startswith("!"):
            continue
        key, sep, value = line.partition("=")
        if not sep:
            key, _, value = line.partition(":")
        out[key.strip()] = value.strip()
    return out


def load_workspace(spark: SparkSession, folder: str) -> Workspace:
    return Workspace(parse_tables(_lines(spark, join(folder, TABLES_FILE))),
                     parse_schemas(_lines(spark, join(folder, SCHEMAS_FILE))),
                     parse_settings(_lines(spark, join(folder, SETTINGS_FILE))))


def run_workspace(spark: SparkSession, folder: str, read: TableReader | None = None,
                  on_error: str = "raise") -> DataFrame:
    """Read a workspace and run its snapshot; returns the per-table report."""
    ws = load_workspace(spark, folder)
    return snapshot_tables(spark, ws.tables, ws.schemas, ws.root, read=read,
                           max_files=ws.max_files, max_concurrent=ws.threads, on_error=on_error)


def run_sharded_workspace(spark: SparkSession, folder: str, time_range, name: str, read: TableReader | None = None,
                          on_error: str = "raise") -> DataFrame:
    """Export the listed tables as shards of one daily target, each with the columns its own schema names.

    Returns the report per day and shard. An unknown schema key is an error before any write.
    """
    ws = load_workspace(spark, folder)
    unknown = sorted({key for _, key in ws.tables} - set(ws.schemas))
    if unknown:
        raise KeyError(f"unknown schema keys: {unknown}")
    return export_shards_daily(spark, [t for t, _ in ws.tables], time_range, ws.root, name, read=read,
                               schema={t: ws.schemas[key] for t, key in ws.tables}, max_files=ws.max_files, on_error=on_error)


def main(argv: list[str] | None = None) -> int:
    """``python -m orchard.plans.workspace <workspace>``: snapshot and print the report."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print("usage: python -m orchard.plans.workspace <workspace-folder>", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("orchard-snapshot").getOrCreate()
    report = run_workspace(spark, args[0])
    for row in report.collect():
        print(row.table, row.status, row.n_rows, row.error or "")
    return 0 if all(r.status != "failed" for r in report.collect()) else 1


if __name__ == "__main__":
    sys.exit(main())
