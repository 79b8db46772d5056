"""orchard: turn warehouse tables into analytics-ready ORC datasets on Spark.

Snapshot catalog tables, backfill time ranges into sealed daily folders,
consolidate sharded tables, select and widen columns, cap output files,
resume interrupted loads without rewriting finished units, and count words
in raw text, all as DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
