"""Operators over whole frames: unit writes, shard unions, word counts, reports."""
