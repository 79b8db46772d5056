"""End-to-end export jobs: snapshot, daily, sharded daily, compaction, retries."""
