"""End-to-end pipeline runs and incremental updates: restarts, backfills, refreshes and upserts."""
