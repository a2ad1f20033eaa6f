"""Batch jobs that write tables: full and incremental refreshes, validation and backfills."""
