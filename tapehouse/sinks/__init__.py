"""Idempotent writers for report files and Parquet tables, safe to retry after a failure."""
