"""Warehouse pipelines: bronze ingestion, hourly silver aggregates, and gold reports."""
