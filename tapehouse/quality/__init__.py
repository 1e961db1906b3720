"""Data quality checks on orders and feeds for invalid, missing, late or silently dropped data."""
