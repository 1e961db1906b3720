"""Market definitions shared by all jobs: trades, quotes, closes and trading hours."""
