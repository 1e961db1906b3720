"""Readers that apply the declared schemas to the raw tables, regardless of source."""
