"""Readers: Parquet store tables, JSON document exports, CSV feeds, landing lines."""
