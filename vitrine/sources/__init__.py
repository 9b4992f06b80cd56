"""Readers and writers for the shop's tables: Parquet sources and lossless CSV."""
