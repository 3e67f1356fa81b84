"""Readers: text folders, Parquet landing tables and the positional layouts applied on read."""
