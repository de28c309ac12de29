"""Readers and writers: Parquet tables, staged JSON files, partitions and databases."""
