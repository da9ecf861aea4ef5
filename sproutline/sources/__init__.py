"""Readers and writers for archive files, manifests, Parquet tables and relational databases."""
