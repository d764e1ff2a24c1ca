"""Readers and writers: Parquet tables, dataset folders, uploads and batch tables."""
