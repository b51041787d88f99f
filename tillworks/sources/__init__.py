"""Readers and writers for Parquet tables, CSV uploads, JSON documents, databases and published versions."""
