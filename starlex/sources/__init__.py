"""Readers for text files, document collections and Parquet tables, with explicit schemas."""
