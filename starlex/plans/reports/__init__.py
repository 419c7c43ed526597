"""Queries that run the report and ingest jobs end to end."""
