"""Batch jobs that read inputs from paths and publish reports or tables."""
