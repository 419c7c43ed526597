"""Incremental maintenance of stored reviews and their aggregates from a change data feed."""
