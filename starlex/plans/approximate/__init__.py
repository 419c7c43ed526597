"""Approximate queries that accept a bounded error to reduce memory use or runtime."""
