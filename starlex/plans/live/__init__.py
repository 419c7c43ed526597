"""Queries that update results incrementally from a change feed or a stream."""
