"""Queries over the prose and dialogue corpora."""
