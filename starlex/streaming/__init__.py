"""Structured Streaming jobs. Each resumes from its checkpoint and counts every row exactly once."""
