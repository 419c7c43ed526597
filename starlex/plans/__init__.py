"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that writes files uses its own scratch folder. To keep the files, call the underlying job
with an output path. Queries that can be expressed in SQL have an equivalent DuckDB statement in
the same package; see ``starlex.plans.statements``.
"""
