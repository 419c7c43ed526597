"""Queries over products, ratings and categories."""
