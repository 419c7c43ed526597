"""Corpus, review and product analyses, implemented as DataFrame transformations."""
