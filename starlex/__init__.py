"""Word statistics and star-rating analytics for text corpora and product reviews, on PySpark."""

__version__ = "0.1.0"
