"""Models trained on review text and reviewer-product ratings."""
