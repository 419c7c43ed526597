"""Default report parameters. Every function that uses one accepts an override."""

# Categories included in the category report, in output order.
CATEGORIES = ("CDs & Vinyl", "Movies & TV", "Video Games", "Toys & Games")
OTHER_CATEGORY = "other"

RATINGS = (1, 2, 3, 4, 5)
PLEASED_RATINGS = (4, 5)
DISPLEASED_RATINGS = (1, 2)

MIN_REVIEWS = 100
CORPUS_TOP_WORDS = 2000
RATING_TOP_WORDS = 500
