"""Explicit input schemas, which avoid the extra scan needed for schema inference."""

_REVIEW_FIELDS = (
    "review_id bigint, asin string, overall double, review_text string, "
    "reviewer_id bigint, reviewed_at timestamp"
)
_LINE_FIELDS = "file_name string, line_no bigint"

REVIEWS = f"{_REVIEW_FIELDS}, stored_at timestamp"
REVIEW_CHANGES = f"change_id bigint, op string, {_REVIEW_FIELDS}, changed_at timestamp"
STORED_REVIEWS = f"{_REVIEW_FIELDS}, last_change_id bigint, deleted boolean"
PRODUCTS = "meta_id bigint, asin string, title string, categories array<string>"
BOOK_LINES = f"{_LINE_FIELDS}, line_text string"
QUOTE_LINES = f"{_LINE_FIELDS}, line_bytes binary"
EXPORT_LINES = f"{_LINE_FIELDS}, doc string"
STOP_LINES = "entry string"
DOCUMENTS = "doc_id bigint, text string, lang string"

# The fields used by the reports, named as in the document store.
REVIEW_DOCUMENTS = "asin string, overall double, reviewText string"
PRODUCT_DOCUMENTS = "asin string, title string, categories array<string>"
