"""Small synthetic corpora, and edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

from tests.support import create_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ki ku ta to na ni ma mo".split(),
    "bb": "sch ber ung lich ver en er".split(),
    "cc": "eau oué èr çi que lle oi".split(),
}
# Names of the operators' output and intermediate columns, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    "score Rejected ids row id key node digest labels words lines hash chunk host copy copies "
    "count spans masked decoded prefix_counts document place _size a.b `"
).split()


def generate_text(seed, num_words=60, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 40_000) + "\n" + "x" * 100_000
EDGE_CASE_ROWS = [
    (1, None, "aa", "s", None),
    (2, "", None, None, 0),
    (3, " \n\t", "aa", "s", 3),
    (4, LONG_TEXT, "aa", "s", len(LONG_TEXT)),
    (5, generate_text(5), "aa", "s", -1),
    (5, generate_text(5), "aa", "s", -1),
    (6, generate_text(6, lang="bb"), "bb", None, 1),
    (6, generate_text(7, lang="bb"), "bb", None, 1),
    (None, generate_text(8), None, "s", 1),
    (-9, "\x00 😀 中文 12", "cc", "", 9),
]


def documents(spark, rows):
    """Create a documents DataFrame, padding short rows with nulls."""
    return create_dataframe(spark, DOCUMENT_SCHEMA, rows)


def create_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def create_edge_case_documents(spark):
    """Create a DataFrame from ``EDGE_CASE_ROWS`` with ``CONFLICTING_COLUMNS`` added."""
    return documents(spark, EDGE_CASE_ROWS).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_doc_id(df):
    """Collect rows into lists keyed by ``doc_id``."""
    rows_by_id = {}
    for row in df.collect():
        rows_by_id.setdefault(row.doc_id, []).append(row)
    return rows_by_id


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
