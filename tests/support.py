"""Pure-Python reference implementations and helpers for building and comparing test data."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starlex.plans.statements import duckdb_statement
from starlex.session import BROADCAST_BYTES, HOT_KEY_ROWS, INLINE_STOP_WORDS

# Force large-scale query plans on small inputs: disable broadcasting, inlining and partition
# coalescing, and lower the hot key threshold to a few dozen rows.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: "-1",
    HOT_KEY_ROWS.key: "40",
    INLINE_STOP_WORDS.key: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_REVIEW_FIELDS = {
    "review_id": _ID,
    "asin": _TEXT,
    "overall": pa.float64(),
    "review_text": _TEXT,
    "reviewer_id": _ID,
    "reviewed_at": _TIME,
}
_LINE_FIELDS = {"file_name": _TEXT, "line_no": _ID}
TABLE_SCHEMAS = {
    "reviews": {**_REVIEW_FIELDS, "stored_at": _TIME},
    "review_changes": {
        "change_id": _ID,
        "op": _TEXT,
        **_REVIEW_FIELDS,
        "changed_at": _TIME,
    },
    "products": {
        "meta_id": _ID,
        "asin": _TEXT,
        "title": _TEXT,
        "categories": pa.list_(_TEXT),
    },
    "book_lines": {**_LINE_FIELDS, "line_text": _TEXT},
    "quote_lines": {**_LINE_FIELDS, "line_bytes": pa.binary()},
    "review_dump": {**_LINE_FIELDS, "doc": _TEXT},
    "product_dump": {**_LINE_FIELDS, "doc": _TEXT},
    "stop_lines": {"entry": _TEXT},
    "documents": {"doc_id": _ID, "text": _TEXT, "lang": _TEXT},
}


def new_session(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def create_dataframe(spark, schema, rows):
    """Create a DataFrame with three partitions, using Arrow for speed."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).repartition(3)


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def write_tables(data_dir, **rows_by_table):
    """Write all tables as Parquet. Omitted tables are empty; short rows are padded with nulls."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def tokenize_text(text):
    return re.sub("[^A-Za-z ]", "", text or "").lower().split()


def with_words(data_dir, table="reviews", text_col="review_text"):
    """Read a table as dicts, adding a ``words`` field of tokens with stop words removed."""
    stop_words = {row["entry"].strip() for row in read_rows(data_dir, "stop_lines")}
    return [
        {
            **row,
            "words": [
                token
                for token in tokenize_text(row[text_col])
                if token not in stop_words
            ],
        }
        for row in read_rows(data_dir, table)
    ]


def made_up_word(number):
    """Return a unique synthetic word for the given number."""
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def read_report_text(path):
    """Concatenate a report's part files in filename order."""
    return "".join(
        file.read_bytes().decode() for file in sorted(Path(path).glob("part-*"))
    )


def run_duckdb_query(query, data_dir):
    """Run the query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(duckdb_statement(query)))


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_tables(actual, expected):
    """Assert that column names, types and rows match. Naive timestamps are treated as UTC."""

    def get_column_types(table):
        return [(field.name, field.type.id) for field in table.schema]

    def iter_rows(table):
        columns = (
            c.cast(_TIME) if pa.types.is_timestamp(c.type) else c for c in table.columns
        )
        return zip(*(column.to_pylist() for column in columns))

    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(iter_rows(actual), iter_rows(expected))
