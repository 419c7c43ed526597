"""Strict parsing of JSON Lines exports from a document store.

Fields are read as variants, which preserve the JSON type. A plain string schema would coerce the
number ``17`` to the title ``"17"``, and could not accept both flat and nested category arrays.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMERIC_STRING = r"\A[0-9]+(\.[0-9]+)?\z"
_NUMERIC_TYPE = "^(BIGINT|DECIMAL|DOUBLE|FLOAT)"


def parse_json_object(line: Column | str, *fields: str) -> Column:
    """Parse top-level ``fields`` into a struct, or null unless the line is exactly one JSON object.

    Spark's parser stops after the first value, so it accepts ``{...} junk``, and it continues after
    a syntax error inside a declared field. The line is therefore validated first: it is wrapped in
    an array with a trailing checksum sentinel and parsed with none of its fields in the schema.
    It is valid only if the parser reaches the sentinel.
    """
    checksum = xxhash64(line)
    wrapped = concat(
        lit("["), line, lit(',{"_checksum":'), checksum.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped, "array<struct<_checksum: bigint>>", _STRICT_JSON_OPTIONS
    )

    def is_single_object(values: Column) -> Column:
        checksum_matches = get(values, 1)["_checksum"] == checksum
        return (size(values) == 2) & get(values, 0).isNotNull() & checksum_matches

    # Bind the array to a lambda variable so it is parsed once rather than once per reference.
    is_valid = exists(array(parsed), is_single_object)
    schema = ", ".join(f"`{field}` variant" for field in fields)
    return when(is_valid, from_json(line, schema, _STRICT_JSON_OPTIONS))


def json_string(value: Column) -> Column:
    """Return the decoded string, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Cast a JSON number or numeric string (``"4"``, ``"4.0"``) to double, else return null."""
    is_number = schema_of_variant(value).rlike(_NUMERIC_TYPE)
    return when(
        is_number | json_string(value).rlike(_NUMERIC_STRING), value.try_cast("double")
    )


def json_string_list(value: Column) -> Column:
    """Flatten a JSON array one level and return its strings in order, or null for a non-array."""
    nested = transform(
        value.try_cast("array<variant>"),
        lambda item: coalesce(item.try_cast("array<variant>"), array(item)),
    )
    return array_compact(transform(flatten(nested), json_string))
