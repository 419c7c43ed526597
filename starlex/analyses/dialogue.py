"""Parsing and word counts for a dialogue corpus with schema ``(file_name, line_no, line_bytes)``.

A file consists of headings (``# Title``), speeches (``Speaker: words``), their continuations (which
start with a space) and stage directions (which start with ``[``).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, instr, lit, substr, when

from starlex.functions.text import decode_latin1
from starlex.operators.sequences import with_previous_non_null
from starlex.operators.stop_list import StopList
from starlex.operators.words import count_words, top_words

_HEADING_PREFIX = "# "


def extract_dialogue_lines(quote_lines: DataFrame) -> DataFrame:
    """Return ``(title, spoken)`` for each speech or continuation after a heading in its file."""
    line = col("line")
    is_heading = line.startswith(_HEADING_PREFIX)
    is_speech = ~is_heading & ~line.startswith("[") & line.contains(":")
    speech_text = substr(line, instr(line, ":") + 1)
    parsed = quote_lines.withColumn("line", decode_latin1("line_bytes")).select(
        "file_name",
        "line_no",
        when(is_heading, substr(line, lit(len(_HEADING_PREFIX) + 1))).alias("heading"),
        when(line.startswith(" "), line).when(is_speech, speech_text).alias("spoken"),
    )
    with_titles = with_previous_non_null(parsed, col("heading"), "title")
    return with_titles.select("title", "spoken").dropna()


def top_words_per_title(
    quote_lines: DataFrame, stop_list: StopList, k: int = 20
) -> DataFrame:
    """Return the top ``k`` spoken words per title, merging identical titles even across files."""
    counts = count_words(
        extract_dialogue_lines(quote_lines), "spoken", stop_list, ["title"]
    )
    return top_words(counts, k, ["title"])
