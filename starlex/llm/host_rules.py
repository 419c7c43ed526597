"""Quality rules per document and verdicts per host, in built-in functions only.

A host whose documents mostly break the rules is not trusted with the rest either. Its failure rate
is first shrunk toward that of all hosts, so that a small host is not condemned by a few documents.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    avg,
    coalesce,
    col,
    count_if,
    get,
    least,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
    zip_with,
)

from starlex.llm.columns import document_id, indices, let, text_or_empty
from starlex.operators.joins import lookup, measure_stored
from starlex.scratch import store

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8
# The prior weighs as much as this many documents at least and at most.
_PRIOR_STRENGTHS = 2.0, 1e6


@dataclass(frozen=True)
class BetaPrior:
    """The spread of failure rates among hosts, as a mean and a weight in documents."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, hosts: DataFrame) -> "BetaPrior":
        """Match the moments of the beta-binomial law to ``(documents, failures)`` per host.

        Each host counts once, so that a huge one does not set the prior alone. What remains of the
        rates' variance after sampling noise tells how much hosts really differ.
        """
        rate = col("failures") / col("documents")
        moments = hosts.agg(
            avg(rate), var_samp(rate), avg(1 / col("documents"))
        ).first()
        mean, variance, noise = (moment or 0.0 for moment in moments)
        weakest, strongest = _PRIOR_STRENGTHS
        excess = variance - mean * (1 - mean) * noise
        if excess <= 0:
            return cls(mean, strongest)
        strength = mean * (1 - mean) * (1 - noise) / excess - 1
        return cls(mean, min(max(strength, weakest), strongest))

    def shrink(self, failures: Column, documents: Column) -> Column:
        return (failures + self.mean * self.strength) / (documents + self.strength)


def apply_host_rules(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Every row's ``rule_counts`` with ``host_failure_rate``, ``host_failed`` and ``kept``.

    A document is kept if it passes the rules and its host's shrunk failure rate is not above
    ``max_host_failure_rate``. A row without a host is judged by the rules alone. Repeated rows are
    returned and counted each time.
    """
    counted = store(rule_counts(docs, host, min_words, max_repeat_percent))
    verdicts = host_verdicts(counted, max_host_failure_rate).drop(
        "documents", "failures"
    )
    return (
        lookup(counted, measure_stored(verdicts), "host", how="left")
        .select(*counted.columns, "host_failure_rate", "host_failed")
        .fillna({"host_failed": False})
        .withColumn("kept", ~col("base_failed") & ~col("host_failed"))
    )


def rule_counts(
    docs: DataFrame,
    host: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Counts over each whole text, whose words are runs of anything but ASCII white space.

    ``word_chars`` are the characters in words, ``n_symbols`` those among ``#*$%&|<>``,
    ``n_dup_lines`` the worded lines that equal an earlier one, and ``n_repeat_words`` the words in
    a window of eight that occurs twice or more. ``base_failed`` marks too few words, as in a null
    or empty text, or too many repeated ones. The column ``host`` may hold host names or URLs.
    """
    text = col("text")
    spaced = text
    for blank in "\t\n\v\f\r":
        spaced = replace(spaced, lit(blank), lit(" "))
    plain = text
    for symbol in _SYMBOLS:
        plain = replace(plain, lit(symbol))
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": octet_length(text) - octet_length(plain),
        "n_dup_lines": let(
            lines, lambda worded: size(worded) - size(array_distinct(worded))
        ),
        "n_repeat_words": _repeated_words(col("words")),
    }
    return (
        docs.select(document_id(), text_or_empty(), host_name(col(host)).alias("host"))
        .withColumn("words", array_remove(split(spaced, " "), ""))
        .select(
            "doc_id",
            "host",
            *(n.cast("bigint").alias(name) for name, n in counts.items()),
        )
        .withColumn(
            "base_failed",
            (n_words < min_words)
            | (100 * n_repeat_words > max_repeat_percent * n_words),
        )
    )


def host_verdicts(counted: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """``(host, documents, failures, host_failure_rate, host_failed)`` from ``rule_counts``."""
    hosts = store(
        counted.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if("base_failed").alias("failures"))
    )
    # Rounding keeps the order in which tasks add up from deciding a rate that is at the limit.
    rate = F.round(BetaPrior.fit(hosts).shrink(col("failures"), col("documents")), 9)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_failed": rate > max_failure_rate}
    )


def host_name(address: Column) -> Column:
    """The lower-case host of a URL or a bare name, without ``www.``; null if it is blank."""
    address = trim(address.cast("string"))
    name = lower(coalesce(try_parse_url(address, lit("HOST")), address))
    return nullif(regexp_replace(name, r"^www\.", ""), lit(""))


def _repeated_words(words: Column) -> Column:
    """Hashes narrow the windows down to suspects, and the suspects' words decide."""

    def recurring(starts: Column, keys: Column) -> Column:
        """The starts whose key occurs more than once: after sorting, next to an equal one."""

        def beside_equal(entries: Column) -> Column:
            return F.filter(
                entries,
                lambda entry, n: (entry["key"] == get(entries, n - 1)["key"])
                | (entry["key"] == get(entries, n + 1)["key"]),
            )

        pairs = zip_with(
            keys, starts, lambda key, at: struct(key.alias("key"), at.alias("at"))
        )
        return let(sort_array(pairs), beside_equal)["at"]

    def confirmed(starts: Column) -> Column:
        windows = transform(
            starts, lambda at: array_join(F.slice(words, at + 1, _WINDOW), " ")
        )
        return sort_array(recurring(starts, windows))

    def covered(starts: Column) -> Column:
        fresh = transform(
            starts, lambda at, n: least(at - get(starts, n - 1), lit(_WINDOW))
        )
        return aggregate(fresh, lit(0), lambda total, count: total + count)

    starts = indices(size(words) - _WINDOW + 1)
    window_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(
            starts, lambda at: xxhash64(F.slice(hashes, at + 1, _WINDOW))
        ),
    )
    return let(
        window_hashes,
        lambda hashes: when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            let(let(recurring(starts, hashes), confirmed), covered)
        ),
    )
