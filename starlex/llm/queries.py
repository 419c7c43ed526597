"""Queries that run each operator on a data directory's ``documents`` with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, octet_length, sha2, size

from starlex.llm.chunk_recipes import find_exact_duplicates
from starlex.llm.columns import text_or_empty
from starlex.llm.fuzzy_lines import deduplicate_lines
from starlex.llm.host_rules import apply_host_rules
from starlex.llm.jaccard_join import jaccard_join
from starlex.llm.language import fit_language_model, identify_language
from starlex.llm.personal_data import find_personal_data, fit_span_model, format_spans
from starlex.llm.personal_patterns import BASE_KINDS
from starlex.llm.piece_transducer import decode_pieces, encode_pieces
from starlex.llm.prefix_counts import (
    max_prefix_length,
    total_token_count,
    with_prefix_counts,
)
from starlex.llm.quality_model import fit_quality_model, score_quality
from starlex.llm.retrieval_packing import pack_by_retrieval
from starlex.llm.subwords import resolve_tokenizer_path
from starlex.operators.parallelism import ensure_parquet_parallelism

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
MIN_QUALITY = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(doc_id, text, lang, source, n_chars)`` with enough partitions to use all cores."""
    return ensure_parquet_parallelism(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def held_out() -> Column:
    """Flag the 25% of documents held out from classifier training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on ``labels`` and return each document's probability of being high quality."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out())
    scored = score_quality(docs, fit_quality_model(docs, labels, metadata=["n_chars"]))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return deduplicate_lines(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""
    docs = read_documents(spark, data_dir)

    def count_spans(kind: str) -> Column:
        return size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("n_chunks")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in the packed training sequences."""
    docs = read_documents(spark, data_dir)
    pieces = pack_by_retrieval(
        docs, resolve_tokenizer_path(BYTE_PAIR_FILE), CONTEXT_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule metrics and whether it and its source pass the rules."""
    return apply_host_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit in one context window."""
    counted = with_prefix_counts(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_PAIR_FILE)
    )
    return counted.select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_token_count().alias("n_tokens"),
        (total_token_count() > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = read_documents(spark, data_dir)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "rejected")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard_join(read_documents(spark, data_dir))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = resolve_tokenizer_path(PIECE_FILE)
    encoded = encode_pieces(read_documents(spark, data_dir), model_path)
    return decode_pieces(encoded, model_path).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_pieces"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )
