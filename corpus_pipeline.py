"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Empty input produces empty output. Null and empty texts are dropped in the first stage; a
later stage run on its own handles them as its operator in ``starlex.llm`` does. Texts are never
truncated.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, struct, when

from starlex.llm.chunk_recipes import find_exact_duplicates
from starlex.llm.columns import document_id, text_or_empty
from starlex.llm.jaccard_join import jaccard_join
from starlex.llm.language import fit_language_model, identify_language
from starlex.llm.personal_data import fit_span_model, mask_personal_data
from starlex.llm.queries import BYTE_PAIR_FILE, CONTEXT_TOKENS, held_out, read_documents
from starlex.llm.repeats import deduplicate_documents
from starlex.llm.retrieval_packing import pack_by_retrieval
from starlex.llm.staged_run import publish_stages
from starlex.llm.subwords import resolve_tokenizer_path
from starlex.operators.joins import lookup
from starlex.scratch import store
from starlex.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the language model, such as those containing no letters."""
    model = fit_language_model(docs.filter(~held_out()))
    identified = identify_language(_with_row_struct(docs, "text"), model)
    return identified.filter(~col("rejected")).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows, then keep the document with the largest id among identical texts."""
    docs = deduplicate_documents(docs)
    duplicates = (
        find_exact_duplicates(docs)
        .filter(~col("kept"))
        .select(struct("doc_id", "text_sha256"))
    )
    key = struct(document_id(), sha2(text_or_empty(), 256).alias("text_sha256"))
    return _exclude_keys(docs, key, duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows without an id are kept."""
    duplicates = (
        jaccard_join(docs).filter(col("doc_id") != col("class_id")).select("doc_id")
    )
    return _exclude_keys(deduplicate_documents(docs), document_id(), duplicates)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and secrets in every row, and update ``n_chars`` where the text changed."""
    masked_text = col("masked")
    row = col("row").withField("text", masked_text)
    if "n_chars" in docs.columns:
        length = when(masked_text != col("text"), F.length(masked_text)).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    masked_docs = mask_personal_data(
        _with_row_struct(docs, "text"), fit_span_model(docs)
    )
    return masked_docs.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids in chunks, with their positions in the training sequences."""
    return pack_by_retrieval(
        docs, resolve_tokenizer_path(BYTE_PAIR_FILE), CONTEXT_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, publish each stage's output, and print its name, row count and path."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output")
    parser.add_argument(
        "--run-id", required=True, help="repeat it to resume a stopped run"
    )
    args = parser.parse_args(argv)
    for result in publish_stages(
        build_session(), STAGES, args.data_dir, args.output, args.run_id
    ):
        print(*result, sep="\t")


def _with_row_struct(docs: DataFrame, column: Column | str) -> DataFrame:
    """Select ``column`` and nest the input in a ``row`` struct to avoid operator name clashes."""
    return docs.select(column, struct("*").alias("row"))


def _exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    keyed = _with_row_struct(docs, key.alias("key"))
    return lookup(keyed, excluded_keys.toDF("key"), "key", how="left_anti").select(
        "row.*"
    )


if __name__ == "__main__":
    main()
