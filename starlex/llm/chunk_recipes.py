"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

Texts are cut where their content says so. Equal chunks get one identifier, verified against their
bytes, and a document becomes the ordered list of its identifiers. Two texts are equal exactly if
their recipes are. No document is ever shuffled: each task sends its distinct chunks once, and all
later steps move only identifiers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from starlex.llm.columns import document_id, indices, let, text_or_empty
from starlex.llm.repeats import explode_copies
from starlex.operators.joins import lookup
from starlex.scratch import store

CHUNK_WORDS = 256
MAX_CHUNK_BYTES = 1 << 16


def find_exact_duplicates(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256, n_chunks)`` for every row.

    Of byte-identical texts, null being empty, the largest ``doc_id`` stays. A repeated row counts
    and is returned each time, but only one of its copies is ``kept``. A null id ranks below all
    others.
    """
    return group_recipes(
        build_recipes(assign_chunk_ids(content_defined_chunks(docs, chunk_words)))
    )


def content_defined_chunks(
    docs: DataFrame, chunk_words: int = CHUNK_WORDS
) -> DataFrame:
    """``(doc_id, text_sha256, position, chunk, hash)``; an empty text has one empty chunk.

    A chunk begins at a word whose hash, taken with the word before, is divisible by
    ``chunk_words``, so an edit changes only the chunks around it. A longer stretch than
    ``MAX_CHUNK_BYTES`` without such a word is cut at that size.
    """

    def stretches(words: Column) -> Column:
        def begins_chunk(n: Column) -> Column:
            return (n == 0) | (xxhash64(get(words, n - 1), words[n]) % chunk_words == 0)

        def stretch(first: Column, following: Column) -> Column:
            own = F.slice(words, first + 1, coalesce(following, size(words)) - first)
            gap = when(following.isNull(), "").otherwise(" ")
            return concat(array_join(own, " "), gap).cast("binary")

        return let(
            F.filter(indices(size(words)), begins_chunk),
            lambda firsts: transform(
                firsts, lambda at, n: stretch(at, get(firsts, n + 1))
            ),
        )

    def bounded(stretch: Column) -> Column:
        starts = sequence(
            lit(1), greatest(length(stretch), lit(1)), lit(MAX_CHUNK_BYTES)
        )
        return transform(
            starts, lambda start: substring(stretch, start, MAX_CHUNK_BYTES)
        )

    chunks = flatten(transform(let(split(text_or_empty(), " "), stretches), bounded))
    digest = unhex(sha2(text_or_empty(), 256)).alias("text_sha256")
    return (
        docs.select(document_id(), digest, chunks.alias("chunks"))
        .select(
            "doc_id",
            "text_sha256",
            posexplode_outer("chunks").alias("position", "chunk"),
        )
        .withColumn("hash", xxhash64("chunk"))
    )


def assign_chunk_ids(chunks: DataFrame) -> DataFrame:
    """Add ``chunk_id``, which two chunks share exactly if their bytes are equal.

    It is the hash together with the content's number among the distinct contents of that hash. Only
    the hashes that do collide are joined back.
    """
    contents = chunks.groupBy("hash").agg(collect_set("chunk").alias("contents"))
    variants = contents.filter(size("contents") > 1).select(
        "hash", posexplode(sort_array("contents")).alias("variant", "chunk")
    )
    chunk_id = struct("hash", coalesce("variant", lit(0)).alias("variant"))
    numbered = lookup(chunks, variants, "hash", "chunk", how="left")
    return numbered.withColumn("chunk_id", chunk_id).drop("hash", "variant")


def build_recipes(chunks: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256, recipe, copies)``: ordered identifiers, and the row's repeats."""
    steps = sort_array(collect_set(struct("position", "chunk_id")))
    return chunks.groupBy("doc_id", "text_sha256").agg(
        steps["chunk_id"].alias("recipe"),
        count_if(col("position") == 0).alias("copies"),
    )


def group_recipes(recipes: DataFrame) -> DataFrame:
    """The result of ``exact_duplicates``. Only the recipes that recur are joined back."""
    recipes = store(recipes)
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    grouped = lookup(
        recipes, groups.filter(col("group_size") > 1), "recipe", how="left"
    )
    return explode_copies(grouped).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id.eqNullSafe(col("doc_id")) & (col("copy") == 0)).alias("kept"),
        lower(F.hex("text_sha256")).alias("text_sha256"),
        size("recipe").alias("n_chunks"),
    )
