"""Text analysis queries over the reviews in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from starlex.analyses import (
    product_words,
    rating_words,
    review_words,
    spelling,
    stop_words,
)
from starlex.functions.text import STRIP_NON_LETTERS_PATTERN, clean_text
from starlex.jobs import derived
from starlex.jobs.review_search import SearchIndex
from starlex.operators.ranking import top_k
from starlex.operators.ratings import product_stats
from starlex.operators.words import count_words
from starlex.plans.files import stop_file
from starlex.scratch import create_scratch_folder
from starlex.session import HOT_KEY_ROWS
from starlex.sources.tables import Tables
from starlex.sources.text_files import read_stop_file
from starlex.sources.views import STOP_WORDS_VIEW, query_views

# Each review is shuffled once, as raw text, to join with its product's title words. Hot product
# keys are salted to limit skew, and there is at most one hot key per :part_rows reviews.
TITLE_MENTIONS_STATEMENT = """
WITH titles AS (
    SELECT asin, collect_set(word) AS words
    FROM (SELECT asin, explode(split(lower(regexp_replace(title, :kept_then_deleted, '$1')), ' '))
          FROM metadata) AS pieces (asin, word)
    ANTI JOIN stop_words USING (word)
    WHERE word != ''
    GROUP BY asin
),
best_sellers AS (
    SELECT asin, ceil(count(*) / :part_rows) AS parts FROM items GROUP BY asin HAVING parts > 1
),
parted_titles AS (
    SELECT /*+ BROADCAST(best_sellers) */
           asin, words, explode(sequence(0L, coalesce(parts, 1) - 1)) AS part
    FROM titles LEFT JOIN best_sellers USING (asin)
),
parted_reviews AS (
    SELECT /*+ BROADCAST(best_sellers) */
           asin, overall, reviewText, pmod(xxhash64(review_id), coalesce(parts, 1)) AS part
    FROM items LEFT JOIN best_sellers USING (asin)
),
tallies AS (
    SELECT /*+ SHUFFLE_HASH(parted_titles) */
           asin, if(abs(overall) < double('inf'), overall, NULL) AS rating,
           arrays_overlap(
               split(lower(regexp_replace(reviewText, :kept_then_deleted, '$1')), ' '), words
           ) IS TRUE AS mention,
           count(*) AS reviews
    FROM parted_reviews JOIN parted_titles USING (asin, part)
    GROUP BY ALL
)
SELECT asin, sum(hits + others) AS num, sum(hits) AS mentions,
       try_divide(sum(rating * hits), sum(nvl2(rating, hits, 0))) AS mention_avg,
       try_divide(sum(rating * others), sum(nvl2(rating, others, 0))) AS other_avg
FROM (SELECT *, if(mention, reviews, 0) AS hits, if(mention, 0, reviews) AS others FROM tallies)
GROUP BY asin
"""


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review's text to lowercase ASCII letters and spaces."""
    reviews = Tables(spark, data_dir).reviews()
    return reviews.select("review_id", clean_text("review_text").alias("cleaned"))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each review's words so that downstream jobs can skip tokenization."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "tokens")
    return derived.write_review_tokens(
        tables.review_texts(), tables.stop_list(), output_dir
    )


def rating_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews partitioned by star rating so that each rating can be read separately."""
    output_dir = create_scratch_folder(spark, "buckets")
    return derived.write_rating_partitions(
        Tables(spark, data_dir).reviews(), output_dir
    )


def stop_word_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each stop file entry to identify unused entries."""
    tables = Tables(spark, data_dir)
    stop_list = read_stop_file(spark, stop_file(tables))
    return stop_words.stop_word_hits(
        stop_list, tables.book_lines(), tables.review_texts()
    )


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that are frequent across all ratings and write them to an extended stop file."""
    tables = Tables(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stop")
    return derived.write_extended_stop_file(
        tables.review_texts(), tables.stop_list(), output_dir
    )


def word_counts_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences for each of the five star ratings."""
    tables = Tables(spark, data_dir)
    return rating_words.word_rating_table(tables.review_texts(), tables.stop_list())


def distinctive_words_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rating's distinctive words; raw frequency rankings are similar across ratings."""
    tables = Tables(spark, data_dir)
    return rating_words.distinctive_words(tables.review_texts(), tables.stop_list())


def rating_top_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the top words of each pair of ratings."""
    tables = Tables(spark, data_dir)
    return rating_words.top_list_overlap(tables.review_texts(), tables.stop_list())


def top_phrases_per_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent bigrams and trigrams per rating."""
    tables = Tables(spark, data_dir)
    return rating_words.top_phrases(tables.review_texts(), tables.stop_list())


def word_rating_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sentiment lexicon from the ratings of the reviews containing each word."""
    tables = Tables(spark, data_dir)
    return rating_words.sentiment_lexicon(tables.review_texts(), tables.stop_list())


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review lengths per rating so that word counts can be compared across ratings."""
    tables = Tables(spark, data_dir)
    return rating_words.review_lengths(tables.review_texts(), tables.stop_list())


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence within reviews for the 500 most frequent words."""
    tables = Tables(spark, data_dir)
    return review_words.cooccurrence(tables.review_texts(), tables.stop_list())


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 20 words with the largest month-over-month increase."""
    tables = Tables(spark, data_dir)
    return review_words.trending_words(tables.review_texts(), tables.stop_list())


def word_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings of the 2,000 most frequent words to audit text normalization."""
    tables = Tables(spark, data_dir)
    return spelling.raw_spellings(tables.review_texts(), tables.stop_list())


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts with rare misspellings merged into their common spelling."""
    tables = Tables(spark, data_dir)
    counts = count_words(tables.review_texts(), "review_text", tables.stop_list())
    return spelling.variant_groups(counts)


def top_words_per_category_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent words per report category and rating."""
    tables = Tables(spark, data_dir)
    return product_words.top_words_per_category_rating(
        tables.review_texts(), tables.products(), tables.stop_list()
    )


def product_praise_and_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top words in positive and negative reviews of each frequently reviewed product."""
    tables = Tables(spark, data_dir)
    return product_words.top_words_by_sentiment(
        tables.review_texts(), tables.stop_list()
    )


def winner_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent words in the reviews of each category's top-rated products."""
    tables = Tables(spark, data_dir)
    return product_words.top_words_for_winners(
        tables.reviews(), tables.products(), tables.stop_list()
    )


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten keywords per product that are frequent in its reviews and rare elsewhere."""
    tables = Tables(spark, data_dir)
    return product_words.extract_keywords(tables.review_texts(), tables.stop_list())


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most representative positive and negative review per frequently reviewed product."""
    tables = Tables(spark, data_dir)
    return product_words.typical_reviews(tables.review_texts(), tables.stop_list())


def review_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index reviews and return the top ten matches per title of the 100 most-reviewed products."""
    tables = Tables(spark, data_dir)
    index = SearchIndex(spark, create_scratch_folder(spark, "search"))
    index.build(tables.review_texts(), tables.stop_list())
    most_reviewed = top_k(product_stats(tables.reviews()), 100, [desc("num"), "asin"])
    listings = tables.products().join(broadcast(most_reviewed), "asin", "left_semi")
    return index.search(listings, "meta_id", "title")


def sql_title_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use SQL to count reviews mentioning their product's title words and compare mean ratings."""
    tables = Tables(spark, data_dir)
    tables.stop_list().words.createOrReplaceTempView(STOP_WORDS_VIEW)
    parameters = {
        "kept_then_deleted": STRIP_NON_LETTERS_PATTERN,
        "part_rows": HOT_KEY_ROWS.get(spark),
    }
    return query_views(
        tables.reviews(), tables.products(), TITLE_MENTIONS_STATEMENT, parameters
    )
