"""Word rankings per device, per review, per week and across the whole corpus.

All functions take reviews with a ``words`` column. Word counts are partially aggregated within each
task before any shuffle, so high-frequency words do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import period_start
from reelmart.functions.measures import count_reviews
from reelmart.functions.text import word_pairs
from reelmart.operators.graphs import page_rank
from reelmart.operators.groups import latest, top_per_group
from reelmart.operators.joins import lookup
from reelmart.operators.scratch import materialize
from reelmart.operators.words import explode_word_counts, count_reviews_per_word
from reelmart.operators.xml_logs import with_log_fields


def get_top_words_per_device(
    reviews: DataFrame, raw_logs: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the most frequent words per device, using the device in each review's latest log."""
    devices = with_log_fields(latest(raw_logs, "id_review"), {"device": "device"})
    device_reviews = reviews.join(
        devices.select("id_review", "device").dropna(), "id_review"
    )
    # Append each review's distinct words so one aggregation counts both occurrences and reviews.
    exploded_words = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "index", "word"
    )
    is_occurrence = F.col("index") < F.col("length")
    counts = (
        device_reviews.withColumn("length", F.size("words"))
        .select("device", "length", exploded_words)
        .groupBy("device", "word")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("reviews"),
        )
    )
    return top_per_group(
        counts, ["device"], [F.desc("occurrences"), "word"], top_n
    ).select("device", "place", "word", "occurrences", "reviews")


def extract_key_terms(reviews: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the words with the highest TF-IDF weight in each review."""
    review_words = materialize(reviews.select("id_review", "words"), "words")
    doc_frequencies = count_reviews_per_word(review_words).toDF(
        "word", "reviews_with_word"
    )
    idf = F.log((review_words.count() + 1) / (F.col("reviews_with_word") + 1))
    terms = lookup(
        explode_word_counts(review_words, "id_review"), doc_frequencies, "word"
    ).withColumn("weight", F.col("uses") * idf)
    return top_per_group(
        terms, ["id_review"], [F.desc("weight"), "word"], top_n
    ).select("id_review", "place", "word", "uses", "reviews_with_word", "weight")


def find_trending_words(reviews: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the words with the largest week-over-week increase in review count.

    A week is skipped if the previous week had no reviews.
    """
    # Reviews without words are counted under a null word so their week is still represented.
    counts = materialize(
        reviews.select(
            period_start(F.col("ingest_date"), "week").alias("week_start"),
            F.explode_outer(F.array_distinct("words")).alias("word"),
        )
        .groupBy("week_start", "word")
        .agg(count_reviews())
    )
    comparable_weeks = counts.select(
        F.date_add("week_start", 7).alias("week_start")
    ).distinct()
    prior_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    increase = F.col("reviews") - F.col("prior_reviews")
    trending_words = (
        counts.dropna()
        .withColumn(
            "prior_reviews", F.zeroifnull(F.sum("reviews").over(prior_week_window))
        )
        .filter(increase > 0)
    )
    return (
        top_per_group(trending_words, ["week_start"], [increase.desc(), "word"], top_n)
        .join(comparable_weeks, "week_start")
        .select("week_start", "place", "word", "reviews", "prior_reviews")
    )


def compute_word_pagerank(reviews: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute PageRank on an undirected word graph, weighted by how often words are adjacent."""
    edges = (
        reviews.select(F.inline(word_pairs(F.col("words"))))
        .filter(F.col("left") != F.col("right"))
        .groupBy(
            F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")
        )
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "word")
