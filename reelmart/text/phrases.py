"""Single-pass detection of frequent bigrams with bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import word_pairs

# Per-task sketches are first merged in this many groups, so no single task merges all of them.
MERGE_GROUPS = 128


def find_frequent_phrases(reviews: DataFrame, one_in: int = 5_000) -> DataFrame:
    """Find every bigram that accounts for at least ``1 / one_in`` of all bigram occurrences.

    Each task keeps a Misra-Gries sketch instead of exact counts. Estimates never undercount, and
    overcount by less than half the threshold, so no frequent bigram is missed and none below half
    the threshold is reported.
    """
    # The sketch's error, as a fraction of the total count, is at most 3.5 / (4/3 * items tracked).
    max_items_tracked = F.lit(6 * one_in)
    phrases = reviews.select(F.inline(word_pairs(F.col("words")))).select(
        F.concat_ws(" ", "left", "right").alias("phrase"),
        (F.spark_partition_id() % MERGE_GROUPS).alias("group"),
    )
    merged = (
        phrases.groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "phrase", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
        # Without a grouping key, Spark 4.1 fails on the empty sketch of a task that has no rows.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    top_phrases = F.call_function("approx_top_k_estimate", "sketch", F.lit(2 * one_in))
    return (
        merged.select(F.inline(top_phrases).alias("phrase", "occurrences"), "total")
        .filter(F.col("occurrences") * one_in >= F.col("total"))
        .drop("total")
    )
