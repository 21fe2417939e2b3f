"""Text analysis queries over a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import split_at_spaces
from reelmart.operators.words import with_words
from reelmart.sources.tables import read_repartitioned, read_table
from reelmart.text import keywords as rule
from reelmart.text import phrases, vocabulary, word_sets
from reelmart.text.corpus import read_reviews, read_words


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw review's tokens, before and after stop word removal.

    The text is lowercased and split on every whitespace character, so repeated spaces produce empty
    tokens and punctuation is preserved. Null text produces null arrays.
    """
    reviews = read_repartitioned(spark, data_dir, "raw_reviews").select(
        "id_review", "ingest_date", split_at_spaces(F.col("review_str")).alias("tokens")
    )
    return with_words(
        reviews, read_table(spark, data_dir, "stop_words"), F.col("tokens")
    )


def keyword_flags(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("good", "great", "superb", "loved", "well"),
) -> DataFrame:
    """Flag reviews against multiple keywords and list the matches.

    One row per review. ``hits`` includes repeated matches. A keyword that is a stop word never
    matches, and neither does one with punctuation attached.
    """
    stop_words = read_table(spark, data_dir, "stop_words")
    return rule.match_keywords(read_reviews(spark, data_dir), stop_words, keywords)


def keyword_rule_accuracy(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("good", "great", "fine", "loved", "enjoyed"),
) -> DataFrame:
    """Evaluate candidate keywords against the manual labels.

    One row per keyword, evaluated on its own, with its confusion matrix, precision, recall and
    accuracy over all labelled reviews.
    """
    labels = read_table(spark, data_dir, "review_labels")
    return rule.evaluate_keyword_rules(read_reviews(spark, data_dir), labels, keywords)


def keyword_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that the keyword rule is likely to misclassify.

    One row per review where "good" is always missed because of punctuation, as in "good.", or
    always follows "not", "no" or "never".
    """
    return rule.find_keyword_blind_spots(read_reviews(spark, data_dir))


def review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits to review text and their effect on the flag.

    One row per text change, numbered in ingestion order. Resending unchanged text does not count as
    an edit; reverting to an earlier version does.
    """
    return rule.find_review_edits(read_table(spark, data_dir, "raw_reviews"))


def review_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 50 flagged and 50 unflagged reviews per month.

    Each row includes the full text and the stratum size, for a manual audit of the flag. Reviews
    are sampled uniformly within each stratum.
    """
    return rule.draw_stratified_sample(read_reviews(spark, data_dir))


def approx_review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate length quantiles for flagged and unflagged reviews.

    One row per flag and percentile, with the length in tokens. The relative rank error is at most
    1 in 2,000.
    """
    return rule.estimate_length_quantiles(read_reviews(spark, data_dir))


def top_words_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per device, computed from raw reviews and logs.

    A review's device comes from its latest log. Words are ranked by total occurrences; ``reviews``
    is the number of reviews containing the word.
    """
    raw_logs = read_table(spark, data_dir, "raw_logs")
    return vocabulary.get_top_words_per_device(read_words(spark, data_dir), raw_logs)


def review_key_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top three words by TF-IDF.

    A word's weight is its count in the review times ln((N + 1) / (n + 1)), where N is the total
    number of reviews and n is the number containing the word.
    """
    return vocabulary.extract_key_terms(read_words(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten words by week-over-week increase in review count.

    Weeks start on Monday and are based on ingest date. A week is included only if the previous week
    has reviews. New film titles show up here first.
    """
    return vocabulary.find_trending_words(read_words(spark, data_dir))


def central_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score words by centrality in the word adjacency graph.

    One row per word with a neighbour. ``score`` is its PageRank after ten iterations, with edges
    weighted by how often two words are adjacent. The scores sum to 1.
    """
    return vocabulary.compute_word_pagerank(read_words(spark, data_dir))


def frequent_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three words with at least 5% support.

    One row per itemset, with its support (share of reviews) and its ``lift``: the ratio of its
    observed frequency to that expected if its words were independent.
    """
    return word_sets.find_frequent_itemsets(read_words(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams across all raw reviews, with estimated counts.

    One row per bigram with a frequency of about 1 in 5,000 or higher after stop word removal. No
    bigram above that threshold is missed.
    """
    raw_reviews = read_repartitioned(spark, data_dir, "raw_reviews")
    stop_words = read_table(spark, data_dir, "stop_words")
    return phrases.find_frequent_phrases(with_words(raw_reviews, stop_words))
