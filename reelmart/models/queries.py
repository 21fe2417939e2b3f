"""Queries that fit models to the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.models import effects, imputation, meaning, segments, sentiment, topics
from reelmart.operators.scratch import materialize, create_scratch_dir
from reelmart.plans.pairs import read_pairs
from reelmart.sources.tables import read_table
from reelmart.text.corpus import read_reviews


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment model, and score every review with the saved model.

    One row per review, with its probability of being positive and the predicted flag. The held-out
    accuracy is logged and saved alongside that of the keyword rule.
    """
    reviews = materialize(
        read_reviews(spark, data_dir).select("id_review", "review_str")
    )
    model_dir = create_scratch_dir(spark, "sentiment")
    sentiment.train_and_save(
        reviews, read_table(spark, data_dir, "review_labels"), model_dir
    )
    return sentiment.score(reviews, sentiment.load(model_dir)).drop("review_str")


def sentiment_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's sentiment weight from the training labels.

    One row per word found in at least five training reviews. ``weight`` is its likelihood ratio of
    liked to other reviews, so high-weight words are candidates for the keyword list.
    """
    labels = read_table(spark, data_dir, "review_labels")
    stop_words = read_table(spark, data_dir, "stop_words")
    return sentiment.compute_word_weights(
        read_reviews(spark, data_dir), labels, stop_words
    )


def adjusted_location_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's positive share, adjusted for reviewer leniency.

    One row per location, with the raw and the adjusted share. Where they differ, a few highly
    active accounts dominate the raw share.
    """
    return effects.compute_adjusted_shares(read_pairs(spark, data_dir))


def score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratio of a positive review for each device, OS and season.

    One row per factor and level, from a logistic regression that controls for the other two
    factors. A ratio above 1 raises the odds.
    """
    return effects.compute_odds_ratios(read_pairs(spark, data_dir))


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to one of five behavioural segments.

    One row per account, with the three clustering features: the base-10 logarithm of its review
    count, its positive share and its share of mobile reviews.
    """
    return segments.segment_accounts(read_pairs(spark, data_dir))


def os_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = date(2022, 10, 1)
) -> DataFrame:
    """Predict the OS of each review logged on or after ``cutoff``, training on earlier reviews.

    One row per such pair, with the stored and the predicted OS. The prediction uses only the
    account, device and location, so it also works for logs whose OS is missing or unknown.
    """
    before_cutoff = (F.col("log_ingest_date") < cutoff).alias("earlier")
    columns = ["review_id", "user_id", "device", "location", "os", before_cutoff]
    pairs = materialize(read_pairs(spark, data_dir).select(columns), "pairs")
    predictions = imputation.predict_systems(
        pairs.filter("earlier"), pairs.filter("NOT earlier")
    )
    return predictions.select("review_id", "os", "predicted_os")


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's topic distribution, with each topic's top words.

    One row per review for each of ten topics. A review's shares sum to 1.
    """
    return topics.fit_topics(
        read_reviews(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def keyword_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words whose contexts are most similar to those of "good".

    Returns the top twenty, ranked by ``place``, as candidates for the keyword list. Antonyms have
    similar contexts too; they are down-ranked because they occur in different reviews from "good".
    """
    stop_words = read_table(spark, data_dir, "stop_words")
    return meaning.find_similar_words(read_reviews(spark, data_dir), stop_words)
