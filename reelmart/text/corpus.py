"""Readers for the latest version of each raw review in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.groups import latest
from reelmart.operators.words import with_words
from reelmart.sources.tables import read_table


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each ``id_review``."""
    return latest(read_table(spark, data_dir, "raw_reviews"), "id_review")


def read_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reviews with ``words``: their tokens minus the dataset's stop words."""
    return with_words(
        read_reviews(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )
