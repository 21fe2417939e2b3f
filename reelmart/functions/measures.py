"""Aggregate and ratio expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_reviews() -> Column:
    """Count the rows in the group, aliased as ``reviews``."""
    return F.count("*").alias("reviews")


def count_positives() -> Column:
    """Count positive reviews, aliased as ``positives``. Null flags are not counted."""
    return F.count_if(F.col("positive_review") == 1).alias("positives")


def count_reviewers() -> Column:
    """Return the exact distinct count of non-null user IDs, aliased as ``reviewers``."""
    return F.count_distinct("user_id").alias("reviewers")


def sum_counts(*names: str) -> list[Column]:
    """Sum counts from a finer grain, preserving their column names."""
    return [F.sum(name).alias(name) for name in names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning null on division by zero."""
    return F.try_divide(numerator, denominator)


def most_frequent(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    sort_key = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), sort_key))["value"]
