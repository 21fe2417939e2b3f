"""Commands for reports, checks and models. Without --output, the first result rows are shown."""

import inspect
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import sentiment
from reelmart.plans.pairs import read_staging
from reelmart.quality.csv_scans import infer_column_types
from reelmart.queries import QUERIES
from reelmart.reports.bundle import write_reports
from reelmart.sources.csv_records import read_lines
from reelmart.sources.tables import read_table
from reelmart.text.corpus import read_reviews


def query(
    spark: SparkSession, name: Literal[*QUERIES], data: str, output: str | None = None
) -> None:
    """Run a report, check or model on a data folder. Use the describe command to list them."""
    _write_or_show(QUERIES[name](spark, data), output)


def reports(spark: SparkSession, data: str, output: str) -> None:
    """Write all time, location, platform and account reports, joining the staging tables once."""
    write_reports(*read_staging(spark, data), output)


def describe(name: str | None = None) -> None:
    """List the available queries, or print the full description of one."""
    if name:
        print(inspect.getdoc(QUERIES[name]))
    else:
        summaries = {
            key: inspect.getdoc(QUERIES[key]).splitlines()[0] for key in QUERIES
        }
        print("\n".join(f"{key:28}{summary}" for key, summary in summaries.items()))


def infer_csv(
    spark: SparkSession, inputs: Sequence[str], output: str | None = None
) -> None:
    """Infer the column types of each CSV file to detect schema drift."""
    _write_or_show(infer_column_types(read_lines(spark, list(inputs))), output)


def train_sentiment(spark: SparkSession, data: str, model: str) -> None:
    """Train a sentiment model on a data folder's manual labels and save it with its accuracy."""
    labels_df = read_table(spark, data, "review_labels")
    sentiment.train_and_save(read_reviews(spark, data), labels_df, model)


def score_sentiment(
    spark: SparkSession, data: str, model: str, output: str | None = None
) -> None:
    """Score a data folder's reviews with a saved sentiment model."""
    scores_df = sentiment.score(read_reviews(spark, data), sentiment.load(model))
    _write_or_show(scores_df.select("id_review", "probability", "predicted"), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.printSchema()
        df.show()
