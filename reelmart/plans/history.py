"""SCD Type 2 fact history, rebuilt from staging because each daily load overwrites the facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.plans.fact_store import (
    FACT_VALUES_SCHEMA,
    fact_values,
    union_staged_versions,
)
from reelmart.sources.schemas import DATE, LONG, nullable_schema
from reelmart.sources.stored import StoredTable

PERIODS_SCHEMA = StructType(
    [
        *nullable_schema(review_id=LONG, valid_from=DATE, valid_to=DATE),
        *FACT_VALUES_SCHEMA,
    ]
)

_OPEN_PARTITION = "open"


def build_fact_periods(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per fact and validity period, starting a new period when its values change.

    ``valid_to`` is exclusive: the date the fact changed or was deleted, or null if it is current.
    Rows are pre-aggregated to one per id and day before the shuffle, which limits skew: even a
    heavily duplicated id has at most one row per calendar day.
    """
    valid_from = F.coalesce("review.ingest_date", "log.ingest_date").alias("valid_from")
    review_window = Window.partitionBy("review_id").orderBy("valid_from")
    values = F.col("values")
    return (
        union_staged_versions(reviews, logs)
        .groupBy("review_id", valid_from)
        .agg(*(F.max(col_name).alias(col_name) for col_name in ("review", "log")))
        .withColumns(
            {
                col_name: F.max(col_name).over(review_window)
                for col_name in ("review", "log")
            }
        )
        .transform(fact_values)
        .withColumn("changed", ~values.eqNullSafe(F.lag(values).over(review_window)))
        .filter("changed")
        .withColumn("valid_to", F.lead("valid_from").over(review_window))
        .filter(values.isNotNull())
        .select("review_id", "valid_from", "valid_to", "values.*")
    )


class FactHistory:
    """A stored table of validity periods, partitioned by the month of ``valid_to``."""

    def __init__(self, spark: SparkSession, folder: str):
        partition_expr = F.coalesce(
            F.date_format("valid_to", "yyyy-MM"), F.lit(_OPEN_PARTITION)
        )
        self.periods = StoredTable(spark, folder, PERIODS_SCHEMA, partition_expr)

    def rebuild(self, reviews: DataFrame, logs: DataFrame) -> None:
        """Rebuild the history from staging. Compacted staging yields only each id's last period."""
        self.periods.replace(build_fact_periods(reviews, logs))

    def facts_on(self, as_of_date: date) -> DataFrame:
        """Return the facts as of the given date, pruning the partitions of earlier months."""
        iso_date = as_of_date.isoformat()
        partitions = [
            name
            for name in self.periods.parts
            if name == _OPEN_PARTITION or name >= iso_date[:7]
        ]
        is_effective = (F.col("valid_from") <= iso_date) & (
            F.isnull("valid_to") | (F.col("valid_to") > iso_date)
        )
        return (
            self.periods.read(partitions)
            .filter(is_effective)
            .drop("valid_from", "valid_to")
        )
