"""The external warehouse that the daily run exports to."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.groups import union_all
from reelmart.plans import star
from reelmart.sources import files
from reelmart.sources.schemas import quote_name

FILE_FORMATS = ("parquet", "orc", "json")


@dataclass(frozen=True)
class Destination:
    """Reads and writes ``<dataset>.<name>`` tables through the Spark data source ``connector``.

    A connector such as ``bigquery`` receives the name in its ``table`` option. For ``FILE_FORMATS``,
    the dataset must be an existing namespace in the Spark catalog. ``table_options`` extends or
    overrides ``options`` per table, and ``table_names`` maps tables to their destination names.
    """

    connector: str
    dataset: str
    options: Mapping[str, str] = field(default_factory=dict)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    table_names: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for options in (self.options, *self.table_options.values()):
            if "path" in map(str.lower, options):
                raise ValueError("an export replaces tables by name and takes no path")

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite one table, leaving the rest of the dataset unchanged."""
        writer = (
            df.write.format(self.connector)
            .options(**self._options(table))
            .mode("overwrite")
        )
        if self.connector in FILE_FORMATS:
            database_uri = df.sparkSession.catalog.getDatabase(self.dataset).locationUri
            table_path = files.join(database_uri, f"{table}-{uuid.uuid4().hex}")
            writer.saveAsTable(self._catalog_name(table), path=table_path)
        else:
            writer.save(table=".".join(self._name(table)))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table from the destination."""
        if self.connector in FILE_FORMATS:
            return spark.table(self._catalog_name(table))
        reader = spark.read.format(self.connector).options(**self._options(table))
        return reader.load(table=".".join(self._name(table)))

    def contents(self, spark: SparkSession) -> DataFrame:
        """Return ``row_count`` and two audit metrics for each star schema table in the destination.

        ``members_used`` counts the dimension rows referenced by at least one fact, and ``positives``
        counts the facts with score 1. Both are null where they do not apply.
        """
        fact_df = self.read(spark, star.FACT_TABLE)
        row_count = F.count("*").alias("row_count")
        summaries = []
        for dimension in star.DIMENSIONS:
            dim_df = self.read(spark, dimension.table)
            count_exprs = [row_count]
            if dimension in star.FACT_DIMENSIONS:
                referenced_keys = fact_df.select(
                    F.col(dimension.fact_key).alias("used")
                ).distinct()
                dim_df = dim_df.join(
                    referenced_keys, F.col(dimension.key) == F.col("used"), "left"
                )
                count_exprs.append(F.count("used").alias("members_used"))
            summaries.append(
                dim_df.agg(F.lit(dimension.table).alias("table_name"), *count_exprs)
            )
        positive_count = F.count_if(F.col("review_score") == 1).alias("positives")
        summaries.append(
            fact_df.agg(
                F.lit(star.FACT_TABLE).alias("table_name"), row_count, positive_count
            )
        )
        return union_all(summaries).select(
            "table_name", "row_count", "members_used", "positives"
        )

    def _options(self, table: str) -> dict[str, str]:
        return {**self.options, **self.table_options.get(table, {})}

    def _name(self, table: str) -> tuple[str, str]:
        return self.dataset, self.table_names.get(table, table)

    def _catalog_name(self, table: str) -> str:
        return ".".join(map(quote_name, self._name(table)))
