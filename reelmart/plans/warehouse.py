"""The warehouse job, which loads the six star-schema tables from staging.

Each load writes all tables to a new folder, validates them and then publishes them atomically.
Readers therefore never see the fact table of one load with the dimensions of another.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.parallel import run_concurrently
from reelmart.operators.scratch import materialize
from reelmart.plans import star
from reelmart.plans.audit import WarehouseError, audit_tables, check_foreign_keys
from reelmart.plans.destination import Destination
from reelmart.plans.pairs import FACT_VALUE_COLUMNS, join_latest
from reelmart.sources import files
from reelmart.sources.schemas import conform_to_schema, quote_name
from reelmart.sources.stored import Manifest

StepHook = Callable[[str], None]


def log_step(step: str) -> None:
    """Log a step's name. This is the default hook that a job calls before each step."""
    logging.getLogger(__name__).info(step)


class Warehouse:
    """The published tables in a warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.manifest = Manifest(spark, root)

    def path(self, table: str) -> str:
        """Return the current Parquet folder of a published table."""
        if table not in self.manifest.parts:
            raise FileNotFoundError(
                f"no table {table} is published in {self.manifest.root}"
            )
        return self.manifest.paths([table])[0]

    def read(self, table: str) -> DataFrame:
        """Read a published table with its declared schema."""
        return self.spark.read.schema(star.TABLE_SCHEMAS[table]).parquet(
            self.path(table)
        )

    def resolved_facts(self) -> DataFrame:
        """Return the published facts with date, location, OS and browser keys resolved to values."""
        dimensions = {dim: self.read(dim.table) for dim in star.FACT_DIMENSIONS}
        return star.resolve_keys(self.read(star.FACT_TABLE), dimensions)

    def audit(self) -> DataFrame:
        """Audit the published tables as stored; see ``audit_tables``."""
        # Read without an explicit schema so that the audit checks the schema in the files.
        tables = list(self.manifest.parts)
        reads = [partial(self.spark.read.parquet, self.path(table)) for table in tables]
        return audit_tables(
            dict(zip(tables, run_concurrently(self.spark, *reads), strict=True))
        )

    @property
    def source_version(self) -> str | None:
        """The staging version that the published tables were built from, if recorded."""
        return self.manifest.marks.get("source version") or None

    def load(
        self,
        reviews: DataFrame,
        logs: DataFrame,
        on_step: StepHook = log_step,
        source_version: str = "",
    ) -> None:
        """Rebuild all six tables from staged reviews and logs.

        Nothing is published if a required value is null or a foreign key matches no dimension row.
        """
        on_step("join reviews and logs")
        pairs = materialize(
            join_latest(reviews, logs).select("review_id", *FACT_VALUE_COLUMNS), "pairs"
        )
        folder = self.manifest.new_folder()
        stored_dims = self._write_dimensions(
            folder, star.build_dimensions(pairs), on_step
        )
        fact = star.build_fact(
            pairs, {dim: stored_dims[dim] for dim in star.FACT_DIMENSIONS}
        )
        tables = {dimension.table: dim_df for dimension, dim_df in stored_dims.items()}
        tables[star.FACT_TABLE] = self._write(folder, star.FACT_TABLE, fact, on_step)

        on_step("audit and publish")
        check_foreign_keys(tables)
        table_paths = {table: [files.join(folder, table)] for table in tables}
        self.manifest.publish(table_paths, {"source version": source_version})

    def load_dimensions(
        self, pairs: DataFrame, dimensions: Sequence[star.Dimension]
    ) -> dict[star.Dimension, DataFrame]:
        """Rebuild the given dimensions and return them as stored. Fails if a fact table exists."""
        if star.FACT_TABLE in self.manifest.parts:
            raise WarehouseError(
                "new dimension keys would break the fact; load all tables instead"
            )
        folder = self.manifest.new_folder()
        stored_dims = self._write_dimensions(
            folder, star.build_dimensions(pairs, dimensions), log_step
        )
        table_paths = {dim.table: [files.join(folder, dim.table)] for dim in dimensions}
        self.manifest.publish(self.manifest.parts | table_paths)
        return stored_dims

    def register(self, namespace: str) -> None:
        """Register the published tables as views in a catalog namespace, for use from SQL."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}")
        for table in self.manifest.parts:
            path = files.qualify_path(self.spark, self.path(table))
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_name(namespace)}.{table} "
                f"AS SELECT * FROM parquet.{quote_name(path)}"
            )

    def export(self, destination: Destination, on_step: StepHook = log_step) -> None:
        """Overwrite the six tables of an external warehouse with the published ones.

        The export is not atomic: tables are replaced one at a time, the fact table last. Rerun it
        if it is interrupted.
        """
        for table in [*(dim.table for dim in star.DIMENSIONS), star.FACT_TABLE]:
            on_step(f"export {table}")
            destination.replace(table, self.read(table))

    def _write_dimensions(
        self,
        folder: str,
        dimensions: Mapping[star.Dimension, DataFrame],
        on_step: StepHook,
    ) -> dict[star.Dimension, DataFrame]:
        writes = [
            partial(self._write, folder, dimension.table, dim_df, on_step)
            for dimension, dim_df in dimensions.items()
        ]
        return dict(zip(dimensions, run_concurrently(self.spark, *writes), strict=True))

    def _write(
        self, folder: str, table: str, df: DataFrame, on_step: StepHook
    ) -> DataFrame:
        on_step(f"write {table}")
        schema = star.TABLE_SCHEMAS[table]
        path = files.join(self.manifest.root, folder, table)
        conform_to_schema(df, schema).write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)
