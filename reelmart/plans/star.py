"""The star schema: five dimensions and a fact table with deterministic surrogate keys.

Dimension keys are assigned from 0 in ascending member order, nulls first. The same review-log
pairs therefore produce the same keys regardless of row order, duplicates or partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.dates import season
from reelmart.operators.groups import value_counts
from reelmart.operators.ordered import add_row_numbers
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.scratch import scratch_tables
from reelmart.plans.pairs import FACT_VALUE_COLUMNS, is_fact
from reelmart.sources.schemas import (
    DATE,
    LONG,
    STRING,
    conform_to_schema,
    nullable_schema,
    non_nullable_schema,
)
from reelmart.sources.stored import StoredTable


@dataclass(frozen=True)
class Dimension:
    """A dimension table whose schema lists the surrogate key first and the member column second."""

    table: str
    schema: StructType
    fact_key: str

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def member(self) -> str:
        return self.schema.names[1]


DIM_DATE = Dimension(
    "dim_date",
    nullable_schema(
        id_date=LONG,
        log_date=DATE,
        day=STRING,
        month=STRING,
        year=STRING,
        season=STRING,
    ),
    "id_log_date",
)
DIM_DEVICE = Dimension(
    "dim_device", nullable_schema(id_device=LONG, device=STRING), "id_device"
)
DIM_LOCATION = Dimension(
    "dim_location", nullable_schema(id_location=LONG, location=STRING), "id_location"
)
DIM_OS = Dimension("dim_os", nullable_schema(id_os=LONG, os=STRING), "id_os")
DIM_BROWSER = Dimension(
    "dim_browser", nullable_schema(id_browser=LONG, browser=STRING), "id_browser"
)

TEXT_DIMENSIONS = (DIM_DEVICE, DIM_LOCATION, DIM_OS, DIM_BROWSER)
DIMENSIONS = (DIM_DATE, *TEXT_DIMENSIONS)

FACT_TABLE = "fact"
FACT_ID = "id_movie_analytics"
FACT_SCHEMA = non_nullable_schema(
    id_movie_analytics=LONG,
    id_log_date=LONG,
    id_location=LONG,
    id_os=LONG,
    id_browser=LONG,
    review_score=LONG,
)

TABLE_SCHEMAS = {FACT_TABLE: FACT_SCHEMA} | {
    dim.table: dim.schema for dim in DIMENSIONS
}

# The fact schema has no device key, although every fact row requires a device.
FACT_DIMENSIONS = tuple(dim for dim in DIMENSIONS if dim.fact_key in FACT_SCHEMA.names)


def build_dimensions(
    pairs: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[Dimension, DataFrame]:
    """Build the dimension tables in one pass over the pairs. Null is a member if it occurs."""
    # yyyy-MM-dd strings sort chronologically, so all members can be sorted as strings.
    members = value_counts(pairs, [dim.member for dim in dimensions]).drop("row_count")
    numbered_df = add_row_numbers(members, ["value"], "number", series="column_name")

    def build_dimension(dimension: Dimension) -> DataFrame:
        dim_df = numbered_df.filter(F.col("column_name") == dimension.member).select(
            F.col("number").alias(dimension.key), F.col("value").alias(dimension.member)
        )
        return conform_to_schema(
            with_date_parts(dim_df) if dimension == DIM_DATE else dim_df,
            dimension.schema,
        )

    return {dimension: build_dimension(dimension) for dimension in dimensions}


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add the ``day``, ``month``, ``year`` and ``season`` of ``log_date``."""
    log_date = F.col("log_date").cast("date")
    return df.withColumns(
        {
            "day": F.day(log_date),
            "month": F.month(log_date),
            "year": F.year(log_date),
            "season": season(log_date),
        }
    )


def build_fact(
    pairs: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    id_column: str = "review_id",
) -> DataFrame:
    """Build the fact table from complete pairs, replacing dimension members with surrogate keys.

    The fact id defaults to the review id, which needs no shuffle and is stable across loads.
    The joins have no broadcast hint, so Spark broadcasts a dimension only if its stored size allows.
    """
    fact = pairs.filter(is_fact())
    for dimension, dim_df in dimensions.items():
        lookup_df = dim_df.select(
            F.col(dimension.key).alias(dimension.fact_key), dimension.member
        )
        fact = fact.join(lookup_df, dimension.member, "left")
    return fact.select(
        F.col(id_column).alias(FACT_ID),
        *(dimension.fact_key for dimension in dimensions),
        F.col("positive_review").cast("long").alias("review_score"),
    )


def build_numbered_fact(pairs: DataFrame) -> DataFrame:
    """Build the fact table with all five keys and consecutive ids from 0, ordered by review id."""
    spark = pairs.sparkSession
    with scratch_tables(spark, "pairs") as materialize:
        # Row numbering samples its input for range bounds, so materialize to avoid rerunning the join.
        materialized_df = materialize(pairs.select("review_id", *FACT_VALUE_COLUMNS))
        numbered_df, dimensions = run_concurrently(
            spark,
            lambda: add_row_numbers(
                materialized_df.filter(is_fact()), ["review_id"], "number"
            ),
            lambda: build_dimensions(materialized_df),
        )
    return build_fact(numbered_df, dimensions, "number")


def resolve_keys(
    fact: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Replace the fact table's foreign keys with the corresponding dimension members."""
    for dimension, dim_df in dimensions.items():
        lookup_df = dim_df.select(
            F.col(dimension.key).alias(dimension.fact_key), dimension.member
        )
        fact = fact.join(lookup_df, dimension.fact_key, "left")
    return fact.select(FACT_ID, *(dim.member for dim in dimensions), "review_score")


def merge_members(df: DataFrame, dimension: Dimension, table_dir: str) -> DataFrame:
    """Insert new members from ``df`` into a stored dimension and return the updated table.

    Existing keys are unchanged. New members get consecutive keys after the maximum, in sort order.
    """
    table = StoredTable(df.sparkSession, table_dir, dimension.schema)
    existing_df = table.read()
    next_key = existing_df.agg(F.coalesce(F.max(dimension.key) + 1, F.lit(0))).first()[
        0
    ]
    members = df.select(dimension.member).dropna().distinct()
    new_members = members.join(existing_df, dimension.member, "left_anti")
    inserts = add_row_numbers(new_members, [dimension.member], dimension.key, next_key)
    if not inserts.isEmpty():
        table.append(with_date_parts(inserts) if dimension == DIM_DATE else inserts)
    return table.read()
