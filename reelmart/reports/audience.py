"""Audience size reports: approximate distinct account counts and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelmart.functions.dates import period_start
from reelmart.functions.measures import count_reviews, sum_counts
from reelmart.operators.graphs import connected_components
from reelmart.operators.joins import lookup
from reelmart.operators.scratch import cached, materialize
from reelmart.sources.schemas import DATE, LONG, nullable_schema
from reelmart.sources.stored import StoredTable

# 2**14 registers keep a sketch under 16 KB, at a standard error below one percent.
HLL_LG_CONFIG_K = 14
MONTHLY_SKETCHES_SCHEMA = nullable_schema(
    month=DATE, row_count=LONG, accounts=BinaryType()
)


def store_monthly_sketches(reviews: DataFrame, table_dir: str) -> DataFrame:
    """Upsert a HyperLogLog sketch of the accounts for each month in ``reviews``.

    Other months are preserved, so a monthly job passes only its own month. Returns all sketches.
    """
    monthly_sketches = (
        reviews.dropna(subset="user_id")
        .groupBy(period_start(F.col("ingest_date"), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("accounts"),
        )
    )
    table = StoredTable(reviews.sparkSession, table_dir, MONTHLY_SKETCHES_SCHEMA)
    with cached(monthly_sketches) as cached_sketches:
        table.upsert(cached_sketches, ["month"])
    return table.read()


def estimate_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per month, per year and overall by merging monthly sketches."""
    grain = (
        F.when(F.grouping("year") == 1, "total")
        .when(F.grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        sketches.withColumn("year", period_start(F.col("month"), "year"))
        .rollup("year", "month")
        .agg(
            grain.alias("grain"),
            *sum_counts("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("reviewers"),
        )
        .withColumn("period_start", F.coalesce("month", "year"))
        .select("grain", "period_start", "row_count", "reviewers")
    )


def link_by_phone(pairs: DataFrame) -> DataFrame:
    """Assign each account to its connected component in the graph of shared phone numbers.

    Numbers are normalized to digits. Placeholders with no nonzero digit create no links.
    """
    digits = F.regexp_replace("phone_number", "[^0-9]+", "")
    user_pairs = pairs.dropna(subset="user_id")
    user_phones = materialize(
        user_pairs.groupBy("user_id", digits.alias("phone")).agg(count_reviews())
    )
    # Linking a phone's users to its lowest user id connects them all with one edge each.
    valid_phones = user_phones.filter(F.col("phone").rlike("[1-9]"))
    shared_phones = (
        valid_phones.groupBy("phone")
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = (
        lookup(valid_phones, shared_phones, "phone")
        .select("user_id", "first_user")
        .dropna()
    )
    components = connected_components(edges).toDF("user_id", "group_id")

    members = materialize(
        user_phones.groupBy("user_id")
        .agg(*sum_counts("reviews"))
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "user_id"))
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("reviews").alias("group_reviews")
    )
    return lookup(members, group_totals, "group_id").select(
        "user_id", "group_id", "group_size", "group_reviews"
    )
