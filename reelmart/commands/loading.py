"""Commands that load landing data into the warehouse: the daily refresh and its steps."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from reelmart.functions.text import POSITIVE_KEYWORDS
from reelmart.plans import staging, star
from reelmart.plans.destination import Destination
from reelmart.plans.fact_store import FactStore
from reelmart.plans.history import FactHistory
from reelmart.plans.refresh import RefreshPaths, run_daily_refresh
from reelmart.plans.staging import LOGS, REVIEWS
from reelmart.plans.warehouse import Warehouse
from reelmart.sources.landing import Landing
from reelmart.sources.stored import read_folder
from reelmart.sources.tables import read_stop_words


def refresh(
    spark: SparkSession,
    root: str,
    stop_words: str,
    keywords: Sequence[str] = POSITIVE_KEYWORDS,
    ingest_date: date | None = None,
    wait_seconds: float = 0,
    expected_day: date | None = None,
    namespace: str | None = None,
    connector: str | None = None,
    dataset: str | None = None,
    options: Sequence[str] = (),
    fact_name: str = star.FACT_TABLE,
) -> None:
    """Run the daily refresh: wait for both feeds, stage them, reload the warehouse and export it.

    Input files are expected in landing/reviews and landing/logs under the root. An interrupted
    refresh is safe to rerun. With --namespace, the tables are registered for SQL queries. With
    --connector and --dataset, the final step overwrites the tables in an external warehouse.
    """
    if bool(connector) != bool(dataset):
        raise ValueError("an export needs both --connector and --dataset")
    warehouse = run_daily_refresh(
        spark,
        RefreshPaths.under(root),
        read_stop_words(spark, stop_words),
        keywords,
        ingest_date,
        wait_seconds,
        expected_day,
        (
            _build_destination(connector, dataset, options, fact_name)
            if connector
            else None
        ),
    )
    if namespace:
        warehouse.register(namespace)


def stage_reviews(
    spark: SparkSession,
    landing: str,
    staging_dir: str,
    stop_words: str,
    keywords: Sequence[str] = POSITIVE_KEYWORDS,
    ingest_date: date | None = None,
    quarantine: str | None = None,
) -> None:
    """Flag the sentiment of newly landed reviews and append them to the review staging table."""
    landing_source = Landing(spark, landing, REVIEWS.raw, ingest_date)
    stop_words_df = read_stop_words(spark, stop_words)
    staging.stage_reviews(
        landing_source, staging_dir, stop_words_df, keywords, quarantine
    )


def stage_logs(
    spark: SparkSession,
    landing: str,
    staging_dir: str,
    rejects: str,
    ingest_date: date | None = None,
    quarantine: str | None = None,
) -> None:
    """Parse newly landed logs and append them to the log staging table."""
    landing_source = Landing(spark, landing, LOGS.raw, ingest_date)
    staging.stage_logs(landing_source, staging_dir, rejects, quarantine)


def load_warehouse(
    spark: SparkSession,
    reviews: str,
    logs: str,
    warehouse: str,
    namespace: str | None = None,
) -> None:
    """Rebuild the six warehouse tables from the review and log staging tables."""
    target = Warehouse(spark, warehouse)
    target.load(
        read_folder(spark, reviews, REVIEWS.staged),
        read_folder(spark, logs, LOGS.staged),
    )
    if namespace:
        target.register(namespace)


def check_warehouse(spark: SparkSession, warehouse: str) -> None:
    """Audit every warehouse column; fail on a type mismatch, invalid null or orphaned key."""
    Warehouse(spark, warehouse).audit().show(truncate=False)


def export_warehouse(
    spark: SparkSession,
    warehouse: str,
    connector: str,
    dataset: str,
    options: Sequence[str] = (),
    fact_name: str = star.FACT_TABLE,
) -> None:
    """Overwrite the six tables in an external warehouse using its Spark connector."""
    Warehouse(spark, warehouse).export(
        _build_destination(connector, dataset, options, fact_name)
    )


def merge_facts(
    spark: SparkSession, reviews: str, logs: str, store: str, since: date = date.min
) -> None:
    """Incrementally merge the rows staged since a given date into a fact store."""
    changes_df = FactStore(spark, store).merge(
        staging.read_since(spark, reviews, REVIEWS, since),
        staging.read_since(spark, logs, LOGS, since),
    )
    changes_df.groupBy("action").count().show()


def compact_facts(spark: SparkSession, store: str) -> None:
    """Compact the parts of a fact store that have had many merges, dropping superseded rows."""
    FactStore(spark, store).compact()


def build_history(spark: SparkSession, reviews: str, logs: str, history: str) -> None:
    """Rebuild each fact's validity intervals from the staging tables."""
    staged_dfs = read_folder(spark, reviews, REVIEWS.staged), read_folder(
        spark, logs, LOGS.staged
    )
    FactHistory(spark, history).rebuild(*staged_dfs)


def facts_on(spark: SparkSession, history: str, day: date, output: str) -> None:
    """Write a snapshot of the facts as of a past date, using only the fact history."""
    FactHistory(spark, history).facts_on(day).write.parquet(output)


def merge_locations(spark: SparkSession, logs: str, dimension: str) -> None:
    """Insert new locations from staged logs into a dimension table, preserving existing keys."""
    star.merge_members(
        read_folder(spark, logs, LOGS.staged), star.DIM_LOCATION, dimension
    )


def _build_destination(
    connector: str, dataset: str, options: Sequence[str], fact_name: str
) -> Destination:
    table_options = defaultdict(dict)
    for option in options:
        scoped_key, value = option.split("=", 1)
        table, _, key = scoped_key.rpartition(":")
        table_options[table][key] = value
    common_options = table_options.pop("", {})
    return Destination(
        connector, dataset, common_options, table_options, {star.FACT_TABLE: fact_name}
    )
