"""Tests for the warehouse load and audit, the daily refresh and the fact store."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from reelmart.catalog.tables import create_namespace
from reelmart.plans import queries, refresh, sql, star
from reelmart.plans.audit import WarehouseError, audit_tables
from reelmart.plans.destination import Destination
from reelmart.plans.fact_store import FactStore, IdBlockPartitioner
from reelmart.plans.history import FactHistory
from reelmart.plans.pairs import read_pairs, read_staging
from reelmart.plans.staging import LOGS, REVIEWS
from reelmart.plans.warehouse import Warehouse
from reelmart.sources.stored import read_folder
from tests import brute_force
from tests.support import (
    MANY_PARTITIONS_CONF,
    SimulatedJobFailure,
    assert_rows_equal,
    write_landing_csv,
    get_executed_plan,
    create_df,
    build_log_xml,
    open_duckdb,
    settings,
    stop_before_publishing,
    collect_tuples,
)

MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)
FACTS_SQL = f"WITH {sql.PAIRS} SELECT * FROM facts"


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir, tmp_path_factory):
    loaded_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    loaded_warehouse.load(*read_staging(spark, awkward_dir))
    return loaded_warehouse


@pytest.fixture
def folders(tmp_path):
    return refresh.RefreshPaths.under(str(tmp_path))


def write_landing_reviews(paths, day, *rows):
    write_landing_csv(
        Path(paths.review_landing), day, [("id_review", "cid", "review_str"), *rows]
    )


def write_landing_logs(paths, day, *review_ids):
    rows = [(review_id, build_log_xml()) for review_id in review_ids]
    write_landing_csv(Path(paths.log_landing), day, [("id_review", "log"), *rows])


def read_review_scores(spark, paths):
    facts_df = Warehouse(spark, paths.warehouse).resolved_facts()
    return dict(collect_tuples(facts_df.dropna().select(star.FACT_ID, "review_score")))


def test_load_is_independent_of_row_order_duplicates_and_partitioning(
    spark, warehouse, awkward_dir, tmp_path
):
    reloaded = Warehouse(spark, str(tmp_path))
    with settings(spark, MANY_PARTITIONS_CONF):
        reloaded.load(
            *(df.union(df).repartition(5) for df in read_staging(spark, awkward_dir))
        )
    for table in star.TABLE_SCHEMAS:
        assert_rows_equal(reloaded.read(table), collect_tuples(warehouse.read(table)))


def test_read_pairs_shuffles_each_join_side_once_and_prunes_columns(
    spark, data_dir, scattered
):
    plan = get_executed_plan(read_pairs(spark, data_dir))
    assert plan.count("Exchange") == 2
    assert plan.count("partial_max") == 2
    assert "phone_number" not in plan


@pytest.mark.parametrize(
    ("table", "damage", "message"),
    [
        (
            "dim_os",
            lambda df: df.filter("os <> 'Linux'"),
            "fact.id_os matches no dimension row",
        ),
        (
            "dim_device",
            lambda df: df.union(df),
            "dim_device.id_device has null or repeated ids",
        ),
        (
            "dim_date",
            lambda df: df.withColumn("day", F.lit(1)),
            "dim_date is stored as",
        ),
        (
            "fact",
            lambda df: df.withColumn("review_score", F.nullifzero("review_score")),
            "fact.review_score is required but null",
        ),
    ],
)
def test_audit_detects_schema_and_constraint_violations(
    warehouse, table, damage, message
):
    tables = {name: warehouse.read(name) for name in star.TABLE_SCHEMAS}
    with pytest.raises(WarehouseError, match=message):
        audit_tables(tables | {table: damage(tables[table])})


def test_load_with_duplicate_keys_is_not_published(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_build = star.build_dimensions

    def build_with_duplicate_keys(pairs_df):
        dimensions = original_build(pairs_df)
        return dimensions | {
            star.DIM_OS: dimensions[star.DIM_OS].withColumn("id_os", F.lit(0))
        }

    monkeypatch.setattr(star, "build_dimensions", build_with_duplicate_keys)
    with pytest.raises(WarehouseError, match="dim_os.id_os has null or repeated ids"):
        Warehouse(spark, str(tmp_path)).load(*read_staging(spark, awkward_dir))
    assert not Warehouse(spark, str(tmp_path)).manifest.parts


def test_export_overwrites_every_table_through_connector(spark, warehouse, tmp_path):
    class Connector(DataSource, DataSourceWriter):
        """Fake external warehouse connector that records the row count written to each table."""

        def writer(self, schema, overwrite):
            assert overwrite
            return self

        def write(self, rows):
            with open(
                Path(self.options["notes"], self.options["table"]), "a"
            ) as counts_file:
                print(len(list(rows)), file=counts_file)
            return WriterCommitMessage()

    spark.dataSource.register(Connector)
    renames = {"fact": "scores"}
    options = {"notes": str(tmp_path)}
    table_opts = dict.fromkeys(star.TABLE_SCHEMAS, options)
    warehouse.export(
        Destination("Connector", "films", {"notes": "overridden"}, table_opts, renames)
    )
    row_counts = {
        path.name: sum(map(int, path.read_text().split()))
        for path in tmp_path.iterdir()
    }
    expected = {
        f"films.{name}": warehouse.read(name).count() for name in star.TABLE_SCHEMAS
    }
    expected["films.scores"] = expected.pop("films.fact")
    assert row_counts == expected
    with pytest.raises(ValueError, match="takes no path"):
        Destination("parquet", "films", {"Path": str(tmp_path)})


def test_dimension_reload_is_rejected_when_fact_table_exists(
    spark, warehouse, awkward_dir
):
    with pytest.raises(WarehouseError, match="break the fact"):
        warehouse.load_dimensions(read_pairs(spark, awkward_dir), [star.DIM_OS])


def test_registered_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.register("star")
    joined_df = spark.sql(
        "SELECT * FROM star.fact JOIN star.dim_date ON id_log_date = id_date"
    )
    assert joined_df.count() == warehouse.read("fact").count() > 0


def test_dimension_merge_preserves_surrogate_keys_and_deduplicates(spark, tmp_path):
    def merge_locations(*locations):
        df = create_df(spark, "location string", zip(locations))
        return star.merge_members(df, star.DIM_LOCATION, str(tmp_path))

    merge_locations("Oslo", "Bergen", None)
    merged_df = merge_locations("Oslo", "Alta", "Alta")
    assert_rows_equal(merged_df, [(0, "Bergen"), (1, "Oslo"), (2, "Alta")])
    assert sorted(merge_locations("Alta").inputFiles()) == sorted(
        merged_df.inputFiles()
    )


def test_refresh_starts_only_when_both_feeds_have_files(
    spark, folders, stop_words, monkeypatch
):
    write_landing_reviews(folders, MONDAY, (1, 7, "good"))
    with pytest.raises(refresh.MissingDeliveryError, match="logs"):
        refresh.run_daily_refresh(spark, folders, stop_words)
    assert not Path(folders.review_staging).exists()

    monkeypatch.setattr(
        refresh.time, "sleep", lambda _: write_landing_logs(folders, TUESDAY, 1)
    )
    refresh.run_daily_refresh(spark, folders, stop_words, wait_seconds=60)
    assert read_review_scores(spark, folders) == {}, "no day has both files yet"


def test_earlier_files_do_not_satisfy_expected_day_check(spark, folders, stop_words):
    write_landing_logs(folders, MONDAY, 1)
    for day in (MONDAY, TUESDAY):
        write_landing_reviews(folders, day, (1, 7, "good"))
    with pytest.raises(
        refresh.MissingDeliveryError, match=f"for {TUESDAY} to {folders.log_landing}"
    ):
        refresh.run_daily_refresh(spark, folders, stop_words, expected_day=TUESDAY)


def test_failed_refresh_leaves_warehouse_unchanged_and_retry_succeeds(
    spark, folders, stop_words
):
    def run_refresh(fail_at=None):
        def on_step(step):
            if step == fail_at:
                raise SimulatedJobFailure

        refresh.run_daily_refresh(spark, folders, stop_words, on_step=on_step)

    write_landing_reviews(folders, MONDAY, (1, 7, "good"), (2, 7, "good"))
    write_landing_logs(folders, MONDAY, 1)
    write_landing_reviews(folders, TUESDAY, (1, 7, "dull after all"))
    run_refresh()
    assert read_review_scores(spark, folders) == {1: 1}

    write_landing_logs(folders, TUESDAY, 2)
    for step in ("stage reviews", "write dim_os", "audit and publish"):
        with pytest.raises(SimulatedJobFailure):
            run_refresh(step)
        assert read_review_scores(spark, folders) == {1: 1}
    for _ in range(2):
        run_refresh()
        assert read_review_scores(spark, folders) == {1: 0, 2: 1}
    # The refresh skips this step when there is no new staged data.
    run_refresh(fail_at="join reviews and logs")
    assert read_folder(spark, folders.review_staging, REVIEWS.staged).count() == 3
    assert read_folder(spark, folders.log_staging, LOGS.staged).count() == 2


def test_export_failure_fails_refresh_and_retry_completes_export(
    spark, folders, stop_words, tmp_path
):
    def run_refresh(fail_at=None):
        def on_step(step):
            if step == fail_at:
                raise SimulatedJobFailure

        refresh.run_daily_refresh(
            spark, folders, stop_words, destination=target, on_step=on_step
        )

    target = Destination("orc", "outside")
    create_namespace(spark, "outside", str(tmp_path / "outside"))
    spark.range(3).write.saveAsTable("outside.other")
    write_landing_reviews(folders, MONDAY, (1, 7, "good"))
    write_landing_logs(folders, MONDAY, 1)
    run_refresh()
    write_landing_reviews(folders, TUESDAY, (2, 7, "dull"))
    write_landing_logs(folders, TUESDAY, 2)
    for step in ("audit and publish", "export fact"):
        with pytest.raises(SimulatedJobFailure):
            run_refresh(step)
        assert spark.table("outside.fact").count() == 1
    run_refresh()
    dimensions = [
        (f"dim_{name}", 1, 1, None) for name in ("date", "location", "os", "browser")
    ]
    expected = [*dimensions, ("dim_device", 1, None, None), ("fact", 2, None, 1)]
    assert_rows_equal(target.contents(spark), expected)
    audit_tables({name: target.read(spark, name) for name in star.TABLE_SCHEMAS})
    assert spark.table("outside.other").count() == 3


def test_validity_periods_close_on_changes_and_gaps_but_not_unchanged_values(
    spark, tmp_path
):
    days = [MONDAY + timedelta(20 * i) for i in range(6)]
    reviews = [
        (7, flag, 1, day) for flag, day in zip([1, 1, 1, 0, None, 1], days, strict=True)
    ]
    log = (1, "01-02-2023", "Mobile", "Oslo", "Linux", None, days[1])
    history = FactHistory(spark, str(tmp_path))
    history.rebuild(
        create_df(spark, "staged_reviews", reviews),
        create_df(spark, "staged_logs", [log]),
    )
    assert_rows_equal(
        history.periods.read().select("valid_from", "valid_to", "review_score"),
        [(days[1], days[3], 1), (days[3], days[4], 0), (days[5], None, 1)],
    )


def test_fact_history_matches_point_in_time_load(spark, awkward_dir, tmp_path):
    FactHistory(spark, str(tmp_path)).rebuild(*read_staging(spark, awkward_dir))
    for day in (
        date(2021, 1, 1),
        date(2022, 2, 12),
        date(2022, 9, 30),
        date(2030, 1, 1),
    ):
        query = FACTS_SQL.replace(
            "_id IS NOT NULL", f"_id IS NOT NULL AND ingest_date <= '{day}'"
        )
        expected = open_duckdb(awkward_dir).sql(query).fetchall()
        assert_rows_equal(FactHistory(spark, str(tmp_path)).facts_on(day), expected)


def test_sparse_updates_write_only_changed_rows(spark, tmp_path, monkeypatch):
    def create_staged_dfs(keys, flag, day):
        logs = [
            (key, "01-02-2023", "Mobile", "Oslo", "Linux", None, day) for key in keys
        ]
        reviews = [
            (7, flag if key % 200 or day == MONDAY else None, key, day) for key in keys
        ]
        return create_df(spark, "staged_reviews", reviews), create_df(
            spark, "staged_logs", logs
        )

    def count_rows_on_disk():
        return sum(
            pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
        )

    store = FactStore(spark, str(tmp_path), IdBlockPartitioner(width=100, parts=20))
    store.rebuild(*create_staged_dfs(range(2_000), 0, MONDAY))
    initial_row_count = count_rows_on_disk()
    store.merge(*create_staged_dfs(range(0, 2_000, 100), 1, TUESDAY))
    assert count_rows_on_disk() - initial_row_count == 3 * 20
    expected = [(key, int(key % 100 == 0)) for key in range(2_000) if key % 200]
    assert_rows_equal(store.read().select("review_id", "review_score"), expected)

    monkeypatch.setattr("reelmart.sources.stored.MAX_FOLDERS_PER_PART", 1)
    store.compact()
    assert store.facts.read().count() == len(expected)
    assert_rows_equal(store.read().select("review_id", "review_score"), expected)


def test_upsert_changes_match_diff_between_full_rebuilds(spark, any_data_dir):
    connections = open_duckdb(any_data_dir), brute_force.open_staged_duckdb(
        any_data_dir
    )
    before, after = (
        {key: values for key, *values in connection.sql(FACTS_SQL).fetchall()}
        for connection in connections
    )
    expected = [(key, "delete", *before[key]) for key in before.keys() - after.keys()]
    expected += [
        (key, "update" if key in before else "insert", *values)
        for key, values in after.items()
        if values != before.get(key)
    ]
    assert_rows_equal(queries.fact_upsert(spark, any_data_dir), expected)


@pytest.mark.parametrize("stopped_table", ["facts", "latest"])
def test_merge_retried_after_failure_matches_full_rebuild(
    spark, awkward_dir, tmp_path, stopped_table
):
    def open_store():
        return FactStore(spark, str(tmp_path), IdBlockPartitioner(width=100, parts=3))

    def read_bucket(bucket):
        staged_dfs = read_staging(spark, awkward_dir)
        return [
            df.filter(F.pmod(F.hash(*df.columns), F.lit(2)) == bucket)
            for df in staged_dfs
        ]

    open_store().rebuild(*read_bucket(0))
    with stop_before_publishing(str(tmp_path / stopped_table)), pytest.raises(
        SimulatedJobFailure
    ):
        open_store().merge(*read_bucket(1))
    open_store().merge(*read_bucket(1))
    assert_rows_equal(open_store().merge(*read_bucket(0)), [])
    assert_rows_equal(
        open_store().read(), open_duckdb(awkward_dir).sql(FACTS_SQL).fetchall()
    )
    with pytest.raises(ValueError, match="is divided by"):
        FactStore(spark, str(tmp_path))
