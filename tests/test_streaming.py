"""Tests for streaming jobs, restarting from the checkpoint for each input batch."""

import uuid
from datetime import date, timedelta
from functools import partial
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelmart.operators import joins
from reelmart.plans.fact_store import FactStore, IdBlockPartitioner
from reelmart.plans.maintenance import compact_staging
from reelmart.plans.staging import REVIEWS, import_history, read_since
from reelmart.sources.schemas import INPUT_SCHEMAS, RAW_LOGS_SCHEMA
from reelmart.sources.stored import Manifest, read_folder
from reelmart.streaming import partners, staging, totals
from reelmart.streaming.runs import StreamConfig, await_all
from reelmart.streaming.sources import get_quarantine_dir, read_stream
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    write_landing_csv,
    create_df,
    build_log_xml,
    settings,
    stop_before_publishing,
)


def make_date(day_offset):
    """Return a date offset from 2022-03-10, just before a DST change in the session time zone."""
    return date(2022, 3, 10) + timedelta(day_offset)


def make_review_row(review_id, ingest_day, flag=1, user=7):
    return (user, flag, review_id, make_date(ingest_day))


def make_log_row(log_id, ingest_day, visit="03-10-2022", system="Linux"):
    return (log_id, visit, "Mobile", "Oslo", system, None, make_date(ingest_day))


class StreamingJobHarness:
    """Write input batches to landing folders and run a streaming job to completion after each."""

    def __init__(self, spark, root, job, *tables):
        self.spark = spark
        self.root = root
        self.job = job
        self.tables = tables
        self.output = str(root / "output")
        for name in tables:
            (root / name).mkdir()

    def land(self, *batches):
        for name, rows in zip(self.tables, batches):
            path = self.root / name / f"{uuid.uuid4()}.parquet"
            pq.write_table(create_arrow_table(INPUT_SCHEMAS[name], rows), path)
        config = StreamConfig(str(self.root / "checkpoints"))
        streams = [
            read_stream(self.spark, str(self.root / name), INPUT_SCHEMAS[name], config)
            for name in self.tables
        ]
        query = self.job(*streams, self.output, config)
        await_all(query)
        return query

    def repeat_last_batch(self):
        """Replay the last micro-batch, as if the job failed between write and checkpoint commit."""
        [commits_dir] = self.root.glob("checkpoints/*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink()
        self.land()

    def read(self, *columns):
        return read_folder(self.spark, self.output).select(*columns or "*")


@pytest.fixture
def site(spark, tmp_path):
    time_zone_conf = {"spark.sql.session.timeZone": "America/Denver"}
    with settings(spark, time_zone_conf | {"spark.sql.shuffle.partitions": "2"}):
        yield partial(StreamingJobHarness, spark, tmp_path)


def test_each_csv_log_file_is_staged_once_using_its_own_header(spark, tmp_path):
    config = StreamConfig(str(tmp_path / "checkpoints"))
    landing_dir = tmp_path / "in"

    def run_staging():
        logs_df = read_stream(spark, str(landing_dir), RAW_LOGS_SCHEMA, config, "csv")
        await_all(staging.stage_logs(logs_df, str(tmp_path / "out"), config))

    initial_rows = [
        ("id_review", "log"),
        (1, build_log_xml(device="\nMobile\n")),
        (None, "<cut"),
    ]
    write_landing_csv(landing_dir, make_date(0), initial_rows)
    run_staging()
    run_staging()
    write_landing_csv(
        landing_dir,
        make_date(1),
        [("log", "extra", "id_review"), (build_log_xml(), "", 1), ("too", "short")],
    )
    run_staging()
    assert_rows_equal(
        read_folder(spark, str(tmp_path / "out")).select(
            "log_id", "device", "ingest_date"
        ),
        [
            (1, "Mobile", make_date(0)),
            (None, None, make_date(0)),
            (1, "Mobile", make_date(1)),
        ],
    )
    quarantined_df = read_folder(spark, get_quarantine_dir(config, str(landing_dir)))
    assert_rows_equal(quarantined_df.select("text"), [("too,short",)])


def test_staging_table_stream_reads_appends_and_skips_compaction_output(
    spark, tmp_path
):
    staging_dir = str(tmp_path / "staging")
    config = StreamConfig(str(tmp_path / "checkpoints"))

    def import_reviews(source, *rows):
        import_history(
            create_df(spark, "staged_reviews", rows), staging_dir, REVIEWS, source
        )

    def run_copy_stream():
        reviews_df = read_stream(spark, staging_dir, REVIEWS.staged, config)
        await_all(config.append_to(reviews_df, "copy", str(tmp_path / "out")))

    import_reviews("first", make_review_row(1, 0), make_review_row(1, 0))
    run_copy_stream()
    import_reviews("second", make_review_row(2, 1))
    compact_staging(spark, staging_dir, str(tmp_path / "rejects"), REVIEWS)
    import_reviews("third", make_review_row(3, 2))
    run_copy_stream()
    expected = [
        make_review_row(1, 0),
        make_review_row(1, 0),
        make_review_row(2, 1),
        make_review_row(3, 2),
    ]
    assert_rows_equal(read_folder(spark, str(tmp_path / "out")), expected)


def test_read_since_supports_stream_staged_reviews_partitioned_by_id(
    spark, site, stop_words
):
    job = partial(
        staging.stage_distinct_reviews,
        stop_words=stop_words,
        blocks=IdBlockPartitioner(1, 4),
    )
    harness = site(job, "raw_reviews")
    harness.land([(key, 7, "good", make_date(key)) for key in range(5)])
    incremental_df = read_since(spark, harness.output, REVIEWS, make_date(1))
    assert_rows_equal(
        incremental_df, [make_review_row(key, key) for key in range(1, 5)]
    )
    with pytest.raises(ValueError, match="is divided by"):
        import_history(incremental_df, harness.output, REVIEWS, "by day")


def test_resent_reviews_are_deduplicated_regardless_of_delay(site, stop_words):
    job = partial(
        staging.stage_distinct_reviews,
        stop_words=stop_words,
        blocks=IdBlockPartitioner(1, 4),
    )
    harness = site(job, "raw_reviews")
    initial_rows = [(1, 7, "good"), (1, 7, "good"), (2, None, None), (None, 7, "good")]
    harness.land([(*row, make_date(0)) for row in initial_rows])
    harness.land(
        [
            (*row, make_date(900))
            for row in [*initial_rows, (1, 7, "Good"), (2, None, "")]
        ]
    )
    harness.repeat_last_batch()
    staged_df = harness.read("user_id", "positive_review", "review_id")
    assert_rows_equal(staged_df, [(7, 1, 1), (None, 0, 2)] * 2)


def test_upsert_facts_handles_late_matches_updates_and_deletes(spark, site):
    harness = site(staging.upsert_facts, "staged_reviews", "staged_logs")
    harness.land(
        [make_review_row(key, 5) for key in (1, 2, 3, 4)],
        [make_log_row(key, 5) for key in (2, 3, 4)],
    )
    review_updates = [make_review_row(2, 6, flag=0), make_review_row(3, 0, flag=0)]
    harness.land(
        review_updates, [make_log_row(1, 900), make_log_row(4, 6, system="Plan 9")]
    )
    harness.repeat_last_batch()
    facts_df = FactStore(spark, harness.output).read()
    assert_rows_equal(
        facts_df.select("review_id", "review_score"), [(1, 1), (2, 0), (3, 1)]
    )
    assert_rows_equal(
        read_folder(spark, f"{harness.output}/changes").select("review_id", "action"),
        [(key, "insert") for key in (1, 2, 3, 4)] + [(2, "update"), (4, "delete")],
    )


def test_stream_join_matches_within_seven_days_and_evicts_expired_state(spark, site):
    harness = site(partners.join_within, "staged_reviews", "staged_logs")
    harness.land(
        [make_review_row(key, 0) for key in (1, 1, 2, None)],
        [make_log_row(3, 0), make_log_row(None, 0)],
    )
    harness.land([make_review_row(1, 0), make_review_row(3, 7)], [make_log_row(9, 7)])
    harness.land(
        [make_review_row(3, 7), make_review_row(3, 8)],
        [make_log_row(1, 7), make_log_row(2, 8)],
    )
    harness.land([make_review_row(5, 40)], [make_log_row(6, 40)])
    assert_rows_equal(
        harness.read("review_id", "review_ingest_date", "log_ingest_date"),
        [(1, make_date(0), make_date(7)), (3, make_date(7), make_date(0))],
    )
    state_df = read_folder(spark, str(harness.root / "checkpoints" / "waiting-rows"))
    assert_rows_equal(state_df.select("review_id"), [(5,), (6,)])


def test_stream_join_accepts_rows_within_allowed_lateness_and_routes_others_to_late_output(
    spark, site
):
    harness = site(partners.join_within, "staged_reviews", "staged_logs")
    harness.land([make_review_row(1, 20), make_review_row(3, 6)], [make_log_row(9, 20)])
    harness.land(
        [make_review_row(2, 18), make_review_row(4, 12)],
        [make_log_row(2, 18), make_log_row(3, 13), make_log_row(4, 12)],
    )
    with stop_before_publishing(str(harness.root / "checkpoints" / "waiting-rows")):
        with pytest.raises(StreamingQueryException):
            harness.land([make_review_row(5, 0)], [make_log_row(1, 21)])
    harness.land()
    harness.repeat_last_batch()
    assert_rows_equal(harness.read("review_id"), [(1,), (2,), (3,)])
    assert_rows_equal(
        read_folder(spark, f"{harness.output}-late").select("review_id"),
        [(4,), (4,), (5,)],
    )


def test_stream_join_splits_key_that_becomes_hot_in_later_batch(site, monkeypatch):
    partition_row_counts = []

    def join_spy(left_df, right_df, join_key):
        joined_df = joins.multiplying_join(left_df, right_df, join_key, hot_key_rows=20)
        partition_row_counts.extend(
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return joined_df

    harness = site(partners.join_within, "staged_reviews", "staged_logs")
    harness.land([make_review_row(2, 0), make_review_row(1, 0, user=0)], [])
    monkeypatch.setattr(partners, "multiplying_join", join_spy)
    users = range(60)
    os_names = [f"system {i}" for i in range(40)]
    logs = [
        make_log_row(2, 1),
        *(make_log_row(1, 1, system=os_name) for os_name in os_names),
    ]
    harness.land([make_review_row(1, 0, user=user) for user in users], logs)
    expected = [(2, 7, "Linux"), *product([1], users, os_names)]
    assert_rows_equal(harness.read("review_id", "user_id", "os"), expected)
    assert max(partition_row_counts) < 0.7 * len(expected)


def test_missing_log_emits_one_alert_after_deadline(site):
    harness = site(partners.alert_missing_logs, "staged_reviews", "staged_logs")
    harness.land(
        [make_review_row(1, 0), make_review_row(2, 0), make_review_row(None, 0)],
        [make_log_row(3, -900), make_log_row(9, 3)],
    )
    assert_rows_equal(harness.read(), [])
    with stop_before_publishing(harness.output), pytest.raises(StreamingQueryException):
        harness.land(
            [make_review_row(3, 0), make_review_row(4, 1)],
            [make_log_row(1, 3), make_log_row(None, 4)],
        )
    harness.land()
    assert_rows_equal(harness.read(), [(2, make_date(0), make_date(3))])
    harness.land(
        [make_review_row(2, 1, flag=0)], [make_log_row(2, 5), make_log_row(9, 20)]
    )
    harness.land([make_review_row(5, 2), make_review_row(6, 17)], [])
    harness.repeat_last_batch()
    assert_rows_equal(
        harness.read(),
        [
            (2, make_date(0), make_date(3)),
            (4, make_date(1), make_date(4)),
            (5, make_date(2), make_date(5)),
        ],
    )


def test_open_score_windows_are_updated_each_batch(site):
    harness = site(partial(totals.score_windows, days=2), "raw_reviews")
    harness.land([(1, 7, "good", make_date(3))])
    harness.land([(None, 7, None, make_date(3)), (1, 7, "good", make_date(4))])
    harness.repeat_last_batch()
    assert_rows_equal(
        harness.read(),
        [
            (make_date(2), make_date(4), 2, 1, 0.5),
            (make_date(3), make_date(5), 3, 2, 2 / 3),
            (make_date(4), make_date(6), 1, 1, 1.0),
        ],
    )


def test_score_windows_include_reviews_arriving_months_late(site):
    harness = site(partial(totals.score_windows, days=1), "raw_reviews")
    for ingest_day in (0, 200, 201, 0):
        harness.land([(1, 7, "good", make_date(ingest_day))])
    counts_df = harness.read("window_start", "row_count")
    assert_rows_equal(
        counts_df, [(make_date(0), 2), (make_date(200), 1), (make_date(201), 1)]
    )


def test_batch_does_not_rewrite_closed_sessions(spark, site):
    harness = site(totals.account_sessions, "staged_reviews")
    harness.land(
        [make_review_row(user, 0, user=user) for user in range(100)]
        + [make_review_row(1, 9, user=0)]
    )
    closed_partition = Manifest(spark, harness.output).parts["2022-03"]
    harness.land([make_review_row(2, 10, user=0)])
    manifest = Manifest(spark, harness.output)
    assert manifest.parts["2022-03"] == closed_partition
    assert_rows_equal(
        manifest.read(manifest.parts["open"]), [(0, make_date(9), make_date(10), 2, 2)]
    )


def test_batch_prunes_unrelated_id_partitions_and_old_alert_partitions(site):
    job = partial(partners.alert_missing_logs, blocks=IdBlockPartitioner(10, 8))
    harness = site(job, "staged_reviews", "staged_logs")
    harness.land(
        [make_review_row(1, 0), make_review_row(11, 60)], [make_log_row(12, 60)]
    )
    old_files = [
        *harness.root.glob("**/part=0/*.parquet"),
        *harness.root.glob("**/part=2022-03/*.parquet"),
    ]
    assert len(old_files) == 2
    for path in old_files:
        path.write_text("deliberately damaged, so that opening it would fail")
    harness.land([make_review_row(21, 61)], [make_log_row(22, 70)])
    manifest = Manifest(harness.spark, harness.output)
    assert_rows_equal(
        manifest.read(manifest.parts["2022-05"]).select("review_id"), [(11,), (21,)]
    )


def test_aggregation_limits_state_partitions_without_changing_session_conf(spark, site):
    with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
        query = site(totals.log_timeliness, "staged_logs").land([make_log_row(1, 0)])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 16


def test_far_future_date_does_not_mark_other_logs_late(site):
    harness = site(totals.log_timeliness, "staged_logs")
    harness.land(
        [
            make_log_row(1, 0),
            make_log_row(2, 0, visit="12-31-2037"),
            make_log_row(3, 0, visit="soon"),
        ]
    )
    harness.land([make_log_row(None, 3), make_log_row(5, 4)])
    harness.repeat_last_batch()
    future_date = date(2037, 12, 31)
    assert_rows_equal(
        harness.read(),
        [(make_date(0), "Mobile", 2, 1, 0), (future_date, "Mobile", 0, 0, 1)],
    )


def test_late_logs_are_written_with_their_delay(site):
    harness = site(totals.late_logs, "staged_logs")
    harness.land([make_log_row(1, 3), make_log_row(2, 4)])
    harness.repeat_last_batch()
    assert_rows_equal(harness.read("log_id", "delay"), [(2, 4)])


def test_sessions_extend_across_restarts_and_merge_when_late_row_fills_gap(site):
    harness = site(totals.account_sessions, "staged_reviews")
    harness.land([make_review_row(9, 18, user=None)])
    assert_rows_equal(harness.read(), [])
    harness.land(
        [
            make_review_row(1, 18),
            make_review_row(None, 21, flag=None),
            make_review_row(2, 21, user=None),
        ]
    )
    harness.land(
        [
            make_review_row(3, 24),
            make_review_row(4, 28),
            make_review_row(4, 28),
            make_review_row(5, 90),
        ]
    )
    harness.repeat_last_batch()
    last_session = (7, make_date(90), make_date(90), 1, 1)
    assert_rows_equal(
        harness.read(),
        [
            (7, make_date(18), make_date(24), 3, 2),
            (7, make_date(28), make_date(28), 2, 2),
            last_session,
        ],
    )
    harness.land([make_review_row(6, 25)])
    assert_rows_equal(
        harness.read(), [(7, make_date(18), make_date(28), 6, 5), last_session]
    )
