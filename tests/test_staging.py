"""Tests for staging jobs and staging table maintenance."""

from datetime import date, timedelta

import pytest

from reelmart.plans import maintenance, staging
from reelmart.plans.staging import LOG_REJECTS_SCHEMA, LOGS, REVIEWS
from reelmart.sources.landing import Landing
from reelmart.sources.stored import Manifest, read_folder
from tests.support import (
    SimulatedJobFailure,
    assert_rows_equal,
    write_landing_csv,
    create_df,
    build_log_xml,
    stop_before_publishing,
    collect_tuples,
)

MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)
WEDNESDAY = date(2023, 1, 4)
REVIEW_HEADER = ("cid", "review_str", "id_review")


@pytest.fixture
def staging_dir(tmp_path):
    return str(tmp_path / "staging")


@pytest.fixture
def rejects_dir(tmp_path):
    return str(tmp_path / "rejects")


def test_landed_reviews_are_staged_exactly_once(
    spark, tmp_path, staging_dir, stop_words
):
    def run_staging():
        landing = Landing(spark, str(tmp_path / "in"), REVIEWS.raw)
        return staging.stage_reviews(landing, staging_dir, stop_words).days

    monday_rows = [
        REVIEW_HEADER,
        (7, "not\nGOOD", 1),
        (7, "not\nGOOD", 1),
        (None, None, None),
    ]
    write_landing_csv(tmp_path / "in", MONDAY, monday_rows)
    assert run_staging() == [MONDAY]
    assert run_staging() == []

    write_landing_csv(tmp_path / "in", MONDAY, monday_rows)
    write_landing_csv(
        tmp_path / "in",
        MONDAY,
        [REVIEW_HEADER, (7, "good", 1), (8, "good.", 2)],
        "second.csv",
    )
    write_landing_csv(tmp_path / "in", TUESDAY, [REVIEW_HEADER, (7, "good", 1)])
    assert run_staging() == [MONDAY, TUESDAY]
    assert_rows_equal(
        read_folder(spark, staging_dir, REVIEWS.staged),
        [(7, 1, 1, MONDAY)] * 3
        + [(None, 0, None, MONDAY), (8, 0, 2, MONDAY), (7, 1, 1, TUESDAY)],
    )


@pytest.mark.parametrize("upkeep", ["compaction", "backfill"])
def test_reingesting_identical_content_is_idempotent_after_maintenance(
    spark, tmp_path, staging_dir, rejects_dir, stop_words, upkeep
):
    def ingest_reviews(dir_name, *extra_rows):
        rows = [
            REVIEW_HEADER,
            (7, "great", 1),
            (7, "great", 1),
            (8, "good", 2),
            (8, "dull", 2),
        ]
        write_landing_csv(tmp_path / dir_name, MONDAY, [*rows, *extra_rows])
        landing = Landing(spark, str(tmp_path / dir_name), REVIEWS.raw)
        assert staging.stage_reviews(landing, staging_dir, stop_words).days == [MONDAY]
        return landing

    first_landing = ingest_reviews("first")
    if upkeep == "compaction":
        maintenance.compact_staging(spark, staging_dir, rejects_dir, REVIEWS)
    else:
        maintenance.backfill_landing(
            first_landing, staging_dir, stop_words, ["good", "great"]
        )
    staged_rows = collect_tuples(read_folder(spark, staging_dir, REVIEWS.staged))
    assert len(staged_rows) == {"compaction": 2, "backfill": 4}[upkeep]
    ingest_reviews("again")
    assert_rows_equal(read_folder(spark, staging_dir, REVIEWS.staged), staged_rows)

    with stop_before_publishing(staging_dir), pytest.raises(SimulatedJobFailure):
        ingest_reviews("longer", (9, "new", 3))
    ingest_reviews("longer", (9, "new", 3))
    assert_rows_equal(
        read_folder(spark, staging_dir, REVIEWS.staged),
        [*staged_rows, (9, 0, 3, MONDAY)],
    )


def test_malformed_lines_are_counted_and_quarantined_once(
    spark, tmp_path, staging_dir, stop_words
):
    path = write_landing_csv(tmp_path / "in", MONDAY, [])
    for line_ending in ("", "\n"):
        # Synthetic CSV, deliberately malformed with an unclosed quote.
        path.write_text(
            'cid,review_str,id_review\n7,"cut off,1\n7,good,2' + line_ending
        )
        landing = Landing(spark, str(tmp_path / "in"), REVIEWS.raw)
        ingest_result = staging.stage_reviews(landing, staging_dir, stop_words)
        assert (ingest_result.records, ingest_result.quarantined) == (1, 1)
    assert_rows_equal(read_folder(spark, staging_dir), [(7, 1, 2, MONDAY)])
    quarantined_df = read_folder(spark, staging.get_default_quarantine_dir(staging_dir))
    assert_rows_equal(
        quarantined_df, [(f"file:{path}", 2, MONDAY, "bad_quotes", '7,"cut off,1')]
    )


def test_clean_up_deletes_superseded_files_but_keeps_linked_and_unmanaged_files(
    spark, tmp_path, staging_dir, rejects_dir
):
    history_df = create_df(spark, "staged_reviews", [(7, 0, 1, MONDAY)])
    linked_dir = tmp_path / "history"
    history_df.write.parquet(str(linked_dir))
    staging.link_history(spark, str(linked_dir), staging_dir, REVIEWS)
    staging.import_history(history_df, staging_dir, REVIEWS, "copied")
    [imported_dir] = (tmp_path / "staging").glob("write-*")
    unmanaged_dirs = [
        tmp_path / "staging" / name for name in ("notes", "write-0000000000-earlier")
    ]
    for folder in unmanaged_dirs:
        folder.mkdir()
    maintenance.compact_staging(spark, staging_dir, rejects_dir, REVIEWS)

    Manifest(spark, staging_dir).clean_up(timedelta(hours=1))
    assert imported_dir.exists()
    assert Manifest(spark, staging_dir).clean_up(timedelta(0)) == [
        f"file:{unmanaged_dirs[1]}"
    ]
    assert not imported_dir.exists() and all(
        folder.exists() for folder in unmanaged_dirs
    )
    assert spark.read.parquet(str(linked_dir)).count() == 1
    assert_rows_equal(read_folder(spark, staging_dir), [(7, 0, 1, MONDAY, 2, MONDAY)])


def test_malformed_logs_are_staged_as_nulls_and_written_to_rejects_once(
    spark, tmp_path, staging_dir, rejects_dir
):
    write_landing_csv(
        tmp_path / "in",
        MONDAY,
        [("id_review", "log"), (1, build_log_xml()), (2, "<reviewlog>")],
    )
    landing = Landing(spark, str(tmp_path / "in"), LOGS.raw)
    with stop_before_publishing(staging_dir), pytest.raises(SimulatedJobFailure):
        staging.stage_logs(landing, staging_dir, rejects_dir)
    assert_rows_equal(read_folder(spark, staging_dir, LOGS.staged), [])

    staging.stage_logs(landing, staging_dir, rejects_dir)
    staging.stage_logs(landing, staging_dir, rejects_dir)
    assert_rows_equal(
        read_folder(spark, staging_dir, LOGS.staged),
        [
            (1, "01-15-2023", "Mobile", "Oslo", "Linux", None, MONDAY),
            (2, *[None] * 5, MONDAY),
        ],
    )
    rejects_df = read_folder(spark, rejects_dir, LOG_REJECTS_SCHEMA)
    assert_rows_equal(rejects_df, [(2, MONDAY, "<reviewlog>", "malformed")])


def test_compaction_recovers_from_failure_and_accumulates_counts_across_runs(
    spark, staging_dir, rejects_dir
):
    def make_log_row(log_id, device, ingest_date):
        return (log_id, None, device, None, None, None, ingest_date)

    def import_logs(source, *rows):
        staging.import_history(
            create_df(spark, "staged_logs", rows), staging_dir, LOGS, source
        )

    initial_rows = [
        make_log_row(1, "Mobile", MONDAY),
        make_log_row(1, None, TUESDAY),
        make_log_row(None, "Tablet", MONDAY),
    ]
    import_logs("first", *initial_rows)
    import_logs("first", *initial_rows)
    with stop_before_publishing(staging_dir), pytest.raises(SimulatedJobFailure):
        maintenance.compact_staging(spark, staging_dir, rejects_dir, LOGS)
    assert_rows_equal(read_folder(spark, staging_dir, LOGS.staged), initial_rows)

    maintenance.compact_staging(spark, staging_dir, rejects_dir, LOGS)
    import_logs(
        "second",
        make_log_row(1, "Console", WEDNESDAY),
        make_log_row(None, "Console", WEDNESDAY),
    )
    compacted_df = maintenance.compact_staging(spark, staging_dir, rejects_dir, LOGS)
    assert_rows_equal(
        compacted_df, [(*make_log_row(1, "Console", WEDNESDAY), 3, MONDAY)]
    )
    assert_rows_equal(
        read_folder(spark, rejects_dir),
        [
            make_log_row(None, "Tablet", MONDAY),
            make_log_row(None, "Console", WEDNESDAY),
        ],
    )


def test_backfill_overwrites_only_dates_with_source_data(
    spark, staging_dir, stop_words
):
    march = date(2023, 3, 1)
    history_rows = [
        (7, 0, 1, MONDAY),
        (7, 0, 2, TUESDAY),
        (7, 0, 3, WEDNESDAY),
        (7, 0, 4, march),
    ]
    staging.import_history(
        create_df(spark, "staged_reviews", history_rows),
        staging_dir,
        REVIEWS,
        "history",
    )
    all_files = read_folder(spark, staging_dir).inputFiles()
    march_files = [path for path in all_files if "2023-03" in path]
    raw_df = create_df(
        spark, "raw_reviews", [(1, 7, "great", MONDAY), (2, 7, "great", TUESDAY)]
    )
    for _ in range(2):
        backfilled_df = maintenance.backfill_reviews(
            raw_df, staging_dir, stop_words, ["great"], TUESDAY, march
        )
        assert_rows_equal(
            backfilled_df, [history_rows[0], (7, 1, 2, TUESDAY), *history_rows[2:]]
        )
        assert set(march_files) < set(backfilled_df.inputFiles())


def test_linked_history_is_read_in_place_and_not_changed(
    spark, tmp_path, staging_dir, stop_words
):
    history_rows = [(7, 0, 1, MONDAY), (7, 0, 2, TUESDAY)]
    history_dir = str(tmp_path / "history")
    create_df(spark, "staged_reviews", history_rows).write.partitionBy(
        "ingest_date"
    ).parquet(history_dir)
    for _ in range(2):
        staging.link_history(spark, history_dir, staging_dir, REVIEWS)
    assert not list((tmp_path / "staging").rglob("*.parquet"))

    write_landing_csv(tmp_path / "in", WEDNESDAY, [REVIEW_HEADER, (7, "good", 3)])
    landing = Landing(spark, str(tmp_path / "in"), REVIEWS.raw)
    staging.stage_reviews(landing, staging_dir, stop_words)
    assert_rows_equal(
        read_folder(spark, staging_dir, REVIEWS.staged),
        [*history_rows, (7, 1, 3, WEDNESDAY)],
    )

    raw_df = create_df(spark, "raw_reviews", [(2, 7, "great", TUESDAY)])
    backfilled_df = maintenance.backfill_reviews(
        raw_df, staging_dir, stop_words, ["great"]
    )
    assert_rows_equal(
        backfilled_df, [history_rows[0], (7, 1, 2, TUESDAY), (7, 1, 3, WEDNESDAY)]
    )
    assert_rows_equal(spark.read.parquet(history_dir), history_rows)
