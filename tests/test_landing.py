"""Tests for lossless parallel reads of landing CSV files and recovery from malformed records."""

import gzip
from collections import defaultdict
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from reelmart.plans.queries import delivery_intake
from reelmart.quality import csv_scans
from reelmart.quality.sql import LOG_RECORDS
from reelmart.sources.csv_records import read_lines
from reelmart.sources.landing import Landing
from reelmart.sources.schemas import RAW_REVIEWS_SCHEMA
from reelmart.sources.tables import read_table
from tests import awkward_data, brute_force
from tests.support import (
    assert_rows_equal,
    write_landing_csv,
    create_df,
    open_duckdb,
    settings,
    collect_tuples,
)

MONDAY = date(2023, 1, 2)
TUESDAY = date(2023, 1, 3)
HEADER = ("id_review", "cid", "review_str")
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def scan(spark, landing_dir):
    landing = Landing(spark, str(landing_dir), RAW_REVIEWS_SCHEMA)
    return landing.scan(landing.days)


@pytest.mark.parametrize(
    "splits", [{}, SMALL_SPLITS_CONF], ids=["one split", "many splits"]
)
def test_edge_case_texts_round_trip_through_csv(spark, tmp_path, splits):
    rng = Random(0)
    rows = [
        (key, key % 3 or None, awkward_data.generate_review_text(rng) or None)
        for key in range(600)
    ]
    texts = [
        'good\0, "quoted"',
        '"',
        '""\\"\r',
        "a\r\nb",
        "c\rd",
        "\r\n\r\r\n\n",
        "a,b\n" * 3_000,
    ]
    rows += [(key, 1, text) for key, text in enumerate(texts, 600)]
    write_landing_csv(tmp_path / "a b", MONDAY, [HEADER, *rows])
    with settings(spark, splits):
        landing_df = Landing(spark, str(tmp_path / "a b"), RAW_REVIEWS_SCHEMA).read()
    assert_rows_equal(landing_df, [(*row, MONDAY) for row in rows])


def test_scan_rejects_only_malformed_lines_and_stays_parallel(spark, tmp_path):
    # Synthetic CSV test data, intentionally malformed.
    malformed = {
        '0,1,"unclosed': "bad_quotes",
        "4,4,so, good": "bad_width",
        "x7,1,a": "bad_number",
    }
    lines = [
        ",".join(HEADER),
        *malformed,
        *(f"{key},1,a fine film" for key in range(1_000)),
    ]
    write_landing_csv(tmp_path, MONDAY, []).write_text("\n".join(lines))
    with settings(spark, SMALL_SPLITS_CONF):
        scanned_df = scan(spark, tmp_path)
        partition_counts = collect_tuples(
            scanned_df.groupBy(F.spark_partition_id()).count()
        )
    assert max(count for _, count in partition_counts) < 300
    assert_rows_equal(
        scanned_df.filter("status = 'ok'").select("id_review"), zip(range(1_000))
    )
    assert_rows_equal(
        scanned_df.filter("status != 'ok'").select("text", "status"), malformed.items()
    )


def test_earlier_record_takes_precedence_when_records_overlap(spark, tmp_path):
    # Synthetic CSV test data, intentionally malformed: each line can both end and start a record.
    write_landing_csv(tmp_path, MONDAY, []).write_text(
        "cid,review_str,id_review\n" + '1,",2\n' * 7
    )
    assert_rows_equal(
        scan(spark, tmp_path).select("line_no", "line_count", "review_str"),
        [(2, 2, ",2\n1,"), (4, 2, ",2\n1,"), (6, 2, ",2\n1,"), (8, 1, None)],
    )


def test_delivery_intake_matches_sequential_parsing(spark, any_data_dir):
    lines_by_file, expected = defaultdict(dict), []
    for file_id, line_no, feed, line in sorted(
        brute_force.table(any_data_dir, "csv_lines")
    ):
        lines_by_file[feed, file_id][line_no] = line
    schemas = {
        "reviews": {"id_review": int, "cid": int, "review_str": str},
        "logs": {"id_review": int, "log": str},
    }
    stop_words = brute_force.load_stop_words(any_data_dir)
    for (feed, file_id), lines in lines_by_file.items():
        if feed not in schemas:
            continue
        for index, line_count, record in brute_force.parse_csv_with_recovery(
            [*lines.values()], schemas[feed]
        ):
            staged = [None] * 8
            if record and feed == "reviews":
                [(user_id, flag, review_id, _)] = brute_force.staged_reviews(
                    [(*record, None)], stop_words
                )
                staged[:3] = review_id, user_id, flag
            elif record:
                [(staged[0], *staged[3:], _)] = brute_force.staged_logs(
                    [(*record, None)]
                )
            expected.append(
                (feed, file_id, min(lines) + index, line_count, bool(record), *staged)
            )
    assert_rows_equal(delivery_intake(spark, any_data_dir), expected)


def test_columns_are_resolved_by_name_in_each_file(spark, tmp_path):
    write_landing_csv(
        tmp_path,
        MONDAY,
        [("\N{BYTE ORDER MARK}cid", "review_str", "id_review"), (7, "a", 1)],
    )
    write_landing_csv(
        tmp_path, TUESDAY, [("id_review", "stars", "cid", "review_str"), (2, 5, 8, "b")]
    )
    write_landing_csv(tmp_path, TUESDAY, [], "empty.csv")
    write_landing_csv(tmp_path, TUESDAY, [], "more.csv.gz").write_bytes(
        gzip.compress(b"review_str,cid,id_review\nc,9,3\n")
    )
    assert_rows_equal(
        Landing(spark, str(tmp_path), RAW_REVIEWS_SCHEMA).read(),
        [(1, 7, "a", MONDAY), (2, 8, "b", TUESDAY), (3, 9, "c", TUESDAY)],
    )


def test_missing_header_column_invalidates_only_that_file(spark, tmp_path):
    write_landing_csv(tmp_path, MONDAY, [("id_review", "text"), (1, "a")])
    write_landing_csv(tmp_path, MONDAY, [HEADER, (2, 7, "b")], "sound.csv")
    scanned_df = scan(spark, tmp_path).select("status", "text")
    assert_rows_equal(scanned_df, [("bad_header", "1,a"), ("ok", None)])


def test_undated_file_requires_explicit_ingest_date(spark, tmp_path):
    path = str(write_landing_csv(tmp_path, MONDAY, [HEADER, (1, 7, "a")]))
    assert_rows_equal(
        Landing(spark, path, RAW_REVIEWS_SCHEMA, TUESDAY).read(), [(1, 7, "a", TUESDAY)]
    )
    with pytest.raises(ValueError, match="day of the delivery"):
        Landing(spark, path, RAW_REVIEWS_SCHEMA)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 3_001))
        )
    with settings(spark, SMALL_SPLITS_CONF):
        lines_df = read_lines(spark, [str(tmp_path)])
    assert_rows_equal(
        lines_df.select("line_no", "line"),
        [(line_no, str(line_no)) for line_no in range(1, 3_001)] * 2,
    )


def test_parsed_records_are_independent_of_block_size(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "csv_lines").filter("feed = 'logs'")
    scanned_df = csv_scans.scan_logs(lines_df, lines_per_block=2).filter("piece = 0")
    assert_rows_equal(
        scanned_df.selectExpr(
            "file_id", "line_no", "line_count", "status = 'ok'", "id_review", "log"
        ),
        open_duckdb(awkward_dir).sql(LOG_RECORDS).fetchall(),
    )


def test_unterminated_record_is_quarantined_in_chunks_without_data_loss(
    spark, tmp_path
):
    # Synthetic CSV test data, intentionally malformed.
    unterminated_lines = ['2,"never closed', *(f"{key},x" for key in range(3, 100))]
    files = {
        1: ["id_review,log", '1,"a', 'b"', *unterminated_lines],
        2: ["id_review,log", "5,c"],
    }
    rows = [
        (file_id, line_no, "logs", line)
        for file_id in files
        for line_no, line in enumerate(files[file_id], 1)
    ]
    scanned_df = csv_scans.scan_logs(
        create_df(spark, "csv_lines", rows), lines_per_block=10
    )
    scan_results = csv_scans.write_scan_results(scanned_df, str(tmp_path))
    accepted_df = scan_results.read([csv_scans.ACCEPTED])
    assert_rows_equal(accepted_df.select("id_review", "log"), [(1, "a\nb"), (5, "c")])
    chunks = [
        row.text
        for row in scan_results.read([csv_scans.QUARANTINED]).orderBy("piece").collect()
    ]
    assert len(chunks) == 10
    assert "\n".join(chunks) == "\n".join(unterminated_lines)


def test_malformed_staged_reviews_are_quarantined(spark, tmp_path):
    # Synthetic CSV test data, intentionally malformed.
    malformed = {
        '1,"0,3': "bad_quotes",
        "1;0;3": "bad_width",
        "1,4294967297,3": "bad_number",
    }
    malformed["1,2,3"] = "bad_flag"
    rows = [
        (1, line_no, line)
        for line_no, line in enumerate(['7,"1",3', ",,", "", *malformed])
    ]
    scanned_df = csv_scans.scan_staged_reviews(
        create_df(spark, "staged_review_lines", rows)
    )
    scan_results = csv_scans.write_scan_results(scanned_df, str(tmp_path))
    assert_rows_equal(
        scan_results.read([csv_scans.QUARANTINED]).select("text", "status"),
        malformed.items(),
    )
    accepted_df = scan_results.read([csv_scans.ACCEPTED]).select(
        "user_id", "positive_review", "review_id"
    )
    assert_rows_equal(accepted_df, [(7, 1, 3), (None, None, None)])
