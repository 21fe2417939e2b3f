"""End-to-end tests for the CLI commands."""

import json
import shlex
from datetime import date

import pytest

from reelmart.cli import main
from reelmart.plans.fact_store import FactStore
from reelmart.queries import QUERIES
from reelmart.sources.stored import read_folder
from tests.support import (
    assert_rows_equal,
    write_landing_csv,
    build_log_xml,
    collect_tuples,
)

MONDAY = date(2023, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    (tmp_path / "stop.txt").write_text("the\nwell\n")
    return lambda command: main(shlex.split(command.replace("~", str(tmp_path))))


@pytest.fixture
def delivered(tmp_path):
    reviews = [("cid", "review_str", "id_review"), (7, "good", 1), (7, "great", 2)]
    write_landing_csv(tmp_path / "landing" / "reviews", MONDAY, reviews)
    logs = [("id_review", "log"), (1, build_log_xml()), (2, build_log_xml())]
    write_landing_csv(tmp_path / "landing" / "logs", MONDAY, logs)


def test_failed_job_returns_nonzero_exit_code(run, caplog):
    assert run("refresh --root ~ --stop-words ~/stop.txt") == 1
    assert "nothing was delivered" in caplog.text
    assert (
        run("stage-logs --landing ~/none --staging-dir ~/logs --rejects ~/rejects") == 1
    )
    assert run("check-warehouse --warehouse ~/none") == 1


def test_legacy_csv_staging_is_imported_and_refreshed(spark, run, tmp_path, delivered):
    (tmp_path / "old-reviews.csv").write_text("8,1,3\nnot a row\n")
    # The phone number is synthetic test data.
    (tmp_path / "old-logs.csv").write_text(
        '3,05-01-2021,Tablet,"Alta, North",Apple iOS,555-0100\n'
    )
    for feed in ("reviews", "logs"):
        import_args = f"--source ~/old-{feed}.csv --staging-dir ~/staging/{feed} --scan ~/scan/{feed}"
        assert (
            run(
                f"import-csv-staging --feed {feed} --ingest-date 2021-05-02 {import_args}"
            )
            == 0
        )
    export_args = (
        "--connector parquet --dataset default --options fact:compression=gzip"
    )
    assert (
        run(f"refresh --root ~ --stop-words ~/stop.txt --namespace site {export_args}")
        == 0
    )
    assert ".gz." in spark.table("default.fact").inputFiles()[0]
    assert ".gz." not in spark.table("default.dim_os").inputFiles()[0]
    assert run("check-warehouse --warehouse ~/warehouse") == 0
    assert_rows_equal(
        spark.sql(
            "SELECT location, review_score FROM site.fact NATURAL JOIN site.dim_location"
        ),
        [("Oslo", 1), ("Oslo", 0), ("Alta, North", 1)],
    )
    for name, expected_count in {"location_ranking": 2, "log_entries": 2}.items():
        assert run(f"query --name {name} --data ~ --output ~/{name}") == 0
        assert spark.read.parquet(str(tmp_path / name)).count() == expected_count


def test_jobs_run_individually(spark, run, tmp_path, delivered, capsys):
    review_args = (
        "--landing ~/landing/reviews --staging-dir ~/reviews --stop-words ~/stop.txt"
    )
    for command in (
        f"stage-reviews {review_args}",
        "stage-logs --landing ~/landing/logs --staging-dir ~/logs --rejects ~/rejects",
        f"backfill {review_args} --keywords good great --first-day 2023-01-01 --last-day 2023-01-02",
        "compact --feed logs --staging-dir ~/logs --rejects ~/without-id",
        "import-staging --feed logs --source ~/logs --staging-dir ~/copy",
        "load-warehouse --reviews ~/reviews --logs ~/copy --warehouse ~/warehouse",
        "merge-facts --reviews ~/reviews --logs ~/logs --store ~/store --since 2023-01-01",
        "merge-locations --logs ~/logs --dimension ~/locations",
        "scan-csv --layout logs --inputs ~/landing/logs --output ~/scan",
        "unused-folders --table ~/logs --retention-hours 0",
        "compact-facts --store ~/store",
        "build-history --reviews ~/reviews --logs ~/logs --history ~/history",
        "facts-on --history ~/history --day 2023-01-02 --output ~/monday",
    ):
        assert run(command) == 0, command
    assert "write-0000000001" in capsys.readouterr().out
    assert read_folder(spark, str(tmp_path / "monday")).count() == 2
    facts_df = FactStore(spark, str(tmp_path / "store")).read()
    assert_rows_equal(facts_df.select("review_id", "review_score"), [(1, 1), (2, 1)])


def test_stream_stages_reviews_from_batch_landing_directory(
    spark, run, tmp_path, delivered
):
    command = "stream --job stage-reviews --inputs ~/landing/reviews --file-format csv "
    command += "--output ~/out --checkpoint ~/checkpoints"
    assert run(command) == 1
    assert run(f"{command} --stop-words ~/stop.txt") == 0
    staged_df = read_folder(spark, str(tmp_path / "out")).drop("digest")
    assert_rows_equal(staged_df, [(7, 1, 1, MONDAY), (7, 0, 2, MONDAY)])


def test_stream_upserts_facts_from_landing_directories(spark, run, tmp_path, delivered):
    command = "stream --job upsert-facts --inputs ~/landing/reviews ~/landing/logs --file-format csv"
    assert (
        run(
            f"{command} --stop-words english --output ~/store --checkpoint ~/checkpoints"
        )
        == 0
    )
    facts_df = FactStore(spark, str(tmp_path / "store")).read()
    assert_rows_equal(facts_df.select("review_id", "review_score"), [(1, 1), (2, 0)])


def test_backfilled_day_is_not_staged_twice(spark, run, tmp_path, delivered):
    review_args = (
        "--landing ~/landing/reviews --staging-dir ~/reviews --stop-words ~/stop.txt"
    )
    assert (
        run(
            f"backfill {review_args} --keywords great --first-day {MONDAY} --last-day {MONDAY}"
        )
        == 0
    )
    assert run(f"stage-reviews {review_args}") == 0
    assert_rows_equal(
        read_folder(spark, f"{tmp_path}/reviews"),
        [(7, 0, 1, MONDAY), (7, 1, 2, MONDAY)],
    )
    assert (
        run(
            "stream --job sessions --inputs ~/reviews --output ~/out --checkpoint ~/state"
        )
        == 0
    )
    assert_rows_equal(
        read_folder(spark, f"{tmp_path}/out"), [(7, MONDAY, MONDAY, 2, 1)]
    )


def test_describe_lists_every_query(run, capsys):
    assert run("describe") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert run("describe --name fact_reviews") == 0
    assert "One row per" in capsys.readouterr().out


def test_declared_table_is_loaded_expired_and_migrated(
    spark, run, tmp_path, awkward_dir
):
    table = {
        "tableId": "gates",
        "tableSchemaPath": "schemas/gates.json",
        "expirationMs": 1,
    }
    table |= {"partitionType": "DAY", "partitionField": "run_date"}
    declarations = {
        "datasets": [{"datasetId": "operations", "tables": [table]}],
        "schemas": [
            {"name": "run_date", "type": "DATE"},
            {"name": "ready", "type": "BOOLEAN"},
        ],
    }
    for folder, content in declarations.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "gates.json").write_text(json.dumps(content))
    for command in (
        f"query --name arrival_gate --data {awkward_dir} --output ~/gates",
        "create-tables --declarations-dir ~ --root ~/tables --prefix daily_",
        "write-table --source ~/gates --namespace daily_operations --table gates",
        "expire-partitions --namespace daily_operations --table gates --now 2023-03-10T12:00",
    ):
        assert run(command) == 0, command
    min_date_df = spark.sql("SELECT min(run_date) FROM daily_operations.gates")
    assert_rows_equal(min_date_df, [(date(2023, 3, 10),)])

    (tmp_path / "schemas" / "gates.json").write_text(
        json.dumps(declarations["schemas"][:1])
    )
    assert run("check-tables --declarations-dir ~ --prefix daily_") == 1
    assert (
        run(
            "migrate-tables --declarations-dir ~ --prefix daily_ --now 2023-03-10T12:00"
        )
        == 0
    )
    assert run("check-tables --declarations-dir ~ --prefix daily_") == 0
    statement = "SELECT * EXCEPT (partition_day) FROM gates ORDER BY run_date LIMIT 1"
    assert (
        run(
            f"sql --namespace daily_operations --statement '{statement}' --output ~/first"
        )
        == 0
    )
    assert_rows_equal(read_folder(spark, f"{tmp_path}/first"), [(date(2023, 3, 10),)])


def test_saved_model_scores_reviews(run, awkward_dir, capsys):
    assert run(f"train-sentiment --data {awkward_dir} --model ~/model") == 0
    assert run(f"score-sentiment --data {awkward_dir} --model ~/model") == 0
    assert "probability" in capsys.readouterr().out
