"""Data quality queries over a data folder. Reject tables are written to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.groups import union_all
from reelmart.operators.scratch import create_scratch_dir
from reelmart.plans.pairs import read_pairs, read_staging
from reelmart.quality import csv_scans, loads, logs, profiles, repeats
from reelmart.sources.stored import StoredTable, store
from reelmart.sources.tables import read_repartitioned, read_table


def scan_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line of the review files and quarantine malformed lines.

    One row per non-empty line after the header. ``status`` is the first of bad_header, bad_quotes,
    bad_width and bad_number that applies, or ok. Only valid lines have parsed values.
    """
    scan = _materialize_scan(
        csv_scans.scan_reviews(_read_csv_lines(spark, data_dir, "reviews"))
    )
    return scan.read().select(
        "file_id", "line_no", "status", "cid", "review_str", "id_review"
    )


def scan_logs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every log record, including multiline ones, and quarantine invalid records.

    One row per non-empty record after the header, with its starting line and line count. A record
    is valid if its quoting, field count and id conform to its file's header. The XML is not
    validated here.
    """
    scan = _materialize_scan(
        csv_scans.scan_logs(_read_csv_lines(spark, data_dir, "logs"))
    )
    return (
        scan.read()
        .filter(F.col("piece") == 0)
        .select(
            "file_id",
            "line_no",
            F.col("line_count").cast("int"),
            (F.col("status") == "ok").alias("valid"),
            "id_review",
            "log",
        )
    )


def scan_staged_logs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headerless staged logs into named columns and quarantine malformed lines.

    One row per correctly quoted line with six fields, or seven with an IP address before the phone
    number.
    """
    scan = _materialize_scan(
        csv_scans.scan_staged_logs(_read_csv_lines(spark, data_dir, "staged_logs"))
    )
    return scan.read([csv_scans.ACCEPTED]).drop("status", "text")


def scan_staged_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line of the headerless staged review files and quarantine malformed lines.

    One row per non-empty line. ``status`` is the first of bad_quotes, bad_width, bad_number and
    bad_flag that applies, or ok. Valid lines have parsed values; the rest keep their raw ``text``.
    """
    lines = read_table(spark, data_dir, "staged_review_lines")
    value_columns = ["user_id", "positive_review", "review_id"]
    scan = _materialize_scan(csv_scans.scan_staged_reviews(lines))
    return scan.read().select("file_id", "line_no", "status", *value_columns, "text")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to detect schema drift.

    One row per file and header field, with its non-empty value count and the narrowest of int,
    bigint, double and string that fits all values. Malformed lines are ignored.
    """
    return csv_scans.infer_column_types(
        _read_csv_lines(spark, data_dir, "reviews", "logs")
    )


def log_xml_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw logs that cannot produce a fact row, each with its rejection reason.

    One row per invalid raw row. ``reason`` is the first of no_log, malformed, wrong_root,
    no_entry, missing_field, bad_date and no_id that applies.
    """
    invalid_logs = logs.find_invalid_logs(
        read_repartitioned(spark, data_dir, "raw_logs")
    )
    return store(invalid_logs, create_scratch_dir(spark, "quarantine"))


def log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every entry of each log, including the IP address that staging omits.

    One row per entry of each distinct raw row, numbered in document order. Unlike in staging,
    values from different entries are never combined.
    """
    return logs.extract_all_entries(read_table(spark, data_dir, "raw_logs"))


def log_element_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the XML elements in the logs to detect new or renamed fields.

    One row per element name, with its document, occurrence and blank counts, its maximum value
    length, when it was first and last seen, and whether staging extracts it.
    """
    return logs.profile_elements(read_repartitioned(spark, data_dir, "raw_logs"))


def fact_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write review-log pairs that fail fact validation to a reject table, with all reasons.

    One row per rejected pair. The reasons are no_date, bad_date, no_device, no_location, no_os,
    unknown_os and no_score. Every pair is either rejected or loaded as a fact.
    """
    rejected_pairs = loads.find_rejected_pairs(read_pairs(spark, data_dir))
    return store(rejected_pairs, create_scratch_dir(spark, "rejects"))


def review_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews without logs, logs without reviews, and ids that would cause join fan-out.

    One row per id that does not have exactly one row on each side, with both row counts and their
    product.
    """
    return loads.reconcile_ids(*read_staging(spark, data_dir))


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged review rows by load outcome for each day.

    One row per ingest date. Each staged row is counted once: it has no id, is superseded by a later
    row, has no log, is rejected or is loaded.
    """
    return loads.compute_load_funnel(*read_staging(spark, data_dir))


def fact_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected reviews that lenient date and OS parsing would recover.

    One row per recoverable pair, with its repaired values and the ``repairs`` applied: date_layout,
    os_spelling or both. The warehouse load itself still uses strict parsing.
    """
    return loads.find_recoverable_pairs(read_pairs(spark, data_dir))


def load_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a load without deduplication overcounts each month.

    One row per visit month, with the fact and positive review counts in the warehouse, the same
    counts from joining staging without deduplication, and the ratio of the fact counts.
    """
    return repeats.compute_duplicate_inflation(*read_staging(spark, data_dir))


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count previously sent rows in each daily delivery to detect days that were resent in full.

    One row per feed and ingest date. Rows are counted as new, resent from an earlier day, or
    same-day duplicates. ``source_day`` is the day that most of the resent rows come from.
    """
    return union_all(
        repeats.count_resent_rows(read_table(spark, data_dir, f"raw_{feed}")).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed in ("reviews", "logs")
    )


def preview_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty newest review-log pairs.

    Pairs are ordered by log date and then by review id, both descending, so the preview is
    deterministic and two loads can be compared.
    """
    return loads.get_newest_pairs(read_pairs(spark, data_dir))


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count and most frequent value of every staging column.

    One row per table and column, with exact counts over all rows. A large ``top_count`` reveals a
    hot key before it causes skew in a job.
    """
    table_names = ("staged_reviews", "staged_logs")
    return profiles.profile_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def log_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure log arrival delays to determine how long past days must accept late data.

    One row per arrival month, with the exact 50th, 90th and 99th percentiles and the maximum of the
    days from a visit to its first log. Visits dated after their arrival are counted separately.
    """
    return profiles.compute_delay_percentiles(
        read_table(spark, data_dir, "staged_logs")
    )


def member_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants that create duplicate dimension members to the most frequent spelling.

    One row per device, location or OS that differs from a more frequent value only in case or
    whitespace, with the staged row counts of both.
    """
    return profiles.find_spelling_variants(read_table(spark, data_dir, "staged_logs"))


def _read_csv_lines(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines").filter(F.col("feed").isin(*feeds))


def _materialize_scan(scan: DataFrame) -> StoredTable:
    return csv_scans.write_scan_results(
        scan, create_scratch_dir(scan.sparkSession, "scan")
    )
