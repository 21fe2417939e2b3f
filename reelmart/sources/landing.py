"""Read CSV files from the landing zone.

A landing directory has one partition per day, such as ``ingest_date=2023-01-31``. Files are
comma-separated and have a header; quoted values may span lines and escape quotes by doubling them.
Files of any size are read in parallel and validated by ``intake.parse_and_validate_records``.
"""

import copy
import hashlib
import logging
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.scratch import materialize
from reelmart.sources import csv_records, files
from reelmart.sources.intake import parse_and_validate_records
from reelmart.sources.schemas import create_empty_df

_DATE_PARTITION_PREFIX = "ingest_date="


class Delivery(Protocol):
    """Input source interface for the staging jobs."""

    spark: SparkSession
    days: Sequence[date]

    def fingerprint(self, day: date) -> str:
        """Return a value that changes whenever the day's files may have changed."""

    def scan(self, days: Collection[date]) -> DataFrame:
        """Return the records and malformed lines for the given days, with their ``ingest_date``."""


class Landing:
    """A snapshot of one feed's landing files, listed at construction time.

    If ``ingest_date`` is given, ``path`` is a single file or flat directory delivered on that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        ingest_date: date | None = None,
    ):
        if not files.exists(spark, path):
            raise FileNotFoundError(f"no delivery at {path}")
        self.spark = spark
        self.schema = schema
        self.ingest_date = ingest_date
        self.files = _list_files_by_day(spark, path, ingest_date)

    @property
    def days(self) -> list[date]:
        return sorted(self.files)

    def between(self, start_date: date, end_date: date) -> Self:
        """Return a copy filtered to an inclusive date range."""
        filtered = copy.copy(self)
        filtered.files = {
            day: self.files[day] for day in self.files if start_date <= day <= end_date
        }
        return filtered

    def fingerprint(self, day: date) -> str:
        """Return a hash that changes whenever a file for the day is added or re-uploaded."""
        return hashlib.sha256(repr(self.files[day]).encode()).hexdigest()[:16]

    def scan(self, days: Collection[date]) -> DataFrame:
        """Return the records and malformed lines for one or more days; see ``scan_files``."""
        paths = [entry.path for day in days for entry in self.files[day]]
        return scan_files(self.spark, paths, self.schema, self.ingest_date)

    def read(self) -> DataFrame:
        """Read all valid records for analysis and log the number of malformed lines."""
        if not self.days:
            return create_empty_df(self.spark, self.schema)
        records = materialize(self.scan(self.days), "delivered")
        is_valid = F.col("status") == "ok"
        if malformed_count := records.filter(~is_valid).count():
            logging.getLogger(__name__).warning(
                "%d damaged lines are left out", malformed_count
            )
        return records.filter(is_valid).select(self.schema.names)


class DeliveredLines:
    """One day of a feed, supplied as a DataFrame of ``file_id``, ``line_no`` and ``line``."""

    def __init__(self, lines: DataFrame, schema: StructType, ingest_date: date):
        self.spark = lines.sparkSession
        self.lines = lines
        self.schema = schema
        self.days = [ingest_date]

    def fingerprint(self, day: date) -> str:
        """Return a new value on every call, since detecting changes would require a full scan."""
        return uuid.uuid4().hex

    def scan(self, days: Collection[date]) -> DataFrame:
        """Return the records and malformed lines for this source's single day."""
        return _parse_dated_records(self.lines, self.schema, F.lit(self.days[0]))


def get_date_partition_dir(path: str, day: date) -> str:
    """Return the path of a day's partition in a landing directory."""
    return files.join(path, f"{_DATE_PARTITION_PREFIX}{day}")


def scan_files(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    ingest_date: date | None = None,
) -> DataFrame:
    """Parse and validate CSV files. ``ingest_date`` defaults to each file's partition date."""
    partition_dir = F.substring_index(F.substring_index("file_id", "/", -2), "/", 1)
    date_col = (
        F.lit(ingest_date)
        if ingest_date
        else F.substring_index(partition_dir, "=", -1).cast("date")
    )
    return _parse_dated_records(
        csv_records.read_lines(spark, paths, count_turns=True), schema, date_col
    )


def _parse_dated_records(
    lines: DataFrame, schema: StructType, date_col: Column
) -> DataFrame:
    csv_schema = StructType([field for field in schema if field.name != "ingest_date"])
    return parse_and_validate_records(lines, csv_schema).withColumn(
        "ingest_date", date_col
    )


def _list_files_by_day(
    spark: SparkSession, path: str, ingest_date: date | None
) -> dict[date, list[files.FileEntry]]:
    if ingest_date:
        entries = files.list_entries(spark, path)
        return {ingest_date: entries} if entries else {}
    files_by_day = defaultdict(list)
    for entry in files.list_matches(
        spark, files.join(path, f"{_DATE_PARTITION_PREFIX}*", "*")
    ):
        partition_dir = entry.path.split("/")[-2]
        files_by_day[
            date.fromisoformat(partition_dir.removeprefix(_DATE_PARTITION_PREFIX))
        ].append(entry)
    if not files_by_day:
        names = [entry.name for entry in files.list_entries(spark, path)]
        if names and not any(name.startswith(_DATE_PARTITION_PREFIX) for name in names):
            raise ValueError(
                f"{path} has no {_DATE_PARTITION_PREFIX} folders; give the day of the delivery"
            )
    return dict(files_by_day)
