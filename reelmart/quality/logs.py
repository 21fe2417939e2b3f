"""Profiling and validation of the raw XML logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_date
from reelmart.operators import xml_logs

# Maps column names to XML element names for all standard fields of a log entry.
ENTRY_FIELDS = {
    "log_date": "logDate",
    "device": "device",
    "location": "location",
    "os": "os",
    "ip_address": "ipAddress",
    "phone_number": "phoneNumber",
}
REQUIRED_FIELDS = {
    name: ENTRY_FIELDS[name] for name in ("log_date", "device", "location", "os")
}


def find_invalid_logs(raw_logs: DataFrame) -> DataFrame:
    """Return raw logs that cannot produce a fact row, each with the first applicable ``reason``."""
    has_missing_field = F.greatest(*(F.col(name).isNull() for name in REQUIRED_FIELDS))
    reason = F.coalesce(
        "xml_fault",
        F.when(has_missing_field, "missing_field")
        .when(parse_date(F.col("log_date")).isNull(), "bad_date")
        .when(F.col("id_review").isNull(), "no_id"),
    )
    return (
        xml_logs.with_log_fields(raw_logs, REQUIRED_FIELDS)
        .select("id_review", "ingest_date", "log", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def extract_all_entries(raw_logs: DataFrame) -> DataFrame:
    """Extract every entry of each distinct raw log; staging keeps only each field's first value."""
    return xml_logs.explode_entries(raw_logs.distinct(), ENTRY_FIELDS)


def profile_elements(raw_logs: DataFrame) -> DataFrame:
    """Report each XML element's frequency and date range, and whether staging extracts it."""
    value = F.col("value")
    return (
        xml_logs.explode_elements(raw_logs)
        .groupBy("element")
        .agg(
            F.count_if(value.isNull()).alias("documents"),
            F.count(value).alias("occurrences"),
            F.count_if(value == "").alias("blanks"),
            F.max(F.length(value)).alias("max_length"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
        .withColumn(
            "extracted", F.col("element").isin(*xml_logs.STAGED_FIELDS.values())
        )
    )
