"""Strict validation of delivered CSV files that separates valid records from malformed ones.

Scans take lines (``file_id``, ``line_no``, ``line``) as returned by ``csv_records.read_lines`` and
produce one row per record. A malformed record has null values and retains its raw ``text``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.functions.csv_fields import to_integer, value_at
from reelmart.sources import csv_records
from reelmart.sources.schemas import INT, LONG, STRING, nullable_schema
from reelmart.sources.stored import StoredTable

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Ordered from narrowest to widest; the last type fits any value.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def scan_reviews(lines: DataFrame) -> DataFrame:
    """Parse and validate review files that have a header and one record per line."""
    records = csv_records.parse_single_line_records(lines)
    return _scan_by_header(
        records, nullable_schema(cid=LONG, review_str=STRING, id_review=LONG)
    )


def scan_logs(
    lines: DataFrame, lines_per_block: int = csv_records.LINES_PER_BLOCK
) -> DataFrame:
    """Parse and validate log files that have a header.

    Records may span multiple lines; see ``csv_records.parse_multiline_records``.
    """
    records = csv_records.parse_multiline_records(lines, lines_per_block).drop("sound")
    return _scan_by_header(records, nullable_schema(id_review=LONG, log=STRING))


def scan_staged_logs(lines: DataFrame) -> DataFrame:
    """Parse and validate headerless staged logs.

    Records have six fields, or seven with an IP address before the phone number. Reading them with
    one fixed schema would put phone numbers into the IP address column.
    """
    fields = F.col("fields")
    field_count = F.size("fields")
    column_exprs = _map_fields_by_position(
        "log_id", "log_date", "device", "location", "os"
    ) | {
        "ip_address": F.when(field_count == 7, value_at(fields, 5)),
        "phone_number": value_at(fields, field_count - 1),
    }
    schema = nullable_schema(**dict.fromkeys(column_exprs, STRING) | {"log_id": LONG})
    records = _parse_non_empty_lines(lines).withColumns(column_exprs)
    return csv_records.with_status(records, schema, field_count.isin(6, 7))


def scan_staged_reviews(lines: DataFrame) -> DataFrame:
    """Parse and validate headerless staged reviews.

    The fields are user id, positive flag and review id. The flag must be 0, 1 or empty.
    """
    schema = nullable_schema(user_id=LONG, positive_review=INT, review_id=LONG)
    records = _parse_non_empty_lines(lines).withColumns(
        _map_fields_by_position(*schema.names)
    )
    has_bad_flag = ~F.col("positive_review").isin(0, 1)
    error_values = {"status": F.lit("bad_flag"), "text": F.col("line")} | dict.fromkeys(
        schema.names
    )
    validated_df = csv_records.with_status(
        records.withColumn("line", F.col("text")), schema, F.size("fields") == 3
    )
    return validated_df.withColumns(
        {
            name: F.when(has_bad_flag, value).otherwise(F.col(name))
            for name, value in error_values.items()
        }
    ).drop("line")


def write_scan_results(scan: DataFrame, folder: str) -> StoredTable:
    """Write scan results in one pass, partitioned into ``ACCEPTED`` and ``QUARANTINED``."""
    partition_expr = F.when(F.col("status") == "ok", ACCEPTED).otherwise(QUARANTINED)
    table = StoredTable(
        scan.sparkSession, folder, scan.schema.toNullable(), partition_expr
    )
    table.replace(scan, regroup=False)
    return table


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count the non-empty values for each column of each file."""
    records = csv_records.parse_single_line_records(lines)
    headers = csv_records.extract_headers(records)
    field_counts = headers.select(
        "file_id", "header_line", F.size("header").alias("width")
    )
    value = F.col("value")
    integer_value = to_integer(value)
    type_index = (
        F.when(value == "", None)
        .when(
            ~value.rlike(r"\A-?[0-9]+(?:\.[0-9]+)?\z"), INFERRED_TYPES.index("string")
        )
        .when(integer_value.isNull(), INFERRED_TYPES.index("double"))
        .when(integer_value.try_cast("int").isNull(), INFERRED_TYPES.index("bigint"))
        .otherwise(INFERRED_TYPES.index("int"))
    )
    column_stats = (
        csv_records.filter_data_records(records, field_counts)
        .select(
            "file_id",
            F.posexplode(
                F.when(F.size("fields") == F.col("width"), F.col("fields"))
            ).alias("index", "value"),
        )
        .withColumn("type_no", type_index)
        .groupBy("file_id", "index")
        .agg(F.count("type_no").alias("filled"), F.max("type_no").alias("type_no"))
    )
    header_columns = headers.select(
        "file_id", F.posexplode("header").alias("index", "column_name")
    )
    return header_columns.join(column_stats, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("column_no"),
        "column_name",
        F.zeroifnull("filled").alias("filled"),
        F.nvl(F.get(F.lit(list(INFERRED_TYPES)), "type_no"), F.lit("string")).alias(
            "data_type"
        ),
    )


def _parse_non_empty_lines(lines: DataFrame) -> DataFrame:
    return csv_records.parse_single_line_records(lines.filter(F.col("line") != ""))


def _map_fields_by_position(*names: str) -> dict[str, Column]:
    return {name: value_at(F.col("fields"), index) for index, name in enumerate(names)}


def _scan_by_header(records: DataFrame, schema: StructType) -> DataFrame:
    layouts = csv_records.resolve_layouts(records, schema.names)
    return csv_records.validate_by_header(records, layouts, schema)
