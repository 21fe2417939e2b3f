"""Explicit schemas for the input tables, which avoid an extra pass for schema inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


def nullable_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def non_nullable_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is non-nullable."""
    return StructType(
        [
            StructField(name, data_type, nullable=False)
            for name, data_type in columns.items()
        ]
    )


RAW_REVIEWS_SCHEMA = nullable_schema(
    id_review=LONG, cid=LONG, review_str=STRING, ingest_date=DATE
)
RAW_LOGS_SCHEMA = nullable_schema(id_review=LONG, log=STRING, ingest_date=DATE)
STAGED_REVIEWS_SCHEMA = nullable_schema(
    user_id=LONG, positive_review=INT, review_id=LONG, ingest_date=DATE
)
STAGED_LOGS_SCHEMA = nullable_schema(
    log_id=LONG,
    log_date=STRING,
    device=STRING,
    location=STRING,
    os=STRING,
    phone_number=STRING,
    ingest_date=DATE,
)
TEXT_FILES_SCHEMA = nullable_schema(file_path=STRING, body=STRING)

INPUT_SCHEMAS = {
    "raw_reviews": RAW_REVIEWS_SCHEMA,
    "raw_logs": RAW_LOGS_SCHEMA,
    "staged_reviews": STAGED_REVIEWS_SCHEMA,
    "staged_logs": STAGED_LOGS_SCHEMA,
    "review_labels": nullable_schema(id_review=LONG, liked=INT, held_out=BOOLEAN),
    "csv_lines": nullable_schema(file_id=LONG, line_no=LONG, feed=STRING, line=STRING),
    "staged_review_lines": nullable_schema(file_id=LONG, line_no=LONG, line=STRING),
    "events": nullable_schema(
        event_id=LONG,
        ts=TimestampNTZType(),
        user_id=LONG,
        event_type=STRING,
        value=DOUBLE,
        props=STRING,
    ),
    "uploads": nullable_schema(
        upload_id=LONG,
        object_name=STRING,
        uploaded_at=TimestampNTZType(),
        size_bytes=LONG,
    ),
    "stop_words": nullable_schema(word=STRING),
    "dataset_files": TEXT_FILES_SCHEMA,
    "schema_files": TEXT_FILES_SCHEMA,
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``.

    A null in a non-nullable column fails the job that evaluates the result, so the check needs no
    extra pass and a table that violates it is never published.
    """
    columns = []
    for field in schema:
        value = F.col(quote_name(field.name)).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(
                value, F.raise_error(f"required column {field.name} is null")
            )
        columns.append(value.alias(field.name))
    return df.select(columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


def quote_name(name: str) -> str:
    """Quote a column, table or namespace name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(value: str) -> str:
    """Return a SQL string literal, escaping ``$`` to prevent Spark's variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
