"""Parse dataset, table and column declarations from JSON files.

Files are passed as DataFrames with ``file_path`` and ``body`` columns. A dataset file lists
datasets and their tables, and each table references a schema file that defines its columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.operators.groups import top_per_group
from reelmart.sources import files

# Maps declared column types to Spark SQL types.
SPARK_TYPES = {
    "INTEGER": "bigint",
    "STRING": "string",
    "DATE": "date",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
}

_DATASET_SCHEMA = (
    "datasetId string, datasetRegion string, datasetFriendlyName string, "
    "datasetDescription string, tables array<string>"
)
_TABLE_SCHEMA = (
    "tableId string, tableSchemaPath string, partitionType string, partitionField string, "
    "expirationMs bigint, requirePartitionFilter boolean, clustering array<string>"
)
_COLUMN_SCHEMA = "name string, type string, mode string, description string"


def read_json_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read files matching the glob ``pattern`` under ``root``, with paths relative to ``root``."""
    files_df = spark.read.text(
        files.join(root, pattern), wholetext=True, recursiveFileLookup=True
    )
    full_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.substr(full_path, F.lit(len(files.qualify_path(spark, root)) + 2))
    return files_df.select(
        relative_path.alias("file_path"), F.col("value").alias("body")
    )


def parse_datasets(dataset_files: DataFrame) -> DataFrame:
    """Return one row per dataset in each parseable file, leaving ``tables`` as JSON strings."""
    entries_df = dataset_files.select(
        "file_path",
        F.posexplode(_parse_json_array(F.col("body"))).alias("dataset_no", "entry"),
    )
    dataset = F.col("dataset")
    return entries_df.withColumn(
        "dataset", F.from_json("entry", _DATASET_SCHEMA)
    ).select(
        "file_path",
        "dataset_no",
        dataset["datasetId"].alias("dataset_id"),
        dataset["datasetRegion"].alias("dataset_region"),
        dataset["datasetFriendlyName"].alias("friendly_name"),
        dataset["datasetDescription"].alias("description"),
        dataset["tables"].alias("tables"),
    )


def list_tables(dataset_files: DataFrame) -> DataFrame:
    """Return one row per table declaration, with the per-table count in ``declarations``."""
    table_window = Window.partitionBy("dataset_id", "table_id")
    return (
        _parse_table_entries(dataset_files)
        .withColumn("declarations", F.count("*").over(table_window))
        .drop("dataset_no", "table_no")
    )


def resolve_tables(dataset_files: DataFrame, schema_files: DataFrame) -> DataFrame:
    """Join each table's first declaration to its ``columns``, reporting errors in ``problem``."""
    first_declarations_df = top_per_group(
        _parse_table_entries(dataset_files).dropna(subset=["dataset_id", "table_id"]),
        ["dataset_id", "table_id"],
        ["file_path", "dataset_no", "table_no"],
        limit=1,
    )
    column_specs = F.transform(
        _parse_json_array(F.col("body")),
        lambda entry: F.from_json(entry, _COLUMN_SCHEMA),
    )
    schemas_df = schema_files.select(
        F.col("file_path").alias("schema_path"),
        F.lit(True).alias("found"),
        F.transform(column_specs, _to_spark_column).alias("columns"),
    )
    names = F.col("columns.column_name")
    validation_error = (
        F.when(F.col("found").isNull(), "the schema file is missing")
        .when(F.col("columns").isNull(), "the schema file is not a JSON list")
        .when(F.size("columns") == 0, "the schema has no columns")
        .when(
            F.exists(names, lambda name: name.isNull() | (name == "")),
            "a column has no name",
        )
        .when(
            F.size(F.array_distinct(names)) < F.size(names), "a column name is repeated"
        )
        .when(F.exists("columns.data_type", F.isnull), "a column type is not supported")
    )
    return (
        first_declarations_df.join(schemas_df, "schema_path", "left")
        .withColumn("problem", validation_error)
        .drop("dataset_no", "table_no", "place", "found")
    )


def list_columns(tables_df: DataFrame) -> DataFrame:
    """Return one row per column of each resolved table that passed schema validation."""
    columns_df = tables_df.filter(F.col("problem").isNull()).select(
        "dataset_id", "table_id", F.posexplode("columns").alias("index", "column")
    )
    return columns_df.select(
        "dataset_id",
        "table_id",
        (F.col("index") + 1).alias("column_no"),
        "column.column_name",
        "column.data_type",
        "column.nullable",
    )


def find_unreadable_files(json_files: DataFrame) -> DataFrame:
    """The ``file_path`` of each file that is not a JSON list."""
    return json_files.filter(_parse_json_array(F.col("body")).isNull()).select(
        "file_path"
    )


def _parse_table_entries(dataset_files: DataFrame) -> DataFrame:
    entries_df = parse_datasets(dataset_files).select(
        "*", F.posexplode("tables").alias("table_no", "entry")
    )
    table = F.col("table")
    return entries_df.withColumn("table", F.from_json("entry", _TABLE_SCHEMA)).select(
        "file_path",
        "dataset_no",
        "table_no",
        "dataset_id",
        "dataset_region",
        table["tableId"].alias("table_id"),
        table["tableSchemaPath"].alias("schema_path"),
        table["partitionType"].alias("partition_type"),
        table["partitionField"].alias("partition_field"),
        table["expirationMs"].alias("expiration_ms"),
        table["requirePartitionFilter"].alias("require_partition_filter"),
        table["clustering"].alias("clustering"),
    )


def _to_spark_column(column: Column) -> Column:
    dtype = F.coalesce(
        *(F.when(column["type"] == key, value) for key, value in SPARK_TYPES.items())
    )
    array_type = F.concat(F.lit("array<"), dtype, F.lit(">"))
    return F.struct(
        column["name"].alias("column_name"),
        F.when(column["mode"] == "REPEATED", array_type)
        .otherwise(dtype)
        .alias("data_type"),
        (~column["mode"].eqNullSafe("REQUIRED")).alias("nullable"),
        column["description"].alias("description"),
    )


def _parse_json_array(body: Column) -> Column:
    """Parse a JSON array into an array of JSON strings, returning null for any other input."""
    # from_json stops after the first value. A trailing sentinel field forces a full parse.
    wrapped = F.from_json(
        F.concat(F.lit('{"entries":'), body, F.lit(',"complete":true}')),
        "entries array<string>, complete boolean, damage string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "damage",
        },
    )
    return F.when(wrapped["complete"] & wrapped["damage"].isNull(), wrapped["entries"])
