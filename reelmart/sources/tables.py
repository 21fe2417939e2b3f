"""Read input tables from a data directory.

Each table is a Parquet file or directory named ``<name>.parquet``. The daily run's root is also a
valid data directory: raw tables are read from its landing zone and staged tables from staging.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.parallel import repartition_for_parallelism
from reelmart.sources import files
from reelmart.sources.landing import Landing
from reelmart.sources.schemas import INPUT_SCHEMAS
from reelmart.sources.stored import read_folder

# Table locations relative to the daily run's root.
LANDING_FOLDERS = {"raw_reviews": "landing/reviews", "raw_logs": "landing/logs"}
STAGING_FOLDERS = {"staged_reviews": "staging/reviews", "staged_logs": "staging/logs"}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in a data directory."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    path = get_table_path(data_dir, table_name)
    schema = INPUT_SCHEMAS[table_name]
    if files.exists(spark, path):
        return read_folder(spark, path, schema)
    if table_name in LANDING_FOLDERS:
        return Landing(
            spark, files.join(data_dir, LANDING_FOLDERS[table_name]), schema
        ).read()
    if table_name in STAGING_FOLDERS:
        return read_folder(
            spark, files.join(data_dir, STAGING_FOLDERS[table_name]), schema
        )
    raise FileNotFoundError(f"no table at {path}")


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row processing; see ``repartition_for_parallelism``."""
    return repartition_for_parallelism(read_table(spark, data_dir, table_name))


def read_stop_words(spark: SparkSession, source: str) -> DataFrame:
    """Read stop words from a ``.txt`` file (one per line) or from Parquet with a ``word`` column.

    Pass ``english`` as the source to use Spark's built-in list.
    """
    if source == "english":
        words = F.lit(StopWordsRemover.loadDefaultStopWords(source))
        return spark.range(1, numPartitions=1).select(F.explode(words).alias("word"))
    if source.endswith(".txt"):
        return spark.read.text(source).toDF("word")
    return read_folder(spark, source, INPUT_SCHEMAS["stop_words"])
