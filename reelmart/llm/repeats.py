"""Find duplicate hashes among billions of rows using only DataFrame functions.

Most hashes are unique, so shuffling, sorting and counting one row per hash dominates the cost.
Instead, each hash and its node id are packed into one integer and shuffled in arrays, one per hash
slot. Duplicates are adjacent in a slot's sorted array, and only they are returned as rows.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Target number of values per slot and per task.
SLOT_VALUES = 1 << 17
VALUES_PER_TASK = 1 << 21
# Approximate count at which an n-gram is hot. Hot keys are salted across all slots to avoid skew.
HOT_USES = 1 << 12
MAX_HOT_GRAMS = 1 << 17
# Number of high bits in a bucket id that encode the frequency of its n-grams.
RARITY_BITS = 16
# Number of low bits that ``monotonically_increasing_id`` uses for the row index in a partition.
_ROW_BITS = 33
_SIGN_BIT = -(1 << 63)


@contextmanager
def lists_in_memory(spark: SparkSession, values: int) -> Iterator[int]:
    """Configure Spark to run ``collect_list`` on ``values`` items without a sort-based fallback.

    Yields the number of tasks. Existing session settings are kept where they produce smaller tasks.
    """
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        values // VALUES_PER_TASK + 1,
    )
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    settings = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": VALUES_PER_TASK
        // 8,
        "spark.sql.shuffle.partitions": num_tasks,
        **{
            key: min(_parse_byte_size(spark.conf.get(key)), 8 * VALUES_PER_TASK)
            for key in size_keys
        },
    }
    with _override_spark_conf(spark, settings):
        yield num_tasks


@contextmanager
def plain_tables(spark: SparkSession) -> Iterator[None]:
    """Use small, uncompressed Parquet row groups so a task's input size bounds its value count."""
    settings = {
        "parquet.block.size": 2 * VALUES_PER_TASK,
        "parquet.enable.dictionary": "false",
        "spark.sql.parquet.compression.codec": "uncompressed",
    }
    with _override_spark_conf(spark, settings):
        yield


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in settings.items():
            if (previous := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous)
            spark.conf.set(key, str(value))
        yield


def find_hot_ngrams(sample_df: DataFrame, one_in: int) -> DataFrame:
    """Return each hot ``gram`` and its ``bucket``, estimated from a 1-in-``one_in`` node sample.

    The choice of hot n-grams affects load balancing, not which duplicates are found.
    """
    return (
        sample_df.groupBy("gram")
        .agg((F.count("*") * one_in).alias("uses"), _node_set_hash().alias("holders"))
        .filter(F.col("uses") >= HOT_USES)
        .orderBy(F.desc("uses"), "gram")
        .limit(MAX_HOT_GRAMS)
        .select("gram", _bucket_id().alias("bucket"))
    )


def find_repeated_ngrams(
    ngrams_df: DataFrame, hot_df: DataFrame, num_rows: int, node_mask: int
) -> DataFrame:
    """Return the ``node`` and ``bucket`` of each row whose ``gram`` is hot or duplicated.

    A bucket identifies the nodes that contain the n-gram, so the many n-grams shared by near
    duplicates map to one bucket. Rarer n-grams get lower bucket ids. Hash collisions can only add
    rows and candidate matches, never remove them.

    ``num_rows`` is the approximate row count. Node ids come from ``monotonically_increasing_id``,
    and ``node_mask`` is their ``bit_or``. The result is computed fastest in ``lists_in_memory``.
    """
    node = F.col("node")
    ngram = F.col("gram")
    hot_bucket = F.col("bucket")
    row_bits = (node_mask % (1 << _ROW_BITS)).bit_length()
    node_bits = row_bits + (node_mask >> _ROW_BITS).bit_length()
    key_mask = -(1 << node_bits)

    # Hot n-grams are flagged by the sign bit and encode their bucket, so they can go to any slot.
    key = F.coalesce(hot_bucket.bitwiseOR(_SIGN_BIT), F.shiftrightunsigned(ngram, 1))
    packed = key.bitwiseAND(key_mask).bitwiseOR(
        _shift_high_bits(node, _ROW_BITS, row_bits)
    )
    slot_hash = F.when(hot_bucket.isNull(), ngram).otherwise(F.xxhash64(ngram, node))
    slots_df = (
        ngrams_df.join(F.broadcast(hot_df), "gram", "left")
        .select(
            F.pmod(slot_hash, num_rows // SLOT_VALUES + 1).alias("slot"),
            packed.alias("packed"),
        )
        .groupBy("slot")
        .agg(F.collect_list("packed").alias("list"))
        # Sort outside the aggregate so that Spark generates a primitive array sort.
        .select("slot", F.explode(F.array(F.sort_array("list"))).alias("list"))
    )

    position, packed = F.col("place"), F.col("packed")
    prev_key, next_key = (
        F.get("list", position + offset).bitwiseAND(key_mask) for offset in (-1, 1)
    )
    duplicates_df = (
        slots_df.select("*", F.posexplode("list").alias("place", "packed"))
        .withColumn("gram", packed.bitwiseAND(key_mask))
        .filter((ngram < 0) | (ngram == prev_key) | (ngram == next_key))
        .select(
            "slot",
            "gram",
            _shift_high_bits(packed - ngram, row_bits, _ROW_BITS).alias("node"),
        )
    )
    ngram_window = Window.partitionBy("gram", "slot")
    stats = {
        "uses": F.count("*").over(ngram_window),
        "holders": _node_set_hash().over(ngram_window),
    }
    bucket = F.when(ngram < 0, ngram.bitwiseXOR(_SIGN_BIT)).otherwise(_bucket_id())
    return duplicates_df.withColumns(stats).select("node", bucket.alias("bucket"))


def _shift_high_bits(number: Column, low_bits: int, new_low_bits: int) -> Column:
    """Shift the high bits to resize the low bit field from ``low_bits`` to ``new_low_bits``."""
    high_bits = F.shiftleft(F.shiftright(number, low_bits), new_low_bits)
    return high_bits.bitwiseOR(number.bitwiseAND((1 << low_bits) - 1))


def _node_set_hash() -> Column:
    return F.try_sum(F.shiftright(F.xxhash64("node"), RARITY_BITS))


def _bucket_id() -> Column:
    # The log2 of a count is below 64, so it needs six bits in addition to the sign bit.
    log_frequency = F.floor(F.log2("uses") * (1 << (RARITY_BITS - 7)))
    fingerprint = F.shiftrightunsigned(F.xxhash64("holders"), RARITY_BITS)
    return F.shiftleft(log_frequency, 64 - RARITY_BITS) + fingerprint
