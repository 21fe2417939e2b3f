"""Assign records to weighted shards by rendezvous hashing, using only DataFrame functions.

Each shard scores a record by hashing the shard id with the record's key, and the record goes to the
highest-scoring shard. Scores are independent across shards, so adding a shard or raising its weight
only moves records into it, and removing a shard only moves that shard's records.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.documents import with_results

# Either a count of equally weighted shards numbered from 0, or a map of shard id to positive weight.
Shards = int | Mapping[int, float]

# Rows in a shard are numbered per stripe. This caps the row count of the broadcast offsets table.
MAX_STRIPES = 1 << 20


def shard_of(key: Column, shards: Shards) -> Column:
    """Return the shard for a key. A shard's expected share of keys is proportional to its weight.

    Keys are hashed as strings, so widening an integer column has no effect. Null is a valid key.
    """
    weights = _resolve_weights(shards)
    key_hash = F.xxhash64(key.cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key_hash, shard), 12) + 0.5) / float(
            1 << 52
        )
        return F.struct((F.log(uniform) / weight).alias("score"), shard.alias("shard"))

    scores = F.zip_with(
        F.lit(list(weights)), F.lit(list(weights.values())), score_shard
    )
    return F.array_max(scores)["shard"]


def assign_shards(
    records: DataFrame,
    shards: Shards,
    key_col: str = "doc_id",
    id_col: str = "doc_id",
    stripes: int = 256,
) -> DataFrame:
    """Assign each record a ``shard`` based on ``key_col`` and a zero-based ``slot`` within it.

    Records with the same key share a shard, so keying on a text digest co-locates duplicates. Slots
    are contiguous and ordered by a hash of ``id_col``, giving a deterministic pseudo-random order.
    Each shard is numbered in ``stripes`` parallel parts, so no task holds an entire shard.

    Null keys share a shard. Duplicate rows each get a slot; rows with the same id or a null id get
    adjacent slots in arbitrary order. Other columns pass through unchanged, except that existing
    ``shard`` and ``slot`` columns are replaced.
    """
    stripes = min(stripes, MAX_STRIPES // len(_resolve_weights(shards)))
    sort_key = F.xxhash64(F.lit("slot"), F.col(id_col).cast("string"))
    sharded_df = records.select(
        F.struct("*").alias("row"),
        shard_of(F.col(key_col), shards).alias("shard"),
        F.pmod(sort_key, F.lit(stripes)).alias("stripe"),
        sort_key.alias("order"),
    )
    shard_window = Window.partitionBy("shard").orderBy("stripe")
    offsets_df = (
        sharded_df.groupBy("shard", "stripe")
        .count()
        .select(
            "shard",
            "stripe",
            (F.sum("count").over(shard_window) - F.col("count")).alias("offset"),
        )
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy("order")
    )
    numbered_df = sharded_df.withColumn("place", row_num).join(
        F.broadcast(offsets_df), ["shard", "stripe"]
    )
    slot = F.col("offset") + F.col("place") - 1
    return with_results(numbered_df, {"shard": F.col("shard"), "slot": slot})


def find_moved_records(
    records: DataFrame, before: Shards, after: Shards, key_col: str = "doc_id"
) -> DataFrame:
    """Return records that change shard between layouts, adding ``from_shard`` and ``to_shard``."""
    key = F.col(key_col)
    shard_cols = {"from_shard": shard_of(key, before), "to_shard": shard_of(key, after)}
    return records.withColumns(shard_cols).filter(
        F.col("from_shard") != F.col("to_shard")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _resolve_weights(shards: Shards) -> dict[int, float]:
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not 0 < len(weights) <= MAX_STRIPES or min(weights.values()) <= 0:
        raise ValueError(
            f"there must be 1 to {MAX_STRIPES} shards, each with a positive weight"
        )
    return {shard: float(weight) for shard, weight in weights.items()}
