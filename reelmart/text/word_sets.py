"""Frequent itemset mining for pairs and triples of words that co-occur in reviews.

Uses a level-wise search (Apriori): only frequent words can form a frequent pair, and only frequent
pairs can form a frequent triple. Spark's ``FPGrowth`` has no limit on itemset size, so a single
heavily duplicated forty-word text would make it generate a trillion itemsets.

Reviews are never exploded into word combinations. Each block of reviews is encoded as one bitmap
per frequent word, and the number of frequent words is at most 100 / ``min_percent`` times the mean
word count per review. Each task counts itemsets by intersecting the bitmaps of one block, and Spark
sums the counts across blocks.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import sum_counts
from reelmart.operators.scratch import materialize
from reelmart.operators.words import count_reviews_per_word

# Approximate maximum number of candidate triples that a task counts for one block.
TRIPLES_PER_LANE = 10_000

_COUNTS_ARROW_SCHEMA = pa.schema(
    {"words": pa.list_(pa.string()), "reviews": pa.int64()}
)
_COUNTS_SPARK_SCHEMA = "words array<string>, reviews long"


def find_frequent_itemsets(reviews: DataFrame, min_percent: float = 5) -> DataFrame:
    """Return itemsets found in at least ``min_percent`` of the reviews, with support and lift."""
    row_id = (F.monotonically_increasing_id() + 1).alias("number")
    baskets = materialize(
        reviews.select(row_id, F.array_distinct("words").alias("words")), "sets"
    )
    num_reviews = baskets.count()
    is_frequent = F.col("reviews") * 100 >= num_reviews * min_percent
    frequent_words = materialize(
        count_reviews_per_word(baskets).filter(is_frequent), "singles"
    )
    bitmaps = materialize(
        baskets.select("number", F.explode("words").alias("word"))
        .join(frequent_words, "word", "left_semi")
        .groupBy(F.bitmap_bucket_number("number").alias("block"), "word")
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bitmap")),
        "bitmaps",
    )

    def aggregate_frequent_itemsets(counts: DataFrame) -> DataFrame:
        return counts.groupBy("words").agg(*sum_counts("reviews")).filter(is_frequent)

    pair_counts = bitmaps.groupBy("block").applyInArrow(
        _count_pairs, _COUNTS_SPARK_SCHEMA
    )
    pairs = materialize(aggregate_frequent_itemsets(pair_counts), "pairs")
    itemsets = pairs.union(
        aggregate_frequent_itemsets(_count_candidate_triples(bitmaps, pairs))
    )

    support = F.col("reviews") / max(num_reviews, 1)
    return (
        itemsets.withColumn("word", F.explode("words"))
        .join(frequent_words.select("word", support.alias("chance")), "word")
        .groupBy("words", "reviews")
        .agg(support.alias("support"), (support / F.product("chance")).alias("lift"))
    )


def _count_candidate_triples(bitmaps: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return per-block counts for the triples whose three pairs are all frequent."""
    edges = pairs.select(F.col("words")[0], F.col("words")[1])
    paths = edges.toDF("a", "b").join(edges.toDF("b", "c"), "b")
    triples = paths.join(edges.toDF("a", "c"), ["a", "c"])
    candidates = materialize(
        triples.select(F.array("a", "b", "c").alias("words")), "triples"
    )
    num_buckets = max(1, math.ceil(candidates.count() / TRIPLES_PER_LANE))
    replicated_bitmaps = bitmaps.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
    bucketed_candidates = candidates.withColumn(
        "lane", F.pmod(F.hash("words"), F.lit(num_buckets))
    ).join(
        materialize(replicated_bitmaps.select("block", "lane").distinct(), "tiles"),
        "lane",
    )
    cogrouped = replicated_bitmaps.groupBy("block", "lane").cogroup(
        bucketed_candidates.groupBy("block", "lane")
    )
    return cogrouped.applyInArrow(_count_triples, _COUNTS_SPARK_SCHEMA)


def _decode_bitmaps(block: pa.Table) -> np.ndarray:
    return np.array(
        [np.frombuffer(bitmap, np.uint64) for bitmap in block["bitmap"].to_pylist()]
    )


def _count_pairs(block: pa.Table) -> pa.Table:
    block = block.sort_by("word")
    words = block["word"].to_pylist()
    bitmaps = _decode_bitmaps(block)
    tables = []
    for i, word in enumerate(words):
        counts = np.bitwise_count(bitmaps[i] & bitmaps[i + 1 :]).sum(axis=1, dtype=int)
        nonzero_offsets = np.flatnonzero(counts)
        pairs = [[word, words[i + 1 + offset]] for offset in nonzero_offsets]
        tables.append(
            pa.table([pairs, counts[nonzero_offsets]], schema=_COUNTS_ARROW_SCHEMA)
        )
    return pa.concat_tables(tables)


def _count_triples(block: pa.Table, candidates: pa.Table) -> pa.Table:
    triples = candidates["words"].combine_chunks()
    bitmaps = _decode_bitmaps(block)
    # Words missing from the block map to index -1, the all-zero bitmap appended here.
    bitmaps = np.vstack([bitmaps, np.zeros_like(bitmaps[:1])])
    word_indices = pc.index_in(
        triples.flatten(), block["word"].combine_chunks()
    ).fill_null(-1)
    first, second, third = word_indices.to_numpy().reshape(-1, 3).T
    counts = np.bitwise_count(bitmaps[first] & bitmaps[second] & bitmaps[third]).sum(
        axis=1, dtype=int
    )
    return pa.table({"words": triples, "reviews": counts})
