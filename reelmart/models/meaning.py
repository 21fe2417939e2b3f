"""Unsupervised word similarity based on co-occurrence counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import safe_divide
from reelmart.functions.text import POSITIVE_KEYWORDS, word_pairs
from reelmart.operators.groups import top_rows, union_all
from reelmart.operators.joins import lookup
from reelmart.operators.scratch import materialize
from reelmart.operators.words import normalize_stop_words


def extract_words(text: Column) -> Column:
    """Strip markup and extract lowercase words, so "plot," and "plot" are the same token."""
    plain_text = F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), "</?[a-z][^<>]*>", " "
    )
    return F.regexp_extract_all(
        plain_text, F.lit(r"\p{L}+(?:\p{M}+\p{L}*|['‘’]\p{L}+)*+"), 0
    )


def find_similar_words(
    reviews: DataFrame,
    stop_words: DataFrame,
    keyword: str = POSITIVE_KEYWORDS[0],
    top_n: int = 20,
    window_size: int = 2,
    min_count: int = 5,
) -> DataFrame:
    """Return the words most similar to ``keyword``, as candidates for the keyword list.

    A word's vector holds the square roots of its context probabilities, where a context is a word
    at a distance of up to ``window_size`` (Hellinger embeddings; Lebret and Collobert, 2014).
    ``similarity`` is the cosine similarity to the keyword's vector. Antonyms have similar contexts
    too, but occur in different reviews, so words with a ``lift`` below 1 are ranked by similarity
    times lift. Lift is the keyword's density in a word's reviews divided by its overall density.
    """
    texts = materialize(
        reviews.select(extract_words(F.col("review_str")).alias("words")), "words"
    )
    contexts = materialize(_count_contexts(texts, window_size), "contexts")
    keyword_contexts = contexts.filter(F.col("word") == keyword)
    shares = keyword_contexts.select(
        "context",
        safe_divide("count", keyword_contexts.agg(F.sum("count")).scalar()).alias(
            "share"
        ),
    )
    cosine = F.sum(F.sqrt(F.col("count") * F.col("share"))) / F.sqrt(F.sum("count"))
    candidates = (
        lookup(contexts, shares, "context")
        .groupBy("word")
        .agg(F.round(cosine, 9).alias("similarity"))
        .join(_compute_keyword_lift(texts, keyword), "word")
        .join(normalize_stop_words(stop_words), "word", "left_anti")
        .filter((F.col("word") != keyword) & (F.col("uses") >= min_count))
        .dropna()
    )
    ranking_score = F.col("similarity") * F.least("lift", F.lit(1.0))
    return top_rows(candidates, [ranking_score.desc(), "word"], top_n)


def _count_contexts(texts: DataFrame, window_size: int) -> DataFrame:
    """Count co-occurrences per ``word`` and ``context``, a hash of a neighbour and its offset."""
    # Pad with empty tokens so that the start and end of a text also count as contexts.
    padding = F.lit([""] * window_size)
    padded = texts.select(F.concat(padding, "words", padding).alias("words"))
    pairs = union_all(
        padded.select(
            F.lit(offset).alias("distance"),
            F.inline(word_pairs(F.col("words"), offset)),
        )
        for offset in range(1, window_size + 1)
    )
    # Aggregate each pair once before expanding it into both directions.
    distance = F.col("distance")
    both_directions = F.array(
        F.struct(
            F.col("left").alias("word"), F.xxhash64(distance, "right").alias("context")
        ),
        F.struct(
            F.col("right").alias("word"), F.xxhash64(-distance, "left").alias("context")
        ),
    )
    counts = pairs.groupBy("distance", "left", "right").count()
    return counts.select(F.inline(both_directions), "count").filter(F.col("word") != "")


def _compute_keyword_lift(texts: DataFrame, keyword: str) -> DataFrame:
    """Compute each word's count and lift: mean keyword density in its texts over the baseline."""
    num_words = F.size("words")
    keyword_count = num_words - F.size(F.array_remove("words", keyword))
    baseline_density = texts.agg(
        safe_divide(F.sum(keyword_count), F.sum(num_words))
    ).scalar()
    return (
        texts.withColumn("density", safe_divide(keyword_count, num_words - 1))
        .select(F.explode("words").alias("word"), "density")
        .groupBy("word")
        .agg(F.count("*").alias("uses"), F.avg("density").alias("lift"))
        .withColumn("lift", F.round(safe_divide("lift", baseline_density), 9))
    )
