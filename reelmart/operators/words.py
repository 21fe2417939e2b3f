"""Stop word removal and word counts for review text. Stop word tables have a ``word`` column."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions import text
from reelmart.functions.measures import count_reviews
from reelmart.operators.joins import lookup

# Stop word lists up to this size are inlined into the query plan as a hash set.
MAX_INLINE_STOP_WORDS = 10_000


def normalize_stop_words(stop_words: DataFrame) -> DataFrame:
    """Lowercase and deduplicate the stop words, dropping nulls."""
    return stop_words.select(F.lower("word").alias("word")).dropna().distinct()


def get_active_keywords(keywords: Collection[str], stop_words: DataFrame) -> list[str]:
    """Return the lowercased keywords that are not stop words.

    Matching these against raw tokens is equivalent to matching all keywords after stop word
    removal, and avoids filtering every text.
    """
    normalized = {keyword.lower() for keyword in keywords}
    excluded = (
        normalize_stop_words(stop_words)
        .filter(F.col("word").isin(sorted(normalized)))
        .collect()
    )
    return sorted(normalized - {row.word for row in excluded})


def with_words(
    df: DataFrame,
    stop_words: DataFrame,
    tokens: Column | None = None,
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Add a ``words`` column of ``tokens`` without stop words, preserving order and duplicates.

    ``tokens`` defaults to the non-empty tokens of ``review_str``.
    """
    if tokens is None:
        tokens = text.tokens(F.col("review_str"))
    inline_rows = normalize_stop_words(stop_words).limit(max_inline + 1).collect()
    if len(inline_rows) <= max_inline:
        return df.withColumn(
            "words", text.remove_words(tokens, [row.word for row in inline_rows])
        )
    return _remove_stop_words_by_join(df, tokens, stop_words)


def count_reviews_per_word(df: DataFrame) -> DataFrame:
    """Count the ``reviews`` whose ``words`` contain each ``word`` (document frequency)."""
    words_df = df.select(F.explode(F.array_distinct("words")).alias("word"))
    return words_df.groupBy("word").agg(count_reviews())


def explode_word_counts(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per distinct ``word``, with its term frequency in ``uses``.

    Run-length encoding the sorted array avoids a shuffle and stays near linear for long texts.
    """
    words, ends = F.col("_sorted"), F.col("_ends")
    run_ends = F.transform(
        words,
        lambda word, index: F.when(
            ~word.eqNullSafe(F.get(words, index + 1)), index + 1
        ),
    )
    runs = F.transform(
        ends,
        lambda end, index: F.struct(
            words[end - 1].alias("word"),
            (end - F.zeroifnull(F.get(ends, index - 1))).alias("uses"),
        ),
    )
    return (
        df.select(*keep_cols, F.sort_array("words").alias("_sorted"))
        .withColumn("_ends", F.array_compact(run_ends))
        .select(*keep_cols, F.inline(runs))
    )


def _remove_stop_words_by_join(
    df: DataFrame, tokens: Column, stop_words: DataFrame
) -> DataFrame:
    keyed_df = df.withColumn("_tokens", tokens).withColumn(
        "_text", text.digest("_tokens")
    )
    stop_words_per_text = (
        keyed_df.select("_text", F.explode(F.array_distinct("_tokens")).alias("word"))
        .join(normalize_stop_words(stop_words), "word", "left_semi")
        .groupBy("_text")
        .agg(F.collect_set("word").alias("_stopped"))
    )
    excluded_words = F.coalesce("_stopped", F.array())
    return lookup(keyed_df, stop_words_per_text, "_text").select(
        *df.columns,
        F.filter(
            "_tokens", lambda token: ~F.array_contains(excluded_words, token)
        ).alias("words"),
    )
