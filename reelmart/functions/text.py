"""Column functions for text tokenization and keyword matching.

Text is lowercased and split on ASCII whitespace, matching Spark's definition of ``\\s``.
Punctuation and non-breaking spaces stay inside tokens, so ``good.`` does not match ``good``.
"""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"

# A review is flagged as positive if it contains one of these words.
POSITIVE_KEYWORDS = ("good",)


def trim_space(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_name(text: Column) -> Column:
    """Lowercase and trim a name, collapsing internal whitespace to single spaces."""
    return F.regexp_replace(trim_space(F.lower(text)), r"\s+", " ")


def digest(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns, to avoid comparing long texts directly."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def split_at_spaces(text: Column) -> Column:
    """Split on each whitespace character, like Spark ML's ``Tokenizer``.

    Leading and repeated whitespace produce empty tokens; trailing whitespace does not. Empty text
    yields one empty token. Null text returns null, whereas ``Tokenizer`` would fail the task.
    """
    trimmed = F.rtrim(text, F.lit(WHITE_SPACE))
    is_whitespace_only = (trimmed == "") & (text != "")
    return F.when(is_whitespace_only, F.array()).otherwise(_split_tokens(trimmed))


def tokens(text: Column) -> Column:
    """Return the non-empty tokens in order, or an empty array for null text."""
    return F.array_remove(_split_tokens(F.coalesce(text, F.lit(""))), "")


def _split_tokens(text: Column) -> Column:
    # Splitting on a single literal character bypasses the regex engine.
    for character in WHITE_SPACE.replace(" ", ""):
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.split(F.lower(text), " ")


def remove_words(words: Column, stop_words: Collection[str]) -> Column:
    """Remove ``stop_words`` from the array, preserving order and duplicates."""
    if not stop_words:
        return words
    return F.filter(words, lambda word: ~word.isin(sorted(stop_words)))


def token_pattern(words: Collection[str]) -> str:
    """Build a regex that matches any of ``words`` as a whole token in lowercased text."""
    if any(not word or set(word) & set(WHITE_SPACE) for word in words):
        raise ValueError(
            f"a keyword must be one token without white space: {list(words)}"
        )
    # Putting the word before the lookbehind halves the search time.
    escaped = (re.escape(word.lower()) for word in words)
    return "(?:" + "|".join(rf"{word}(?<!\S{word})" for word in escaped) + r")(?!\S)"


def keyword_flag(text: Column, keywords: Collection[str] = POSITIVE_KEYWORDS) -> Column:
    """Return 1 if any token is in ``keywords``, otherwise 0 (including for null text)."""
    if not keywords:
        return F.lit(0)
    return F.when(F.lower(text).rlike(token_pattern(keywords)), 1).otherwise(0)


def find_keyword_matches(text: Column, keywords: Collection[str]) -> Column:
    """Return all keyword occurrences in order, or an empty array for null text."""
    if not keywords:
        return F.array().cast("array<string>")
    lowercased = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(token_pattern(keywords)), 0)


def word_pairs(words: Column, distance: int = 1) -> Column:
    """Pair each word (``left``) with the word ``distance`` positions after it (``right``)."""
    num_pairs = F.greatest(F.size(words) - distance, F.lit(0))
    return F.arrays_zip(
        F.slice(words, 1, num_pairs).alias("left"),
        F.slice(words, 1 + distance, num_pairs).alias("right"),
    )
