"""Exact and fuzzy line deduplication across a corpus, using only DataFrame functions.

An n-gram is a sequence of n words, so one edit changes at most n of a line's n-grams. With n-grams
sorted by ascending frequency, two similar lines must share one within a short prefix of each.
Comparing only those lines finds every match (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
"""

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.buckets import cluster_similar_nodes
from reelmart.llm.documents import key_documents, with_results
from reelmart.llm.repeats import (
    find_hot_ngrams,
    lists_in_memory,
    plain_tables,
    find_repeated_ngrams,
)
from reelmart.operators.scratch import Materializer, materialize, scratch_tables

_WORD_CHARS = r"\p{L}\p{M}\p{N}"
WORD_PATTERN = f"[{_WORD_CHARS}]+"
# Matches a word separator from its first non-space character. Java rejects explicitly listed
# characters much faster than it tests Unicode classes. Its lookbehind only spans a full code point
# above U+FFFF if the pattern contains one literally, hence the letter U+10000.
_IRREGULAR_SEPARATOR_PATTERN = (
    f"[^{ascii_lowercase}{digits} ](?<![{_WORD_CHARS}\U00010000])[^{_WORD_CHARS}]*"
)
TILE_SIDE_LINES = 512
NGRAM_SIZE = 4
# Buckets above this size are hot, and their lines are rebucketed by their rarest words.
CROWD_LINES = 32
# Count n-grams in this many passes, so that only one pass's shuffle data is on disk at a time.
NGRAM_PASSES = 3
# Sample one in this many lines to detect hot n-grams, which must be spread across all tasks.
PROBE_ONE_IN = 256
# The 64-bit columns that make up a line's word bitmap.
BITMAP_PARTS = tuple(f"bits_{i}" for i in range(8))


@dataclass(frozen=True)
class LineMatching:
    """Similarity settings for near-duplicate lines.

    Two lines match if ``1 - distance / length`` is at least ``min_similarity``, where ``distance``
    is their word-level edit distance and ``length`` is the word count of the longer line.
    """

    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if not 0 <= self.edit_rate < 1:
            raise ValueError("the similarity must be above 0 and at most 1")

    @property
    def edit_rate(self) -> Decimal:
        """The number of edits allowed per word of the longer line."""
        return 1 - Decimal(f"{self.min_similarity:.6f}")

    @property
    def gram_words(self) -> int:
        """The largest n, up to ``NGRAM_SIZE``, for which matching lines must share an n-gram."""
        return max(
            size for size in range(1, NGRAM_SIZE + 1) if size * self.edit_rate <= 1
        )

    def allowed_edits(self, words: Column) -> Column:
        """Return the maximum edit distance for a match, given the longer line's word count."""
        return F.floor(words * F.lit(self.edit_rate)).cast("int")


def dedup_lines(
    documents: DataFrame,
    matching: LineMatching = LineMatching(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence in each cluster.

    Lines are split on line feeds and compared by their lower-cased words, ignoring case, spacing and
    punctuation. Matches are clustered transitively. The first occurrence is the earliest line of
    the document with the lowest ID. Retained lines are unchanged.

    Every row is returned, with ``n_kept`` and ``n_removed`` counting its lines that contain words;
    these overwrite existing columns of the same name. Lines without words are always kept, null
    text stays null, and a text with all lines removed becomes empty. Lines are compared in full,
    regardless of length. Null IDs sort first. Rows with the same ID and text are treated as one
    document and get the same result; other rows with the same ID are ordered by text hash.
    """
    docs = key_documents(documents, id_col, text_col)
    with scratch_tables(documents.sparkSession, "lines") as store:
        with plain_tables(documents.sparkSession):
            lines = store(extract_distinct_lines(docs))
        members = store(_build_candidate_buckets(lines, matching, store))
        bucketed = store(lines.join(members, "node", "left_semi").drop("first"))
        candidates = store(_encode_words_as_chars(bucketed))
        signatures = store(_build_line_signatures(bucketed, matching))
        clusters = cluster_similar_nodes(
            members,
            lambda tiles: _similar_pairs(
                _find_candidate_pairs(tiles, signatures), candidates, matching
            ),
            TILE_SIDE_LINES,
            pivot=_select_pivot(),
        )
        first_occurrences = materialize(
            _find_first_occurrences(lines, clusters), "kept-lines"
        )
    return _rebuild_documents(docs.join(first_occurrences, "doc", "left"), text_col)


def extract_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return one row per distinct normalised line.

    Each row has a ``node`` ID, the hashed ``words``, their ``length`` and the ``first`` occurrence.
    """
    return (
        docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .filter(F.col("line").rlike(WORD_PATTERN))
        .select(
            F.struct("doc", "line_no").alias("first"),
            _normalise_line(F.col("line")).alias("line"),
        )
        .groupBy(F.xxhash64("line"))
        .agg(F.first("line").alias("line"), F.min("first").alias("first"))
        # The node ID is shuffled with every n-gram, and sequential IDs need fewer bits than hashes.
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn(
            "words", F.transform(F.split("line", " "), lambda word: F.hash(word))
        )
        .select("node", "words", F.size("words").alias("length"), "first")
    )


def _normalise_line(line: Column) -> Column:
    """Normalise a line to lower-case words separated by single spaces."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), _IRREGULAR_SEPARATOR_PATTERN, " "),
            "  +",
            " ",
        )
    )


def _build_candidate_buckets(
    lines: DataFrame, matching: LineMatching, store: Materializer
) -> DataFrame:
    """Assign lines to buckets so that every matching pair shares at least one bucket.

    Boilerplate creates hot n-gram buckets full of otherwise dissimilar lines. Each group of hot
    buckets is rebucketed by the rarest words within that group, which loses no matches. Boilerplate
    words rank last there, so they no longer pair up lines that have many other words.
    """
    ngram_buckets = _build_ngram_buckets(lines, matching, store)
    is_hot = F.col("size") > CROWD_LINES
    hot_groups = store(_group_hot_buckets(ngram_buckets.filter(is_hot), store))
    word_buckets = _build_word_buckets(lines, hot_groups, matching, store)

    # Near-duplicates share many n-grams, so deduplicate buckets with identical members.
    small_buckets = (
        ngram_buckets.union(word_buckets)
        .filter(~is_hot)
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list("node")).alias("nodes"),
            _select_pivot().alias("pivot"),
        )
        .groupBy("nodes")
        .agg(F.min("pivot").alias("pivot"))
        .select(
            F.xxhash64("nodes").alias("bucket"),
            F.explode("nodes").alias("node"),
            "pivot",
        )
        .select(
            "bucket",
            "node",
            (F.col("node") == F.col("pivot")).cast("int").alias("slack"),
        )
    )
    hot_buckets = word_buckets.filter(is_hot)
    members = small_buckets.union(
        hot_buckets.select(small_buckets.columns)
    ).unionByName(_pair_length_neighbours(hot_buckets))
    return members.withColumn("weight", F.lit(1))


def _pair_length_neighbours(members: DataFrame) -> DataFrame:
    """Create a two-line bucket for each line and the next longer line in each of its buckets.

    Duplicates truncated at different lengths form a chain, and a pivot matches only part of it.
    Verifying these pairs early connects the rest and avoids comparing them pairwise.
    """
    next_node = F.lead("node").over(
        Window.partitionBy("bucket").orderBy("spare", "slack", "node")
    )
    pairs = (
        members.select(F.col("node").alias("a"), next_node.alias("b"))
        .dropna()
        .distinct()
    )
    return pairs.select(
        F.xxhash64("a", "b").alias("bucket"),
        F.explode(F.array("a", "b")).alias("node"),
        F.lit(0).alias("slack"),
    )


def _select_pivot() -> Column:
    """Select the line with the highest ``slack`` in a bucket, as it tends to have the most matches."""
    return F.max_by("node", F.struct("slack", "node"))


def _build_ngram_buckets(
    lines: DataFrame, matching: LineMatching, store: Materializer
) -> DataFrame:
    """Bucket lines by their rarest n-grams, padding each end of a line by up to two words."""
    ngram_size = matching.gram_words
    length = F.col("length")
    eligible_lines = lines.filter(matching.allowed_edits(length + 1) > 0)
    padding = min(ngram_size - 1, 2)
    last_start = length + padding - ngram_size
    suffix_length = (
        last_start + padding - matching.allowed_edits(length * ngram_size)
    ).alias("spare")
    n_rows, node_mask = (
        eligible_lines.agg(F.sum(last_start + padding + 1), F.bit_or("node"))
        .fillna(0)
        .first()
    )

    starts = eligible_lines.withColumn(
        "start", F.explode(F.sequence(F.lit(-padding), last_start))
    )
    words = [
        F.zeroifnull(F.get("words", F.col("start") + offset))
        for offset in range(ngram_size)
    ]
    ngram = F.xxhash64(*words).alias("gram")
    # A few very long lines can make an n-gram hot on their own, so sample long lines in chunks.
    sample = starts.filter(
        _is_sampled("node", F.shiftright(F.col("start") + padding, 10))
    )
    hot_ngrams = store(find_hot_ngrams(sample.select("node", ngram), PROBE_ONE_IN))

    # Assign each n-gram to a pass by a single word, so that the other passes can skip hashing it.
    pass_id = F.pmod(words[ngram_size // 2], NGRAM_PASSES)
    passes = (
        starts.filter(pass_id == i).select("node", ngram) for i in range(NGRAM_PASSES)
    )
    with lists_in_memory(lines.sparkSession, n_rows):
        pass_results = (
            find_repeated_ngrams(ngrams, hot_ngrams, n_rows // NGRAM_PASSES, node_mask)
            for ngrams in passes
        )
        repeated_ngrams = reduce(DataFrame.union, map(store, pass_results))
        return store(
            _select_rarest_ngrams(
                repeated_ngrams, eligible_lines.select("node", suffix_length)
            )
        )


def _is_sampled(*key: Column | str) -> Column:
    return F.pmod(F.xxhash64(*key), PROBE_ONE_IN) == 0


def _select_rarest_ngrams(
    repeated_ngrams: DataFrame, suffix_lengths: DataFrame
) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` per prefix n-gram, keeping buckets with ``size`` > 1.

    A line shares more than ``spare`` n-grams with any match, so its prefix can omit that many of
    the most frequent. ``slack`` counts the prefix n-grams after the bucket's first occurrence.
    """
    prefix_length = F.size("ranked") - F.col("spare")
    position = F.col("place")
    return (
        repeated_ngrams.repartition("node")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("ranked"))
        .join(suffix_lengths, "node")
        .filter(prefix_length > 0)
        .withColumn("ranked", F.sort_array("ranked"))
        .select(
            "*",
            F.posexplode(F.slice("ranked", 1, prefix_length)).alias("place", "bucket"),
        )
        .filter(~F.get("ranked", position - 1).eqNullSafe(F.col("bucket")))
        .select(
            "node", "spare", "bucket", (prefix_length - position - 1).alias("slack")
        )
        .withColumn("size", F.count("*").over(Window.partitionBy("bucket")))
        .filter(F.col("size") > 1)
    )


def _group_hot_buckets(hot_buckets: DataFrame, store: Materializer) -> DataFrame:
    """Merge hot buckets into a few groups and return the group IDs (``crowds``) of each ``node``.

    Each line votes for its largest bucket, and each bucket is assigned whole to the group with the
    most votes among its lines.
    """
    largest_bucket = F.max_by("bucket", F.struct("size", "bucket")).over(
        Window.partitionBy("node")
    )
    bucket_groups = (
        hot_buckets.withColumn("home", largest_bucket)
        .groupBy("bucket")
        .agg(F.mode("home").alias("crowd"))
    )
    group_ids = F.collect_set("crowd").alias("crowds")
    return (
        hot_buckets.join(store(bucket_groups), "bucket").groupBy("node").agg(group_ids)
    )


def _build_word_buckets(
    lines: DataFrame, hot_groups: DataFrame, matching: LineMatching, store: Materializer
) -> DataFrame:
    """Bucket lines by their rarest words, ranked by frequency within each group of hot buckets.

    Occurrences of a word in a line are numbered, so one more "the" than other lines have is rare.
    """
    length = F.col("length")
    suffix_length = (length - matching.allowed_edits(length) - 1).alias("spare")
    # Assign a separate node ID to each (line, group) pair.
    group_lines = (
        lines.join(hot_groups, "node")
        .select(
            F.col("node").alias("owner"),
            "words",
            "length",
            F.explode("crowds").alias("crowd"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    with plain_tables(lines.sparkSession):
        group_lines = store(group_lines)
    n_rows, node_mask = (
        group_lines.agg(F.sum(length), F.bit_or("node")).fillna(0).first()
    )

    def hash_word_occurrences(df: DataFrame) -> DataFrame:
        occurrence = F.row_number().over(
            Window.partitionBy("node", "word").orderBy("word")
        )
        words = df.withColumn("word", F.explode(F.sort_array("words")))
        return words.select(
            "node", F.xxhash64("crowd", "word", occurrence).alias("gram")
        )

    hot_words = store(
        find_hot_ngrams(
            hash_word_occurrences(group_lines.filter(_is_sampled("node"))), PROBE_ONE_IN
        )
    )
    with lists_in_memory(lines.sparkSession, n_rows) as n_partitions:
        words = hash_word_occurrences(group_lines.repartition(n_partitions, "node"))
        repeated_words = store(
            find_repeated_ngrams(words, hot_words, n_rows, node_mask)
        )
        members = _select_rarest_ngrams(
            repeated_words, group_lines.select("node", suffix_length)
        )
        with_line_ids = members.join(group_lines.select("node", "owner"), "node")
        return store(with_line_ids.withColumn("node", F.col("owner")).drop("owner"))


def _encode_words_as_chars(lines: DataFrame) -> DataFrame:
    """Encode each word as one character of ``symbols``, so that ``levenshtein`` counts word edits.

    Each word's hash maps to one of the roughly one million code points above U+FFFF.
    """

    def to_code_point(word: Column) -> Column:
        return F.lpad(F.hex(F.pmod(word, F.lit(1 << 20)) + (1 << 16)), 8, "0")

    hex_symbols = F.array_join(F.transform("words", to_code_point), "")
    return lines.select(
        "node", F.decode(F.unhex(hex_symbols), "UTF-32").alias("symbols")
    )


def _build_line_signatures(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the ``length``, minimum word overlap (``needed``) and word bitmap of each ``node``."""
    length, word = F.col("length"), F.col("word")
    min_overlap = (length - matching.allowed_edits(length)).alias("needed")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(word, F.lit(64))
    )
    part_index = F.pmod(F.shiftright(word, 6), F.lit(len(BITMAP_PARTS)))
    bitmap = (
        F.bit_or(F.when(part_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(BITMAP_PARTS)
    )
    return (
        lines.select("node", "words", "length", min_overlap)
        .withColumn("word", F.explode("words"))
        .groupBy("node", "length", "needed")
        .agg(*bitmap)
    )


def _find_candidate_pairs(tiles: DataFrame, signatures: DataFrame) -> DataFrame:
    """Find the cross-group pairs (``a``, ``b``) in each tile that may share enough words to match.

    Each bit set in only one line's bitmap implies at least one word missing from the other line.
    """
    left_df, right_df = (
        tiles.join(signatures, "node")
        .filter(f"is_{side}")
        .select("tile", F.struct("group", *signatures.columns).alias(side))
        for side in ("left", "right")
    )
    left, right = F.col("left"), F.col("right")
    pairs = left_df.join(right_df, "tile").filter(left["group"] != right["group"])
    for current, other in ((left, right), (right, left)):
        exclusive_bits = (
            current[name].bitwiseAND(F.bitwise_not(other[name]))
            for name in BITMAP_PARTS
        )
        max_overlap = current["length"] - sum(map(F.bit_count, exclusive_bits))
        pairs = pairs.filter(max_overlap >= F.greatest(left["needed"], right["needed"]))
    endpoints = [left["node"], right["node"]]
    pairs = pairs.select(
        F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b")
    )
    # Pairs are small but expensive to verify. An explicit partition count prevents AQE coalescing.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(n_partitions, "a", "b").distinct()


def _similar_pairs(
    pairs: DataFrame, candidates: DataFrame, matching: LineMatching
) -> DataFrame:
    # Hot keys are pivots, so they are in ``a``. Join on it last so that Spark can detect the skew.
    for join_key in ("b", "a"):
        pairs = pairs.join(candidates.toDF(join_key, f"{join_key}_symbols"), join_key)
    max_length = F.greatest(F.length("a_symbols"), F.length("b_symbols"))
    max_edits = matching.allowed_edits(max_length)

    def is_within_distance(threshold: Column) -> Column:
        return F.call_function("levenshtein", "a_symbols", "b_symbols", threshold) >= 0

    # Cost grows with the threshold, so try an eighth of it first to accept close matches cheaply.
    return pairs.filter(
        is_within_distance(F.shiftright(max_edits, 3)) | is_within_distance(max_edits)
    ).select("a", "b")


def _find_first_occurrences(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Collect the line number of each cluster's first occurrence into ``firsts``, per ``doc``."""
    singletons = lines.join(clusters, "node", "left_anti").select("first")
    representatives = (
        lines.join(clusters, "node")
        .groupBy("component")
        .agg(F.min("first").alias("first"))
    )
    first_occurrences = singletons.union(representatives.select("first")).select(
        "first.*"
    )
    return first_occurrences.groupBy("doc").agg(
        F.collect_list("line_no").alias("firsts")
    )


def _rebuild_documents(docs: DataFrame, text_col: str) -> DataFrame:
    wordless_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~line.rlike(WORD_PATTERN), i))
    )
    retained_indices = F.sort_array(
        F.concat(wordless_indices, F.coalesce("firsts", F.array()))
    )
    df = docs.withColumn("lines", F.split(F.col("row")[text_col], "\n"))
    n_lines, n_retained = (
        F.zeroifnull(F.array_size(name)) for name in ("lines", "staying")
    )
    result_cols = {
        text_col: F.array_join(
            F.transform("staying", lambda i: F.get("lines", i)), "\n"
        ),
        "n_kept": F.zeroifnull(F.array_size("firsts")).cast("long"),
        "n_removed": (n_lines - n_retained).cast("long"),
    }
    return with_results(df.withColumn("staying", retained_indices), result_cols)
