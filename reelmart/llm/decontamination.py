"""Detect benchmark contamination in training documents using winnowing.

The minimum of every w consecutive word k-gram hashes is selected as a fingerprint. Two texts that
share a passage of w + k - 1 words therefore share a fingerprint at the same position within it
(Schleimer, Wilkerson and Aiken, 2003). Documents and benchmark items are joined on fingerprint and
each match is extended word by word, so the result is exact even though few hashes are joined.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.llm.documents import key_documents, apply_text_udf, with_results
from reelmart.llm.words import WordSplitter, EncodedWords, chunk_batches
from reelmart.operators.scratch import materialize, scratch_tables

# Words consist of digits, ASCII letters and any non-ASCII characters.
_SPLITTER = WordSplitter(r"[0-9a-z\x80-\xFF]")


def find_shared_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find all maximal runs of at least ``window`` words shared by a document and a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Items shorter than ``window`` must match in full.
    The result has ``doc_id``, ``item_id``, the run's ``start`` and ``end`` word offsets in the
    document, and its ``item_start`` offset in the item. ASCII letters are lowercased. Null texts
    and texts with no words never match.
    """
    passages = _match_passages(
        key_documents(documents, id_col, text_col), benchmark, window
    )
    return passages.select(
        F.col("id").alias("doc_id"), "item_id", "start", "end", "item_start"
    )


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_fraction: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Annotate every document with the overlap ``find_shared_passages`` finds in its full text.

    ``n_words`` is the word count and ``n_hit`` is the number of words inside any shared passage.
    ``item_ids`` lists the matching items as sorted strings. ``contaminated`` is true if ``n_hit``
    is positive and at least ``min_fraction`` of ``n_words``. Existing columns with these names are
    overwritten.

    Null text has zero words. Each row is evaluated on its own text, even if its id is null or
    duplicated. Duplicate items count once; items with a null id add to ``n_hit`` but are not listed.
    """
    docs = key_documents(documents, id_col, text_col)
    overlaps = (
        _match_passages(docs, benchmark, window)
        .groupBy(F.struct("id", "text_hash").alias("doc"))
        .agg(
            _covered_length(
                F.sort_array(F.collect_set(F.struct("start", "end")))
            ).alias("n_hit"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias(
                "item_ids"
            ),
        )
    )
    n_words = F.col("n_words")
    n_hit = F.zeroifnull("n_hit")
    results = {
        "n_words": n_words,
        "n_hit": n_hit,
        "item_ids": F.coalesce("item_ids", F.array()),
        "contaminated": (n_hit > 0)
        & (n_hit >= n_words * F.lit(min_fraction).cast("decimal(7, 6)")),
    }
    with_counts = docs.withColumn("n_words", _word_count("text"))
    return with_results(
        with_counts.join(materialize(overlaps, "findings"), "doc", "left"), results
    )


def winnow(
    words: EncodedWords, guarantee_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint positions and hashes, at least one per ``guarantee_threshold``-word run."""
    ngram_size = math.ceil(0.6 * guarantee_threshold)
    hashes = words.gram_hashes(ngram_size)
    starts = np.flatnonzero(words.remaining >= guarantee_threshold)
    min_hashes = hashes.copy()
    min_offsets = np.zeros(len(hashes), np.int16)
    for step in range(1, guarantee_threshold - ngram_size + 1):
        is_new_min = hashes[step:] <= min_hashes[:-step]
        np.maximum(
            min_offsets[:-step], is_new_min * np.int16(step), out=min_offsets[:-step]
        )
        np.minimum(min_hashes[:-step], hashes[step:], out=min_hashes[:-step])
    positions = starts + min_offsets[starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, hashes[positions]


def _match_passages(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    texts = docs.select("doc.*", "text")
    with scratch_tables(docs.sparkSession, "winnowing") as store:
        items = store(_prepare_benchmark_items(benchmark, window))
        thresholds = [
            row.guarantee for row in items.select("guarantee").distinct().collect()
        ]
        item_fingerprints = _compute_fingerprints(
            items.select("item", "guarantee", "text"), thresholds
        )
        item_fingerprints = item_fingerprints.filter(
            F.col("scheme") == F.col("guarantee")
        ).select("scheme", "fingerprint", "item", F.col("place").alias("item_place"))
        # Matches with the same shift between document and item are extended together.
        matches = (
            _compute_fingerprints(texts, thresholds)
            .join(store(item_fingerprints), ["scheme", "fingerprint"])
            .groupBy(F.struct("id", "text_hash").alias("doc"), "item")
            .agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
        )
        pairs = store(matches).join(
            items.withColumnRenamed("text", "item_text"), "item"
        )
        pairs = pairs.join(docs, "doc").select(
            "doc.*", "item_id", "text", "item_text", "shifts"
        )
        return materialize(_extend_matches(pairs, window), "passages")


def _word_count(text_col: str) -> Column:
    return apply_text_udf(_SPLITTER.count, "long", text_col)


def _prepare_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """Assign a surrogate key and a ``guarantee`` threshold to each distinct item that has words.

    For items shorter than ``window``, the threshold is the word count rounded down to a power of
    two, so that a few fingerprinting schemes cover all lengths.
    """
    n_words = F.col("n_words")
    power_of_two = F.pow(F.lit(2), F.length(F.bin(n_words)) - 1).cast("int")
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("n_words", _word_count("text"))
        .filter(n_words > 0)
        .withColumn(
            "guarantee", F.when(n_words >= window, window).otherwise(power_of_two)
        )
        .withColumn("item", F.monotonically_increasing_id())
    )


def _compute_fingerprints(df: DataFrame, thresholds: list[int]) -> DataFrame:
    """Winnow ``text`` at each threshold (``scheme``) into ``fingerprint`` and ``place`` rows."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _SPLITTER.split(chunk["text"])
            for threshold in thresholds:
                positions, hashes = winnow(words, threshold)
                row_indices = words.owners[positions]
                yield _append_long_columns(
                    chunk.drop_columns("text").take(row_indices),
                    scheme=np.full(len(positions), threshold),
                    fingerprint=hashes.view(np.int64),
                    place=positions - words.offsets[row_indices],
                )

    schema = _schema_with_long_columns(
        df.drop("text"), "scheme", "fingerprint", "place"
    )
    return df.mapInArrow(fingerprint_batches, schema)


def _extend_matches(pairs: DataFrame, window: int) -> DataFrame:
    """Find matching word runs of sufficient length at each of a document-item pair's ``shifts``."""
    key_cols = ["id", "text_hash", "item_id"]

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words = _SPLITTER.split(
                pa.concat_arrays([chunk["text"], chunk["item_text"]])
            )
            codes = np.split(words.codes, words.offsets[1:-1])
            matches = [
                (row, start + shift, end + shift, start)
                for row, shifts in enumerate(chunk["shifts"].to_pylist())
                for shift in shifts
                for start, end in _find_matching_runs(
                    codes[row], codes[len(chunk) + row], shift, window
                )
            ]
            rows, starts, ends, item_starts = (
                np.array(matches, np.int64).reshape(-1, 4).T
            )
            yield _append_long_columns(
                chunk.select(key_cols).take(rows),
                start=starts,
                end=ends,
                item_start=item_starts,
            )

    schema = _schema_with_long_columns(
        pairs.select(key_cols), "start", "end", "item_start"
    )
    return pairs.mapInArrow(extend_batches, schema)


def _find_matching_runs(
    document: np.ndarray, item: np.ndarray, shift: int, window: int
) -> np.ndarray:
    """Return (start, end) item offsets of runs that appear ``shift`` words later in the document."""
    start = max(0, -shift)
    end = min(len(item), len(document) - shift)
    is_match = np.zeros(end - start + 2, bool)
    is_match[1:-1] = item[start:end] == document[start + shift : end + shift]
    runs = start + np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2)
    return runs[runs[:, 1] - runs[:, 0] >= min(window, len(item))]


def _covered_length(spans: Column) -> Column:
    """Return the length of the union of the spans, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reached"], span["start"])
        return F.struct(max_end.alias("reached"), total.alias("total"))

    initial = F.struct(
        *(F.lit(0).cast("long").alias(name) for name in ("reached", "total"))
    )
    return F.aggregate(spans, initial, merge_span)["total"]


def _append_long_columns(
    batch: pa.RecordBatch, **columns: np.ndarray
) -> pa.RecordBatch:
    for name, values in columns.items():
        batch = batch.append_column(name, pa.array(values, pa.int64()))
    return batch


def _schema_with_long_columns(df: DataFrame, *names: str) -> StructType:
    return df.withColumns(dict.fromkeys(names, F.lit(None).cast("long"))).schema
