"""Exact top-k maximum inner product search using the no-random-access (NRA) algorithm.

Each candidate block is indexed as one list per dimension, sorted by descending magnitude. The lists
are scanned in lockstep. A candidate's scanned components give a partial score, and the last
magnitude read from each other list bounds the remainder. A query terminates when no candidate
outside its top k has an upper bound that reaches the k-th largest lower bound; only then are exact
scores computed (Fagin, Lotem and Naor, 2003). Sorting by magnitude lets a single scan serve all
queries, regardless of sign.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.groups import top_per_group

# Number of queries that share a bounds matrix, which covers the union of their remaining candidates.
QUERIES_PER_MATRIX = 64

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the top ``k`` candidates per ``query_id``: 1-based ``rank``, ``vec_id`` and ``score``.

    Ids are integers and vectors are integer arrays whose inner products must fit in 64 bits. Ties
    are broken by the smaller id, and a query gets fewer than ``k`` rows only if there are too few
    candidates. ``exclude_self`` skips the candidate with the query's id. Both inputs are
    hash-partitioned into blocks of about ``block_rows`` rows, and a task holds one block of each.

    Rows with a null id, vector or component are dropped. Short or empty vectors are zero-padded.
    Duplicate ids are resolved by keeping the greatest vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vector_dfs = [
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    ]
    num_blocks = [
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    ]
    block_cols = ["query_block", "candidate_block"]
    query_tiles, candidate_tiles = (
        vector_dfs[side]
        .withColumn(
            block_cols[side],
            F.pmod(F.xxhash64("id"), F.lit(num_blocks[side])).cast("int"),
        )
        .withColumn(
            block_cols[other],
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks[other] - 1))),
        )
        .groupBy(*block_cols)
        for side, other in ((0, 1), (1, 0))
    )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return _RESULT_SCHEMA.empty_table()
        return _search_block(
            query_block, candidate_block.sort_by("id"), k, exclude_self
        )

    schema = "query_id long, vec_id long, score long"
    tile_top_k_df = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, schema
    )
    ranked_df = top_per_group(
        tile_top_k_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return ranked_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """Per-dimension sorted lists for a block of vectors, with the current scan state."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.depth = 0
        self._rows = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self._seen = np.zeros_like(vectors)
        self._unseen = np.ones_like(vectors)

    def read_on(self) -> None:
        """Advance the scan through half of the remaining entries in every list."""
        scan_range = slice(self.depth, (self.depth + len(self._rows) + 1) // 2)
        np.put_along_axis(
            self._seen, self._rows[scan_range], self._values[scan_range], axis=0
        )
        np.put_along_axis(self._unseen, self._rows[scan_range], 0, axis=0)
        self.depth = scan_range.stop

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for each (query, row) pair."""
        partial_scores = queries @ self._seen[rows].T
        margin = np.abs(queries * self._values[self.depth - 1]) @ self._unseen[rows].T
        return partial_scores - margin, partial_scores + margin


def find_top_k_with_ties(
    lists: SortedLists,
    queries: np.ndarray,
    excluded_rows: np.ndarray,
    num_rows: int,
    k: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index and its top ``k`` of the ``num_rows`` rows, including ties.

    ``excluded_rows`` holds the row index to skip for each query, or -1 for none.
    """
    query_indices = np.arange(len(queries))
    batches = np.split(
        query_indices, query_indices[QUERIES_PER_MATRIX::QUERIES_PER_MATRIX]
    )
    pending = [(batch, np.arange(num_rows)) for batch in batches]
    while pending:
        lists.read_on()
        unresolved = []
        for batch, rows in pending:
            lower, upper = lists.bounds(queries[batch], rows)
            allowed = rows != excluded_rows[batch, None]
            lower[~allowed] = -np.inf
            kth = max(len(rows) - k, 0)
            unpruned = allowed & (
                upper >= np.partition(lower, kth, axis=1)[:, kth, None]
            )
            resolved = (unpruned.sum(axis=1) <= k) | ~(unpruned & (lower < upper)).any(
                axis=1
            )
            yield from zip(
                batch[resolved], map(rows.compress, unpruned[resolved]), strict=True
            )
            if not resolved.all():
                unresolved.append(
                    (batch[~resolved], rows[unpruned[~resolved].any(axis=0)])
                )
        pending = unresolved


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<long>")
    valid_df = df.filter(F.col(id_col).isNotNull() & F.forall(vector, F.isnotnull))
    return valid_df.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(vector).alias("vector")
    )


def _search_block(
    query_block: pa.Table, candidate_block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    query_ids = query_block["id"].to_numpy()
    ids = candidate_block["id"].to_numpy()
    queries, vectors = _to_matrices(query_block["vector"], candidate_block["vector"])
    excluded_rows = np.where(
        exclude_self & np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
    )
    results = []
    for query_index, rows in find_top_k_with_ties(
        SortedLists(vectors), queries, excluded_rows, len(ids), k
    ):
        scores = vectors[rows] @ queries[query_index]
        top_indices = np.argsort(-scores, kind="stable")[:k]
        results += [
            (query_ids[query_index], ids[rows[i]], int(scores[i])) for i in top_indices
        ]
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 3).T), schema=_RESULT_SCHEMA
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices, using a dtype that keeps bounds exact."""
    arrays = [column.combine_chunks() for column in columns]
    lengths = [array.value_lengths().to_numpy() for array in arrays]
    width = int(max(row_lengths.max() for row_lengths in lengths))
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array, row_lengths in zip(matrices, arrays, lengths, strict=True):
        matrix[np.arange(width) < row_lengths[:, None]] = array.flatten().to_numpy()
    max_product = math.prod(
        np.abs(matrix.astype(float)).max(initial=1) for matrix in matrices
    )
    return [
        matrix.astype(float if width * max_product < 2**52 else object)
        for matrix in matrices
    ]
