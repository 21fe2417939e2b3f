"""Near-duplicate document detection using MinHash LSH, Bayesian pruning and exact verification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.buckets import cluster_similar_nodes
from reelmart.llm.documents import key_documents
from reelmart.llm.minhash import MinHash
from reelmart.llm.words import chunk_batches
from reelmart.operators.scratch import Materializer, materialize, scratch_tables

# A document's weight is its shingle count plus a constant, which limits each side of a tile to
# about 250 documents and 16 MB of shingles.
DOCUMENT_WEIGHT = 8_000
TILE_SIDE_WEIGHT = 2_000_000


def find_near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each integer ``doc_id``.

    Text is split on ASCII whitespace, with A to Z lower-cased. Similar documents form connected
    components. Each is identified by its lowest document ID, and that document is kept. Documents
    with identical shingle sets are deduplicated first, so exact duplicates need no comparisons.
    Every other edge is verified against the full shingle sets, regardless of text length.

    A text shorter than the shingle size yields one shingle. A null or blank text yields none and
    forms its own component. Rows with a null ID are dropped. Rows that share an ID are treated as
    one document, represented by the text with the most shingles, with ties broken by hash. Other
    columns are ignored.
    """
    clusters = _cluster_documents(key_documents(documents, id_col, text_col), minhash)
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one full input row for each document that ``find_near_duplicate_groups`` keeps."""
    docs = key_documents(documents, id_col, text_col)
    retained_docs = docs.join(
        _cluster_documents(docs, minhash).filter("kept"), "doc", "left_semi"
    )
    return retained_docs.dropDuplicates(["doc"]).select("row.*")


def _cluster_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.select(F.col("doc.id").cast("long").alias("node"), "doc", "text")
    texts = texts.filter(F.col("node").isNotNull())
    with scratch_tables(docs.sparkSession, "minhash") as store:
        sketches = store(_compute_sketches(texts, minhash))
        non_empty = sketches.filter(F.col("n_shingles") > 0)
        representatives = store(
            non_empty.groupBy("digest").agg(F.min("node").alias("node"))
        )
        members = store(
            _build_candidate_buckets(
                non_empty.join(representatives, "node", "left_semi"), store
            )
        )
        candidate_sketches = sketches.join(members, "node", "left_semi")
        candidates = store(
            _compute_shingle_sets(
                texts.join(candidate_sketches, "doc", "left_semi"), minhash
            )
        )
        clusters = cluster_similar_nodes(
            members,
            lambda tiles: _find_similarity_edges(
                tiles.join(candidates, "node"), minhash
            ),
            TILE_SIDE_WEIGHT,
        )

        components = representatives.join(clusters, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("component")
        )
        component = F.coalesce("component", "node")
        result = sketches.join(components, "digest", "left").select(
            "doc",
            F.col("node").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("node")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the shingle count, set ``digest``, ``doc`` key and LSH ``buckets`` of each ``node``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = minhash.shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "doc": chunk["doc"],
                    "buckets": list(
                        minhash.band_keys(minhash.signatures(shingle_sets))
                    ),
                }
            )

    key_type = texts.schema["doc"].dataType.simpleString()
    schema = f"node long, n_shingles long, digest binary, doc {key_type}, buckets array<long>"
    largest_sketch = F.max(F.struct("n_shingles", "digest", "doc", "buckets"))
    sketches = (
        texts.mapInArrow(sketch_batches, schema)
        .groupBy("node")
        .agg(largest_sketch.alias("sketch"))
    )
    return sketches.select("node", "sketch.*")


def _build_candidate_buckets(sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return the members of LSH buckets that contain more than one document."""
    weight = F.col("n_shingles") + DOCUMENT_WEIGHT
    members = sketches.select(
        F.explode("buckets").alias("bucket"), "node", weight.alias("weight")
    )
    shared_buckets = store(
        members.groupBy("bucket").count().filter(F.col("count") > 1).select("bucket")
    )
    return members.join(shared_buckets, "bucket", "left_semi")


def _compute_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``shingles`` and ``signature`` of each ``node``, serialised as bytes.

    Signature hashes are truncated to 16 bits. The few extra collisions can only delay pruning.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            shingle_sets = minhash.shingle_sets(chunk["text"])
            signatures = minhash.signatures(shingle_sets).astype(np.uint16)
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "signature": [signature.tobytes() for signature in signatures],
                    "shingles": [shingles.tobytes() for shingles in shingle_sets],
                }
            )

    schema = "node long, signature binary, shingles binary"
    return (
        texts.select("node", "text")
        .mapInArrow(encode_batches, schema)
        .dropDuplicates(["node"])
    )


def _find_similarity_edges(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return a spanning forest of each tile's similarity graph, so edges never outnumber nodes."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        groups = tile["group"].to_numpy().copy()
        signatures = np.frombuffer(b"".join(tile["signature"].to_numpy()), np.uint16)
        signatures = signatures.reshape(len(nodes), -1)
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_numpy()
        ]
        is_pending = tile["is_right"].to_numpy().copy()
        edges = []
        for left in np.flatnonzero(tile["is_left"].to_numpy()):
            is_pending[left] = False
            candidates = np.flatnonzero(is_pending & (groups != groups[left]))
            for right in minhash.survivors(signatures, left, candidates):
                if groups[right] != groups[left] and minhash.are_similar(
                    shingle_sets[left], shingle_sets[right]
                ):
                    groups[groups == groups[right]] = groups[left]
                    edges.append((left, right))
        endpoints = nodes[np.array(edges, int).reshape(-1, 2)]
        return pa.table({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    return tiles.groupBy("tile").applyInArrow(find_tile_edges, "a long, b long")
