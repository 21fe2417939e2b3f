"""Shared text classifier utilities: bounded sampling, the optimizer and model persistence."""

import io
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.documents import TextFunction, apply_text_udf

ID_SLOTS = 1 << 22


def filter_documents_by_id(
    documents: DataFrame, ids: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return all documents whose id is in ``ids``, which may be arbitrarily large.

    The ids are hashed into a fixed number of slots, and the occupied slots are broadcast. This
    prefilter drops most non-matching documents before any text is shuffled.
    """
    documents = documents.alias("documents")
    document_slot, id_slot = (
        F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(ID_SLOTS))
        for name in (f"documents.{id_col}", id_col)
    )
    slots = ids.select(id_slot.alias("slot")).distinct().alias("slots")
    candidates = documents.join(
        F.broadcast(slots), document_slot == F.col("slots.slot"), "left_semi"
    )
    return candidates.join(ids.select(id_col), id_col, "left_semi")


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 100_000,
    id_col: str = "doc_id",
) -> DataFrame:
    """Sample up to ``max_labels`` rows of ``labels`` and join them to their documents.

    Labels that have a matching document are sampled by a hash of their id. The sample is bounded,
    so it can be broadcast, which avoids shuffling text to find the few labelled documents.
    """
    matched_labels = labels.join(documents.select(id_col), id_col, "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64(id_col), id_col).limit(
        max_labels
    )
    return documents.join(F.broadcast(sampled_labels), id_col)


def sample_features(
    df: DataFrame, max_rows: int, featurize: TextFunction, feature_type: str
) -> pa.Table:
    """Collect up to ``max_rows`` rows in pseudorandom order, replacing ``text`` with ``features``.

    Sampling and ordering use a hash of the text, so they do not depend on partitioning. Duplicate
    rows count once, so they cannot dominate the sample.
    """
    other_cols = df.drop("text").columns
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / float(1 << 53)
    sampled = df.withColumn("draw", uniform_hash).filter(
        F.col("draw") * df.count() < 2 * max_rows
    )
    featurized = sampled.select(
        "draw",
        *other_cols,
        apply_text_udf(featurize, feature_type, "text").alias("features"),
    )
    limited = (
        featurized.dropDuplicates(["draw", *other_cols])
        .orderBy("draw", *other_cols)
        .limit(max_rows)
    )
    return limited.toArrow().drop_columns("draw")


def save_arrays(
    spark: SparkSession, path: str, arrays: Iterable[np.ndarray | float]
) -> None:
    """Write a model's arrays to a new directory on any file system accessible to Spark."""
    archive = io.BytesIO()
    np.savez(archive, *arrays)
    spark.createDataFrame(pa.table({"archive": [archive.getvalue()]})).write.parquet(
        path
    )


def load_arrays(spark: SparkSession, path: str) -> list[np.ndarray]:
    """Load the arrays written by ``save_arrays``, in their original order."""
    with np.load(io.BytesIO(spark.read.parquet(path).first().archive)) as archive:
        return list(archive.values())


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate, self._steps = rate, 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimization step, given a gradient for each parameter."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), grad in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
