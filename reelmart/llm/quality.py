"""A quality classifier using pooled word vectors, a two-layer network and temperature scaling."""

from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.documents import apply_text_udf
from reelmart.llm.learning import (
    Adam,
    load_arrays,
    sample_features,
    save_arrays,
    sigmoid,
)
from reelmart.llm.word_vectors import pool_word_vectors

TRAINING_STEPS = 2_000
BATCH_ROWS = 128
WEIGHT_DECAY = 1e-4
# Noise on the standardised inputs keeps the network from overfitting to any single dimension.
INPUT_NOISE = 0.1
# Every fifth example is held out from training and used to calibrate the temperature.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one hidden ReLU layer and a single output logit."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the hidden layer activations for standardised inputs."""
        return np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute the uncalibrated log odds of good quality."""
        hidden = self.hidden((features - self.centre) / self.scale)
        return hidden @ self.output_weights + self.output_bias


@dataclass(frozen=True)
class QualityModel:
    """A classifier fitted on ``examples`` rows. Its size depends on the word vectors' shape."""

    vectors: np.ndarray
    network: Network
    temperature: float
    examples: int

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability that each text is of good quality."""
        logits = self.network.logits(np.hstack(pool_word_vectors(texts, self.vectors)))
        return pa.array(sigmoid(logits / self.temperature))

    def score(
        self, documents: DataFrame, text_col: str = "text", name: str = "score"
    ) -> DataFrame:
        """Add or replace column ``name`` with the quality probability of each row's full text.

        The score depends only on the text, so duplicate rows get the same score. Null, empty and
        blank texts are all scored as a text with no words.
        """
        return documents.withColumn(
            name, apply_text_udf(self.probabilities, "double", text_col)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        layers = astuple(self.network)
        save_arrays(
            spark, path, [self.vectors, self.temperature, self.examples, *layers]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        vectors, temperature, num_examples, *layers = load_arrays(spark, path)
        return cls(vectors, Network(*layers), float(temperature), int(num_examples))


def fit_quality_model(
    examples: DataFrame,
    vectors: np.ndarray,
    max_examples: int = 20_000,
    hidden_units: int = 64,
    label_col: str = "label",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on a sample of at most ``max_examples`` texts labelled 1 (good) or 0.

    ``vectors`` come from ``train_word_vectors``. Rows with a null label are ignored, and texts are
    deduplicated per label. With no examples, the model predicts 0.5 for every text.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(np.hstack(pool_word_vectors(texts, vectors), dtype=np.float32))
        )

    label = F.col(label_col).cast("int").alias("label")
    labelled_df = examples.select(label, F.col(text_col).alias("text")).dropna(
        subset="label"
    )
    sample = sample_features(
        labelled_df, max_examples, extract_features, "array<float>"
    )
    block_sizes = [block.size for block in pool_word_vectors(pa.array([""]), vectors)]
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, sum(block_sizes))
    )
    labels = sample["label"].to_numpy()

    is_holdout = np.arange(1, len(labels) + 1) % CALIBRATION_STRIDE == 0
    network = train_network(
        features[~is_holdout], labels[~is_holdout], block_sizes, hidden_units
    )
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return QualityModel(vectors, network, temperature, len(labels))


def train_network(
    features: np.ndarray, labels: np.ndarray, block_sizes: list[int], hidden_units: int
) -> Network:
    """Train the network to minimise cross-entropy, using mini-batch Adam and a fixed seed.

    ``block_sizes`` gives the width of each feature block. Blocks are scaled to the same total
    variance so that wide ones do not dominate when there are few examples.
    """
    rng, (num_examples, num_features) = np.random.default_rng(0), features.shape
    hidden_weights = rng.normal(
        0, (2 * len(block_sizes)) ** -0.5, (num_features, hidden_units)
    )
    parameters = [
        hidden_weights,
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    ]
    if not num_examples:
        return Network(np.zeros(num_features), np.ones(num_features), *parameters)
    scale = (features.std(axis=0) + 1e-3) * np.repeat(np.sqrt(block_sizes), block_sizes)
    network = Network(features.mean(axis=0), scale, *parameters)
    standardised = (features - network.centre) / network.scale
    optimiser = Adam(parameters, 5e-3)
    for _ in range(TRAINING_STEPS):
        batch = rng.integers(num_examples, size=BATCH_ROWS)
        inputs = standardised[batch] + rng.normal(
            0, INPUT_NOISE, (BATCH_ROWS, num_features)
        )
        hidden = network.hidden(inputs)
        logits = hidden @ network.output_weights + network.output_bias
        logit_grads = (sigmoid(logits) - labels[batch]) / BATCH_ROWS
        hidden_grads = np.outer(logit_grads, network.output_weights) * (hidden > 0)
        optimiser.step(
            [
                inputs.T @ hidden_grads + WEIGHT_DECAY * network.hidden_weights,
                hidden_grads.sum(axis=0),
                hidden.T @ logit_grads + WEIGHT_DECAY * network.output_weights,
                logit_grads.sum(keepdims=True),
            ]
        )
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature (logit divisor) that minimises cross-entropy (Guo et al., 2017).

    Targets are smoothed as in Platt scaling; otherwise a perfect classifier gets temperature zero.
    """
    if not len(labels):
        return 1.0
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(np.geomspace(0.1, 10, 201), key=loss))
