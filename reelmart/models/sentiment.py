"""A sentiment classifier trained on manual labels, as a successor to the keyword rule.

Labels have ``id_review``, ``liked`` and ``held_out``. Held-out labels are used only for evaluation.
"""

import json
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import count_reviews
from reelmart.functions.text import keyword_flag
from reelmart.operators.groups import union_all
from reelmart.operators.scratch import materialize
from reelmart.operators.words import with_words
from reelmart.sources import files


def train(
    reviews: DataFrame,
    labels: DataFrame,
    num_features: int = 1 << 17,
    smoothing: float = 2.0,
) -> PipelineModel:
    """Fit naive Bayes to the hashed unigrams and bigrams of the labelled reviews.

    Stop words are kept, because bigrams such as "not good" are what the keyword rule gets wrong.
    Training is a single counting pass, so the model does not depend on partitioning.
    """
    stages = [
        SQLTransformer(
            statement="SELECT *, coalesce(review_str, '') AS text FROM __THIS__"
        ),
        RegexTokenizer(
            inputCol="text", outputCol="tokens", pattern=r"[\p{L}\p{So}']+", gaps=False
        ),
        NGram(inputCol="tokens", outputCol="pairs", n=2),
        SQLTransformer(
            statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        NaiveBayes(smoothing=smoothing),
    ]
    # One empty example per class smooths the prior and keeps both classes in the model.
    pseudo_examples = reviews.sparkSession.range(2, numPartitions=1).toDF("label")
    examples = union_all(
        [_join_labels(reviews, labels, held_out=False), pseudo_examples]
    )
    return Pipeline(stages=stages).fit(examples)


def train_and_save(
    reviews: DataFrame, labels: DataFrame, folder: str
) -> dict[str, float]:
    """Train a model, save it and its held-out metrics to a new ``folder``, and return the metrics."""
    model = train(reviews, labels)
    model.save(files.join(folder, "model"))
    metrics = evaluate(reviews, labels, model).first().asDict()
    report_path = files.join(folder, "accuracy.json")
    files.create_file_atomically(reviews.sparkSession, report_path, json.dumps(metrics))
    logging.getLogger(__name__).info("held-out accuracy: %s", metrics)
    return metrics


def load(folder: str) -> PipelineModel:
    """Load the model that ``train_and_save`` wrote to ``folder``."""
    return PipelineModel.load(files.join(folder, "model"))


def score(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each review's ``probability`` of being positive, and the ``predicted`` flag."""
    probability = vector_to_array("probability")[1]
    return model.transform(reviews).select(
        *reviews.columns,
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("predicted"),
    )


def evaluate(reviews: DataFrame, labels: DataFrame, model: PipelineModel) -> DataFrame:
    """Return one row of held-out accuracy for the model, keyword rule and majority baseline."""
    label = F.col("label")
    return score(_join_labels(reviews, labels, held_out=True), model).agg(
        count_reviews(),
        F.avg((F.col("predicted") == label).cast("int")).alias("model_accuracy"),
        F.avg((keyword_flag(F.col("review_str")) == label).cast("int")).alias(
            "keyword_accuracy"
        ),
        F.greatest(F.avg(label), 1 - F.avg(label)).alias("majority_accuracy"),
    )


def compute_word_weights(
    reviews: DataFrame, labels: DataFrame, stop_words: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Compute each word's likelihood ratio of liked to other reviews, with add-one smoothing."""
    # Append a null sentinel word to every review to get the class sizes in the same pass.
    words = F.array_append(F.array_distinct("words"), F.lit(None).cast("string"))
    counts = materialize(
        with_words(_join_labels(reviews, labels, held_out=False), stop_words)
        .select(F.explode(words).alias("word"), "label")
        .groupBy("word")
        .agg(
            F.count_if(F.col("label") == 1).alias("liked_reviews"),
            F.count_if(F.col("label") == 0).alias("other_reviews"),
        )
    )
    _, total_liked, total_other = counts.filter(F.isnull("word")).first() or (
        None,
        0,
        0,
    )
    liked_count = F.col("liked_reviews")
    other_count = F.col("other_reviews")
    return counts.filter(
        F.isnotnull("word") & (liked_count + other_count >= min_reviews)
    ).withColumn(
        "weight",
        ((liked_count + 1) / (total_liked + 2))
        / ((other_count + 1) / (total_other + 2)),
    )


def _join_labels(reviews: DataFrame, labels: DataFrame, held_out: bool) -> DataFrame:
    split_labels = labels.filter(F.col("held_out") == held_out)
    label = (F.col("liked") == 1).cast("double").alias("label")
    return reviews.join(split_labels.select("id_review", label), "id_review")
