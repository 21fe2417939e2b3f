"""Behavioural segmentation of accounts."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import count_positives
from reelmart.operators.groups import top_rows
from reelmart.operators.parallel import run_concurrently
from reelmart.operators.scratch import materialize

FEATURE_COLUMNS = ["activity", "positive_share", "mobile_share"]


def segment_accounts(
    pairs: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster accounts by review volume, positive share and mobile share.

    Most accounts have few reviews and share a feature vector with many others, so k-means runs on
    the distinct vectors, weighted by count. The lowest-cost run with no empty cluster is selected.
    """
    review_count = F.count("*")
    accounts = materialize(
        pairs.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.log10(review_count).alias("activity"),
            (count_positives() / review_count).alias("positive_share"),
            (F.count_if(F.col("device") == "Mobile") / review_count).alias(
                "mobile_share"
            ),
        ),
        "accounts",
    )
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    points = assembler.transform(
        materialize(accounts.groupBy(FEATURE_COLUMNS).count(), "points")
    )
    if points.count() <= num_segments:
        ranked_points = top_rows(
            points.select(FEATURE_COLUMNS), FEATURE_COLUMNS, num_segments
        )
        return accounts.join(F.broadcast(ranked_points), FEATURE_COLUMNS).select(
            *accounts.columns, (F.col("place") - 1).alias("segment")
        )

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, weightCol="count", initSteps=5, maxIter=100, seed=seed
        )
        return kmeans.setPredictionCol("segment").fit(points)

    models = run_concurrently(
        pairs.sparkSession, *(partial(fit, seed) for seed in range(num_runs))
    )
    best_model = min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(assembler.transform(accounts)).drop("features")
