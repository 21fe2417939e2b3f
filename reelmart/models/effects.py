"""Estimate effects on the positive review share while controlling for other factors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import season
from reelmart.functions.measures import (
    count_positives,
    count_reviews,
    safe_divide,
    sum_counts,
)
from reelmart.operators.joins import lookup
from reelmart.operators.scratch import cached, materialize

FACTORS = ("device", "os", "season")

# A Newton step solves for all coefficients at once, so their number is checked before the fit.
MAX_COEFFICIENTS = 5_000


def compute_adjusted_shares(
    pairs: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Compute each location's positive share, adjusted for reviewer leniency.

    Account and location effects are fitted alternately to each other's residuals, and shrunk
    towards 0 as if each had ``shrinkage`` more average reviews. The fit runs on one row per account
    and location, so even the guest account has no more rows than there are locations.
    """
    counts = (
        pairs.dropna(subset=["user_id", "location"])
        .groupBy("user_id", "location")
        .agg(count_reviews(), count_positives())
    )
    account_window = Window.partitionBy("user_id")
    reviews = F.col("reviews")
    # Partition by account so that each iteration only shuffles partial sums per location.
    by_account = (
        materialize(counts).repartition("user_id").sortWithinPartitions("user_id")
    )
    with cached(by_account) as cell_counts:
        global_mean = (
            cell_counts.agg(safe_divide(F.sum("positives"), F.sum(reviews))).first()[0]
            or 0.0
        )
        residual = F.col("positives") - reviews * global_mean
        account_residual = F.sum(residual - reviews * F.col("effect")).over(
            account_window
        )
        leniency = account_residual / (F.sum(reviews).over(account_window) + shrinkage)
        effect = F.sum(residual - reviews * F.col("leniency")) / (
            F.sum(reviews) + shrinkage
        )

        def update_effects(df: DataFrame) -> DataFrame:
            by_location = df.withColumn("leniency", leniency).groupBy("location")
            return by_location.agg(
                *sum_counts("reviews", "positives"), effect.alias("effect")
            )

        locations = update_effects(cell_counts.withColumn("effect", F.lit(0.0)))
        for _ in range(iterations - 1):
            locations = update_effects(
                lookup(cell_counts, locations.select("location", "effect"), "location")
            )
        return materialize(locations).select(
            "location",
            "reviews",
            safe_divide("positives", "reviews").alias("raw_share"),
            (global_mean + F.col("effect")).alias("adjusted_share"),
        )


def compute_odds_ratios(pairs: DataFrame, l2_penalty: float = 0.0005) -> DataFrame:
    """Compute the odds ratio of a positive review for each device, OS and season.

    Fits a logistic regression that minimizes the mean loss plus ``l2_penalty`` times the sum of
    squared coefficients. The loss depends only on the counts per factor combination, so the pairs
    are read once regardless of the number of iterations. Raises ``ValueError`` if the factors have
    more than ``MAX_COEFFICIENTS`` levels, which means their spellings need normalizing.
    """
    terms = F.array(*(F.concat(F.lit(f"{factor}="), factor) for factor in FACTORS))
    cell_counts = materialize(
        pairs.dropna(subset=["log_date", "device", "os", "positive_review"])
        .withColumn("season", season(F.col("log_date")))
        .groupBy(*FACTORS)
        .agg(count_reviews(), count_positives())
        .select(terms.alias("terms"), "reviews", "positives")
    )
    levels = cell_counts.select(F.explode("terms").alias("term"), "reviews").groupBy(
        "term"
    )
    levels = (
        levels.agg(*sum_counts("reviews"))
        .limit(MAX_COEFFICIENTS + 1)
        .toArrow()
        .sort_by("term")
    )
    if len(levels) > MAX_COEFFICIENTS:
        raise ValueError(f"the factors have more than {MAX_COEFFICIENTS} members")
    num_reviews, num_positives = cell_counts.agg(
        *sum_counts("reviews", "positives")
    ).first()
    coefficients = np.zeros(len(levels))
    if num_positives and num_positives < num_reviews:
        coefficients = _fit_logistic_regression(
            cell_counts, levels["term"].to_pylist(), l2_penalty * num_reviews
        )
    odds_ratios = levels.append_column("odds_ratio", pa.array(np.exp(coefficients)))
    factor_and_level = F.split("term", "=", 2)
    return pairs.sparkSession.createDataFrame(odds_ratios).select(
        factor_and_level[0].alias("factor"),
        factor_and_level[1].alias("member"),
        "reviews",
        "odds_ratio",
    )


def _fit_logistic_regression(
    cell_counts: DataFrame, term_names: list[str], l2_penalty: float
) -> np.ndarray:
    """Minimize the summed loss by Newton's method, which reaches full precision in a few steps."""
    # Index 0 is reserved for the intercept.
    indices = F.transform(
        "terms", lambda term: F.array_position(F.lit(term_names), term).cast("int")
    )
    ridge = np.array([0.0] + [2 * l2_penalty] * len(term_names))
    beta = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_loss = np.inf
    with cached(
        cell_counts.withColumn("places", F.array_prepend(indices, 0))
    ) as design_matrix:
        for _ in range(200):
            trial_beta = beta - step
            loss, gradient, hessian = _loss_with_derivatives(design_matrix, trial_beta)
            loss += ridge @ trial_beta**2 / 2
            if loss > best_loss * (1 + 1e-12):
                step /= 2
                continue
            beta, best_loss = trial_beta, loss
            step = np.linalg.solve(hessian + np.diag(ridge), gradient + ridge * beta)
            if np.abs(step).max() < 1e-7:
                return (beta - step)[1:]
    raise ArithmeticError("the logistic regression did not converge")


def _loss_with_derivatives(
    design_matrix: DataFrame, beta: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Aggregate the logistic loss, its gradient and its Hessian over the design matrix in Spark."""
    coefficients = F.lit(beta.tolist())
    margin = F.col("margin")
    margin_expr = F.aggregate(
        "places", F.lit(0.0), lambda acc, index: acc + coefficients[index]
    )
    reviews = F.col("reviews")
    positives = F.col("positives")
    predicted = 1 / (1 + F.exp(-margin))
    softplus = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    sums = (
        design_matrix.withColumn("margin", margin_expr)
        .withColumn("row", F.explode("places"))
        .withColumn("column", F.explode("places"))
        .groupBy("row", "column")
        .agg(
            F.sum(reviews * softplus - positives * margin),
            F.sum(reviews * predicted - positives),
            F.sum(reviews * predicted * (1 - predicted)),
        )
    )
    rows, columns, *values = (column.to_numpy() for column in sums.toArrow().columns)
    losses, gradients, hessian = matrices = np.zeros((3, len(beta), len(beta)))
    matrices[:, rows, columns] = values
    return losses[0, 0], gradients[:, 0], hessian
