"""Impute the operating system for reviews whose log has a missing or unknown value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.platforms import BROWSER_BY_OS
from reelmart.functions.text import normalize_name
from reelmart.operators.joins import lookup
from reelmart.operators.scratch import materialize

KNOWN_SYSTEMS = sorted(BROWSER_BY_OS)

# Prior strength: the number of observations a level needs to outweigh its parent's estimate.
PRIOR_WEIGHTS = {"device": 1.0, "location": 100.0, "account": 0.5}

# Sentinel for the all-devices rollup. Normalized names are lowercase, so none can collide with it.
_ANY_DEVICE = "ANY"


def predict_systems(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted_os`` to ``targets`` based on account, device and location.

    The estimate starts from the OS distribution over all accounts and is refined by device, then by
    device and location, then by the account's own history on the device. A level without history
    leaves it unchanged. Above the account level, accounts count equally regardless of activity.
    """
    device_keys = F.array_compact(
        F.array(normalize_name(F.col("device")), F.lit(_ANY_DEVICE))
    )
    usage_counts = materialize(
        training.filter(F.col("os").isin(KNOWN_SYSTEMS))
        .withColumn("kind", F.explode(device_keys))
        .groupBy("kind", "location", "user_id", "os")
        .count(),
        "histories",
    )
    account_systems = usage_counts.select("kind", "user_id", "os").distinct()
    global_counts = dict(
        account_systems.filter(F.col("kind") == _ANY_DEVICE)
        .groupBy("os")
        .count()
        .collect()
    )
    if not global_counts:
        return targets.withColumn("predicted_os", F.lit(None).cast("string"))

    levels = {
        "device": (account_systems, ["kind"], F.lit(1)),
        "location": (usage_counts, ["kind", "location"], F.lit(1)),
        "account": (usage_counts, ["kind", "user_id"], F.col("count")),
    }
    prior = [
        global_counts.get(system, 0) / sum(global_counts.values())
        for system in KNOWN_SYSTEMS
    ]
    estimates = targets.withColumns({"kind": device_keys[0], "chances": F.lit(prior)})
    for level, (observations, join_keys, weight) in levels.items():
        counts = [
            F.sum(F.when(F.col("os") == name, weight).otherwise(0))
            for name in KNOWN_SYSTEMS
        ]
        level_counts = observations.groupBy(join_keys).agg(
            F.array(counts).alias("seen"), F.sum(weight).alias("total")
        )
        estimates = lookup(estimates, level_counts, join_keys).withColumn(
            "chances", _blend_with_prior(PRIOR_WEIGHTS[level])
        )
        estimates = estimates.drop("seen", "total")
    argmax_position = F.array_position("chances", F.array_max("chances")).cast("int")
    return estimates.select(
        *targets.columns,
        F.element_at(F.lit(KNOWN_SYSTEMS), argmax_position).alias("predicted_os")
    )


def _blend_with_prior(prior_weight: float) -> Column:
    posterior = F.zip_with(
        "seen",
        "chances",
        lambda count, prior: (count + prior_weight * prior)
        / (F.col("total") + prior_weight),
    )
    return F.coalesce(posterior, "chances")
