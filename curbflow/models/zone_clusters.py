"""Cluster zones by their time-of-day pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.operators.lineage import broadcast_if_small, checkpoint
from curbflow.schemas import DAY_PERIODS, ZONE_KEY

SHARES = tuple(f"{period}_share" for period in DAY_PERIODS)
MOST_FAILED_RUNS = 20
MOST_ROUNDS = 500


def build_zone_profiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each zone's pickups across the four periods of the day, with each period's share."""
    shares = [
        (F.count_if(F.col("time_of_day") == period) / F.count("*")).alias(name)
        for period, name in zip(DAY_PERIODS, SHARES)
    ]
    return (
        trips.filter(F.col("time_of_day").isin(*DAY_PERIODS))
        .groupBy(F.col("pickup_location").alias(ZONE_KEY))
        .agg(F.count("*").alias("trip_count"), *shares)
        .join(broadcast_if_small(zones.select(ZONE_KEY)), ZONE_KEY)
    )


def cluster_profiles(
    profiles: DataFrame, k: int = 4, restarts: int = 2, seed: int = 1
) -> DataFrame:
    """Assign each profile a ``cluster`` from 0 to ``k - 1`` by running k-means to convergence.

    Uses the lowest-cost model of ``restarts`` runs. A run is retried if it does not converge, or
    leaves a cluster empty despite enough distinct profiles. Raises ``RuntimeError`` once retries
    are exhausted.
    """
    checkpointed = checkpoint(profiles)
    effective_k = len(checkpointed.rows.select(*SHARES).distinct().take(k))
    if effective_k < 2:
        return checkpointed.rows.withColumn("cluster", F.lit(0))
    features_df = checkpointed.rows.withColumn(
        "features", array_to_vector(F.array(*SHARES))
    )
    k_means = KMeans(
        k=effective_k, predictionCol="cluster", maxIter=MOST_ROUNDS, tol=0.0
    )
    valid_models = []
    for run in range(restarts + MOST_FAILED_RUNS):
        model = k_means.setSeed(seed + run).setInitSteps(2 + run).fit(features_df)
        sizes = model.summary.clusterSizes
        if (
            model.summary.numIter < MOST_ROUNDS
            and sum(size > 0 for size in sizes) == effective_k
        ):
            valid_models.append(model)
        if len(valid_models) == restarts:
            best_model = min(valid_models, key=lambda model: model.summary.trainingCost)
            return best_model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means has not converged on {effective_k} clusters in {run + 1} runs"
    )
