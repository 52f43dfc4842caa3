"""K-means clustering of runners by steal, caught-stealing and extra-base attempt rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.concurrency import side_by_side
from pressbox.functions import baserunning
from pressbox.functions.baserunning import BASES

# k-means converges to a local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)


def cluster_runner_styles(
    runner_play: DataFrame, styles: int = 4, min_plays: int = 20
) -> DataFrame:
    """Return the three rates and `cluster` of each runner with at least `min_plays` plays on base.

    Clusters are numbered in ascending order of steal rate.
    """
    conditions = {
        "steal_rate": baserunning.is_steal(),
        "caught_rate": baserunning.is_caught_stealing_or_pickoff(),
        "extra_base_rate": baserunning.is_extra_base_attempt(),
    }
    play_count = F.count("*")
    runners = scratch.materialize(
        runner_play.filter(F.col("startbase").isin(*BASES))
        .groupBy("runnerid")
        .agg(
            play_count.alias("plays"),
            *(
                (F.count_if(cond) / play_count).alias(name)
                for name, cond in conditions.items()
            ),
        )
        .filter(F.col("plays") >= min_plays),
        "runner-rates",
    )
    standardized = _standardize_features(runners, list(conditions))
    if not standardized:
        return runners.withColumn("cluster", F.lit(0))
    points = runners.withColumn("features", array_to_vector(F.array(*standardized)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=styles, seed=seed, initSteps=styles, predictionCol="cluster"
        ).fit(points)

    models = side_by_side(runners.sparkSession, fit, SEEDS)
    best = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [centroid.tolist() for centroid in best.clusterCenters()]
    ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return (
        best.transform(points)
        .withColumn("cluster", F.get(ranks, "cluster"))
        .drop("features")
    )


def _standardize_features(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale to zero mean and unit variance, dropping constant columns as they add no distance."""
    stats = df.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in columns
        )
    ).first()
    return [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(columns, stats)
        if has_variance
    ]
