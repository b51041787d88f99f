"""Reproducible k-means for the customer clustering models."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from tillworks.session import run_concurrently

ROWS_PER_PARTITION = 2_000_000


def fit_k_means(
    points: DataFrame, key: str, k: int, iterations: int, attempts: int = 1
) -> KMeansModel:
    """Fit k-means on the ``features`` column with ``attempts`` different seeds and return the lowest-cost model."""
    num_partitions = max(
        points.sparkSession.sparkContext.defaultParallelism,
        points.count() // ROWS_PER_PARTITION,
    )
    # A seeded run is reproducible only with the same partitioning and row order, so derive both from the key alone.
    partitioned = points.repartition(num_partitions, key).sortWithinPartitions(key)
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(k=k, maxIter=iterations, tol=0.01, solver="row", seed=seed)
        for seed in range(attempts)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, partitioned) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)
