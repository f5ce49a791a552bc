"""K-means clustering of business locations.

One clustering is fitted with ``pyspark.ml.clustering.KMeans``, its restarts as concurrent
Spark jobs over cached points.  The cost curve needs many clusterings but only their costs;
there all restarts of all k are improved together, in one pass over the points a step.
Distance is Euclidean on degrees.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from agora.ml.sizing import partitions_for


def _features(points: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features") \
        .transform(points)


def sized_for_fitting(points: DataFrame, rows_per_partition: int = 100_000
                      ) -> tuple[DataFrame, int]:
    """``(points, n)``: the points in as many partitions as their count needs, and the count.

    Every Lloyd iteration is one pass over the points.  They are dealt out by a shuffle:
    merging partitions without one would also merge the tasks that compute the points, and
    a single task would then remove the copies of all businesses.
    """
    n = points.count()
    return points.repartition(partitions_for(n, rows_per_partition), *points.columns), n


def _fit(feats: DataFrame, k: int, seed: int, max_iter: int, tol: float) -> KMeansModel:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, initSteps=5,
                  featuresCol="features", predictionCol="cluster").fit(feats)


def _fit_all(feats: DataFrame, runs: list[tuple[int, int]], max_iter: int, tol: float
             ) -> list[KMeansModel]:
    """Fit one model per ``(k, seed)``, as concurrent jobs on the same cached points."""
    with ThreadPoolExecutor(max_workers=min(len(runs), 8) or 1) as pool:
        return list(pool.map(lambda run: _fit(feats, run[0], run[1], max_iter, tol), runs))


def fit_kmeans(points: DataFrame, k: int, seeds=(0, 1), max_iter: int = 100,
               tol: float = 1e-12) -> KMeansModel:
    """Fit k-means once per seed and keep the model with the lowest cost.

    The tolerance is tight so the fit reaches a fixed point of Lloyd's
    iteration: every centre is then the mean of the points nearest to it.
    """
    models = _fit_all(_features(points), [(k, seed) for seed in seeds], max_iter, tol)
    return min(models, key=lambda m: m.summary.trainingCost)


def cluster_points(points: DataFrame, model: KMeansModel) -> DataFrame:
    """``(business_id, latitude, longitude, cluster, center_lat, center_lon)``.

    Every point goes to its nearest centre (ties to the lower index); the centre
    columns are the means of each cluster's points, computed by an aggregation
    and joined back (one row per cluster, broadcast).
    """
    assigned = model.transform(_features(points)).select(
        "business_id", "latitude", "longitude", F.col("cluster").cast("int").alias("cluster"))
    centres = assigned.groupBy("cluster").agg(F.avg("latitude").alias("center_lat"),
                                              F.avg("longitude").alias("center_lon"))
    return assigned.join(F.broadcast(centres), "cluster").select(
        "business_id", "latitude", "longitude", "cluster", "center_lat", "center_lon")


def single_cluster_cost() -> Column:
    """Sum of squared distances to the mean (the k = 1 cost), as an aggregate expression."""
    n = F.count(F.lit(1))
    return (F.var_pop("latitude") + F.var_pop("longitude")) * n


def _spread_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of the distinct ``points``, each chosen far from those before it (k-means++).

    Of a few candidates for each centre the one that leaves the least cost is taken.
    """
    random = np.random.default_rng([seed, k])
    centres = points[[random.integers(len(points))]]
    left = ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < k:
        tried = random.choice(len(points), 2 + int(np.log(k)), p=left / left.sum())
        after = np.minimum(left, ((points[tried][:, None] - points) ** 2).sum(axis=2))
        best = after.sum(axis=1).argmin()
        centres, left = np.vstack((centres, points[tried[best]])), after[best]
    return centres


def _assigned_sums(batches: Iterator[pa.RecordBatch], runs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each run and centre the number, sums and cost of a partition's nearest points."""
    sums = [np.zeros((len(centres), 4)) for centres in runs]
    for batch in batches:
        points = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        for centres, total in zip(runs, sums):
            distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            values = (np.ones(len(points)), points[:, 0], points[:, 1], distances.min(axis=1))
            total += np.stack([np.bincount(nearest, v, len(centres)) for v in values], axis=1)
    rows = np.concatenate(sums)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), *map(pa.array, rows.T)],
                                     ["centre", "n", "x", "y", "cost"])


def least_costs(points: DataFrame, runs: list[tuple[int, int]], max_iter: int = 100, tol: float = 1e-6,
                sample: int = 10_000) -> list[float]:
    """The k-means cost of each run ``(k, seed)``, all improved together in one pass a step.

    A pass returns one row for each centre of each run from every partition, whatever the number of
    points.  First centres are chosen among ``sample`` distinct points, or all if there are
    fewer.  With no more distinct points than ``k`` the cost is 0.
    """
    place = ["latitude", "longitude"]
    middle = points.agg(*(F.avg(c) for c in place)).first()
    if middle[0] is None:
        return [0.0] * len(runs)
    near = points.select(*((F.col(c) - m).alias(c) for c, m in zip(place, middle)))
    chosen = near.distinct().orderBy(F.xxhash64(*place)).limit(sample).toArrow()
    first = np.stack([c.to_numpy() for c in chosen.columns], axis=1)
    costs = [0.0 if k >= len(first) else float("inf") for k, _ in runs]
    centres = {at: _spread_centres(first, k, seed) for at, (k, seed) in enumerate(runs) if costs[at]}
    for _ in range(max_iter):
        if not centres:
            break
        sums = (near.mapInArrow(partial(_assigned_sums, runs=list(centres.values())),
                                "centre bigint, n double, x double, y double, cost double")
                .groupBy("centre").agg(*(F.sum(c) for c in ("n", "x", "y", "cost"))).toArrow())
        table = np.stack([c.to_numpy() for c in sums.columns], axis=1)
        table = table[table[:, 0].argsort(), 1:]
        for at, old in list(centres.items()):
            own, table = table[:len(old)], table[len(old):]
            before, costs[at] = costs[at], float(own[:, 3].sum())
            if before - costs[at] <= tol * costs[at]:
                del centres[at]
            else:
                centres[at] = np.where(own[:, :1] > 0, own[:, 1:3] / np.maximum(own[:, :1], 1), old)
    return costs


def cost_curve(points: DataFrame, ks=range(1, 11), seeds=range(10)) -> DataFrame:
    """``(k, wssse, is_elbow)`` for each k; the elbow has the largest second difference.

    k = 1 is exact (the mean); larger k are the best of one k-means run for each seed.  The
    elbow is the k in the interior of the range with the largest ``wssse(k-1) - 2 wssse(k) +
    wssse(k+1)``, ties to the smaller k.  The curve has one row per k, so it is
    assembled from the fitted costs as a small table.
    """
    spark = points.sparkSession
    points, _ = sized_for_fitting(points)
    points = points.persist()
    try:
        costs = {1: float(points.agg(single_cluster_cost()).first()[0] or 0.0)} if 1 in ks else {}
        runs = [(k, seed) for k in ks if k not in costs for seed in seeds]
        for (k, _), cost in zip(runs, least_costs(points, runs)):
            costs[k] = min(costs.get(k, cost), cost)
    finally:
        points.unpersist()
    ks = sorted(costs)
    second = {k: costs[k - 1] - 2 * costs[k] + costs[k + 1]
              for k in ks if k - 1 in costs and k + 1 in costs}
    elbow = max(sorted(second), key=lambda k: second[k]) if second else None
    schema = StructType([StructField("k", IntegerType()), StructField("wssse", DoubleType()),
                         StructField("is_elbow", BooleanType())])
    return spark.createDataFrame([(k, costs[k], k == elbow) for k in ks], schema)


def nearest_centre(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """``(business_id, latitude, longitude, cluster, distance)`` for fixed centres.

    The centres are a short parameter list, so the nearest one is found with
    column expressions (no join): squared distances to each centre, the least of
    them, and the first index reaching it.
    """
    d2 = [(F.col("latitude") - F.lit(a)) ** 2 + (F.col("longitude") - F.lit(b)) ** 2
          for a, b in centres]
    best = F.least(*d2) if len(d2) > 1 else d2[0]
    index = reduce(lambda acc, i: acc.when(d2[i] == best, F.lit(i)),
                   range(1, len(d2)), F.when(d2[0] == best, F.lit(0)))
    return points.select("business_id", "latitude", "longitude",
                         index.cast("int").alias("cluster"), F.sqrt(best).alias("distance"))
