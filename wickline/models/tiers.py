"""Liquidity tiers: k-means over each product's relative spread, turnover and activity."""

import json
from itertools import product
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wickline.functions.logic import all_of, sum_of
from wickline.functions.market import candle_spread_bps
from wickline.storage import materialize

_MEASURES = ("spread_bps", "turnover", "candle_count")
_AXES = tuple(f"{name}_score" for name in _MEASURES)
# A run has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 5e-3
_MAX_ITERATIONS = 1000


def liquidity_tiers(candles: DataFrame, n_tiers: int = 4) -> DataFrame:
    """Return each product's liquidity metrics and tier, numbered from 1 by ascending mean spread.

    Lloyd's algorithm is initialised along every axis and diagonal, and the run with the lowest
    squared error is selected. All runs share one scan per iteration, and only cluster summaries
    are collected to the driver.
    """
    products_df = materialize(
        candles.groupBy("product_id")
        .agg(
            F.avg(candle_spread_bps()).alias("spread_bps"),
            F.avg(F.col("avg_volume") * F.col("avg_price")).alias("turnover"),
            F.count("*").alias("candle_count"),
        )
        .filter(all_of(F.col(name) > 0 for name in _MEASURES))
    )
    if products_df.isEmpty():
        return products_df.withColumn("tier", F.lit(1))
    points_df = _standardise(products_df)
    centroids = _fit_centroids(points_df, n_tiers)
    nearest = _nearest_centroid(
        _array_literal(centroids.tolist(), "array<array<double>>")
    )
    return points_df.select(
        *products_df.columns, (nearest["cluster"] + 1).alias("tier")
    )


def _standardise(products_df: DataFrame) -> DataFrame:
    log_cols = [F.log(name) for name in _MEASURES]
    moments = products_df.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols]
    ).first()
    z_scores = [
        F.round((col - mean) / stddev, 9) if (stddev or 0) > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(log_cols, moments)
    ]
    return products_df.withColumns(dict(zip(_AXES, z_scores)))


def _fit_centroids(points_df: DataFrame, n_clusters: int) -> np.ndarray:
    """Return the centroids of the best run's non-empty clusters, ordered by mean spread."""
    directions = [
        np.array(vector)
        for vector in product((-1, 0, 1), repeat=3)
        if vector > (0, 0, 0)
    ]
    quantiles = [
        NormalDist().inv_cdf((i + 0.5) / n_clusters) for i in range(n_clusters)
    ]
    active_runs = [
        np.outer(quantiles, vector / np.linalg.norm(vector)) for vector in directions
    ]
    converged_runs = []
    for _ in range(_MAX_ITERATIONS):
        runs = list(zip(active_runs, _summarise_clusters(points_df, active_runs)))
        active_runs = []
        for centroids, clusters in runs:
            new_centroids = _update_centroids(centroids, clusters)
            if np.abs(new_centroids - centroids).max() > _CONVERGENCE_TOLERANCE:
                active_runs.append(new_centroids)
            else:
                order = [
                    row.cluster
                    for row in sorted(clusters, key=lambda row: row.spread_bps)
                ]
                converged_runs.append(
                    (round(sum(row.error for row in clusters), 6), centroids[order])
                )
        if not active_runs:
            return min(converged_runs, key=lambda run: run[0])[1]
    raise ArithmeticError(f"the tiers did not settle in {_MAX_ITERATIONS} passes")


def _summarise_clusters(
    points_df: DataFrame, runs: list[np.ndarray]
) -> list[list[Row]]:
    """Assign points to each run's nearest centroid and summarise every non-empty cluster."""
    centroids = _array_literal(
        [run.tolist() for run in runs], "array<array<array<double>>>"
    )
    summaries = (
        points_df.select("*", F.posexplode(centroids).alias("run", "centres"))
        .withColumn("nearest", _nearest_centroid(F.col("centres")))
        .groupBy("run", F.col("nearest.cluster").alias("cluster"))
        .agg(
            F.array(*[F.round(F.avg(axis), 9) for axis in _AXES]).alias("mean"),
            F.avg("spread_bps").alias("spread_bps"),
            F.sum("nearest.distance").alias("error"),
            F.max(F.struct("nearest.distance", *_AXES)).alias("farthest"),
        )
        .collect()
    )
    return [
        sorted(row for row in summaries if row.run == run) for run in range(len(runs))
    ]


def _update_centroids(centroids: np.ndarray, clusters: list[Row]) -> np.ndarray:
    """Move centroids to their cluster means, reseeding empty clusters from the farthest points."""
    new_centroids = centroids.copy()
    non_empty_ids = [row.cluster for row in clusters]
    new_centroids[non_empty_ids] = [row.mean for row in clusters]
    farthest_points = sorted(
        (row.farthest for row in clusters if row.farthest.distance > 0), reverse=True
    )
    for empty_id, point in zip(
        np.delete(np.arange(len(centroids)), non_empty_ids), farthest_points
    ):
        new_centroids[empty_id] = point[1:]
    return new_centroids


def _nearest_centroid(centroids: Column) -> Column:
    """Return a (distance, cluster) struct for the nearest centroid. The distance is squared."""

    def build_distance_struct(centroid: Column, cluster_id: Column) -> Column:
        squared_distance = sum_of(
            (F.col(axis) - centroid[i]) ** 2 for i, axis in enumerate(_AXES)
        )
        return F.struct(squared_distance.alias("distance"), cluster_id.alias("cluster"))

    return F.array_min(F.transform(centroids, build_distance_struct))


def _array_literal(values: list, schema: str) -> Column:
    """Encode nested lists as a single literal, so Spark can reuse generated code for new values."""
    return F.from_json(F.lit(json.dumps(values)), schema)
