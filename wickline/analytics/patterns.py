"""Exact nearest-neighbour search over short patterns of minute returns.

Patterns are L2-normalised, so a smaller Euclidean distance means a higher cosine similarity. They
are indexed in a grid, and each query is joined only with the cells within a radius expected to hold
a few dozen patterns, so its cost does not grow with the history. A query with k matches within the
radius is guaranteed to have its exact top k; the few remaining queries retry with a larger radius.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.logic import sum_of
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.minutes import at_minute, return_step, with_bounded_windows
from wickline.operators.ranking import top_k
from wickline.storage import materialize

PATTERN_MINUTES = 8

_AXES = tuple(f"x{i}" for i in range(PATTERN_MINUTES))
_QUERY_AXES = tuple(f"q{i}" for i in range(PATTERN_MINUTES))
_EXPECTED_PER_MATCH = 12
_RADIUS_GROWTH = 1.6
_DIAMETER = 2.0


def similar_patterns(candles: DataFrame, k: int = 5) -> DataFrame:
    """For each product's latest pattern, find the `k` most similar patterns from other products."""
    patterns = materialize(_build_normalized_patterns(candles))
    candidates = materialize(_limit_duplicate_patterns(patterns, k))
    queries = materialize(
        patterns.groupBy(F.col("match_product_id").alias("product_id")).agg(
            F.max("match_end").alias("pattern_end"),
            *[F.max_by(x, "match_end").alias(q) for x, q in zip(_AXES, _QUERY_AXES)],
        )
    )

    radius = _radius_for_coverage(_EXPECTED_PER_MATCH * k / max(candidates.count(), 1))
    results = None
    while True:
        matches = materialize(_top_k_within_radius(queries, candidates, radius, k))
        resolved_ids = matches.filter(F.col("rank_no") == k).select("product_id")
        queries = materialize(queries.join(resolved_ids, "product_id", "left_anti"))
        is_last_pass = radius > _DIAMETER or queries.isEmpty()
        final_matches = (
            matches
            if is_last_pass
            else matches.join(resolved_ids, "product_id", "left_semi")
        )
        results = (
            final_matches if results is None else results.unionByName(final_matches)
        )
        if is_last_pass:
            return results
        radius *= _RADIUS_GROWTH


def _build_normalized_patterns(candles: DataFrame) -> DataFrame:
    def build_lagged_returns(window: WindowSpec) -> dict[str, Column]:
        return {
            axis: at_minute("log_return", window, -lag)
            for lag, axis in enumerate(_AXES)
        }

    return (
        with_bounded_windows(
            candles, return_step, build_lagged_returns, back=PATTERN_MINUTES
        )
        .withColumn(
            "length", F.sqrt(sum_of(F.col(axis) * F.col(axis) for axis in _AXES))
        )
        .filter(F.col("length") > 0)
        .select(
            F.col("product_id").alias("match_product_id"),
            F.col("window_start").alias("match_end"),
            *[(F.col(axis) / F.col("length")).alias(axis) for axis in _AXES],
        )
    )


def _limit_duplicate_patterns(patterns: DataFrame, k: int) -> DataFrame:
    """Cap duplicate patterns, which are common in thinly traded products and would skew grid cells.

    Duplicates tie on similarity, so keeping `2 * k`, at most `k` per product, preserves every top k.
    """
    order_cols = ["match_product_id", "match_end"]
    per_product = top_k(patterns, [*_AXES, "match_product_id"], order_cols, k)
    return top_k(per_product, _AXES, order_cols, 2 * k).drop("rank_no")


def _radius_for_coverage(fraction: float) -> float:
    """Return the search radius that covers about `fraction` of the unit sphere's surface."""
    surface_dim = PATTERN_MINUTES - 1
    surface_area = (
        2 * math.pi ** (PATTERN_MINUTES / 2) / math.gamma(PATTERN_MINUTES / 2)
    )
    unit_ball_volume = math.pi ** (surface_dim / 2) / math.gamma(surface_dim / 2 + 1)
    return (fraction * surface_area / unit_ball_volume) ** (1 / surface_dim)


def _top_k_within_radius(
    queries: DataFrame, candidates: DataFrame, radius: float, k: int
) -> DataFrame:
    similarity = sum_of(F.col(x) * F.col(q) for x, q in zip(_AXES, _QUERY_AXES))
    cell_key = F.xxhash64(*map(F.floor, _grid_coordinates(_AXES, radius)))
    neighbours = (
        candidates.withColumn("cell", cell_key)
        .join(prepare_lookup_side(_explode_neighbour_cells(queries, radius)), "cell")
        .filter(F.col("product_id") != F.col("match_product_id"))
        .withColumn("similarity", similarity)
        .filter(F.col("similarity") >= 1 - radius**2 / 2)
    )
    ranked = top_k(
        neighbours,
        ["product_id"],
        [F.desc("similarity"), "match_product_id", "match_end"],
        k,
    )
    return ranked.select(
        "product_id",
        "rank_no",
        "pattern_end",
        "match_product_id",
        "match_end",
        "similarity",
    )


def _grid_coordinates(axes: Sequence[str], radius: float) -> list[Column]:
    """Map `axes` to a grid of cells `2 * radius` wide, centred on 0 where flat returns cluster."""
    return [F.col(axis) / (2 * radius) + 0.5 for axis in axes]


def _explode_neighbour_cells(queries: DataFrame, radius: float) -> DataFrame:
    """Explode each query into one row per grid cell within `radius`.

    Only the nearer cell boundary on each axis can be in range, so a bitmask marks those crossed.
    """
    cell_indices, squared_distances = [], []
    for bit, coordinate in enumerate(_grid_coordinates(_QUERY_AXES, radius)):
        crosses_boundary = F.getbit("walls", F.lit(bit))
        centre_offset = coordinate - F.floor(coordinate) - 0.5
        step = F.when(centre_offset < 0, -crosses_boundary).otherwise(crosses_boundary)
        cell_indices.append(F.floor(coordinate) + step)
        squared_distances.append(crosses_boundary * (0.5 - F.abs(centre_offset)) ** 2)
    return (
        queries.withColumn(
            "walls", F.explode(F.sequence(F.lit(0), F.lit(2**PATTERN_MINUTES - 1)))
        )
        .filter(sum_of(squared_distances) <= 0.5**2)
        .select(*queries.columns, F.xxhash64(*cell_indices).alias("cell"))
    )
