"""Product co-movement: market index, betas, correlated peers, clusters and the correlation tree."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.forest import forest_in_memory, maximum_spanning_forest
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.minutes import MINUTE_MICROS, candle_series, minute_returns
from wickline.operators.ranking import top_k
from wickline.operators.series import total
from wickline.operators.tiles import Tile, map_tiles, split_into_strips
from wickline.storage import materialize

# Minimum number of overlapping minute returns for a pair's correlation to be defined.
MIN_SHARED_MINUTES = 20

_EDGE_SCHEMA = (
    "product_a string, product_b string, correlation double, shared_minutes long"
)


def market_index(candles: DataFrame) -> DataFrame:
    """Compute per-minute advance/decline counts and an equal-weighted index with base 100."""
    log_return = F.col("log_return")
    breadth = (
        minute_returns(candles)
        .groupBy("window_start")
        .agg(
            F.count_if(log_return > 0).alias("advancers"),
            F.count_if(log_return < 0).alias("decliners"),
            F.count_if(log_return == 0).alias("unchanged"),
            F.avg(log_return).alias("mean_return"),
        )
    )
    series = candle_series(materialize(breadth), keys=[])
    cumulative = series.running(growth=total(F.col("mean_return"))).rows
    return cumulative.select(
        *breadth.columns, (100 * F.exp("growth")).alias("index_level")
    )


def leader_beta(
    candles: DataFrame,
    leader: str,
    lags: Sequence[int] = (0, 1, 2),
    min_pairs: int = 10,
) -> DataFrame:
    """Regress each product's returns on the leader's lagged returns, with `lags` in minutes."""
    is_leader = F.col("product_id") == leader
    log_return = F.col("log_return")
    leader_return = F.col("lead")
    shifted_micros = (
        F.unix_micros("window_start")
        + F.col("lag_minutes").cast("long") * MINUTE_MICROS
    )
    lagged_returns = (
        minute_returns(candles.where(is_leader))
        .withColumn("lag_minutes", F.explode(F.lit(list(lags))))
        .withColumn("window_start", F.timestamp_micros(shifted_micros))
        .select("window_start", "lag_minutes", log_return.alias("lead"))
    )
    covariance = F.when(
        F.min(leader_return) < F.max(leader_return),
        F.covar_pop(log_return, leader_return),
    )
    correlation = F.try_divide(
        covariance, F.stddev_pop(log_return) * F.stddev_pop(leader_return)
    )
    return (
        minute_returns(candles.where(~is_leader))
        .join(prepare_lookup_side(lagged_returns), "window_start")
        .groupBy("product_id", "lag_minutes")
        .agg(
            F.count("*").alias("pair_count"),
            F.try_divide(covariance, F.var_pop(leader_return)).alias("beta"),
            F.when(F.min(log_return) < F.max(log_return), correlation).alias(
                "correlation"
            ),
        )
        .where(F.col("pair_count") >= min_pairs)
    )


def correlated_peers(candles: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's exact top `k` peers by correlation, merging the top `k` of each tile."""

    def find_tile_top_k(tile: Tile) -> pd.DataFrame:
        matrix = tile.correlations(MIN_SHARED_MINUTES)
        forward = _build_edges(tile, matrix, *_top_k_per_row(matrix, k))
        backward = _build_edges(tile, matrix, *reversed(_top_k_per_row(matrix.T, k)))
        swapped = backward.rename(
            columns={"product_a": "product_b", "product_b": "product_a"}
        )
        return pd.concat([forward, swapped])

    candidates = _map_return_tiles(candles, find_tile_top_k, _EDGE_SCHEMA)
    return top_k(
        candidates, ["product_a"], [F.desc("correlation"), "product_b"], k
    ).select(
        F.col("product_a").alias("product_id"),
        "rank_no",
        F.col("product_b").alias("peer_id"),
        "correlation",
        "shared_minutes",
    )


def correlation_tree(candles: DataFrame) -> DataFrame:
    """Compute the maximum spanning forest of the product correlation graph.

    An edge that closes a cycle within its own tile cannot be in the global forest, so each tile
    emits only its local spanning forest.
    """

    def build_local_forest(tile: Tile) -> pd.DataFrame:
        return _tile_spanning_forest(tile, tile.correlations(MIN_SHARED_MINUTES))

    edges = _map_return_tiles(candles, build_local_forest, _EDGE_SCHEMA)
    return maximum_spanning_forest(edges, "correlation").drop("tree")


def comovement_groups(candles: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find connected components of products linked by correlations of at least `threshold`.

    Each tile emits its products' degrees and a spanning forest that preserves its connectivity.
    """

    def summarize_tile(tile: Tile) -> pd.DataFrame:
        matrix = tile.correlations(MIN_SHARED_MINUTES)
        is_edge = matrix >= threshold
        matrix[~is_edge] = np.nan
        forest = _tile_spanning_forest(tile, matrix)
        products = np.concatenate([tile.left, tile.right])
        degrees = np.concatenate([is_edge.sum(axis=1), is_edge.sum(axis=0)])
        return pd.DataFrame(
            [(forest.to_dict("records"), products[degrees > 0], degrees[degrees > 0])]
        )

    schema = f"edges array<struct<{_EDGE_SCHEMA}>>, product_id array<string>, links array<long>"
    tile_summaries = materialize(_map_return_tiles(candles, summarize_tile, schema))
    forest = maximum_spanning_forest(
        tile_summaries.select(F.inline("edges")), "correlation"
    )
    tile_degrees = tile_summaries.select(F.inline(F.arrays_zip("product_id", "links")))
    components = forest.select(
        F.explode(F.array("product_a", "product_b")).alias("product_id"), "tree"
    )
    products = materialize(
        candles.select("product_id")
        .unionByName(tile_degrees, allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            F.coalesce(F.max("tree"), "product_id").alias("tree"),
            F.zeroifnull(F.sum("links")).alias("link_count"),
        )
    )
    groups = products.groupBy("tree").agg(
        F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return products.join(prepare_lookup_side(groups), "tree").select(
        "product_id", "group_id", "group_size", "link_count"
    )


def _map_return_tiles(
    candles: DataFrame, reduce_tile: Callable[[Tile], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply `reduce_tile` to each tile, excluding products with too few returns to correlate."""
    return map_tiles(
        minute_returns(candles), "log_return", reduce_tile, schema, MIN_SHARED_MINUTES
    )


def _top_k_per_row(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's `k` largest values, breaking ties by lowest column index."""
    columns = np.empty(matrix[:, :k].shape, dtype=np.intp)
    for strip in split_into_strips(len(matrix)):
        columns[strip] = np.argsort(-matrix[strip], axis=1, kind="stable")[:, :k]
    rows, ranks = np.nonzero(~np.isnan(np.take_along_axis(matrix, columns, axis=1)))
    return rows, columns[rows, ranks]


def _build_edges(
    tile: Tile, matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "product_a": tile.left[rows],
            "product_b": tile.right[columns],
            "correlation": matrix[rows, columns],
            "shared_minutes": tile.shared[rows, columns].astype(np.int64),
        }
    )


def _tile_spanning_forest(tile: Tile, matrix: np.ndarray) -> pd.DataFrame:
    """Build a tile's maximum spanning forest strip by strip; rejected edges are never needed again."""
    product_ids, vertex_ids = np.unique(
        np.concatenate([tile.left, tile.right]), return_inverse=True
    )

    def get_endpoints(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = vertex_ids[edges[:, 0]]
        right = vertex_ids[len(tile.left) + edges[:, 1]]
        return np.minimum(left, right), np.maximum(left, right)

    forest = np.empty((0, 2), dtype=np.intp)
    for strip in split_into_strips(len(matrix)):
        candidates = np.concatenate(
            [forest, np.argwhere(~np.isnan(matrix[strip])) + [strip.start, 0]]
        )
        a, b = get_endpoints(candidates)
        sort_order = np.lexsort([b, a, -matrix[*candidates.T]])
        in_forest, _ = forest_in_memory(a[sort_order], b[sort_order], len(product_ids))
        forest = candidates[sort_order[in_forest]]
    a, b = get_endpoints(forest)
    return _build_edges(tile, matrix, *forest.T).assign(
        product_a=product_ids[a], product_b=product_ids[b]
    )
