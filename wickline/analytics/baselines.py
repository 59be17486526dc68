"""Per-product spread baselines, computed by sigma clipping until no outliers remain.

Each clipping iteration changes the bounds for the next, which could take dozens of passes over the
ticks. Instead, Spark aggregates a product's values into bins (ranges with a count, mean and
variance), and a single task runs all iterations on the bins. The result is exact unless a bound
falls inside a bin. One further pass splits all such bins at once, at about 1000x the resolution.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.market import spread_bps
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.ranking import magnitude_bin
from wickline.operators.ticks import filter_valid_ticks
from wickline.session import TASK_ROWS
from wickline.storage import materialize

# Prevents rounding error from flagging a constant spread as an outlier.
_TOLERANCE_BPS = 1e-6
_BINS_PER_SPLIT = 1024
_BIN_SCHEMA = (
    "low double, high double, ticks long, mean double, variance double, is_cut boolean"
)
_CLIP_RESULT_SCHEMA = (
    "product_id string, mean_bps double, stddev_bps double, kept_count long, "
    f"removed_count long, round_count int, pieces array<struct<{_BIN_SCHEMA}>>"
)


def compute_spread_baselines(ticks: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute each product's sigma-clipped spread mean, standard deviation and outlier count.

    A product that fits in one task starts with one bin per distinct value and needs a single pass.
    """
    bps = F.col("bps")
    low = F.col("low")
    high = F.col("high")
    tick_counts = ticks.groupBy("product_id").count()
    large_products = prepare_lookup_side(
        tick_counts.where(F.col("count") > TASK_ROWS.of(ticks.sparkSession))
    )
    spreads = (
        filter_valid_ticks(ticks)
        .select("product_id", spread_bps().alias("bps"))
        .withColumn("cell", magnitude_bin(bps))
    )
    initial_bin_key = F.when(F.col("count").isNull(), bps).otherwise(F.col("cell"))
    bins = _aggregate_bins(
        spreads.join(large_products, "product_id", "left"), initial_bin_key
    )

    baselines = None
    while True:
        by_product = bins.groupBy("product_id")
        results = materialize(
            by_product.applyInPandas(
                lambda pdf: _sigma_clip(pdf, sigmas), _CLIP_RESULT_SCHEMA
            )
        )
        exact_results = results.where(F.size("pieces") == 0).drop("pieces")
        baselines = (
            exact_results if baselines is None else baselines.union(exact_results)
        )
        pending_bins = results.select("product_id", F.inline("pieces"))
        if pending_bins.isEmpty():
            return baselines
        to_split = pending_bins.where("is_cut").withColumn("cell", magnitude_bin(low))
        to_rebin = spreads.join(
            prepare_lookup_side(to_split), ["product_id", "cell"]
        ).where(bps.between(low, high))
        sub_bins = _aggregate_bins(
            to_rebin, low, F.floor((bps - low) / (high - low) * _BINS_PER_SPLIT)
        )
        bins = sub_bins.unionByName(pending_bins.where(~F.col("is_cut")).drop("is_cut"))


def _aggregate_bins(spreads: DataFrame, *bin_keys: Column) -> DataFrame:
    return (
        spreads.groupBy("product_id", F.struct(*bin_keys).alias("piece"))
        .agg(
            F.min("bps").alias("low"),
            F.max("bps").alias("high"),
            F.count("*").alias("ticks"),
            F.avg("bps").alias("mean"),
            F.var_pop("bps").alias("variance"),
        )
        .drop("piece")
    )


def _sigma_clip(bins: pd.DataFrame, sigmas: float) -> pd.DataFrame:
    """Return one product's baseline, plus its bins if a clipping bound fell inside any of them."""
    bins = bins.sort_values("low")
    product_id = bins.pop("product_id").iat[0]
    low, high, tick_counts, means, variances = (bins[name].to_numpy() for name in bins)
    is_inlier = np.full(len(bins), True)
    needs_split = np.full(len(bins), False)
    iterations = 0
    while True:
        weights = tick_counts * is_inlier
        mean = np.average(means, weights=weights)
        stddev = np.sqrt(np.average(variances + (means - mean) ** 2, weights=weights))
        threshold = sigmas * stddev + _TOLERANCE_BPS
        is_outlier = is_inlier & (np.abs(means - mean) > threshold)
        for bound in (mean - threshold, mean + threshold):
            needs_split |= is_inlier & (low < high) & (low <= bound) & (bound <= high)
        if not is_outlier.any():
            break
        is_inlier = is_inlier & ~is_outlier
        iterations = iterations + 1
    pending_bins = (
        bins.assign(is_cut=needs_split).to_dict("records") if needs_split.any() else []
    )
    counts = weights.sum(), tick_counts.sum() - weights.sum(), iterations
    return pd.DataFrame([(product_id, mean, stddev, *counts, pending_bins)])
