"""Detect anomalous ticks by scoring their deviation from a per-product baseline."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.logic import sum_of
from wickline.functions.market import BASIS_POINTS, spread_bps
from wickline.functions.timestamps import SECOND_MS
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.ticks import tick_series
from wickline.storage import stored

# Minimum scale per feature, which keeps a pegged product's scores finite.
_MIN_SCALES = {"step": 0.5, "spread": 0.5, "pace": 0.25}
_QUANTILES = [0.05, 0.5, 0.95]
# The distance from the median to the 5th or 95th percentile of a normal distribution, in sigmas.
_TAIL_SIGMAS = 1.645


def anomaly_scores(ticks: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Compute a robust z-score per feature and flag ticks whose L2 norm exceeds `threshold`.

    * step: the log return in basis points, scaled by the square root of elapsed time;
    * spread: the spread in basis points;
    * pace: the logarithm of the time since the previous tick.

    The centre and scales come from each product's median and 5th and 95th percentiles, so outliers
    do not inflate the scale they are scored against. A product's first tick has only a spread.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        elapsed_seconds = (
            F.col("event_ms") - F.lag("event_ms").over(window)
        ) / SECOND_MS
        return_bps = BASIS_POINTS * (
            F.log("price") - F.log(F.lag("price").over(window))
        )
        return {
            "step": return_bps / F.sqrt(1 + elapsed_seconds),
            "pace": F.log1p(elapsed_seconds),
        }

    series = tick_series(ticks, "price", spread_bps().alias("spread"))
    features_df = stored(series.with_neighbours(build_lag_features, before=1).rows)
    quantiles_df = features_df.groupBy("product_id").agg(
        *[
            F.percentile_approx(name, _QUANTILES).alias(f"usual_{name}")
            for name in _MIN_SCALES
        ]
    )
    scores = {f"{name}_score": _robust_z_score(name) for name in _MIN_SCALES}
    return (
        features_df.join(prepare_lookup_side(quantiles_df), "product_id")
        .withColumns(scores)
        .select("seq", "product_id", "event_ms", "price", *scores)
        .withColumn(
            "anomaly_score", F.sqrt(sum_of(F.col(name) ** 2 for name in scores))
        )
        .withColumn("is_anomaly", F.col("anomaly_score") > threshold)
    )


def _robust_z_score(feature: str) -> Column:
    """Return a z-score scaled per side of the median, as spreads and tick intervals are skewed."""
    low, median, high = (F.col(f"usual_{feature}")[i] for i in range(3))
    deviation = F.col(feature) - median
    tail_width = F.when(deviation < 0, median - low).otherwise(high - median)
    scale = F.greatest(tail_width, (high - low) / 4) / _TAIL_SIGMAS
    return F.zeroifnull(deviation / F.greatest(scale, F.lit(_MIN_SCALES[feature])))
