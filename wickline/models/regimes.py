"""Detect calm, trending and stressed market regimes with a Gaussian hidden Markov model (HMM).

Each sequence covers one product and day, so sequences are bounded and distributed across the
cluster. Each expectation-maximisation (EM) iteration runs forward-backward on the executors and
aggregates a few dozen sufficient statistics.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.functions.market import candle_spread_bps
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.minutes import (
    MINUTE_MICROS,
    candle_day,
    minute_range_window,
    return_step,
    with_bounded_windows,
)
from wickline.schemas import CANDLE_KEY
from wickline.storage import materialize

_FEATURES = ("activity", "spread", "trend")
_STATES = 3
_TREND_MINUTES = 5
# After a gap longer than this, a sequence restarts from the initial state distribution.
_MAX_GAP_MINUTES = 30
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class _Chunk:
    """A batch of sequences padded to equal length, with time as the first axis."""

    values: np.ndarray
    is_real: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, sequences: pd.DataFrame) -> "_Chunk":
        lengths = sequences["times"].map(len).to_numpy()
        is_observed = np.arange(lengths.max())[:, None] < lengths
        values = np.zeros((*is_observed.shape, len(_FEATURES)))
        for i, name in enumerate(_FEATURES):
            values[:, :, i].T[is_observed.T] = np.concatenate(sequences[name].tolist())
        times = np.zeros(is_observed.shape, np.int64)
        times.T[is_observed.T] = np.concatenate(sequences["times"].tolist())
        has_transition = np.zeros_like(is_observed)
        has_transition[1:] = is_observed[1:] & (
            np.diff(times, axis=0) <= _MAX_GAP_MINUTES * MINUTE_MICROS
        )
        return cls(values, is_observed, has_transition)


@dataclass(frozen=True)
class RegimeModel:
    """HMM parameters: state priors, transition matrix and per-state feature means and variances."""

    shares: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def initial(cls) -> "RegimeModel":
        means = np.array([[-0.3, -0.1, 0.3], [0.0, -0.1, 0.8], [0.6, 0.5, 0.5]])
        transitions = 0.85 * np.eye(_STATES) + 0.15 / _STATES
        return cls(
            np.full(_STATES, 1 / _STATES), transitions, means, np.full(means.shape, 0.1)
        )

    def names(self) -> np.ndarray:
        """Return the regime name of each state.

        The state with the highest mean activity plus spread is "stressed". Of the others, the one
        with the highest mean trend is "trending" and the remaining one is "calm".
        """
        activity, spread, trend = self.means.T
        stressed = np.argmax(activity + spread)
        names = np.full(_STATES, "calm", dtype=object)
        names[np.argmax(np.where(np.arange(_STATES) == stressed, -np.inf, trend))] = (
            "trending"
        )
        names[stressed] = "stressed"
        return names

    def infer(self, chunk: _Chunk) -> tuple[np.ndarray, np.ndarray, float]:
        """Return per-minute state posteriors, expected transition counts and the log-likelihood."""
        squared_z_scores = (chunk.values[:, :, None] - self.means) ** 2 / self.variances
        log_density = -0.5 * (
            squared_z_scores + np.log(2 * np.pi * self.variances)
        ).sum(axis=3)
        offset = log_density.max(axis=2)
        density = np.exp(log_density - offset[:, :, None])
        has_transition = chunk.continues[:, :, None]

        forward = np.zeros_like(density)
        scale = np.ones((*offset.shape, 1))
        for t in range(len(density)):
            prior = np.where(
                has_transition[t], forward[t - 1] @ self.transitions, self.shares
            )
            joint = prior * density[t]
            scale[t] = joint.sum(axis=1, keepdims=True)
            forward[t] = joint / scale[t]
        backward = np.ones_like(density)
        scaled_density = density / scale
        for t in range(len(density) - 1, 0, -1):
            backward_message = (scaled_density[t] * backward[t]) @ self.transitions.T
            backward[t - 1] = np.where(has_transition[t], backward_message, 1)

        next_state_weights = (scaled_density * backward * has_transition)[1:]
        transition_counts = self.transitions * np.einsum(
            "tsi,tsj->ij", forward[:-1], next_state_weights
        )
        log_likelihood = (np.log(scale[:, :, 0]) + offset)[chunk.is_real].sum()
        return forward * backward, transition_counts, log_likelihood


def market_regimes(
    candles: DataFrame, max_passes: int = 200, tolerance: float = 5e-3
) -> DataFrame:
    """Return each candle's most probable `regime` and its probability, given the whole day."""
    sequences = materialize(_build_sequences(candles))
    model = fit_regimes(sequences, max_passes, tolerance)

    def predict_regimes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _iter_batches(frames):
            chunk = _Chunk.of(batch)
            posteriors = model.infer(chunk)[0].swapaxes(0, 1)[chunk.is_real.T]
            yield pd.DataFrame(
                {
                    "product_id": batch["product_id"]
                    .to_numpy()
                    .repeat(chunk.is_real.sum(axis=0)),
                    "window_start": np.concatenate(batch["times"].tolist()),
                    "regime": model.names()[posteriors.argmax(axis=1)],
                    "probability": posteriors.max(axis=1).round(6),
                }
            )

    schema = "product_id string, window_start long, regime string, probability double"
    labelled_df = sequences.mapInPandas(predict_regimes, schema)
    return labelled_df.withColumn("window_start", F.timestamp_micros("window_start"))


def fit_regimes(sequences: DataFrame, max_passes: int, tolerance: float) -> RegimeModel:
    """Run EM until the log-likelihood per candle improves by less than `tolerance`."""
    model, prev_score = RegimeModel.initial(), -np.inf
    for _ in range(max_passes):
        stats = _expected_sufficient_stats(sequences, model)
        if not len(stats):
            return model
        log_likelihood, state_counts, transition_counts, sums, sums_of_squares = (
            np.hsplit(stats, np.cumsum([1, 1, _STATES, len(_FEATURES)]))
        )
        # Add one pseudo-count per state and transition so that unused states do not collapse.
        means = (sums + model.means) / (state_counts + 1)
        variances = (sums_of_squares + model.variances + model.means**2) / (
            state_counts + 1
        ) - means**2
        params = (
            (state_counts[:, 0] + 1) / (state_counts + 1).sum(),
            (transition_counts + 1)
            / (transition_counts + 1).sum(axis=1, keepdims=True),
            means,
            np.maximum(variances, 0.02),
        )
        model = RegimeModel(
            *[param.astype(np.float32).astype(np.float64) for param in params]
        )
        score = log_likelihood[0, 0] / state_counts.sum()
        if score - prev_score < tolerance:
            return model
        prev_score = score
    raise ArithmeticError(f"the regimes did not settle in {max_passes} passes")


def _expected_sufficient_stats(sequences: DataFrame, model: RegimeModel) -> np.ndarray:
    """Run the E-step and return one row of sufficient statistics per state.

    Each row holds the total log-likelihood, the expected candle and transition counts, and the
    weighted feature sums and sums of squares.
    """
    n_stats = 2 + _STATES + 2 * len(_FEATURES)

    def compute_batch_stats(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _iter_batches(frames):
            chunk = _Chunk.of(batch)
            posteriors, transition_counts, log_likelihood = model.infer(chunk)
            weights = posteriors[chunk.is_real].T
            values = chunk.values[chunk.is_real]
            columns = [
                np.arange(_STATES),
                np.full(_STATES, log_likelihood),
                weights.sum(axis=1),
                transition_counts,
            ]
            yield pd.DataFrame(
                np.column_stack([*columns, weights @ values, weights @ values**2])
            )

    stat_names = [f"sum_{i}" for i in range(n_stats)]
    schema = ", ".join(f"{name} double" for name in ["state", *stat_names])
    stats_df = sequences.mapInPandas(compute_batch_stats, schema)
    return np.array(
        [
            row[1:]
            for row in sorted(stats_df.groupBy("state").sum(*stat_names).collect())
        ]
    )


def _iter_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), _SEQUENCES_PER_BATCH):
            yield frame.iloc[start : start + _SEQUENCES_PER_BATCH]


def _build_sequences(candles: DataFrame) -> DataFrame:
    """Build arrays of timestamps and features per product and day, scaled by the product's means."""
    log_return = F.coalesce(
        "log_return", F.log(F.col("price_close") / F.col("price_open"))
    )

    def build_rolling_features(window: WindowSpec) -> dict[str, Column]:
        frame = minute_range_window(window, 1 - _TREND_MINUTES, 0)
        return {
            "activity": F.abs(log_return),
            "net": F.abs(F.sum(log_return).over(frame)),
            "path": F.sum(F.abs(log_return)).over(frame),
        }

    def scale_to_baseline(feature: str) -> Column:
        ratio = F.zeroifnull(F.try_divide(feature, f"usual_{feature}"))
        return F.log((1 + F.least(ratio, F.lit(20.0))) / 2).alias(feature)

    prices_df = candles.select(
        *CANDLE_KEY,
        "price_open",
        "price_close",
        F.abs(candle_spread_bps()).alias("spread"),
    )
    features_df = materialize(
        with_bounded_windows(
            prices_df, return_step, build_rolling_features, back=_TREND_MINUTES
        ).select(*CANDLE_KEY, "activity", "spread", "net", "path")
    )
    baselines_df = features_df.groupBy("product_id").agg(
        F.avg("activity").alias("usual_activity"), F.avg("spread").alias("usual_spread")
    )
    # Add the mean absolute return to the denominator so one small move is not a perfect trend.
    trend = F.zeroifnull(F.try_divide("net", F.col("path") + F.col("usual_activity")))
    observation = F.struct(
        F.unix_micros("window_start").alias("times"),
        scale_to_baseline("activity"),
        scale_to_baseline("spread"),
        trend.alias("trend"),
    )
    return (
        features_df.join(prepare_lookup_side(baselines_df), "product_id")
        .groupBy("product_id", candle_day())
        .agg(F.sort_array(F.collect_list(observation)).alias("points"))
        .select("product_id", *[f"points.{name}" for name in ("times", *_FEATURES)])
    )
