"""URL filtering: rules label the URLs they match, and a model trained on those classifies the rest.

One character-level language model is trained on accepted URLs and another on rejected URLs. A URL's
score is its per-character log-likelihood ratio, which is calibrated to a rejection probability by
Platt scaling on held-out URLs. The models retain every observed n-gram, so they grow with the
corpus and are stored as Spark tables.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm import arrays
from wickline.llm.batches import (
    array_function,
    chunk_rows,
    temp_column_name,
    with_struct_fields,
)
from wickline.llm.logistic import SparseMatrix, fit_logistic
from wickline.llm.urls import UrlRule, extract_host, longest_matching_rule, extract_path
from wickline.session import configure_session
from wickline.storage import scratch_tables, stored

# The models operate on UTF-8 bytes. These start and end sentinels never occur in valid UTF-8.
_BEFORE, _AFTER = 0xFE, 0xFF
_MAX_ORDER = 6
_HELD_OUT_EVERY = 5
_SCORE_DECIMALS = 2
# Weight of the uniform noise mixed into each model, so a character rare in both favours neither.
_NOISE = 0.1
_CLASSES = ("accepted", "rejected")
# Decimal sums are exact, so scores do not depend on aggregation order.
_TERM_TYPE = "decimal(17, 15)"


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    url_col: str = "url",
    block_threshold: float = 0.5,
    **train_kwargs,
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule`, `log_ratio`, `block_probability`, `verdict`.

    The verdict (allow or block) comes from the matching rule. If no rule matches, the URL is
    blocked when its probability exceeds `block_threshold`. `train_kwargs` are passed to
    `train_url_model`. Existing columns with the same names are replaced.

    A URL that is null or has no `://` gets an empty host and path. Nulls are scored as empty
    strings, and long URLs are not truncated. Duplicate rows each count in training and get
    identical results. If the rules block nothing, neither does the model. Empty input produces no
    rows.
    """
    url = F.col(url_col)
    labelled = with_struct_fields(
        pages,
        F.struct(extract_host(url).alias("host"), extract_path(url).alias("path")),
    )
    labelled = with_struct_fields(
        labelled, longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    model = train_url_model(
        labelled.select(url, F.col("verdict") == "block"), **train_kwargs
    )
    scored = model.score(labelled, url_col)
    prediction = F.when(
        F.col("block_probability") > block_threshold, "block"
    ).otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", prediction))


@dataclass(frozen=True)
class UrlModel:
    """Two variable-order Markov models with Witten-Bell smoothing, plus calibration parameters.

    `counts` holds the frequency of each `gram` in `accepted` and `rejected` URLs.
    """

    order: int
    counts: DataFrame
    min_share: float
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, df: DataFrame, url_col: str = "url") -> DataFrame:
        """Add `log_ratio` and `block_probability`, replacing any columns with those names."""
        url = F.coalesce(url_col, F.lit(""))
        join_key = temp_column_name()
        ratio_col = temp_column_name()
        with scratch_tables(configure_session(df.sparkSession)) as materialize:
            ratios = stored(self._log_ratios(df.select(url.alias("url")), materialize))
        joined = df.join(
            ratios.toDF(join_key, ratio_col).hint("merge"),
            url == F.col(join_key),
            "left",
        )
        prob = 1 / (1 + F.exp(-(self.slope * F.col(ratio_col) + self.intercept)))
        scores = F.struct(
            F.col(ratio_col).alias("log_ratio"), prob.alias("block_probability")
        )
        return with_struct_fields(joined, scores).drop(join_key, ratio_col)

    def log_probs(
        self, grams: DataFrame, materialize: Callable[[DataFrame], DataFrame] = stored
    ) -> DataFrame:
        """Return each distinct full-order `gram`, its count (`uses`) and per-class log-probability.

        P(c | context) = direct + backoff * P(c | context without its first byte). Orders are
        joined one at a time, which limits each join key to 256 rows.
        """
        weights = materialize(self._weights(grams))
        probs = grams.sparkSession.range(1, 2, numPartitions=1).toDF("gram")
        probs = probs.withColumns(dict.fromkeys(_CLASSES, F.lit(1 / 256)))
        for length in range(1, self.order + 2):
            lower_order = probs.select(F.col("gram").alias("shorter"), *_CLASSES)
            current_order = weights.where(F.shiftright("gram", 8 * length) == 1)
            current_order = current_order.withColumn(
                "shorter", _gram_suffix(length - 1)
            ).join(lower_order, "shorter")
            interpolated = [
                F.expr(f"{c}_direct + {c}_backoff * {c}").alias(c) for c in _CLASSES
            ]
            probs = current_order.select("gram", "uses", *interpolated)
        smoothed_log_probs = {
            c: F.log((1 - _NOISE) * F.col(c) + _NOISE / 256) for c in _CLASSES
        }
        return probs.withColumns(smoothed_log_probs)

    def _weights(self, grams: DataFrame) -> DataFrame:
        """Compute per-class direct and backoff weights for every suffix of the n-grams.

        Each context's window partition has at most 256 rows.
        """
        suffixes = F.explode(
            F.array(*map(_gram_suffix, range(1, self.order + 2)))
        ).alias("gram")
        suffix_counts = (
            grams.groupBy("gram")
            .agg(F.count("*").alias("uses"))
            .select(suffixes, "uses")
        )
        df = suffix_counts.unionByName(self.counts, allowMissingColumns=True).fillna(0)
        df = df.groupBy("gram").agg(*[F.sum(c).alias(c) for c in ("uses", *_CLASSES)])
        context_window = Window.partitionBy("context")
        weights = []
        for name in _CLASSES:
            n_distinct = F.count_if(F.col(name) > 0).over(context_window)
            total = F.sum(name).over(context_window) + n_distinct
            weights += [
                F.coalesce(F.try_divide(name, total), F.lit(0.0)).alias(
                    f"{name}_direct"
                ),
                F.coalesce(F.try_divide(n_distinct, total), F.lit(1.0)).alias(
                    f"{name}_backoff"
                ),
            ]
        df = df.withColumn("context", F.shiftright("gram", 8))
        return df.select("gram", "uses", *weights).where("uses > 0")

    def _log_ratios(
        self, urls: DataFrame, materialize: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute `log_ratio` for each distinct `url`. Only rare n-grams need a shuffle join."""
        urls = materialize(
            urls.distinct().withColumn("id", F.monotonically_increasing_id())
        )
        gram_array = array_function(partial(_gram_lists, self.order), "array<long>")(
            "url"
        )
        grams = urls.select("id", F.explode_outer(gram_array).alias("gram"))
        term = (F.col("rejected") - F.col("accepted")).cast(_TERM_TYPE).alias("term")
        terms = materialize(
            self.log_probs(grams, materialize).select("gram", "uses", term)
        )
        frequent, rare = split_by_share(terms, self.min_share)
        unmatched = grams.join(F.broadcast(frequent), "gram", "left_anti")
        matched = grams.join(F.broadcast(frequent), "gram")
        matched = matched.unionByName(unmatched.join(rare.hint("merge"), "gram"))
        mean = (F.sum("term").cast("double") / F.count("*")).alias("log_ratio")
        ratios = matched.groupBy("id").agg(mean)
        return urls.join(ratios.hint("merge"), "id").select("url", "log_ratio")


def train_url_model(
    labelled: DataFrame, order: int = 5, min_share: float = 1e-5
) -> UrlModel:
    """Fit a model on (url, rejected) rows, skipping those with a null label.

    `order` is the maximum context length. During scoring, n-grams that make up at least `min_share`
    of the input use a broadcast join and the rest a sort-merge join, so `min_share` never affects
    results. Calibration scores a held-out fifth of the URLs with models fitted on the remainder.
    """
    if not 0 <= order <= _MAX_ORDER or min_share <= 0:
        raise ValueError(
            f"order must be between 0 and {_MAX_ORDER}, and min_share above 0"
        )
    configure_session(labelled.sparkSession)
    labelled = labelled.toDF("url", "rejected").dropna(subset="rejected")
    labelled = labelled.withColumn("held_out", F.xxhash64("url") % _HELD_OUT_EVERY == 0)
    counts = labelled.mapInArrow(
        partial(_count_grams, order),
        "rejected boolean, gram long, n_all long, n_fit long",
    )
    totals = [F.sum(name).alias(name) for name in ("n_all", "n_fit")]
    counts = stored(counts.groupBy("rejected", "gram").agg(*totals))
    base_model = UrlModel(order, _counts_by_class(counts, "n_fit"), min_share)
    scored = base_model.score(labelled.where("held_out"))
    score_bin = F.round("log_ratio", _SCORE_DECIMALS)
    histogram = scored.groupBy(score_bin, "rejected").count().collect()
    slope, intercept = _platt_scaling(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return replace(
        base_model,
        counts=_counts_by_class(counts, "n_all"),
        slope=slope,
        intercept=intercept,
    )


def split_by_share(df: DataFrame, min_share: float) -> tuple[DataFrame, DataFrame]:
    """Split into rows with at least `min_share` of total `uses`, and the remaining rows.

    The first DataFrame has at most 1 / `min_share` rows.
    """
    is_frequent = F.col("uses") >= min_share * (df.agg(F.sum("uses")).first()[0] or 0)
    return df.where(is_frequent), df.where(~is_frequent)


def character_grams(urls: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the packed n-grams for each order, and each URL's offset into them.

    Each byte or end sentinel is packed into an integer with its context, prefixed by a 1 bit.
    """
    data, offsets = arrays.text_bytes(urls)
    symbols = np.insert(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets[1:], _AFTER
    )
    offsets = offsets + np.arange(len(offsets))
    packed = np.zeros(len(symbols), np.int64)
    grams = []
    for lag in range(order + 1):
        packed |= symbols.astype(np.int64) << 8 * lag
        grams.append(packed | 1 << 8 * (lag + 1))
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = _BEFORE
    return grams, offsets


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for urls in (batch[rows] for batch in batches for rows in chunk_rows(batch["url"])):
        grams_by_order, offsets = character_grams(urls["url"], order)
        rejected = np.repeat(urls["rejected"], np.diff(offsets))
        held_out = np.repeat(urls["held_out"], np.diff(offsets))
        for grams in grams_by_order:
            codes, keys = pd.factorize(grams << 1 | rejected)
            n_all, n_fit = (
                np.bincount(c, minlength=len(keys)) for c in (codes, codes[~held_out])
            )
            yield pa.record_batch(
                {
                    "rejected": keys & 1 > 0,
                    "gram": keys >> 1,
                    "n_all": n_all,
                    "n_fit": n_fit,
                }
            )


def _gram_lists(order: int, urls: pa.Array) -> pa.ListArray:
    grams_by_order, offsets = character_grams(urls, order)
    return arrays.list_array(grams_by_order[-1], offsets)


def _gram_suffix(length: int) -> Column:
    """Return the last `length` bytes of `gram`, prefixed by a 1 bit."""
    return F.col("gram").bitwiseAND((1 << 8 * length) - 1).bitwiseOR(1 << 8 * length)


def _counts_by_class(counts: DataFrame, count_col: str) -> DataFrame:
    class_conditions = zip(_CLASSES, (~F.col("rejected"), F.col("rejected")))
    columns = [
        F.when(condition, F.col(count_col)).otherwise(0).alias(name)
        for name, condition in class_conditions
    ]
    return counts.select("gram", *columns)


def _platt_scaling(
    scores: np.ndarray, rejected: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit slope and intercept, using Platt's smoothed targets to avoid overfitting on few URLs."""
    n_rejected = counts @ rejected
    n_accepted = counts @ (1 - rejected)
    if not (n_rejected and n_accepted):
        return [0.0, float(np.log((n_rejected + 1) / (n_accepted + 2)))]
    targets = np.where(
        rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    dense = np.column_stack([scores, np.ones(len(scores))])
    features = SparseMatrix(
        *np.indices(dense.shape).reshape(2, -1), dense.ravel(), dense.shape
    )
    return fit_logistic(features, targets, counts, ridge=1e-3).tolist()
