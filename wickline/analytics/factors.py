"""Market factors from principal component analysis (PCA) of minute returns.

Let Z be the minutes-by-products matrix of standardised returns, with missing returns set to 0.
The factors are the leading eigenvectors of the Gram matrix C = Z'Z.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.logic import dot
from wickline.operators.joins import prepare_lookup_side
from wickline.operators.minutes import minute_returns
from wickline.schemas import DOUBLE, INT, STRING, build_schema
from wickline.sinks.folders import create_empty_df
from wickline.storage import materialize

_FACTORS_SCHEMA = build_schema(
    product_id=STRING, factor_no=INT, loading=DOUBLE, explained_share=DOUBLE
)
_OVERSAMPLING_VECTORS = 9
# Convergence threshold for the residual norm ||Cv - lambda * v||, relative to the largest eigenvalue.
_TOLERANCE = 5e-4
_MAX_PASSES = 1000


def market_factors(
    candles: DataFrame, num_factors: int = 3, min_returns: int = 20
) -> DataFrame:
    """Compute product loadings and explained variance ratios for the top `num_factors` factors.

    C is never built explicitly. Its eigenvectors are found by subspace iteration for any input size.
    """
    log_return = F.col("log_return")
    returns = materialize(minute_returns(candles))
    product_stats = materialize(
        returns.groupBy("product_id")
        .agg(
            F.count("*").alias("n"),
            F.avg(log_return).alias("mean"),
            F.when(
                F.min(log_return) < F.max(log_return), F.stddev_pop(log_return)
            ).alias("deviation"),
        )
        .filter((F.col("n") >= min_returns) & (F.col("deviation") > 0))
    )
    num_products, trace = product_stats.agg(F.count("*"), F.sum("n")).first()
    z_scores = returns.join(prepare_lookup_side(product_stats), "product_id").select(
        "product_id",
        "window_start",
        ((log_return - F.col("mean")) / F.col("deviation")).alias("z"),
    )
    if not num_products:
        return create_empty_df(candles.sparkSession, _FACTORS_SCHEMA)
    dim = min(num_factors + _OVERSAMPLING_VECTORS, num_products)
    return _leading_eigenvectors(
        materialize(z_scores), product_stats, min(num_factors, num_products), dim, trace
    )


def _leading_eigenvectors(
    z_scores: DataFrame, products: DataFrame, num_factors: int, dim: int, trace: float
) -> DataFrame:
    """Run subspace iteration with V and W = CV kept distributed, collecting only inner products."""
    v, w = ([f"{prefix}{i}" for i in range(dim)] for prefix in "vw")
    basis = products.select(
        "product_id",
        *[(F.xxhash64("product_id", F.lit(name)) / 2.0**63).alias(name) for name in v],
    )
    for _ in range(_MAX_PASSES):
        basis = prepare_lookup_side(basis)
        image = _multiply_by_gram(z_scores, basis, v).toDF("product_id", *w)
        joined = materialize(image.join(basis, "product_id"))
        inner_products, sums = _inner_products(joined, [*v, *w])

        # Rayleigh-Ritz: the best eigenvector approximations within the span of V are V @ coeffs.
        whitening = np.linalg.inv(np.linalg.cholesky(inner_products[:dim, :dim])).T
        eigenvalues, rotation = _eigen_descending(
            whitening.T @ inner_products[:dim, dim:] @ whitening
        )
        coeffs = whitening @ rotation
        residuals = np.vstack([-coeffs * eigenvalues, coeffs])[:, :num_factors]
        if (
            np.diag(residuals.T @ inner_products @ residuals).max()
            <= (_TOLERANCE * eigenvalues[0]) ** 2
        ):
            break
        # Iterate on C + shift: centring the unwanted eigenvalues on 0 speeds up convergence,
        # and the small positive term keeps the basis linearly independent even if C has low rank.
        shift = _TOLERANCE * eigenvalues[0] - eigenvalues[-1] / 2
        update = np.vstack([shift * coeffs, coeffs]) / (eigenvalues + shift)
        basis = joined.select(
            "product_id", *_linear_combinations([*v, *w], update)
        ).toDF("product_id", *v)
    else:
        raise ArithmeticError(f"the factors did not settle in {_MAX_PASSES} passes")

    signed_coeffs = coeffs[:, :num_factors] * np.where(
        sums[:dim] @ coeffs[:, :num_factors] < 0, -1, 1
    )
    factors = [
        F.struct(
            F.lit(i + 1).alias("factor_no"),
            loading.alias("loading"),
            F.lit(float(eigenvalues[i] / trace)).alias("explained_share"),
        )
        for i, loading in enumerate(_linear_combinations(v, signed_coeffs))
    ]
    return joined.select("product_id", F.inline(F.array(*factors)))


def _multiply_by_gram(
    z_scores: DataFrame, basis: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute Z'(ZV) using two joins, each followed by a sum aggregation."""
    dot_products = [F.sum(F.col("z") * F.col(name)).alias(name) for name in columns]
    by_minute = (
        z_scores.join(basis, "product_id").groupBy("window_start").agg(*dot_products)
    )
    return (
        z_scores.join(prepare_lookup_side(by_minute), "window_start")
        .groupBy("product_id")
        .agg(*dot_products)
    )


def _inner_products(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise inner products of `columns` and the sum of each column."""
    sums = (
        df.select(*columns, F.posexplode(F.array(*columns)).alias("index", "value"))
        .groupBy("index")
        .agg(F.sum("value"), *[F.sum(F.col("value") * F.col(name)) for name in columns])
        .collect()
    )
    matrix = np.array(sorted(sums))
    return matrix[:, 2:], matrix[:, 1]


def _linear_combinations(columns: Sequence[str], weights: np.ndarray) -> list[Column]:
    return [dot(columns, column_weights) for column_weights in weights.T]


def _eigen_descending(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return np.maximum(eigenvalues[::-1], 0), eigenvectors[:, ::-1]
