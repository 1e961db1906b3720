"""Extract the main common factors of daily returns using PCA, with one dimension per day."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapehouse.functions import array_literal
from tapehouse.functions.statistics import clamp
from tapehouse.market.prices import MAX_MOVE, returns_with_min_history
from tapehouse.operators.vectors import daily_vectors, weighted_vector_sums
from tapehouse.sources.tables import read_table
from tapehouse.workspace import register_module_by_value

register_module_by_value(__name__)

# Relative and absolute eigenvalue thresholds below which a factor is floating-point noise.
_NOISE_SHARE, _NOISE_FLOOR = 1e-13, 1e-24
_MATRIX_ROW = "row int, vector array<double>"


def _partial_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield the rows of a partition's Gram matrix, with the sum of its vectors as the last row."""
    moments = None
    for batch in batches:
        vectors = np.stack(batch["vector"])
        batch_moments = np.vstack([vectors.T @ vectors, vectors.sum(axis=0)])
        moments = batch_moments if moments is None else moments + batch_moments
    if moments is not None:
        yield pd.DataFrame({"row": range(len(moments)), "vector": list(moments)})


def _compute_principal_axes(
    vectors: DataFrame, num_days: int, k: int
) -> tuple[list, list]:
    """Return the top ``k`` unit-length principal axes and their explained variance ratios.

    Each axis is oriented so that its loadings have a non-negative sum. Only a days-by-days matrix
    is collected to the driver, regardless of the number of tickers.
    """
    if num_days == 0:
        return [], []
    partial_moments = vectors.select("vector").mapInPandas(
        _partial_moments, _MATRIX_ROW
    )
    rows = weighted_vector_sums(
        partial_moments, ["row"], "vector", F.lit(1.0), num_days
    ).collect()
    moments = np.array([vector for _, vector in sorted(rows)])
    gram_matrix = moments[:-1]
    vector_sum = moments[-1]
    eigenvalues, axes = np.linalg.eigh(gram_matrix)
    trace = np.trace(gram_matrix)
    top_indices = np.argsort(-eigenvalues)[:k]
    top_indices = top_indices[
        eigenvalues[top_indices] > max(trace * _NOISE_SHARE, _NOISE_FLOOR)
    ]
    oriented_axes = axes[:, top_indices] * np.where(
        vector_sum @ axes[:, top_indices] < 0, -1, 1
    )
    return oriented_axes.T.tolist(), (eigenvalues[top_indices] / trace).tolist()


def _inner_product(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def factor_loadings(
    prices: DataFrame, num_factors: int = 3, min_returns: int = 20
) -> DataFrame:
    """Compute each ticker's factor loadings and each factor's explained variance ratio.

    A ticker's vector holds its clamped, mean-centred returns, with missing days filled with 0.
    """
    clamped_return = clamp("daily_return", MAX_MOVE)
    centred = returns_with_min_history(prices, min_returns).withColumn(
        "excess",
        clamped_return - F.avg(clamped_return).over(Window.partitionBy("ticker")),
    )
    sparse_vectors, num_days = daily_vectors(centred, "ticker", "excess")
    zero_filled = F.transform("vector", lambda x: F.coalesce(x, F.lit(0.0)))
    vectors = sparse_vectors.withColumn("vector", zero_filled)
    axes, variance_ratios = _compute_principal_axes(vectors, num_days, num_factors)
    exploded_axes = F.posexplode(array_literal(axes, "array<double>")).alias(
        "position", "axis"
    )
    return vectors.select("*", exploded_axes).select(
        "ticker",
        (F.col("position") + 1).alias("factor"),
        _inner_product("vector", "axis").alias("loading"),
        array_literal(variance_ratios, "double")[F.col("position")].alias("explained"),
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three main common factors of daily returns and each ticker's exposure.

    The first factor usually represents the overall market, and the others groups of tickers.
    """
    return factor_loadings(read_table(spark, data_dir, "stock_prices"))
