"""Estimate each non-anchor currency's implied weights on a basket of anchor currencies."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pandas_udf, when

from palitan.defaults import HOME_CURRENCY
from palitan.operators.series import compute_log_returns

ANCHOR_CURRENCIES = ("USD", "EUR", "JPY", "GBP")
MIN_DAYS = 30

# Anchors count as collinear when their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


def fit_basket_weights(
    quotes: DataFrame, anchors: Sequence[str] = ANCHOR_CURRENCIES
) -> DataFrame:
    """Regress each pair's one-day log returns on the anchors' returns, with an intercept.

    Spark aggregates each pair to means and covariances; NumPy only solves the small system of
    normal equations. All estimates are null when the solution is not unique.
    """
    anchor_pairs = [f"{code}/{HOME_CURRENCY}" for code in anchors]
    pair_col = col("currency_pair")
    is_anchor = col("currency_pair").isin(anchor_pairs)
    feature_cols = [f"x{i}" for i in range(len(anchors))]
    returns = compute_log_returns(quotes).where(
        "datediff(rate_date, previous_date) = 1"
    )
    pivot_exprs = (
        F.max(when(pair_col == anchor, col("log_return"))).alias(name)
        for anchor, name in zip(anchor_pairs, feature_cols)
    )
    anchor_returns = (
        returns.where(is_anchor).groupBy("rate_date").agg(*pivot_exprs).dropna()
    )
    variables = [*feature_cols, "log_return"]
    covariances = (
        f"covar_pop({a}, {b})" for i, a in enumerate(variables) for b in variables[i:]
    )
    # Anchor returns have one row per day, so they are small enough to broadcast.
    moments = (
        returns.where(~is_anchor)
        .join(broadcast(anchor_returns), "rate_date")
        .groupBy("currency_pair")
        .agg(
            expr("count(*) AS n_days"),
            expr(f"array({', '.join(f'avg({name})' for name in variables)}) AS means"),
            expr(f"array({', '.join(covariances)}) AS covariances"),
        )
        .where(f"n_days >= {MIN_DAYS}")
    )
    ols_udf = pandas_udf(_solve_ols_batch, "array<double>")
    fitted = moments.withColumn("fit", ols_udf("means", "covariances"))
    fit_cols = [*(f"w_{code.lower()}" for code in anchors), "intercept", "r_squared"]
    return fitted.selectExpr(
        "currency_pair",
        "n_days",
        *(f"get(fit, {i}) AS {name}" for i, name in enumerate(fit_cols)),
    )


def _solve_ols_batch(means: pd.Series, covariances: pd.Series) -> pd.Series:
    return pd.Series(list(map(_solve_ols, means, covariances)), dtype=object)


def _solve_ols(means: np.ndarray, upper_triangle: np.ndarray) -> list[float]:
    """Return the OLS weights, intercept and R-squared.

    The result is empty if an anchor has zero variance or the anchors are collinear. R-squared is
    omitted if the target has zero variance.
    """
    cov_matrix = np.empty((len(means), len(means)))
    rows, columns = np.triu_indices(len(means))
    cov_matrix[rows, columns] = cov_matrix[columns, rows] = upper_triangle
    cov_xx = cov_matrix[:-1, :-1]
    cov_xy = cov_matrix[:-1, -1]
    var_y = cov_matrix[-1, -1]

    stddevs = np.sqrt(cov_xx.diagonal())
    if not stddevs.all():
        return []
    if (
        np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
        < _SINGULARITY_TOLERANCE
    ):
        return []
    weights = np.linalg.solve(cov_xx, cov_xy)
    r_squared = [min(weights @ cov_xy / var_y, 1.0)] if var_y else []
    return [*weights, means[-1] - weights @ means[:-1], *r_squared]
