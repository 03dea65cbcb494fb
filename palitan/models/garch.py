"""GARCH(1,1) with variance targeting, fitted to each pair by maximum likelihood.

Normalised by the mean squared return, the conditional variance is ``1 + alpha * shock_sum``. The
discounted sum of past shocks depends only on ``beta``, so the grid search computes it once per
``beta`` and reuses it for every ``alpha``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

MIN_RETURNS = 100
MAX_PERSISTENCE = 0.99
GRID_STEP = 0.02

_REFINEMENTS = 3
_SCHEMA = (
    "currency_pair string, n_returns bigint, alpha double, beta double, log_likelihood double,"
    " next_vol double"
)


def fit_garch_volatility(quotes: DataFrame) -> DataFrame:
    """Fit GARCH(1,1) to each pair with enough returns and forecast its next quote's volatility."""
    daily_ticks = quotes.selectExpr(
        "currency_pair", "unix_date(rate_date) AS day", "ticks"
    )
    return daily_ticks.groupBy("currency_pair").applyInPandas(_fit_pair, _SCHEMA)


def _fit_pair(pair: pd.DataFrame) -> pd.DataFrame:
    ticks = pair.sort_values("day")["ticks"].to_numpy()
    squared_returns = np.log(ticks[1:] / ticks[:-1]) ** 2
    if len(squared_returns) < MIN_RETURNS or not squared_returns.any():
        return pd.DataFrame()
    target_variance = squared_returns.mean()
    scaled_sq = squared_returns / target_variance
    cost, alpha, beta = _grid_search(scaled_sq)
    last_shock_sum = _discounted_shock_sums(scaled_sq, np.array([beta]))[0, -1]
    return pd.DataFrame(
        {
            "currency_pair": pair["currency_pair"].iloc[:1],
            "n_returns": len(squared_returns),
            "alpha": alpha,
            "beta": beta,
            "log_likelihood": -0.5
            * (cost + len(squared_returns) * np.log(target_variance)),
            "next_vol": np.sqrt(target_variance * (1 + alpha * last_shock_sum)),
        }
    )


def _grid_search(scaled_sq: np.ndarray) -> tuple[float, float, float]:
    """Return the best ``(cost, alpha, beta)`` for the normalised squared returns ``scaled_sq``.

    The likelihood can have several local maxima, so the full grid is searched before refining.
    """
    step = GRID_STEP
    grid = np.arange(0, MAX_PERSISTENCE, step)
    best = _minimize_on_grid(scaled_sq, grid, grid)
    for _ in range(_REFINEMENTS):
        step /= 4
        offsets = np.arange(-3, 4) * step
        best = _minimize_on_grid(scaled_sq, best[1] + offsets, best[2] + offsets)
    return best


def _minimize_on_grid(
    scaled_sq: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float]:
    """Return ``(cost, alpha, beta)`` for the feasible grid point with the lowest cost."""
    best = (np.inf, 0.0, 0.0)
    betas = betas[(betas >= 0) & (betas <= MAX_PERSISTENCE)]
    for beta, shock_sums in zip(betas, _discounted_shock_sums(scaled_sq, betas)):
        feasible_alphas = alphas[(alphas >= 0) & (alphas + beta <= MAX_PERSISTENCE)]
        if len(feasible_alphas):
            costs = _compute_costs(scaled_sq, feasible_alphas, shock_sums[:-1])
            best = min(best, (costs.min(), feasible_alphas[costs.argmin()], beta))
    return best


def _compute_costs(
    scaled_sq: np.ndarray, alphas: np.ndarray, shock_sums: np.ndarray
) -> np.ndarray:
    """Sum ``ln(v) + r^2 / v`` over all returns for each alpha."""
    variances = np.outer(alphas, shock_sums)
    variances += 1
    # Logarithms are slow, so take one per product of 24 variances (few enough to avoid overflow).
    products = np.multiply.reduceat(
        variances, np.arange(0, len(shock_sums), 24), axis=1
    )
    return np.log(products).sum(axis=1) + np.divide(
        scaled_sq, variances, out=variances
    ).sum(axis=1)


def _discounted_shock_sums(scaled_sq: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Compute each beta's discounted sum of past shocks at every return and after the last one."""
    shock_sums = np.zeros((len(betas), len(scaled_sq) + 1))
    shock_sums[:, 1:] = scaled_sq - 1
    lag = 1
    while lag < len(scaled_sq):
        shock_sums[:, lag:] += betas[:, None] ** lag * shock_sums[:, :-lag]
        lag *= 2
    return shock_sums
