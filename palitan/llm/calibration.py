"""Calibrate classifier margins into probabilities with Platt scaling (Platt, 1999)."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, count, exp

# Bins are 1 / 1,000 wide on an asinh scale, so a few thousand bins cover all margins.
_BINS_PER_UNIT = 1000
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Sigmoid:
    """Maps a margin to the probability ``1 / (1 + exp(-(slope * margin + intercept)))``."""

    slope: float = 0.0
    intercept: float = 0.0

    def __call__(self, margin: Column) -> Column:
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))


def fit_sigmoid(examples: DataFrame) -> Sigmoid:
    """Fit a sigmoid to held-out rows with a ``margin`` and a boolean ``label``.

    Rows are aggregated into a histogram in Spark. Targets are smoothed so the fit stays finite when
    the classes are separable or one is missing. Empty input gives a constant probability of 0.5.
    """
    bins = (
        examples.groupBy(F.round(asinh("margin") * _BINS_PER_UNIT), "label")
        .agg(F.round(avg("margin"), 9).alias("margin"), count("*").alias("n"))
        .select("margin", "label", "n")
        .collect()
    )
    n_pos, n_neg = (
        sum(n for _, label, n in bins if label is value) for value in (True, False)
    )
    smoothed_targets = {True: (n_pos + 1) / (n_pos + 2), False: 1 / (n_neg + 2)}
    points = sorted((margin, smoothed_targets[label], n) for margin, label, n in bins)

    model = Sigmoid(0.0, math.log((n_pos + 1) / (n_neg + 1)))
    for _ in range(_NEWTON_STEPS):
        updated = _newton_step(model, points)
        if updated == model:
            break
        model = updated
    return model


def _newton_step(model: Sigmoid, points: list[tuple[float, float, int]]) -> Sigmoid:
    """Take a Newton step with backtracking line search; return ``model`` if no step lowers loss."""
    grad_slope = grad_intercept = hess_cross = 0.0
    hess_slope = hess_intercept = 1e-9
    for margin, target, n in points:
        prob = (1 + math.tanh((model.slope * margin + model.intercept) / 2)) / 2
        residual = n * (prob - target)
        variance = n * prob * (1 - prob)
        grad_slope += residual * margin
        grad_intercept += residual
        hess_slope += variance * margin**2
        hess_cross += variance * margin
        hess_intercept += variance
    determinant = max(hess_slope * hess_intercept - hess_cross**2, 1e-18)
    slope_step = (
        hess_intercept * grad_slope - hess_cross * grad_intercept
    ) / determinant
    intercept_step = (
        hess_slope * grad_intercept - hess_cross * grad_slope
    ) / determinant

    loss = _log_loss(model, points)
    for scale in (0.5**halvings for halvings in range(20)):
        trial = Sigmoid(
            model.slope - scale * slope_step, model.intercept - scale * intercept_step
        )
        if _log_loss(trial, points) < loss - 1e-9:
            return trial
    return model


def _log_loss(model: Sigmoid, points: list[tuple[float, float, int]]) -> float:
    logits = (
        (model.slope * margin + model.intercept, target, n)
        for margin, target, n in points
    )
    return sum(
        n * (max(z, 0) + math.log1p(math.exp(-abs(z))) - t * z) for z, t, n in logits
    )
