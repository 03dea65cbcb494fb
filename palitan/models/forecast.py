"""Mean-reverting AR(1) forecasts of each pair's rate.

With ``x`` as the log rate, the model is ``x[t + 1] = a + b * x[t]``, fitted by least squares over
consecutive days with ``b`` clamped to [0, 1]. It is stored as the mean-reversion speed
``pull = 1 - b`` and ``first_step``, the predicted one-day log return from the last known rate.
Together they give a closed-form forecast for any horizon.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from palitan.functions.dates import date_sql
from palitan.functions.fixed_point import TICKS_PER_UNIT
from palitan.functions.windows import PAIR_DATE_WINDOW, CUMULATIVE_WINDOW
from palitan.operators.lookup import Lookup
from palitan.operators.series import with_previous

HORIZON_DAYS = 30

# Minimum number of day-to-day steps required to fit a model.
MIN_STEPS = 30

# Regression terms to sum over steps, where x is the starting log level and d is the log return.
_MOMENTS = {
    "n": "days",
    "sx": "days * x",
    "sxx": "days * x * x",
    "sd": "d",
    "sxd": "x * d",
}


def fit_models(series: DataFrame, as_of: date) -> DataFrame:
    """Fit one model per pair with enough history. ``series`` must end on ``as_of``."""
    # Forward-filled rows before as_of can be dropped because the next row's day count covers them.
    moments = (
        _steps(series.filter(f"NOT is_filled OR rate_date = {date_sql(as_of)}"))
        .groupBy("currency_pair")
        .agg(
            *(expr(f"sum({term}) AS {name}") for name, term in _MOMENTS.items()),
            expr("max_by(ticks, rate_date) AS ticks"),
            expr("max(origin) AS origin"),
        )
    )
    return _with_model_coefficients(moments).select(
        "currency_pair", "ticks", "pull", "first_step"
    )


def forecast_rates(
    models: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each pair's rate for every day of the horizon."""
    horizons = models.selectExpr(
        "*", f"explode(sequence(1, {horizon_days})) AS days_ahead"
    )
    return horizons.selectExpr(
        "currency_pair",
        f"date_add({date_sql(as_of)}, days_ahead) AS forecast_date",
        "days_ahead",
        f"{_forecast_ticks_sql('days_ahead')} / {TICKS_PER_UNIT} AS forecast_rate",
    )


def forecast_contract_values(
    contracts: DataFrame, models: DataFrame, as_of: date
) -> DataFrame:
    """Forecast the rate, value and margin of each unpaid contract on its due date."""
    unpaid = contracts.filter(f"due_date > {date_sql(as_of)}").selectExpr(
        "*", f"datediff(due_date, {date_sql(as_of)}) AS days_ahead"
    )
    priced = (
        Lookup(models, ["currency_pair"])
        .join(unpaid)
        .selectExpr(
            "*",
            f"{_forecast_ticks_sql('days_ahead')} / {TICKS_PER_UNIT} AS forecast_rate",
        )
    )
    return priced.selectExpr(
        "contract_id",
        "days_ahead",
        "forecast_rate",
        "amount * forecast_rate AS forecast_value",
        "amount * forecast_rate - cost_php AS forecast_margin",
    )


def backtest(series: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Compute each pair's MAPE for past month-end forecasts and for a naive no-change baseline.

    Monthly moments are summed over an expanding window, so all forecast origins are fitted in one
    pass without look-ahead bias.
    """
    month_end_template = "max(IF(rate_date = last_day(rate_date), {0}, NULL)) AS {0}"
    monthly = (
        _steps(
            series.selectExpr(
                "*", f"lead(ticks, {horizon_days}) OVER {PAIR_DATE_WINDOW} AS actual"
            )
        )
        .groupBy("currency_pair", expr("last_day(rate_date) AS month_end"))
        .agg(
            *(expr(f"sum({term}) AS {name}") for name, term in _MOMENTS.items()),
            *(
                expr(month_end_template.format(name))
                for name in ("ticks", "origin", "actual")
            ),
        )
    )
    window = "(PARTITION BY currency_pair ORDER BY month_end)"
    moments = monthly.withColumns(
        {name: expr(f"sum({name}) OVER {window}") for name in _MOMENTS}
    )
    mape_template = "avg(100 * abs({} - actual) / actual)"
    return (
        _with_model_coefficients(moments.filter("actual IS NOT NULL"))
        .groupBy("currency_pair")
        .agg(
            expr("count(*) AS n_origins"),
            expr(
                f"{mape_template.format(_forecast_ticks_sql(horizon_days))} AS model_mape"
            ),
            expr(f"{mape_template.format('ticks')} AS naive_mape"),
        )
    )


def _steps(series: DataFrame) -> DataFrame:
    """Add the ``days`` since the previous row, the previous log level ``x`` and log return ``d``.

    Levels are relative to the pair's first rate, ``origin``. This keeps the sums well conditioned,
    and exactly zero until the rate first changes.
    """
    with_origin = with_previous(series).selectExpr(
        "*", f"first(ticks) OVER {CUMULATIVE_WINDOW} AS origin"
    )
    return with_origin.selectExpr(
        "*",
        "datediff(rate_date, previous_date) AS days",
        "ln(previous_ticks / origin) AS x",
        "ln(ticks / previous_ticks) AS d",
    )


def _with_model_coefficients(moments: DataFrame) -> DataFrame:
    slope_sql = "(sxd - sx * sd / n) / nullif(sxx - sx * sx / n, 0)"
    with_reversion = moments.filter(f"n >= {MIN_STEPS}").selectExpr(
        "*", f"least(1D, greatest(0D, -{slope_sql})) AS pull"
    )
    return with_reversion.selectExpr(
        "*",
        "IF(sxx = 0, 0D, sd / n - pull * (ln(ticks / origin) - sx / n)) AS first_step",
    )


def _forecast_ticks_sql(days_ahead: int | str) -> str:
    """Return a SQL expression for the forecast rate in ticks after ``days_ahead`` days.

    Each step is ``1 - pull`` times the previous one, so the steps form a geometric series.
    """
    geometric_sum_sql = f"""CASE pull WHEN 0 THEN {days_ahead} WHEN 1 THEN 1
                     ELSE -expm1({days_ahead} * log1p(-pull)) / pull END"""
    return f"ticks * exp(first_step * {geometric_sum_sql})"
