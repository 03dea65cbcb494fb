"""Per-contract valuation of export contracts in pesos.

Contracts are skewed toward a few pairs and recent dates, so all rate joins go through
:class:`~palitan.operators.lookup.Lookup`.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palitan.functions.arrays import collect_in_order
from palitan.functions.dates import date_sql, month_start
from palitan.functions.fixed_point import TICKS_PER_UNIT, from_ticks
from palitan.operators.lookup import Lookup

# A block of rate history holds 2^7 days.
_BLOCK_BITS = 7

# Exclusive upper bound on any rate, in pesos.
_RATE_CEILING = 10**8


def round_pesos_sql(amount: str) -> str:
    """Return a SQL expression that rounds an exact amount to centavos."""
    return f"CAST({amount} AS DECIMAL(28, 2))"


class RateHistory:
    """Daily rate series packed into arrays of consecutive days for point and range lookups."""

    def __init__(self, series: DataFrame) -> None:
        block_id = F.expr(f"{_block_id_sql('rate_date')} AS block")
        blocks = series.groupBy("currency_pair", block_id).agg(
            F.expr("min(rate_date) AS block_start"),
            collect_in_order("ticks", "rate_date").alias("block_ticks"),
        )
        self._blocks = Lookup(blocks, ["currency_pair", "block"])

    def with_rate_on(self, df: DataFrame, date_expr: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the rate of each row's pair on ``date_expr``; null if missing."""
        joined = self._blocks.join(
            df.selectExpr("*", f"{_block_id_sql(date_expr)} AS block")
        )
        rate = from_ticks(f"get(block_ticks, datediff({date_expr}, block_start))")
        return joined.select(*df.columns, rate.alias(output_col))

    def with_rates_on(self, df: DataFrame, **date_exprs: str) -> DataFrame:
        """Add one rate column per named date expression. Rows in ``df`` must be distinct.

        Broadcast joins need no shuffle, so they are chained. Otherwise, each row is exploded into
        one row per date, passed through a single shuffle join and aggregated back.
        """
        if self._blocks.is_small:
            for name, date_expr in date_exprs.items():
                df = self.with_rate_on(df, date_expr, name)
            return df
        exploded = df.selectExpr(
            "*", f"posexplode(array({', '.join(date_exprs.values())})) AS (leg, day)"
        )
        rate_exprs = (
            f"max(IF(leg = {i}, found, NULL)) AS {name}"
            for i, name in enumerate(date_exprs)
        )
        priced = self.with_rate_on(exploded, "day", "found")
        return priced.groupBy(df.columns).agg(*map(F.expr, rate_exprs))

    def stretches(self, df: DataFrame, start_date: str, end_date: str) -> DataFrame:
        """Split each row's date range into segments of available rates, one row per block.

        Each segment is a ``ticks`` array of consecutive daily rates starting on ``stretch_start``.
        """
        block_ids = (
            f"explode(sequence({_block_id_sql(start_date)}, {_block_id_sql(end_date)}))"
        )
        exploded = df.filter(f"{start_date} <= {end_date}").selectExpr(
            "*", f"{block_ids} AS block"
        )
        joined = self._blocks.join(exploded, "inner").filter(
            f"block_start <= {end_date}"
        )
        start = f"greatest({start_date}, block_start)"
        offset = f"datediff({start}, block_start)"
        length = f"datediff({end_date}, {start}) + 1"
        return joined.filter(f"{offset} < size(block_ticks)").selectExpr(
            *df.columns,
            f"{start} AS stretch_start",
            f"slice(block_ticks, {offset} + 1, {length}) AS ticks",
        )


def with_current_values(contracts: DataFrame, latest_trend: DataFrame) -> DataFrame:
    """Add each contract's peso values at the rates in its pair's ``latest_trend`` row."""
    rates = latest_trend.selectExpr(
        "currency_pair", "rate", "avg_30d", "ytd_low", "ytd_high"
    )
    priced = Lookup(rates, ["currency_pair"]).join(contracts)
    return priced.selectExpr(
        *contracts.columns,
        f"{round_pesos_sql('amount * rate')} AS value_now",
        f"{round_pesos_sql('amount * avg_30d')} AS value_at_avg_30d",
        f"{round_pesos_sql('amount * ytd_low')} AS value_at_ytd_low",
        f"{round_pesos_sql('amount * ytd_high')} AS value_at_ytd_high",
        f"{round_pesos_sql('amount * (rate - avg_30d)')} AS diff_vs_avg",
        f"{round_pesos_sql('amount * (ytd_high - ytd_low)')} AS year_swing",
    )


def compute_historical_values(
    contracts: DataFrame, history: RateHistory, as_of: date
) -> DataFrame:
    """Value each contract at its signing-date and due-date rates and compute the FX gain.

    A contract that is not yet due is valued at the rate on ``as_of``.
    """
    terms = contracts.select(
        "contract_id", "currency_pair", "amount", "signed_date", "due_date"
    )
    priced = history.with_rates_on(
        terms, signed_rate="signed_date", due_rate=_capped_due_date_sql(as_of)
    )
    return priced.selectExpr(
        "contract_id",
        "signed_rate",
        "due_rate",
        f"{round_pesos_sql('amount * signed_rate')} AS signed_value",
        f"{round_pesos_sql('amount * due_rate')} AS due_value",
        f"{round_pesos_sql('amount * (due_rate - signed_rate)')} AS fx_gain",
    )


def aggregate_monthly_bookings(contracts: DataFrame, history: RateHistory) -> DataFrame:
    """Sum contract values at signing-date rates per pair and month. Supports streaming input."""
    valid_contracts = contracts.filter(
        "currency_pair IS NOT NULL AND signed_date IS NOT NULL"
    )
    priced = history.with_rate_on(valid_contracts, "signed_date", "rate")
    return priced.groupBy("currency_pair", month_start("signed_date")).agg(
        F.expr("count(*) AS n_contracts"),
        F.expr("count_if(amount IS NULL OR rate IS NULL) AS n_unpriced"),
        F.expr(f"sum({round_pesos_sql('amount * rate')}) AS booked_php"),
    )


def compute_monthly_revaluation(
    contracts: DataFrame, series: DataFrame, as_of: date
) -> DataFrame:
    """Compute opening and closing balances and FX gains per exporter and month.

    A contract's entry rate for a month is the previous close or its signing-date rate. Its exit
    rate is its due-date rate, which realises the gain, or the month's close. The month containing
    ``as_of`` closes on that date. Contracts with a null required field or no signing-date rate
    are excluded.
    """
    month_window = "(PARTITION BY currency_pair ORDER BY month)"
    monthly_rates = (
        series.groupBy("currency_pair", month_start("rate_date"))
        .agg(
            F.expr("min(rate_date) AS first_day"),
            F.expr("max(rate_date) AS close"),
            collect_in_order("ticks", "rate_date").alias("ticks"),
        )
        .selectExpr(
            "*",
            f"min(first_day) OVER {month_window} AS series_start",
            f"lag(element_at(ticks, -1)) OVER {month_window} AS opening_ticks",
        )
    )
    end_date = _capped_due_date_sql(as_of)
    max_age_months = (
        f"int(months_between(trunc({end_date}, 'month'), trunc(signed_date, 'month')))"
    )
    contract_months = (
        contracts.filter("exporter_id IS NOT NULL AND amount IS NOT NULL")
        .filter(f"signed_date <= {end_date}")
        .selectExpr("*", f"explode(sequence(0, {max_age_months})) AS age")
        .selectExpr("*", "add_months(trunc(signed_date, 'month'), age) AS month")
    )
    entry_ticks = (
        "IF(age = 0, get(ticks, datediff(signed_date, first_day)), opening_ticks)"
    )
    exit_ticks = "get(ticks, datediff(least(due_date, close), first_day))"
    valued = (
        Lookup(monthly_rates, ["currency_pair", "month"])
        .join(contract_months, "inner")
        .filter("signed_date >= series_start")
        .withColumns(
            {"rate_in": from_ticks(entry_ticks), "rate_out": from_ticks(exit_ticks)}
        )
        .selectExpr(
            "exporter_id",
            "month",
            "age",
            "due_date <= close AS is_settled",
            f"{round_pesos_sql('amount * rate_in')} AS value_in",
            f"{round_pesos_sql('amount * rate_out')} AS value_out",
        )
    )
    sum_exprs = {
        "opening_php": "IF(age > 0, value_in, 0)",
        "booked_php": "IF(age = 0, value_in, 0)",
        "settled_php": "IF(is_settled, value_out, 0)",
        "closing_php": "IF(is_settled, 0, value_out)",
        "realised_gain": "IF(is_settled, value_out - value_in, 0)",
        "unrealised_gain": "IF(is_settled, 0, value_out - value_in)",
    }
    return valued.groupBy("exporter_id", "month").agg(
        F.expr("count(*) AS n_contracts"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
    )


def compute_margin_erosion(
    contracts: DataFrame, history: RateHistory, as_of: date
) -> DataFrame:
    """Compute each contract's worst margin and loss-making days while it was open.

    Contracts are joined to rate segments rather than daily rows. A segment's min and max are
    enough to classify all of its days, unless the rate crosses break-even within the segment.
    """
    # ``side`` is the sign of the amount; a day is loss-making when side * ticks < break_even.
    cost_ticks = f"cost_php * {TICKS_PER_UNIT}"
    with_break_even = contracts.filter(
        "amount IS NOT NULL AND cost_php IS NOT NULL"
    ).selectExpr(
        "*",
        "CAST(signum(amount) AS BIGINT) AS side",
        f"""IF(abs(cost_php) >= abs(amount) * {_RATE_CEILING},
               CAST(signum(cost_php) AS BIGINT) * {_RATE_CEILING * TICKS_PER_UNIT},
               {cost_ticks} div abs(amount) + IF({cost_ticks} % abs(amount) > 0, 1, 0)) AS break_even""",
    )
    segments = history.stretches(
        with_break_even, "signed_date", _capped_due_date_sql(as_of)
    ).selectExpr(
        "*",
        """CASE side WHEN 1 THEN array_min(ticks) WHEN -1 THEN array_max(ticks)
                ELSE ticks[0] END AS worst""",
        "IF(side = 1, array_max(ticks), array_min(ticks)) AS best",
    )
    with_losses = segments.selectExpr(
        "*",
        """CASE WHEN side * worst >= break_even THEN array()
                WHEN side * best < break_even THEN ticks
                ELSE filter(ticks, day -> side * day < break_even) END AS losing""",
    )
    totals = with_losses.groupBy("contract_id", "amount", "cost_php").agg(
        F.expr("sum(size(ticks)) AS n_days"),
        F.expr(
            f"min(struct(side * worst, {_first_date_at_rate_sql('worst')} AS day, worst)) AS low"
        ),
        F.expr("sum(size(losing)) AS loss_days"),
        F.expr(f"min({_first_date_at_rate_sql('get(losing, 0)')}) AS first_loss_date"),
    )
    return totals.withColumn("worst_rate", from_ticks("low.worst")).selectExpr(
        "contract_id",
        "n_days",
        f"{round_pesos_sql('amount * worst_rate - cost_php')} AS worst_margin",
        "low.day AS worst_date",
        "loss_days",
        "first_loss_date",
    )


def _block_id_sql(date_expr: str) -> str:
    return f"shiftright(unix_date({date_expr}), {_BLOCK_BITS})"


def _capped_due_date_sql(as_of: date) -> str:
    return f"IF(due_date > {date_sql(as_of)}, {date_sql(as_of)}, due_date)"


def _first_date_at_rate_sql(rate_ticks: str) -> str:
    return (
        f"date_add(stretch_start, CAST(array_position(ticks, {rate_ticks}) AS INT) - 1)"
    )
