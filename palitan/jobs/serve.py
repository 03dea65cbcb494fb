"""Read-only dashboard queries over the warehouse tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from palitan.defaults import ALERT_THRESHOLD_PCT, HOME_CURRENCY
from palitan.operators import reports
from palitan.operators.valuation import with_current_values
from palitan.sources.tables import (
    CROSS_RATES,
    MARTS,
    REAL_RATE_MART,
    TREND_MART,
    VOLATILITY_MART,
    Table,
)
from palitan.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Dashboard:
    """Dashboard panels as of the last refresh, for all currency pairs or a single ``pair``.

    ``years`` is the chart's inclusive year range. Pair and date filters are pushed down to the
    Parquet scans. A missing or partially written table fails the entire request.
    """

    warehouse: Warehouse
    years: tuple[int, int]
    threshold_pct: float = ALERT_THRESHOLD_PCT
    pair: str | None = None

    def __post_init__(self) -> None:
        self.warehouse.require_whole(*MARTS, CROSS_RATES)

    def cards(self) -> DataFrame:
        """Return the metric cards, alert banner and ``vol_30d`` for each pair."""
        # Every series is forward-filled to the refresh date, so all have the same latest date.
        latest_date = (
            self.warehouse.read_newest(TREND_MART).agg(F.max("rate_date")).first()[0]
        )
        years = [latest_date.year] if latest_date else []
        trend, volatility = (
            self._read(mart, years).filter(col("rate_date") == latest_date)
            for mart in (TREND_MART, VOLATILITY_MART)
        )
        cards = reports.build_kpi_snapshot(trend, self.threshold_pct)
        return cards.join(
            volatility.select("currency_pair", "vol_30d"), "currency_pair", "left"
        )

    def chart(self, show_real_rate: bool = True) -> DataFrame:
        """Return the rate, moving average, volatility and real rate on a shared date axis."""
        years = range(self.years[0], self.years[1] + 1)
        daily = (self._read(mart, years) for mart in (TREND_MART, VOLATILITY_MART))
        return reports.build_trend_overlay(
            *daily, self._read(REAL_RATE_MART), self.years, show_real_rate
        )

    def board(self) -> DataFrame:
        """Return cross rates for the latest date in the whole table, adding ``currency_pair``."""
        board = reports.latest_cross_rates(self.warehouse.read_newest(CROSS_RATES))
        pair = concat("base_currency", lit(f"/{HOME_CURRENCY}"))
        return self._of_pair(board.withColumn("currency_pair", pair))

    def contract_values(self, contracts: DataFrame) -> DataFrame:
        """Value each contract using the rates from its pair's metric cards."""
        return with_current_values(self._of_pair(contracts), self.cards())

    def overview(self, contracts: DataFrame) -> DataFrame:
        """Summarize all dashboard panels in one row per currency pair."""
        cards = self.cards()
        summaries = (
            self.board().selectExpr("currency_pair", "php_rate AS board_rate"),
            self.chart()
            .groupBy("currency_pair")
            .agg(
                expr("count(*) AS chart_rows"),
                expr("CAST(sum(real_rate) AS DECIMAL(38, 4)) AS chart_real_sum"),
            ),
            with_current_values(self._of_pair(contracts), cards)
            .groupBy("currency_pair")
            .agg(
                expr("count(*) AS n_contracts"),
                *(F.sum(name).alias(name) for name in ("value_now", "year_swing")),
            ),
        )
        overview = cards.drop("rate_date", "direction")
        for summary in summaries:
            overview = overview.join(summary, "currency_pair", "left")
        return overview.fillna(0, ["chart_rows", "n_contracts"])

    def _read(self, mart: Table, years: Collection[int] | None = None) -> DataFrame:
        return self._of_pair(self.warehouse.read(mart, years))

    def _of_pair(self, df: DataFrame) -> DataFrame:
        return df if self.pair is None else df.filter(col("currency_pair") == self.pair)
