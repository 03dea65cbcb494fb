"""Compare every plan that can be expressed in SQL with its DuckDB reference query."""

import pytest

from palitan.plans import (
    alerts,
    alerts_sql,
    audits,
    audits_sql,
    common_sql,
    contracts,
    contracts_sql,
    documents,
    documents_sql,
    loading,
    loading_sql,
    markets,
    markets_sql,
    marts,
    marts_sql,
    modelling,
    modelling_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tests.support.compare import DuckDbRunner, assert_same_rows

SQL_BY_PLAN = {
    documents.scan_landing_folder: documents_sql.DOCUMENT_INVENTORY,
    loading.validate_rates: loading_sql.RATE_VERDICTS,
    loading.validate_cross_rates: loading_sql.CROSS_RATE_VERDICTS,
    loading.validate_cpi: loading_sql.CPI_VERDICTS,
    loading.load_rates: loading_sql.LOADED_RATES,
    loading.load_cross_rates: loading_sql.LOADED_CROSS_RATES,
    loading.load_cpi: loading_sql.LOADED_CPI,
    marts.deduped_rates: common_sql.CURRENT_RATES,
    marts.staged_rates: marts_sql.STAGED_RATES,
    marts.quoted_rates: marts_sql.QUOTED_RATES,
    marts.trend_mart: marts_sql.TREND_MART,
    marts.volatility_mart: marts_sql.VOLATILITY_MART,
    marts.real_rate_mart: marts_sql.REAL_RATE_MART,
    marts.real_rate_base_month: marts_sql.REBASED_REAL_RATES,
    marts.real_rate_cpi_differential: marts_sql.INFLATION_DIFFERENTIAL,
    marts.trading_day_metrics: marts_sql.TRADING_DAY_METRICS,
    marts.running_year_range: marts_sql.RUNNING_YEAR_RANGE,
    marts.refresh_marts: marts_sql.MART_CONTROL_TOTALS,
    marts.incremental_mart_refresh: marts_sql.TREND_MART_CHANGES,
    reports.kpi_snapshot: reports_sql.KPI_SNAPSHOT,
    reports.monthly_summary: reports_sql.MONTHLY_SUMMARY,
    reports.six_month_volatility: reports_sql.SIX_MONTH_VOLATILITY,
    reports.recent_daily_rates: reports_sql.RECENT_DAILY_RATES,
    reports.recent_real_rates: reports_sql.RECENT_REAL_RATES,
    reports.latest_rates: reports_sql.LATEST_RATES,
    reports.latest_cross_rates: reports_sql.LATEST_CROSS_RATES,
    reports.trend_overlay: reports_sql.TREND_OVERLAY,
    reports.export_report: reports_sql.REPORT_MANIFEST,
    alerts.daily_alert_check: alerts_sql.TODAYS_ALERTS,
    alerts.alert_history: alerts_sql.ALERT_HISTORY,
    alerts.alert_threshold_sweep: alerts_sql.THRESHOLD_SWEEP,
    alerts.subscriber_alerts: alerts_sql.SUBSCRIBER_ALERTS,
    alerts.due_notifications: alerts_sql.DUE_NOTIFICATIONS,
    alerts.alert_contract_impact: alerts_sql.ALERT_IMPACT,
    contracts.contract_valuation: contracts_sql.CURRENT_VALUES,
    contracts.contract_historical_value: contracts_sql.HISTORICAL_VALUES,
    contracts.contract_margin_erosion: contracts_sql.MARGIN_EROSION,
    contracts.contract_break_even: contracts_sql.BREAK_EVEN,
    contracts.exporter_exposure: contracts_sql.EXPORTER_EXPOSURE,
    contracts.exporter_monthly_revaluation: contracts_sql.MONTHLY_REVALUATION,
    contracts.exporter_value_at_risk: contracts_sql.VALUE_AT_RISK,
    audits.warehouse_status: audits_sql.RAW_TABLE_STATUS,
    audits.quality_report: audits_sql.QUALITY_REPORT,
    audits.raw_quality_report: audits_sql.RAW_QUALITY_REPORT,
    audits.series_coverage: audits_sql.SERIES_COVERAGE,
    audits.suspect_quotes: audits_sql.SUSPECT_QUOTES,
    audits.source_disagreement: audits_sql.SOURCE_DISAGREEMENT,
    audits.monthly_mean_reconciliation: audits_sql.MONTHLY_MEAN_RECONCILIATION,
    audits.cross_rate_reconciliation: audits_sql.CROSS_RATE_RECONCILIATION,
    audits.rate_revision_history: audits_sql.REVISION_HISTORY,
    audits.month_end_restatements: audits_sql.MONTH_END_RESTATEMENTS,
    audits.load_delays: audits_sql.LOAD_DELAYS,
    markets.implied_dollar_rates: markets_sql.IMPLIED_DOLLAR_RATES,
    markets.top_daily_movers: markets_sql.TOP_DAILY_MOVERS,
    markets.yearly_drawdown: markets_sql.YEARLY_DRAWDOWN,
    markets.regime_spells: markets_sql.REGIME_SPELLS,
    markets.ewma_volatility: markets_sql.EWMA_VOLATILITY,
    markets.closest_moving_pairs: markets_sql.CLOSEST_PEERS,
    markets.currency_blocs: markets_sql.CURRENCY_BLOCS,
    modelling.rate_forecast: modelling_sql.RATE_FORECAST,
    modelling.forecast_backtest: modelling_sql.FORECAST_BACKTEST,
    modelling.contract_forecast_value: modelling_sql.CONTRACT_FORECAST,
    streams.stream_load_rates: loading_sql.LAST_ACCEPTED_RATES,
    streams.stream_latest_kpis: streams_sql.CARDS,
    streams.stream_contract_bookings: streams_sql.MONTHLY_BOOKINGS,
    streams.stream_fetch_health: streams_sql.FETCH_HEALTH,
    streams.stream_outage_sessions: streams_sql.OUTAGES,
}

# Gains and losses across positions can cancel out, so use an absolute tolerance of one centavo.
ABSOLUTE_TOLERANCE = {contracts.exporter_value_at_risk: 0.01}

PLANS_WITH_LOOKUPS = [
    marts.real_rate_cpi_differential,
    alerts.subscriber_alerts,
    contracts.contract_valuation,
    contracts.contract_historical_value,
    contracts.contract_margin_erosion,
    contracts.exporter_exposure,
    contracts.exporter_monthly_revaluation,
    contracts.exporter_value_at_risk,
    markets.currency_blocs,
    modelling.contract_forecast_value,
    streams.stream_contract_bookings,
]


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_reference_sql(result_of, data_dir, sql, plan):
    expected = sql.table(SQL_BY_PLAN[plan])
    assert_same_rows(
        result_of(plan, data_dir), expected, ABSOLUTE_TOLERANCE.get(plan, 1e-12)
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("plan", PLANS_WITH_LOOKUPS)
def test_plan_matches_reference_sql_with_shuffled_lookups(result_of, awkward_dir, plan):
    expected = DuckDbRunner(awkward_dir).table(SQL_BY_PLAN[plan])
    assert_same_rows(
        result_of(plan, awkward_dir), expected, ABSOLUTE_TOLERANCE.get(plan, 1e-12)
    )
