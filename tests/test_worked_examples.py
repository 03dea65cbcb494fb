"""Operator tests on small inputs with hand-calculated expected results."""

from datetime import date
from decimal import Decimal as D

import pytest

from palitan.operators import (
    alerts,
    extract,
    monthly,
    quality,
    reports,
    series,
    trend,
    validate,
)
from palitan.operators.valuation import with_current_values
from palitan.operators.volatility import volatility_mart
from palitan.sources import inputs
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import make_daily_loads, make_dataframe

AS_OF = date(2024, 1, 11)
ALERT_PREFIX = "⚠️ ALERT: Peso"


@pytest.fixture
def loads(spark):
    """Return rate loads with a weekend gap, a revision, an invalid rate and a date after ``AS_OF``."""
    quotes = [(5, 56), (8, 57), (8, 57.12), (9, 0), (10, 56.5), (15, 58)]
    rows = [
        (date(2024, 1, day), "USD/PHP", rate, "bsp_rerb", f"2024-02-01 0{load_hour}:00")
        for load_hour, (day, rate) in enumerate(quotes)
    ]
    return make_dataframe(spark, inputs.RATE_LOADS, rows)


@pytest.fixture
def cpi(spark):
    return make_dataframe(
        spark, inputs.HOME_CPI, [("2024-01-01", 118.5, 2.8, "psa_openstat", None)]
    )


def column(df, column_name):
    return [
        None if value is None else str(value)
        for _, value in collect_sorted_tuples(df, "rate_date", column_name)
    ]


def test_gaps_are_forward_filled_with_last_valid_rate(loads):
    staged_df = series.staged_rates(loads, AS_OF)
    assert (
        column(staged_df, "rate") == ["56.0000"] * 3 + ["57.1200"] * 2 + ["56.5000"] * 2
    )
    filled_dates = collect_sorted_tuples(
        staged_df.filter("source = 'forward_fill'"), "rate_date"
    )
    assert [day.day for (day,) in filled_dates] == [6, 7, 9, 11]


@pytest.mark.parametrize("since", [None, AS_OF])
def test_quotes_rank_by_date_then_load_time_then_rate_at_boundary_values(spark, since):
    min_rate, max_rate = "0.0001", "99999999.9999"
    min_ts = "0001-01-01"
    max_ts = "9999-12-31 23:59:59.999999"
    ascending_quotes_by_case = {
        "null time": [(AS_OF, max_rate, None), (AS_OF, min_rate, min_ts)],
        "microsecond": [
            (AS_OF, max_rate, max_ts[:-1] + "8"),
            (AS_OF, min_rate, max_ts),
        ],
        "tie": [(AS_OF, "99999999.9998", max_ts), (AS_OF, max_rate, max_ts)],
        "date": [("1969-12-30", max_rate, max_ts), ("1969-12-31", min_rate, None)],
    }
    rows = [
        (day, case, rate, "manual", loaded_at)
        for case, quotes in ascending_quotes_by_case.items()
        for day, rate, loaded_at in quotes
    ]
    daily_df = series.build_daily_series(
        make_dataframe(spark, inputs.RATE_LOADS, rows), AS_OF, since
    )
    actual = collect_sorted_tuples(
        daily_df.filter(daily_df.rate_date == AS_OF), "currency_pair", "rate"
    )
    assert dict(actual) == {
        case: D(quotes[1][1]) for case, quotes in ascending_quotes_by_case.items()
    }


def test_trend(loads):
    mart_df = trend.trend_mart(series.build_daily_series(loads, AS_OF))
    assert column(mart_df, "avg_7d")[2:] == [
        "56.0000",
        "56.2800",
        "56.4480",
        "56.4567",
        "56.4629",
    ]
    changes = column(mart_df, "daily_change_pct")
    assert changes == [
        None,
        "0.0000",
        "0.0000",
        "2.0000",
        "0.0000",
        "-1.0854",
        "0.0000",
    ]
    assert set(collect_sorted_tuples(mart_df, "ytd_low", "ytd_high")) == {
        (D(56), D("57.12"))
    }


def test_volatility(loads):
    mart_df = volatility_mart(series.build_daily_series(loads, AS_OF))
    assert column(mart_df, "vol_7d")[2:] == [
        "0.0",
        "0.484974",
        "0.548686",
        "0.501254",
        "0.464319",
    ]
    assert column(mart_df, "log_return") == [
        None,
        "0.0",
        "0.0",
        "0.019803",
        "0.0",
        "-0.010914",
        "0.0",
    ]


def test_real_rate(loads, cpi):
    mart_df = monthly.real_rate_mart(series.build_daily_series(loads, AS_OF), cpi)
    assert collect_sorted_tuples(
        mart_df, "nominal_rate", "real_rate", "inflation_gap"
    ) == [(D("56.4629"), D("47.6480"), D("8.8149"))]


def test_contract_values(spark, loads):
    rows = [
        (1, 1, "USD/PHP", 10_000, None, None, None),
        (2, 1, "CHF/PHP", 5, None, None, None),
    ]
    contracts_df = make_dataframe(spark, inputs.CONTRACTS, rows)
    valued_df = with_current_values(contracts_df, trend.get_latest_trend(loads, AS_OF))
    assert collect_sorted_tuples(valued_df.drop(*contracts_df.columns)) == [
        (None,) * 6,
        (565_000, 564_629, 560_000, 571_200, 371, 11_200),
    ]


@pytest.mark.parametrize("show_real_rate", [True, False])
def test_overlay_rolling_metrics_include_history_before_year_range(
    spark, cpi, show_real_rate
):
    new_year = date(2024, 1, 1)
    daily_df = series.build_daily_series(
        make_daily_loads(spark, date(2023, 12, 31), USD=[50, 59.25]), new_year
    )
    marts = (
        trend.trend_mart(daily_df),
        volatility_mart(daily_df),
        monthly.real_rate_mart(daily_df, cpi),
    )
    assert collect_sorted_tuples(
        reports.build_trend_overlay(*marts, (2024, 2024), show_real_rate)
    ) == [
        (
            "USD/PHP",
            new_year,
            D("59.25"),
            D("54.625"),
            4.625,
            50 if show_real_rate else None,
        )
    ]


def test_volatility_exactly_at_threshold_stays_in_lower_regime(spark):
    rates = {
        "AAA": [51.8, 53.6],
        "BBB": [51.8, 53.6001],
        "CCC": [99_999_990.1, 99_999_993.1],
        "DDD": [99_999_990.1, 99_999_993.1001],
    }
    daily_df = series.build_daily_series(
        make_daily_loads(spark, date(2024, 1, 10), **rates), AS_OF
    )
    assert collect_sorted_tuples(
        volatility_mart(daily_df).filter("vol_30d > 0"), "vol_30d", "vol_regime"
    ) == [
        (0.9, "low"),
        (0.90005, "moderate"),
        (1.5, "moderate"),
        (1.50005, "high"),
    ]


@pytest.mark.parametrize(
    ("rates", "threshold", "change", "message"),
    [
        (
            [56, 57.12],
            1.5,
            2.0,
            f"{ALERT_PREFIX} weakened by 2.00% today (₱56.0000 → ₱57.1200)",
        ),
        (
            [50, 49.25],
            1.5,
            -1.5,
            f"{ALERT_PREFIX} strengthened by 1.50% today (₱50.0000 → ₱49.2500)",
        ),
        ([60, 60.9], 1.5, 1.5, "No alert. Daily move: +1.50%"),
        ([56, 57.12], 2.5, 2.0, "No alert. Daily move: +2.00%"),
        ([1000, 999.9999], 1.5, 0.0, "No alert. Daily move: -0.00%"),
        (
            [1000, 1000],
            0,
            0.0,
            f"{ALERT_PREFIX} strengthened by 0.00% today (₱1000.0000 → ₱1000.0000)",
        ),
        ([None, 57.12], 1.5, None, "Insufficient data for alert check."),
    ],
)
def test_alert_message(spark, rates, threshold, change, message):
    loads_df = make_daily_loads(spark, date(2024, 1, 10), USD=rates)
    (alert,) = alerts.check_daily_alerts(loads_df, AS_OF, threshold).collect()
    assert (alert.triggered, alert.change_pct, alert.message) == (
        ALERT_PREFIX in message,
        change,
        message,
    )


def test_rate_records_are_normalized_before_validation(spark):
    cases = [
        ("USD/PHP", 56.4, (None, "USD/PHP", D("56.4"))),
        (" usd/php\xa0", 56.123456789, (None, "USD/PHP", D("56.1235"))),
        ("USD/PHP", 56.12345, (None, "USD/PHP", D("56.1235"))),
        ("USD/PHP", 0.00004, ("rate", None, None)),
        ("USD/PHP", -1.0, ("rate", None, None)),
        ("USDPHP", -1.0, ("currency_pair", None, None)),
    ]
    rows = [
        (i, AS_OF, pair, rate, "x", "2024-01-12")
        for i, (pair, rate, _) in enumerate(cases)
    ]
    results_df = validate.get_validation_results(
        validate.check_rates(make_dataframe(spark, inputs.RATE_RECORDS, rows))
    )
    actual = collect_sorted_tuples(
        results_df, "record_id", "reject_reason", "currency_pair", "rate"
    )
    assert [row[1:] for row in actual] == [expected for *_, expected in cases]


def table(*rows):
    cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f"<table><tr><th>Heading</th></tr>{''.join(f'<tr>{row}</tr>' for row in cells)}</table>"


@pytest.mark.parametrize(
    ("kind", "body", "valid", "rejected"),
    [
        (
            "daily_html",
            table(
                ["not-a-date", "1"], ["03/23/2026", "57.3400"], ["March 24, 2026", "58"]
            ),
            [(date(2026, 3, 23), "USD/PHP", D("57.34"))],
            [("not-a-date", "1", "rate_date")],
        ),
        (
            "monthly_html",
            table(["2015", "45.50"], ["2024", "-", "1,056.25"]),
            [(date(2024, 2, 1), "USD/PHP", D("1056.25"))],
            [("2024", "-", "placeholder")],
        ),
        (
            "cross_html",
            table(["eur", "60.15"], ["USD", "56"], ["JPY", "0"]),
            [(date(2026, 3, 25), "EUR", D("60.15"))],
            [("JPY", "0", "rate")],
        ),
        (
            "latest_json",
            '{"date": "2026-03-21", "rates": {"PHP": 57.10}}',
            [(date(2026, 3, 21), "USD/PHP", D("57.1"))],
            [],
        ),
        (
            "history_json",
            '{"rates": {"2026-03-19": {"PHP": -1}, "2026-03-20": {"PHP": "57.2"}}}',
            [(date(2026, 3, 20), "USD/PHP", D("57.2"))],
            [("2026-03-19", "-1", "rate")],
        ),
    ],
)
def test_extraction_separates_valid_and_rejected_cells(
    spark, kind, body, valid, rejected
):
    document = (1, 1, kind, "usd/php", "2026-03-25 00:30", body)
    records_df = extract.extract_records(
        make_dataframe(spark, inputs.DOCUMENTS, [document, document]), [kind]
    )
    assert (
        collect_sorted_tuples(
            extract.valid_records(records_df), "rate_date", "symbol", "rate"
        )
        == valid
    )
    assert (
        collect_sorted_tuples(
            extract.rejected_records(records_df), "label", "cell", "reject_reason"
        )
        == rejected
    )


def test_quality_report_counts_failures_per_check(spark):
    rows = [
        *[("2024-01-01", "USD/PHP", None, "manual", None)] * 3,
        *[(None, "usd/php", 1, "manual", None)] * 2,
        ("2024-01-01", "EUR/PHP", 1, None, None),
    ]
    report_df = quality.quality_report(
        {"staged_rates": make_dataframe(spark, inputs.RATE_LOADS, rows)}
    )
    assert collect_sorted_tuples(
        report_df, "column_name", "check_name", "failures"
    ) == [
        ("currency_pair", "accepted_values", 1),
        ("currency_pair", "not_null", 0),
        ("rate", "not_null", 3),
        ("rate_date", "not_null", 2),
        ("rate_date", "unique", 1),
        ("source", "not_null", 1),
    ]
