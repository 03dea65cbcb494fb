"""Generators for small edge-case input tables. All data, including malformed pages, is synthetic."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta

import pyarrow.parquet as pq

from palitan.sources import inputs
from tests.support.rows import REPORT_DATE, make_arrow_table

SOURCES = ("bsp_rerb", "bsp_rerb", "frankfurter", "bsp_table12", "manual")
PAIRS = (
    "USD/PHP",
    "USD/PHP",
    "EUR/PHP",
    "JPY/PHP",
    "TIE/PHP",
    "BIG/PHP",
    "NEW/PHP",
    "usd/php",
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        0.0,
        -0.0,
        -1.5,
        math.nan,
        math.inf,
        -math.inf,
        1e-300,
        1e300,
        0.00004,
        0.00005,
    ),
    *(
        56.12345,
        1.00005,
        9999.99994,
        9999.99995,
        999999.99995,
        99999999.99994,
        99999999.99995,
    ),
)
EDGE_CASE_SOURCES = (None, "", "manual", "bsp_rerb", "😀" * 50, "x" * 51, " padded ")

DATE_TEXTS = (
    *(
        "10/1/2025",
        "10/02/2025",
        "2025-10-3",
        "2025-01-01",
        "12/31/2024",
        "OCTOBER 6, 2025",
    ),
    *(
        "may 05, 2025",
        "2/29/2024",
        "2/29/2025",
        "13/1/2025",
        "Oct 6, 2025",
        "10/1/25",
        "",
        "Day",
    ),
    *("2025-10-01T00", "0000-01-01", "1/1/0999", "２０２５-10-01"),
)
RATE_TEXTS = (
    *(
        "56.1",
        "57.25",
        "56.12345",
        "1,057.34",
        "+5e1",
        ".5",
        "7.",
        "1E-4",
        "0.00004",
        "-3",
        "0",
    ),
    *(
        "99999999.99994",
        "99999999.99995",
        "1e999999999",
        "1e-999999999",
        "nan",
        "inf",
        "-",
        "",
    ),
    *(
        "５６",
        "5 6",
        "1_0",
        "0x10",
        "5d",
        "&#8369;56",
        "56&#46;5",
        " <b>5</b> <i>6.5</i>&nbsp;",
    ),
    "5<!-- <td>9</td> -->8",
    "5<script>'</td>9'</script><br>9",
    "<table><tr><td>4</td><td>2</td></tr></table>",
)
JSON_RATES = (
    *(
        "56.1",
        "57.25",
        "56.12345",
        "5612e-2",
        "7",
        '"56.5"',
        '"1,056.5"',
        '" 56"',
        '"n/a"',
        "0",
    ),
    *(
        "-1",
        "null",
        "true",
        "[56]",
        '{"PHP": 56}',
        "1e400",
        "0.00004",
        "99999999.99995",
    ),
    "56.123449999999999999",
)
JSON_DATES = (
    "2025-10-01 2025-10-02 2016-12-31 2025-10-16 2025-02-30 2025-1-01 x".split()
)


def write_edge_case_tables(data_dir: str, seed: int = 7) -> None:
    rng = random.Random(seed)
    tables = {
        inputs.RATE_LOADS: _generate_rate_loads(rng),
        inputs.CROSS_RATES: _generate_cross_rates(rng),
        inputs.HOME_CPI: _generate_home_cpi(rng),
        inputs.FOREIGN_CPI: _generate_foreign_cpi(rng),
        inputs.DOCUMENTS: _add_duplicates(rng, _generate_documents(rng)),
        inputs.RATE_RECORDS: _generate_records(
            rng, (*PAIRS, "\xa0eur/php\t", "USDPHP", "USD/PHP\nX", None)
        ),
        inputs.CROSS_RECORDS: _generate_records(
            rng, ("EUR", " jpy\n", "eu ", "€€😀", "EURO", "", None)
        ),
        inputs.CPI_RECORDS: _generate_records(rng, (*EDGE_CASE_NUMBERS, *[118.5] * 20)),
        inputs.CONTRACTS: _generate_contracts(rng),
        inputs.ALERT_RULES: _generate_alert_rules(rng),
        inputs.DAMAGED_DOCUMENTS: [
            _corrupt_document(rng, row) for row in _generate_documents(rng)
        ],
    }
    for source, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(make_arrow_table(source, rows), source.path(data_dir))


def _days_ago(n: int) -> date:
    return REPORT_DATE - timedelta(days=n)


def _generate_load_timestamp(rng: random.Random, day: date) -> datetime:
    delays = (timedelta(hours=9), timedelta(days=1), timedelta(days=1, microseconds=-1))
    delay = rng.choice((*delays, timedelta(days=-40), timedelta(days=400)))
    return datetime.combine(day, time(), UTC) + delay


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_rate_loads(rng: random.Random) -> list:
    quotes = []
    market_returns = [rng.gauss(0, 0.01) for _ in range(520)]
    random_walk_params = {
        "USD": (56, 1),
        "EUR": (104.8, 0.5),
        "JPY": (0.38, 0),
        "GBP": (70, -1),
        "HKD": (7, 1),
    }
    for code, (rate, beta) in {
        **random_walk_params,
        "BIG": (4e7, 1),
        "LOW": (0.004, 2),
    }.items():
        for days_back in range(500, -5, -1):
            rate *= math.exp(beta * market_returns[days_back] + rng.gauss(0, 0.003))
            if _days_ago(days_back).weekday() < 5 and rng.random() < 0.98:
                quotes.append((_days_ago(days_back), f"{code}/PHP", rate))
    quotes += [
        (day, "TWN/PHP", rate) for day, pair, rate in quotes if pair == "HKD/PHP"
    ]
    tie_rates = (50, 49.25, 60, 60.9, 51.8, 53.6, 52.5, 47.5, 50, 5, 40)
    quotes += [
        (_days_ago(days_back), "TIE/PHP", rng.choice(tie_rates))
        for days_back in range(0, 700)
        if days_back % 5
    ]
    quotes += [(_days_ago(days_back), "PEG/PHP", 12.5) for days_back in range(400)]
    quotes += [
        (date(2009 + m // 12, m % 12 + 1, 1), "USD/PHP", 40 + m % 17)
        for m in range(9, 150)
    ]
    quotes += [
        (_days_ago(days_back), "usd/php", rate)
        for days_back, rate in ((40, 51.8), (39, 53.6))
    ]
    quotes += [
        (_days_ago(days_back), "EXT/PHP", (0.0001, 99999999.9999)[days_back % 2])
        for days_back in range(9)
    ]
    quotes += [(_days_ago(30), "END/PHP", 3), (_days_ago(0), "END/PHP", 4)]
    quotes += [
        (_days_ago(0), "ONE/PHP", 1),
        (_days_ago(-3), "FUT/PHP", 1),
        (_days_ago(9), "", 2),
    ]
    quotes += [(_days_ago(29), "USD/PHP\n", 2), (_days_ago(3), 'é,"😀 ', 2)]

    rows = [(_days_ago(5), "BAD/PHP", rate, "manual", None) for rate in (None, 0, -1)]
    for day, pair, rate in quotes:
        revisions = rng.choices(
            (rate, rate * 0.999, None, 0, -rate), k=rng.choice((0, 0, 1, 4))
        )
        for loaded_rate in (rate, *(revisions if pair in PAIRS else ())):
            loaded_at = (
                _generate_load_timestamp(rng, day) if rng.random() < 0.9 else None
            )
            rows.append((day, pair, loaded_rate, rng.choice(SOURCES), loaded_at))
    return _add_duplicates(rng, rows)


def _generate_cross_rates(rng: random.Random) -> list:
    return [
        (_days_ago(days_back), code, rng.choice((50, 60, 12.5, 0, -1)), "manual", None)
        for days_back in range(-2, 60)
        for code in ("TIE", "PEG", "EUR", "END", "eur", "ZZZ")
        if rng.random() < 0.8
    ]


def _generate_cpi_dates(rng: random.Random) -> list[date]:
    months = [date(2009 + m // 12, m % 12 + 1, 1) for m in range(202)]
    return [m for m in months if rng.random() < 0.9] + [
        m.replace(day=15) for m in months[::3]
    ]


def _generate_home_cpi(rng: random.Random) -> list:
    return [
        (
            day,
            rng.choice(
                (rng.uniform(80, 130), rng.uniform(80, 130), 100, 0, -5, 0.0001)
            ),
            rng.choice((None, rng.uniform(-2, 9))),
            rng.choice(["psa_openstat"] * 8 + ["PSA_OPENSTAT"]),
            rng.choice((None, _generate_load_timestamp(rng, day))),
        )
        for day in _generate_cpi_dates(rng)
    ]


def _generate_foreign_cpi(rng: random.Random) -> list:
    rows = [
        (code, day, rng.choice((rng.uniform(80, 130), rng.uniform(80, 130), None, 0)))
        for code in ("USD", "EUR", "ZZZ")
        for day in _generate_cpi_dates(rng)
    ]
    return [*rows, ("JPY", date(2001, 1, 1), None)]


def _generate_records(rng: random.Random, column_values: tuple) -> list:
    rows = [
        (
            record_id,
            rng.choice(
                (None, date(2010, 1, 1), *map(_days_ago, (-2, 0, 1, 4, 14, 287, 288)))
            ),
            rng.choice(column_values),
            rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.4 else rng.uniform(1, 99),
            rng.choice(EDGE_CASE_SOURCES),
            _generate_load_timestamp(rng, REPORT_DATE),
        )
        for record_id in range(500)
    ]
    return _add_duplicates(rng, rows)


def _generate_contracts(rng: random.Random) -> list:
    rows = []
    for contract_id in range(500):
        amount = rng.choice(
            (None, 0, -100, 0.01, 100, 100, 1e9, round(rng.uniform(1, 1e5), 2))
        )
        cost = rng.choice(
            (None, 0, -7, 9e15, *[(amount or 1) * r for r in (50, 52.5, 56, 104)])
        )
        signed_date = rng.choice(
            (None, REPORT_DATE, *[_days_ago(rng.randint(-9, 800))] * 8)
        )
        due_date = rng.choice(
            (None, REPORT_DATE, signed_date, *[_days_ago(rng.randint(-900, 500))] * 7)
        )
        pair = rng.choice((*PAIRS, "PEG/PHP", "ONE/PHP", "END/PHP", None))
        exporter_id = rng.choice((None, 1, *range(40)))
        rows.append(
            (contract_id, exporter_id, pair, amount, cost, signed_date, due_date)
        )
    return rows


def _generate_alert_rules(rng: random.Random) -> list:
    thresholds = (None, math.nan, math.inf, 0.0, -1.0, 1.5, 5.0, 0.1, 0.12345, 20.0)
    return [
        (
            rule_id,
            rule_id % 7,
            rng.choice((*PAIRS, "PEG/PHP", "ONE/PHP", None)),
            rng.choice(thresholds),
            rng.choice((None, _days_ago(rng.randint(-5, 600)))),
        )
        for rule_id in range(300)
    ]


def _generate_html_page(rng: random.Random, labels: tuple, max_rates: int) -> str:
    cell_template = rng.choice(
        ("<td>{}</td>", "<TD class='a>b'>\n {}\t</TD >", "<td><p>{}</td>", "<td>{}")
    )
    rows = ["<tr><th>Day</th><th>Pesos</th></tr>"] * rng.randint(0, 1)
    for _ in range(rng.randint(0, 6)):
        texts = [
            rng.choice(labels),
            *rng.choices(RATE_TEXTS, k=rng.randint(0, max_rates)),
        ]
        rows.append(f"<tr>{''.join(map(cell_template.format, texts))}</tr>")
    hidden_table = (
        f"<table><tr><td>x</td></tr><tr><td>{labels[0]}</td><td>1</td></tr></table>"
    )
    page_template = rng.choice(
        (
            "<html><body><table>{}</table></body></html>",
            "<!DOCTYPE html>\r\n<table><tbody>{}",
            f"<!-- {hidden_table} --><style>{hidden_table}</style><tr><td>stray</td></tr><table>{{}}</table>",
            "<table><tr><td>menu</td><td><table>{}</table></td></tr></table> 1 < 2 \0",
        )
    )
    return page_template.format("".join(rows))


def _generate_json_payload(rng: random.Random, kind: str) -> str:
    def generate_rates_json() -> str:
        codes = rng.choices(
            ("PHP", "PHP", "PHP", "php", "XTS"), k=rng.choice((0, 1, 1, 1, 2, 3))
        )
        rates_json = (
            "{"
            + ", ".join(f'"{code}": {rng.choice(JSON_RATES)}' for code in codes)
            + "}"
        )
        return rng.choice(
            (*[rates_json] * 12, '{"PHP": 58}', "null", "5", '"{\\"PHP\\": 5}"')
        )

    if kind == "latest_json":
        members = [
            f'"date": "{rng.choice(JSON_DATES)}"',
            f'"rates": {generate_rates_json()}',
        ]
    else:
        entries = ", ".join(
            f'"{rng.choice(JSON_DATES)}": {generate_rates_json()}' for _ in range(9)
        )
        members = [f'"rates": {{{entries}}}']
    extra_members = ('"base": "€"', '"rates": 1', '"date": "2025-10-03"')
    members += rng.choices(extra_members, k=rng.randint(0, 1))
    rng.shuffle(members)
    body = "{" + ", ".join(members) + "}"
    single_quoted = body.replace('"', "'")
    malformed_bodies = (
        body[:-1],
        f"{body} x",
        body * 2,
        f"{body},{body}",
        f"[{body}]",
        single_quoted,
    )
    return rng.choice((*[body] * 24, f"\n {body}\r\n", *malformed_bodies))


def _generate_documents(rng: random.Random) -> list:
    body_generators = {
        "daily_html": lambda: _generate_html_page(rng, DATE_TEXTS, 2),
        "monthly_html": lambda: _generate_html_page(
            rng, ("2025", "2024", "2016", "9999", "10000", "+2025"), 14
        ),
        "cross_html": lambda: _generate_html_page(
            rng, ("EUR", "jpy", "USD", "GBP*", ""), 2
        ),
        "latest_json": lambda: _generate_json_payload(rng, "latest_json"),
        "history_json": lambda: _generate_json_payload(rng, "history_json"),
        "DAILY_HTML": lambda: _generate_html_page(rng, DATE_TEXTS, 2),
    }
    rows = []
    for doc_id in range(900):
        run_id = rng.randrange(40)
        kind = rng.choice(list(body_generators))
        pair = rng.choice(
            ("USD/PHP", "USD/PHP", "EUR/PHP", "\xa0eur/php\n", "EUR-PHP", "", None)
        )
        fetch_offset = timedelta(
            hours=48 * run_id, microseconds=rng.choice((0, 0, 1, -1))
        )
        body = rng.choice((None, "", *[body_generators[kind]()] * 6))
        fetched_at = datetime(2024, 12, 1, tzinfo=UTC) + fetch_offset
        rows.append((doc_id, run_id, kind, pair, fetched_at, body))
    return rows


def _corrupt_document(rng: random.Random, document: tuple) -> tuple:
    *fields, body = document
    old, new = rng.choice(
        (
            ("</tr>", ""),
            ("</td>", ""),
            ("</td></tr>", ""),
            (">5", ">" + "0" * 80 + "5"),
            (">2025", ">" + "0" * 80 + "2025"),
            ("56.1", "56.1" + "4" * 1_200),
            (", 2025", "," + " " * 80 + "2025"),
            ('"rates"', f'"extra": {"[" * 1_100}{"]" * 1_100}, "rates"'),
        )
    )
    return *fields, body and body.replace(old, new)
