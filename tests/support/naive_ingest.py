"""Reference implementation of ingestion, one document at a time, using stdlib parsers and dicts."""

import json
import re
from collections.abc import Iterable, Iterator
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from html.parser import HTMLParser
from itertools import islice
from typing import NamedTuple

CROSS_CODES = "EUR JPY GBP SGD AUD HKD CAD CNY".split()


class Record(NamedTuple):
    """A valid rate record. Fields are ordered so that records sort in load order."""

    run_id: int
    step: int
    doc_id: int
    row_pos: int
    rate_date: date
    symbol: str
    rate: Decimal
    source: str
    fetched_at: datetime


class ParsedCell(NamedTuple):
    """The parsed fields of a candidate record. Missing or invalid fields are None."""

    row_pos: int
    cell_pos: int | None
    label: str | None
    text: str | None
    day: date | None
    symbol: str | None
    rate: Decimal | None


class Element:
    def __init__(self, name: str) -> None:
        self.name, self.children = name, []

    def descendants(self) -> Iterator["Element | str"]:
        stack = self.children[::-1]
        while stack:
            yield (node := stack.pop())
            if isinstance(node, Element):
                stack += node.children[::-1]

    def find_all(self, name: str) -> Iterator["Element"]:
        return (
            e for e in self.descendants() if isinstance(e, Element) and e.name == name
        )

    def text(self) -> str:
        return "".join(
            node.strip() for node in self.descendants() if isinstance(node, str)
        )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.path = [Element("")]

    def handle_starttag(self, tag, attrs):
        element = Element(tag)
        self.path[-1].children.append(element)
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        self.end_text(tag)
        depths = [
            depth for depth, element in enumerate(self.path) if element.name == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def end_text(self, _markup):
        self.path[-1].children.append(Element(""))

    handle_comment = handle_decl = handle_pi = end_text

    def handle_data(self, data):
        parent = self.path[-1]
        if parent.name in ("script", "style"):
            return
        if parent.children and isinstance(parent.children[-1], str):
            data = parent.children.pop() + data
        parent.children.append(data)


@cache
def table_rows(page: str, n_cells: int | None = None) -> list[list[str]]:
    builder = _TreeBuilder()
    builder.feed(page)
    builder.close()
    root = builder.path[0]
    rows_in_tables = {
        row for table in root.find_all("table") for row in table.find_all("tr")
    }
    rows = (row for row in root.find_all("tr") if row in rows_in_tables)
    return [
        [cell.text() for cell in islice(row.find_all("td"), n_cells)] for row in rows
    ]


def extract_valid_records(documents: Iterable[dict], kind: str) -> list[Record]:
    """Return the valid records from documents of the given kind."""
    records = []
    for doc in (doc for doc in documents if doc["kind"] == kind):
        load_order = (doc["run_id"], 2 if kind == "monthly_html" else 1, doc["doc_id"])
        valid_records = [
            Record(
                *load_order,
                c.row_pos,
                c.day,
                c.symbol,
                c.rate,
                _PARSERS[kind][1],
                doc["fetched_at"],
            )
            for c in _parse_cells(doc)
            if c.day and c.symbol and c.rate
        ]
        records += valid_records[:1] if kind == "daily_html" else valid_records
    return records


def rejects(documents: Iterable[dict]) -> Iterator[tuple]:
    """Yield each invalid cell and each fetched document with no cells, with its reject reason."""
    for doc in (
        doc for doc in documents if doc["kind"] in _PARSERS and doc["body"] is not None
    ):
        doc_metadata = (doc["doc_id"], doc["run_id"], doc["fetched_at"], doc["kind"])
        if not (cells := _parse_cells(doc)):
            content = (
                _parse_payloads(doc)
                if doc["kind"].endswith("json")
                else table_rows(doc["body"], 0)
            )
            yield *doc_metadata, *[None] * 4, (
                "no_usable_rows" if content else "unreadable_body"
            )
        for cell in cells:
            failures = {
                "rate_date": not cell.day,
                "currency_pair": not cell.symbol,
                "missing_cell": cell.text is None,
                "placeholder": cell.text in ("", "-", "–", "—"),
                "rate": not cell.rate,
            }
            yield from [
                (*doc_metadata, *cell[:4], reason)
                for reason in failures
                if failures[reason]
            ][:1]


def is_abbreviation_of(short_text: str, full_text: str) -> bool:
    """Return whether ``short_text`` is a truncation of ``full_text`` or parses to the same value."""
    if short_text.endswith("…"):
        return full_text.startswith(short_text[:-1])
    parsed_values = {
        (_parse_date(text, "%B %d, %Y"), _parse_rate(text.replace(",", "")))
        for text in (short_text, full_text)
    }
    return len(parsed_values) == 1


def select_quotes_with_fallback(documents: list[dict]) -> list[Record]:
    daily = extract_valid_records(documents, "daily_html")
    daily_keys = {(r.run_id, r.symbol) for r in daily}
    fallback = extract_valid_records(documents, "latest_json")
    return daily + [r for r in fallback if (r.run_id, r.symbol) not in daily_keys]


def get_latest_by_key(records: Iterable[Record]) -> dict[tuple[date, str], tuple]:
    return {
        (r.rate_date, r.symbol): (r.rate, r.source, r.fetched_at)
        for r in sorted(records)
    }


def ingest_documents(documents: list[dict]) -> dict[str, dict[tuple[date, str], tuple]]:
    """Return the tables produced by a full load into an empty warehouse."""
    return {
        "fx_daily": get_latest_by_key(
            select_quotes_with_fallback(documents)
            + extract_valid_records(documents, "monthly_html")
        ),
        "cross_rates": get_latest_by_key(
            extract_valid_records(documents, "cross_html")
        ),
    }


def _parse_cells(doc: dict) -> list[ParsedCell]:
    if doc["kind"] not in _PARSERS or doc["body"] is None:
        return []
    normalized_pair = (doc["currency_pair"] or "").strip().upper()
    pair = normalized_pair if re.fullmatch("[A-Z]{3}/PHP", normalized_pair) else None
    parse = _PARSERS[doc["kind"]][0]
    return [
        ParsedCell(*fields, code or pair, rate) for *fields, code, rate in parse(doc)
    ]


def _parse_rate(text: object) -> Decimal | None:
    number_pattern = r"[+-]?(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?"
    if not isinstance(text, str) or not re.fullmatch(
        number_pattern, text, re.ASCII | re.IGNORECASE
    ):
        return None
    if not Decimal("0.00005") <= Decimal(text) < Decimal("99999999.99995"):
        return None
    return Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def _parse_date(text: str, *formats: str) -> date | None:
    for pattern in formats if text.isascii() else ():
        try:
            return datetime.strptime(text, pattern).date()
        except ValueError:
            pass
    return None


def _parse_row_rates(
    row_pos: int, cells: list[str]
) -> Iterator[tuple[tuple, Decimal | None]]:
    """Yield ``((row_pos, cell_pos, label, text), rate)`` for each cell after the row label."""
    for cell_pos, text in list(enumerate(cells[1:])) or [(None, None)]:
        yield (row_pos, cell_pos, cells[0], text), _parse_rate(
            text and text.replace(",", "")
        )


def _parse_daily_html(doc: dict) -> Iterator[tuple]:
    for row_pos, cells in enumerate(table_rows(doc["body"], 2)):
        day = (
            _parse_date(cells[0], "%m/%d/%Y", "%B %d, %Y", "%Y-%m-%d")
            if cells
            else None
        )
        if row_pos and (len(cells) > 1 or day):
            yield from (
                (*fields, day, None, rate)
                for fields, rate in _parse_row_rates(row_pos, cells)
            )


def _parse_monthly_html(doc: dict) -> Iterator[tuple]:
    for row_pos, cells in enumerate(table_rows(doc["body"], 13)):
        if (
            cells
            and re.fullmatch("[0-9]+", cells[0])
            and 2017 <= Decimal(cells[0]) <= 9999
        ):
            for month, (fields, rate) in enumerate(_parse_row_rates(row_pos, cells), 1):
                yield *fields, date(int(cells[0]), month, 1), None, rate


def _parse_cross_html(doc: dict) -> Iterator[tuple]:
    for row_pos, cells in enumerate(table_rows(doc["body"], 2)):
        if cells and cells[0].upper() in CROSS_CODES:
            for fields, rate in _parse_row_rates(row_pos, cells):
                yield *fields, doc["fetched_at"].date(), cells[0].upper(), rate


def _as_object(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _parse_payloads(doc: dict) -> list[dict]:
    """Return the parsed body in a list if it is a single JSON object, otherwise an empty list."""
    try:
        parsed = json.loads(
            doc["body"], parse_float=str, parse_int=str, parse_constant=str
        )
    except ValueError:
        return []
    return [parsed] if isinstance(parsed, dict) else []


def _format_json_value(value: object) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    return {list: "[…]", dict: "{…}"}.get(type(value), value)


def _parse_rate_entry(row_pos: int, raw_date: object, rates: object) -> tuple:
    rate_date = (
        _parse_date(raw_date, "%Y-%m-%d")
        if isinstance(raw_date, str) and len(raw_date) == 10
        else None
    )
    raw_rate = _as_object(rates).get("PHP")
    return (
        row_pos,
        0,
        _format_json_value(raw_date),
        _format_json_value(raw_rate),
        rate_date,
        None,
        _parse_rate(raw_rate),
    )


def _parse_latest_json(doc: dict) -> list[tuple]:
    quotes = (
        payload
        for payload in _parse_payloads(doc)
        if payload.keys() & {"date", "rates"}
    )
    return [
        _parse_rate_entry(0, payload.get("date"), payload.get("rates"))
        for payload in quotes
    ]


def _parse_history_json(doc: dict) -> list[tuple]:
    histories = (
        _as_object(payload.get("rates")).items() for payload in _parse_payloads(doc)
    )
    return [
        _parse_rate_entry(row_pos, *entry)
        for history in histories
        for row_pos, entry in enumerate(history)
    ]


_PARSERS = {
    "daily_html": (_parse_daily_html, "bsp_rerb"),
    "monthly_html": (_parse_monthly_html, "bsp_table12"),
    "cross_html": (_parse_cross_html, "bsp_table13"),
    "latest_json": (_parse_latest_json, "frankfurter"),
    "history_json": (_parse_history_json, "frankfurter"),
}
