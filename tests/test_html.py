"""Tests for HTML table parsing. All pages, including the malformed ones, are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from palitan.functions import html
from palitan.functions.html import read_leading_cells, read_table_rows
from tests.support import naive_ingest

HTML_FRAGMENTS = (
    *(
        "<table>",
        "</table>",
        "<TABLE border=1>",
        "<tr>",
        "</tr>",
        "<TR class='a>b'>",
        "<tr/>",
    ),
    *(
        "<td>",
        "</td>",
        "<td>",
        "</TD >",
        '<td x="</td>">',
        "<td a=b/>",
        "<td/>",
        "<th>",
        "</th>",
    ),
    *(
        "<b>",
        "</b>",
        "<div>",
        "</div>",
        "<br>",
        "<br/>",
        "<tdx>",
        "<!DOCTYPE html>",
        "<?php x ?>",
    ),
    *(
        "<!-- <td>no</td> -->",
        "<script>'<td>no'</script>",
        "<STYLE>td > b {}</style>",
        "<script/>",
    ),
    *(
        "1",
        " 2 ",
        "\n",
        "\xa0",
        "é",
        "&amp;",
        "&nbsp;",
        "&#46;",
        "&lt;td&gt;",
        "1 < 2",
        ">",
    ),
)


@pytest.mark.parametrize(
    ("page", "rows"),
    [
        (
            "<table><tr><th>Day</th></tr><tr><td>a</td><td>b</td></tr></table>",
            [[], ["a", "b"]],
        ),
        ("<p>Back shortly</p><tr><td>no table</td></tr>", []),
        ("<table><tr><td> 16.62 <i>12</i>&nbsp;</td></tr></table>", [["16.6212"]]),
        ("<table><tr><td>a<td>b</tr></table>", [["ab", "b"]]),
        ("<table><tr><td>cut of", [["cut of"]]),
        ("<table><tr><td>56.1</t", [["56.1</t"]]),
        (
            "<table><tr><td>a<table><tr><td>b</td></tr></table></td></tr></table>",
            [["ab", "b"], ["b"]],
        ),
        ("<table><tr><td>a <!-- </td> --> b</td></tr></table>", [["ab"]]),
        ("<table><tr><td>a</td></tr><!-- <tr><td>b</td></tr></table>", [["a"]]),
        pytest.param(
            f"<table><tr><td>&#{'9' * 5000};", [["\ufffd"]], id="endless reference"
        ),
        pytest.param(
            f"<table><tr><td>&#{'0' * 5000}53;6", [["56"]], id="padded reference"
        ),
        ("<table><tr><td>&amp;lt;</td></tr></table>", [["&lt;"]]),
    ],
)
def test_parses_table_rows(page, rows):
    assert read_table_rows(page) == rows


@settings(max_examples=2_000, deadline=None, derandomize=True)
@given(
    st.sampled_from(["", "<table><tr><td>"]),
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30),
)
def test_matches_reference_parser_on_malformed_html(prefix, fragments):
    page = prefix + "".join(fragments)
    assert read_table_rows(page) == naive_ingest.table_rows(page)


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", '<a ="', '<td a="', "<!--", "<script ", "<b>", "</i>"],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.monotonic()
    read_table_rows("<table><tr><td>" + piece * 100_000 + ">")
    assert time.monotonic() - start_time < 5


@pytest.mark.parametrize(
    "rows",
    [
        "<tr><td>2025-10-15<td>56.1234" * 14_000,
        "<tr>" * 50_000 + "<td>" + "x" * 200_000,
    ],
    ids=["cells in cells", "rows around one cell"],
)
def test_read_leading_cells_scales_linearly_with_unclosed_elements(rows):
    start_time = time.monotonic()
    parsed_rows = read_leading_cells(f"<table>{rows}", 2)
    assert sum(len(cell) for row in parsed_rows for cell in row) < len(rows)
    assert time.monotonic() - start_time < 5


@pytest.mark.parametrize(
    ("cell", "shown"),
    [
        ("0" * 99 + "2024", "2024"),
        ("0" * 99 + "2,024", "2024.00000"),
        ("56.12344" + "9" * 99, "56.12344"),
        ("5" + "0" * 99 + "<td>e-98", "50.00000"),
        ("May" + " " * 99 + "5,\n2024", "May 5, 2024"),
        ("9" * 99, "9" * 99),
        ("note " * 99 + "end<td>inner", "note " * 99 + "end…"),
    ],
    ids=[
        "year",
        "no year",
        "long fraction",
        "across cells",
        "date",
        "too large",
        "enclosing",
    ],
)
def test_long_cell_abbreviation_preserves_meaning(cell, shown):
    assert read_leading_cells(f"<table><tr><td>{cell}", 1) == [[shown]]


FLAT_PAGE = (
    *(
        "<!DOCTYPE html>",
        "<div>",
        "<b>",
        "<!-- <table><tr><td>old</td></tr></table> -->",
    ),
    *(
        "<script>'<table><tr><td>no'</script>",
        "<TABLE border=1 id='a'>",
        "<tbody>",
        "<tr>",
    ),
    *(
        "<th>",
        "Day",
        "</th>",
        "</tr>",
        "\n",
        '<TR class="odd">',
        "<td>",
        "May 5, 2024",
        "</td>",
    ),
    *(
        "<td>",
        " 5",
        "<span>",
        "<b>",
        "6 ",
        "</b>",
        "</span>",
        "<!-- seen -->",
        "&#46;1",
        "</TD >",
    ),
    *(
        "<td>",
        "</td>",
        "</tr>",
        "</tbody>",
        "</table>",
        "<table>",
        "<tr>",
        "<td>",
        "₱ ",
        "</td>",
    ),
    *("</tr>", "</table>", "</b>", "</div>"),
)


def test_flat_page_uses_fast_path(monkeypatch):
    monkeypatch.delattr(html, "_spans")
    assert read_leading_cells("".join(FLAT_PAGE), 2) == [
        [],
        ["May 5, 2024", "56.1"],
        ["₱"],
    ]
    padded_page = (
        f"<table><tr><td>{'0' * 99}2024</td><td>&#{'0' * 5000}53;6</td></tr></table>"
    )
    assert read_leading_cells(padded_page, 2) == [["2024", "56"]]


def test_leading_cells_match_full_parse_on_mutated_flat_page():
    for fragment in (
        *HTML_FRAGMENTS,
        "",
        "<",
        "<tbody>",
        "</tbody>",
        "<track>",
        "<!-->",
        "<!--->",
        "<!--",
    ):
        for pos in range(len(FLAT_PAGE) + 1):
            for suffix in (FLAT_PAGE[pos:], FLAT_PAGE[pos + 1 :]):
                page = "".join((*FLAT_PAGE[:pos], fragment, *suffix))
                assert read_leading_cells(page, 3) == [
                    row[:3] for row in read_table_rows(page)
                ]


@pytest.mark.parametrize("opening", ["", "<table><tr><td>"])
@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        "<a b='",
        '<td a="',
        "<!--",
        "<script ",
        "<b>",
        "<table></table>",
        "</td><td>",
    ],
)
def test_non_flat_page_detection_takes_linear_time(opening, piece):
    start_time = time.monotonic()
    read_leading_cells(opening + piece * 100_000 + "<td>", 2)
    assert time.monotonic() - start_time < 5
