"""Tests for parsing dates and rates from JSON. All payloads, valid or malformed, are synthetic."""

import pytest

from palitan.functions.payloads import history_rows, latest_rows

MEMBERS = '"date": "2024-01-02", "rates": {"PHP": 56.10}'
VALID_PAYLOAD = f"{{{MEMBERS}}}"


@pytest.mark.parametrize(
    "other",
    [
        "9" * 5_000,
        "[" * 1_100 + "]" * 1_100,
        '{"a": [' * 50_000 + '"]}"' + "]}" * 50_000,
    ],
    ids=["long number", "deep", "deeper than the stack"],
)
def test_ignores_unknown_fields(other):
    assert latest_rows(f'{{"other": {other}, {MEMBERS}}}') == [["2024-01-02", "56.10"]]


def test_oversized_number_does_not_affect_other_entries():
    entries = f'"a": {{"PHP": 1}}, "b": {{"PHP": {"9" * 1_200}}}, "c": {{"PHP": 3}}'
    assert history_rows(f'{{"rates": {{{entries}}}}}')[::2] == [["a", "1"], ["c", "3"]]


@pytest.mark.parametrize(
    "body",
    [
        *(
            "",
            " ",
            "null",
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD * 2,
            VALID_PAYLOAD.replace('"', "'"),
        ),
        *(f"{VALID_PAYLOAD},null] junk", f"{VALID_PAYLOAD},{{}}]", f"{{{MEMBERS},}}"),
        pytest.param(
            f'{{"a": {"[" * 50_000}1,{"]" * 50_000}, {MEMBERS}}}', id="deep error"
        ),
        pytest.param(
            f'{{"a": {"[" * 50_000}}}{"]" * 49_999}, {MEMBERS}}}', id="deep mismatch"
        ),
        pytest.param(f'{{{MEMBERS}, "a": {"[" * 50_000}', id="deep and cut off"),
    ],
)
def test_body_must_be_single_valid_json_object(body):
    assert latest_rows(body) is None
    assert history_rows(body) is None


@pytest.mark.parametrize(
    ("rates", "shown"),
    [
        (r'"\u007b\"PHP\": 5}"', None),
        ('{"PHP": 1, "PHP": "2"}', "2"),
        ('{"PHP": [5]}', "[…]"),
        ('{"PHP": true}', "true"),
        (r'{"PHP": "\ud800"}', "?"),
    ],
)
def test_rate_must_be_number_or_string_in_json_object(rates, shown):
    assert latest_rows(f'{{"rates": {rates}}}') == [[None, shown]]
