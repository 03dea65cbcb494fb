"""The table rows of an HTML page.

Nested tables and unclosed elements take a stack to read, which no built-in function has, so pages
are read in Python. A cell that is never closed holds the rest of its page. Cells are therefore kept
as spans of one text, and a page takes memory in proportion to its size.

A page is flat if none of its tables is nested and all their elements are closed. It needs no stack,
so its leading cells are found by regular expressions alone, without a step of Python for each tag.
"""

import re
from collections import defaultdict
from html import unescape
from itertools import accumulate

from palitan.functions.text import WHITE_SPACE, compact_span

# Marks a cell whose text goes on in the cells inside it, or was given with an earlier row.
TRUNCATION_MARKER = "…"
_MAX_SHORT_CELL_CHARS = 64

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Text, then the markup that ends it. Most cells hold nothing but text, and are taken in one piece.
# Of other markup, only the parts of a tag are captured.
_TOKEN = re.compile(
    r"""
    ( [^<]*+ (?: <(?![a-z/!?]) [^<]*+ )*+ )
    (?: < (t[dh]) (?: \s++ \w++ = "[^"]*+" )*+ \s*+ > ([^<]*+) </ \2 \s*+ >
      | <script (?=[\s>]) (?![^>]*/>) .*? (?: </script\s*> | \Z )
      | <style  (?=[\s>]) (?![^>]*/>) .*? (?: </style\s*>  | \Z )
      | < (/?) ([a-z][^\s/>]*+)
          (?: [^>=/]++ | /(?!>) | =\s*+ (?: "[^"]*+" | '[^']*+' | [^\s>]*+ ) )*+ (/?) >
      | <!-- .*? (?: --> | \Z )
      | < [^>]*+ >
      | \Z )
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Python refuses to convert thousands of digits. Eight significant ones already exceed every
# character, so the others can go without changing what a reference means.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# The parts of a flat page. In its tables no attribute holds a bracket, so each "<" starts a tag.
_TAG_END = r"""(?: > | (?: \s++ [\w-]++ (?: = (?: "[^"<>]*+" | '[^'<>]*+' | [\w%.-]++ ) )?+ )*+
                       \s*+ > )"""
_OTHER_TAG_NAME = (
    r"(?! (?: t(?:[dhr]|able|head|body|foot) | script | style ) [\s/>] ) (?=[a-z])"
)
_FLAT_CELL = rf"""
      <td {_TAG_END} [^<]*+ </td>
    | <th {_TAG_END} [^<]*+ </th>
    | < (?=t[dh]) (?P<cell>..) {_TAG_END} [^<]*+
      (?: < {_OTHER_TAG_NAME} (?P<outer>\w++) {_TAG_END} [^<]*+
          (?: < {_OTHER_TAG_NAME} (?P<inner>\w++) {_TAG_END} [^<]*+ </ (?P=inner) \s*+ > [^<]*+ )*+
          </ (?P=outer) \s*+ > [^<]*+
        | <!-- (?= [^<>]{{2}} ) [^<>]*+ (?<=--) > [^<]*+ )*+
      </ (?P=cell) \s*+ >
"""
_FLAT_ROW = rf"<tr {_TAG_END} [^<]*+ (?: (?: {_FLAT_CELL} ) [^<]*+ )*+ </tr \s*+ >"
_ROW_GROUP = rf"</? t(?:head|body|foot) {_TAG_END}"
_OTHER_MARKUP = rf"""
      </? {_OTHER_TAG_NAME} [^\s/>]++
          (?: > | (?: [^>=/]++ | /(?!>) | =\s*+ (?: "[^"]*+" | '[^']*+' | [^\s>]*+ ) )*+ /? > )
    | <script (?=[\s>]) (?![^>]*/>) .*? </script\s*>
    | <style  (?=[\s>]) (?![^>]*/>) .*? </style\s*>
    | <!-- .*? -->
    | <! (?!--) [^>]*+ >
"""

# Everything up to the end of the next flat table, or of the page if it has no more tables.
_NEXT_FLAT_TABLE = re.compile(
    rf"""
    [^<]*+ (?: (?> {_OTHER_MARKUP} ) [^<]*+ )*+
    (?: <table {_TAG_END} [^<]*+
            (?P<rows> (?: (?: {_FLAT_ROW} | {_ROW_GROUP} ) [^<]*+ )*+ ) </table \s*+ >
      | \Z )
    """,
    _TOKEN.flags,
)
_ROW_START = re.compile(r"<[tT][rR][\s>]", re.ASCII)
# A flat cell's text if that is short and needs no cleaning, and else its content.
_CELL = re.compile(
    rf"""
    <[tT][dD] (?: > | \s [^>]*+ > )
    (?: (?![ ]) ( [A-Za-z0-9 ,./-]{{1,{_MAX_SHORT_CELL_CHARS}}}+ ) (?<![ ]) </
      | ( [^<]*+ (?: < (?!/[tT][dD][\s>]) [^<]*+ )*+ ) )
    """,
    re.ASCII | re.VERBOSE,
)
_TAG = re.compile("<[^>]*+>")

_Span = tuple[int, int]


def read_table_rows(page: str) -> list[list[str]]:
    """Each ``tr`` inside a table, in order of opening, as the texts of the ``td`` inside it.

    A cell's text joins its pieces, each decoded and stripped. An end tag closes the innermost
    open element of its name together with everything inside, and is ignored if there is none.
    """
    text, cells, rows = _spans(page)
    return [
        [text[start:end] for start, end in cells[first:last]] for first, last in rows
    ]


def read_leading_cells(page: str, n_cells: int) -> list[list[str]]:
    """The first ``n_cells`` of each row, as texts that read as the same dates and numbers.

    A short cell is given whole, and a long date or number in a short form. Any other long cell is
    given once, up to the first cell inside it, and ``CONTINUES`` stands for the rest.
    """
    if (flat_rows := _split_flat_rows(page)) is not None:
        return [
            [
                text or _parse_flat_cell(content)
                for text, content in _CELL.findall(row)[:n_cells]
            ]
            for row in flat_rows
        ]

    text, cells, rows = _spans(page)
    stand_ins: dict[int, str] = {}

    def shown(cell: int) -> str:
        start, end = cells[cell]
        if end - start <= _MAX_SHORT_CELL_CHARS:
            return text[start:end]
        if cell in stand_ins:
            return stand_ins[cell]
        short = compact_span(text, start, end)
        stand_ins[cell] = short or TRUNCATION_MARKER
        own_end = min(end, cells[cell + 1][0]) if cell + 1 < len(cells) else end
        return short or text[start:own_end] + TRUNCATION_MARKER * (own_end < end)

    return [
        list(map(shown, range(first, min(last, first + n_cells))))
        for first, last in rows
    ]


def _split_flat_rows(page: str) -> list[str] | None:
    """The markup of each row of a flat page; None if the page is not flat."""
    rows: list[str] = []
    position = 0
    while table := _NEXT_FLAT_TABLE.match(page, position):
        if table["rows"] is None:
            return rows
        rows += _ROW_START.split(table["rows"])[1:]
        position = table.end()
    return None


def _parse_flat_cell(content: str) -> str:
    """The text of a cell that holds no other, in its short form if it is a long date or number."""
    repaired = (
        _LONG_CHAR_REFERENCE.sub(r"&#\1", content) if "&#" in content else content
    )
    text = "".join(
        [unescape(piece).strip(WHITE_SPACE) for piece in _TAG.split(repaired) if piece]
    )
    return (
        text
        if len(text) <= _MAX_SHORT_CELL_CHARS
        else compact_span(text, 0, len(text)) or text
    )


def _spans(page: str) -> tuple[str, list[_Span], list[_Span]]:
    """The text of all cells, each cell's span of it, and each row's span of the cells."""
    # Until the end, a cell is a span of pieces. An open span has no end yet.
    pieces: list[str] = []
    cells: list[list] = []
    rows: list[list] = []
    open_names: list[str] = []
    open_spans: dict[str, list[list]] = defaultdict(list)
    open_tables = open_spans["table"]
    open_cells = open_spans["td"]

    for text, plain_cell, content, is_end_tag, name, closes_itself in _tokenize(page):
        if text and open_cells:
            pieces.append(unescape(text).strip(WHITE_SPACE))
        if plain_cell:
            if plain_cell.lower() == "td":
                cells.append([len(pieces), len(pieces) + 1])
            pieces.append(unescape(content).strip(WHITE_SPACE))
        name = name.lower()
        if not name or name in VOID_ELEMENTS:
            continue
        if not is_end_tag:
            span = [len(pieces if name == "td" else cells), None]
            if name == "td":
                cells.append(span)
            elif name == "tr" and open_tables:
                rows.append(span)
            open_names.append(name)
            open_spans[name].append(span)
        if (is_end_tag or closes_itself) and open_spans[name]:
            closed = None
            while closed != name:
                closed = open_names.pop()
                open_spans[closed].pop()[1] = len(pieces if closed == "td" else cells)

    at = [0, *accumulate(map(len, pieces))]
    return (
        "".join(pieces),
        [(at[start], at[-1 if end is None else end]) for start, end in cells],
        [(first, len(cells) if last is None else last) for first, last in rows],
    )


def _tokenize(page: str) -> list[tuple[str, ...]]:
    """The page's matches of ``_TOKEN``. Markup that the end of the page cuts off counts as text."""
    whole, last_bracket, rest = page.rpartition(">")
    repaired = whole + last_bracket + rest.replace("<", "&lt;")
    return _TOKEN.findall(_LONG_CHAR_REFERENCE.sub(r"&#\1", repaired))
