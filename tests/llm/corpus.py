"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa

from palitan.llm.tables import DOCUMENTS

SYLLABLES = {
    "north": "sk kr fj ø ul en dag tt hv ing".split(),
    "south": "la ri ción mo que ña de ar to es".split(),
    "east": "щи ко на сть про да ли ен ов ый".split(),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " \t\n\v\f\r",
        "x",
        "12 345 ?!",
        "A a",
        "\0",
        "😀 😀",
        "a\xa0b c\u2003d e\x85f",
    ),
    *(
        "İSTANBUL ǅ ẞ ΟΔΟΣ",
        "e\u0301 \u0301e,",
        "it's  they'll\n\n 'd",
        "漢字かな交じり文。",
    ),
    *("a <|endoftext|> b<|endoftext|>\n\n <|startoftext|>", "one\r\ntwo\n\nthree\n"),
]
# Fragments that produce token boundary edge cases when concatenated.
FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\x1c",
        "\u0301",
        ",",
        ".",
        "...",
    ),
    *(
        "'",
        "'s",
        "'ll",
        "the",
        "A",
        "é",
        "ΟΣ",
        "漢",
        "😀",
        "12",
        "<|endoftext|>",
        "<|",
        "|>",
    ),
]
LONG_TEXTS = ["na" * 150_000, " ".join(f"w{n % 9_973}" for n in range(120_000))]


def prose(seed, n_words=120, language="south"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 10]) for start in range(0, n_words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed, n_words=120):
    return " ".join(f"{word.upper()}$$$" for word in prose(seed, n_words).split())


def documents(spark, texts, ids=None, langs=None):
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns), DOCUMENTS.schema).coalesce(2)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name")))


def are_conflicting_columns_unchanged(df, *names):
    """Return whether the columns from :func:`add_conflicting_columns` kept their original value."""
    distinct_rows = (
        df.select(*(f"`{name}`" for name in (*names, "odd.name"))).distinct().collect()
    )
    return [set(row) for row in distinct_rows] == [{"mine"}]
