"""Texts with the odd cases that every text operator has to handle."""

import pytest

from tests.conftest import tables_dir

#: Made up for the tests: empty and blank texts, other scripts, odd spaces, very long words.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "one two three four", "  two  spaces ", "it's we'll don't 'S", "x" * 5000,
    "日本語 テキスト", "é é Å ΣΑΣ İstanbul ﬁne", "a b c\x1cd\x85e", "\t \r\n" * 40, "<|endoftext|> in a text <|endoftext|>",
    "12 345 6,7 8.9", "☃ ☃☃ a☃b", "word " * 3000, "same line\nsame line\nother line\nsame line",
]


@pytest.fixture(scope="session")
def small() -> str:
    return tables_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts and a repeated row, with columns whose names clash with results."""
    rows = [(i, t, None if i % 3 else "h", "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, source string, ids string")
