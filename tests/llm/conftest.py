import functools
import os

import pytest
from tokenizers import Tokenizer

# Texts made up for the tests: null, empty, blank, non-ASCII, very long, repeated.
ODD_TEXTS = [
    None, "", " \n\t ", "one", "Two words", "A  double  space, and a trailing one ", "naïve café — 日本語 текст",
    "line one\nline two\r\n\r\n  indented", "a <|endoftext|> b is a special token", "it's 12,345.67 (or so)...",
    "same text twice here", "same text twice here", "x" * 5000, "long words and more of them. " * 3000, "\x00 control \x1f",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with odd texts, and with columns whose names jobs might use themselves."""
    rows = [(i, t, "en", i, i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, size long, component_id long")


@pytest.fixture(scope="session")
def repeated_ids(spark):
    return spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "d"), (None, "a b c"), (None, None), (2, None)],
                                 "doc_id long, text string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string")


@pytest.fixture(scope="session")
def tokenizer_json():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
            return f.read()
    return read


@pytest.fixture(scope="session")
def encode():
    """Ids and spans of a whole text, straight from the tokenizer."""
    read = functools.cache(Tokenizer.from_str)

    def run(tokenizer_json, text):
        return read(tokenizer_json).encode(text or "", add_special_tokens=False)
    return run
