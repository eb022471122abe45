import os

import pytest

LONG = " ".join(f"w{i * i % 997}" for i in range(20_000))

#: Made up for the tests: null and repeated ids, no text, white space alone, other scripts, one very long text.
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "One two THREE four five six"),
    (4, "One two THREE four five six"),
    (5, "one TWO three four five six"),
    (5, "the same id with another text than before"),
    (6, LONG),
    (7, LONG + " end"),
    (8, "\xdcn\xefc\xf6de　wide \U0001f600 x\x00y it's 1,000.5\r\n\r\nend "),
    (9, "a"),
    (None, "a row without an id stays a row"),
    (None, "one two three four five six"),
    (None, None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd rows with extra columns whose names the operators may use inside."""
    names = ["id", "node", "words", "score", "label", "key", "rank", "held"]
    kinds = "doc_id long, text string, " + ", ".join(f"{n} string" for n in names)
    return spark.createDataFrame([(*row, *names) for row in ODD_ROWS], kinds)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
