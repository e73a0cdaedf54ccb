"""Small made-up documents and vectors for the corpus operators, odd rows included."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, id int"


def _prose(seed: int, words: int) -> str:
    """Invented words, for tests only."""
    draw = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "Su", "té", "vo", "zan"]
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Copies, near-copies, shared passages, nulls, empty, tiny and very long texts; all made up."""
    base, passage = _prose(1, 150), _prose(2, 90)
    edited = base.split(" ")
    edited[75] = "changed"
    tail = base.split(" ")[:-4]
    return [
        None,
        "",
        " \n\t ",
        base,
        base,
        base.upper(),
        " ".join(edited),
        " ".join(tail),
        f"{_prose(3, 40)}\n{passage} {_prose(4, 30)}",
        f"{_prose(5, 10)} {passage}\n",
        passage,
        "one",
        "one",
        "two words",
        "say it again " * 200,
        _prose(6, 20_000),
        "x" * 5000,
        "é" * 900 + " " + "é" * 900,
        f"\x00{passage} end <|endoftext|>",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names the operators use themselves."""
    rows = [(i * 3, t, None if i % 5 == 0 else "en", None if i == 7 else f"s{i % 3}", None, 0.5, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
