from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: null and repeated ids, null, empty, short, long and copied texts."""
    import random

    r = random.Random(3)
    base = [" ".join("".join(r.choice("abcdeé") for _ in range(r.randint(1, 5))) for _ in range(120)) for _ in range(12)]
    rows: list[tuple[int | None, str | None]] = [
        (None, None), (None, "a b"), (1, ""), (2, None), (3, " \n\t "), (4, "One"), (4, "One"), (5, "one two"), (6, "x" * 5000), (7, "ÉTÉ été 漢字 😀")]
    for i in range(150):
        parts = [r.choice(base).split(" ") for _ in range(r.randint(1, 4))]
        rows.append((r.choice([None, *range(10, 120)]), "\n".join(" ".join(p[r.randint(0, 60) :]) for p in parts)))
    return [*rows, *rows[-20:], *((200 + i, rows[20][1] + f" end{i % 3}") for i in range(30))]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The made-up documents with further columns, some named like those the operators add."""
    rows = [(i, t, "n", 1, "k") for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, spans int, key string").repartition(4)
