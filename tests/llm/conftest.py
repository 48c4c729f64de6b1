"""Small documents that hold every odd case."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, score double, component_id string, n bigint, word string"


def invented_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, empty, long and null texts."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    some = lambda n: " ".join(draw.choices(words, k=n))
    long, line, base = some(6000), some(60), some(120).split()
    rows: list[tuple[int | None, str | None]] = [(1, long), (2, None), (3, ""), (4, " \t\n "), (5, "one"), (6, "One"), (7, long)]
    rows += [(10 + i, f"{some(20)} {line}\n{some(20)}") for i in range(30)]
    for i in range(30):
        edited = list(base)
        for at in draw.sample(range(len(edited)), i // 6):
            edited[at] = draw.choice(words)
        rows.append((50 + i, "  ".join(edited)))
    return [*rows, (90, some(40)), (90, some(40)), (91, line), (91, line), (None, f"{line} é ü 中文"), (92, "é" * 500)]


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    return invented_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with other columns, whose names results use too."""
    return spark.createDataFrame([(i, t, None, None, 7, "x") for i, t in texts], SCHEMA).repartition(3)
