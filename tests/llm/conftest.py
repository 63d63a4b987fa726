"""Small invented documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

WORDS = [f"{a}{b}" for a in ("ba", "ko", "tri", "ulm", "Sé", "der") for b in ("n", "ra", "st", "zel", "vo", "é")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts: null, empty, wordless, tiny, very long, copies, and near copies."""
    long = prose(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "One."), (5, "two words"), (6, long), (7, long)]
    for k in range(8, 60):
        rows.append((k, prose(k, 40 + k)))
    for k in range(60, 90):  # copies of one text with a few words changed
        words = prose(8, 300).split(" ")
        for at in random.Random(k).sample(range(300), k % 7):
            words[at] = f"new{k}"
        rows.append((k, " ".join(words)))
    return [*rows, (9, prose(9, 49)), (None, prose(10, 50)), (None, None)]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts with columns whose names the operators use inside."""
    rows = [(i, t, "x", f"s{(i or 0) % 3}" if i != 11 else None, 1, "k") for i, t in odd_texts]
    return spark.createDataFrame(
        rows, "doc_id long, text string, key string, source string, member int, host string").repartition(3)
