"""Small document tables for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b + c for a in "bdfglmnprst" for b in "aeiou" for c in ("n", "r", "s", "l", "ma", "to")]


def prose(seed: int, n: int) -> str:
    """``n`` made-up words in lines of twelve."""
    words = random.Random(seed).choices(WORDS, k=n)
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Copies, near copies, ties, a very long text, and null, empty and blank ones; extra columns clash with results."""
    base = prose(1, 200)
    texts = [base, base, base.replace("ban", "bun", 2), base.upper(), prose(2, 300), None, "", " \n\t ", "one", "one", "one two"]
    texts += [prose(1, 200) + f"\nthe end {i}" for i in range(20)] + [prose(3, 30_000), "é" * 40 + "\n" + "é" * 40]
    rows = [(i, t, "en", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, id int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
