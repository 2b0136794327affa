"""Spelling variants, compressed vectors and source mixes against plain versions of the same rules."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import floor, inf, nan

import numpy as np
import pytest

from wordloom.llm import spelling, vector_codes
from wordloom.llm.source_mix import mix_sources


def _edits(word: str, letters: str) -> set[str]:
    """All words that differ from ``word`` by one character."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b}
    out |= {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def _variants(n: dict[str, int], letters: str) -> set[tuple]:
    near = {w: sorted((-n[x], x) for x in _edits(w, letters) if x in n) for w in n}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def _made_up_words() -> list[str]:
    """Words of few letters, so that many are near, with runs of one letter, ties and chains of forms."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abÉ", k=rng.randint(6, 8))) for _ in range(150)]
    counts = {w: rng.choice([4, 5, 6, 30, 200]) for w in words} | {"a" * 300: 5, "a" * 301: 25, "a" * 302: 125, "short": 50}
    return [w for w, k in counts.items() for _ in range(k)]


@pytest.mark.parametrize("shard", [spelling.SHARD_CHARACTERS, 300])
def test_spelling_variants_equal_all_edits(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD_CHARACTERS", shard)
    words = _made_up_words()
    table = spark.createDataFrame([(w, 1) for w in words] + [(None, 1)], "word string, n int")
    found = spelling.spelling_variants(table).collect()
    n = {w: k for w, k in Counter(words).items() if k >= 5 and len(w) >= 6}
    assert len(found) == len(n) and {tuple(r) for r in found} == _variants(n, "abÉ")


def test_words_of_documents_and_empty_tables(spark):
    texts = ["Straße-ÉTUDES2Banana", None, "", "short words only", "naïveté"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(map(tuple, spelling.document_words(docs).collect()))
    assert found == [(0, "banana"), (0, "straße"), (0, "Études"), (4, "naïveté")]
    assert spelling.spelling_variants(docs.limit(0).selectExpr("text as word")).count() == 0


@pytest.mark.parametrize("top", [900, 1 << 20, 1 << 27])
def test_products_of_large_integers_are_exact(top):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-top, top, (40, 16)), rng.integers(-top, top, (9, 16))
    a[0], b[0] = -top, -top
    assert (vector_codes.products(a, b) == a @ b.T).all()


def _compressed(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    cells = np.array([[floor(1024 * x) for x in v] for v in vectors]).reshape(len(vectors), parts, -1)
    books = cells[:entries].transpose(1, 0, 2).copy()
    for again in range(rounds + 1):
        far = np.array([[((v - books[p]) ** 2).sum(axis=1) for p, v in enumerate(row)] for row in cells])
        code = far.argmin(axis=2)
        for p in range(parts) if again < rounds else ():
            for e in set(code[:, p]):
                books[p, e] = cells[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return [bytes(c.tolist()) for c in code], far.min(axis=2).sum(axis=1).tolist(), books


@pytest.mark.parametrize("sorted_at_once", [vector_codes.SORTED_AT_ONCE, 20])
def test_vector_codes_equal_plain_rounds(spark, monkeypatch, sorted_at_once):
    monkeypatch.setattr(vector_codes, "SORTED_AT_ONCE", sorted_at_once)
    rng = random.Random(2)
    good = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(90)]
    good += [good[0], [0.0] * 8, [5000.5] * 8]
    rows = [(i, v, None, "x") for i, v in enumerate(good)]
    bad = [None, [], [1.0, None] * 4, [nan] * 8, [inf] * 8, [1.0] * 4]
    rows += [(i, v, 3, "y") for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, kept string").repartition(5)
    codes, books = vector_codes.compress_vectors(table, keep=["vec_id", "label", "kept"], entries=12, rounds=3)
    code, error, expected = _compressed(good, 4, 12, 3)
    assert (books == expected).all()
    found = sorted((r["vec_id"], r["label"], r["kept"], bytes(r["code"]), r["error"]) for r in codes.collect())
    assert found == [(i, None, "x", c, e) for i, (c, e) in enumerate(zip(code, error, strict=True))]


def test_vector_codes_of_no_and_of_too_large_vectors(spark):
    table = spark.createDataFrame([(1, [1e9] * 8)], "vec_id long, embedding array<double>")
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError, match="exact"):
        vector_codes.compress_vectors(table)


def test_mix_takes_each_target_in_even_shares(spark):
    rng = random.Random(3)
    sources = ["a", "b", "c", "d", None]
    docs = [(i, "w " * rng.choice([0, 1, 5, 80, 300]), rng.choice(sources), i) for i in range(400)]
    docs += [(400, "w " * 60_000, "b", 0), (401, None, "a", 0), (402, "", None, 0), (3, docs[3][1], docs[3][2], 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, slot int")
    mix = mix_sources(table, block=64)
    placed, pieces = mix.documents.collect(), mix.pieces.collect()
    assert sorted((r["doc_id"], r["size"], str(r["source"])) for r in placed) == sorted(
        (i, (t or "").count("w"), str(s)) for i, t, s, _ in docs
    )

    size = {r["source_no"]: r["source_size"] for r in placed}
    target = {r["source_no"]: r["target"] for r in placed}
    assert [r["source_no"] for r in placed if r["source"] is None][0] == 5
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    open_ = {s: target[s] / (5, 2, 1)[(s - 1) % 3] for s in size if target[s] < 2 * size[s]}
    assert max(open_.values()) == pytest.approx(min(open_.values()))
    assert all(2 * size[s] <= max(open_.values()) * (5, 2, 1)[(s - 1) % 3] for s in size if s not in open_)

    # Every word of the mix is filled once, and no document is used more than twice anywhere.
    taken, used = Counter(), defaultdict(Counter)
    for r in pieces:
        taken[r["source_no"]] += r["length"]
        used[r["source_no"], r["begin"]].update(range(r["start"], r["start"] + r["length"]))
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in size)
    assert max(n for words in used.values() for n in words.values()) == 2
    # Half of the mix already has the target shares, but for a few blocks.
    half = sorted(pieces, key=lambda r: (r["slot"], r["source_no"], r["offset"]))
    middle = sum(-(-t // 64) for t in target.values()) / 2
    first = Counter()
    for r in half:
        first[r["source_no"]] += r["length"] if r["slot"] < middle else 0
    assert all(abs(first[s] - target[s] / 2) <= 8 * 64 for s in size)

    again = mix_sources(table.repartition(7), block=64).pieces.collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, pieces))


def test_mix_of_nothing(spark):
    table = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r["size"], r["target"]) for r in mix_sources(table).documents.collect()] == [(0, 0.0), (0, 0.0)]
    assert mix_sources(table.limit(0)).documents.count() == 0
