"""Cutting Han runs into words: all splits of short runs, and very long runs."""

from __future__ import annotations

import random
import time
from collections import Counter
from math import log

from wordloom.operators.segment import Dictionary, WeightedDictionary, cheapest_words, longest_matches
from wordloom.plans.han import segmented_frequencies, word_sequence

LINES = "path string, byte_offset bigint, line string"
LEXICON = "term string, freq bigint, tag string"


def _splits(run: str) -> list[list[str]]:
    return [[run[:i], *rest] for i in range(1, len(run) + 1) for rest in _splits(run[i:])] if run else [[]]


def test_most_probable_words_equal_the_cheapest_of_all_splits(spark):
    rng = random.Random(8)
    terms = {"".join(rng.choices("甲乙丙", k=rng.randint(1, 4))): rng.choice([None, 1, 1, 5, 5, 40]) for _ in range(25)}
    runs = ["".join(rng.choices("甲乙丙丁", k=rng.randint(1, 9))) for _ in range(60)]
    weights = {t: max(f or 1, 1) for t, f in terms.items()}
    total = sum(weights.values())

    def cost(word):
        return round(1000 * log(total / weights.get(word, 1)))

    expected = Counter()
    for run in runs:
        allowed = [s for s in _splits(run) if all(len(w) == 1 or w in terms for w in s)]
        expected.update(min(allowed, key=lambda s: (sum(map(cost, s)), [-len(w) for w in s])))
    lexicon = spark.createDataFrame([(f" {t}　", f, None) for t, f in terms.items()] + [("甲", 0, "n"), ("", 9, None)], LEXICON)
    assert ("甲" in terms) and WeightedDictionary(lexicon).total == total
    lines = spark.createDataFrame([("/a", i, f"{run} Ab1") for i, run in enumerate(runs)], LINES)
    found = {r["word"]: r["cnt"] for r in segmented_frequencies(lines, WeightedDictionary(lexicon)).collect()}
    assert found == expected | Counter({"ab1": len(runs)})


def test_choosing_words_takes_linear_time():
    def seconds(choose, size):
        terms = [(i, k, 3) for i in range(size) for k in (1, 2, 3) if i + k <= size]
        start = time.process_time()
        assert choose(size, terms)[0] == 3
        return time.process_time() - start

    for choose in (longest_matches, cheapest_words(9)):
        short = min(seconds(choose, 30_000) for _ in range(3))
        assert seconds(choose, 300_000) < 40 * short


def test_a_run_of_a_hundred_thousand_characters(spark):
    run = "甲乙丙" * 33_334
    lines = spark.createDataFrame([("/a", 0, run), ("/a", 9, "丙甲乙")], LINES)
    lexicon = spark.createDataFrame([("甲乙", 3, None), ("丙甲", 2, None)], LEXICON)
    counts = {r["word"]: r["cnt"] for r in segmented_frequencies(lines, Dictionary(lexicon)).collect()}
    assert counts == {"甲乙": 1, "丙甲": 33_334, "乙": 33_334, "丙": 1}
    words = word_sequence(lines, Dictionary(lexicon)).where("byte_offset = 0").orderBy("seq").collect()
    assert "".join(r["word"] for r in words) == run
