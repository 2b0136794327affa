"""Operators that score or search: held-out accuracy, recall and exact counts."""

from __future__ import annotations

import math
import os
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordloom.llm import attention_lm
from wordloom.llm.attention_lm import log_probabilities, unigram_scores
from wordloom.llm.permutation_index import nearest_neighbours
from wordloom.llm.queries import URL_RULES, tokenizer_json
from wordloom.llm.toxicity import toxicity
from wordloom.llm.url_model import judge_urls

from .conftest import prose


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    random = np.random.default_rng(5)
    points = random.normal(size=(300, 8)).round(1)
    points[50:90] = points[50]  # equal vectors tie
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [math.nan] * 8), (904, [None] + [1.0] * 7), (None, [1.0] * 8), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, "vec_id % 10 = 0", k=5).orderBy("query_id", "rank").collect()
    for q in range(0, 300, 10):
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        expected = np.lexsort((np.arange(300), distance))[:5].tolist()
        got = [r for r in found if r.query_id == q]
        assert [r.vec_id for r in got] == expected and [r.rank for r in got] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in got], distance[expected], rtol=1e-12)
    assert nearest_neighbours(table.limit(0), "true").count() == 0


def test_url_rules_and_models(spark):
    urls = [f"http://shop{i}.example.com/en/{i}" for i in range(40)] + [f"http://site{i}.com/x{i}" for i in range(40)]
    odd = [None, "", "no scheme", "HTTP://WWW.Example.COM/en/1?q=/x#y", "http://a.net/fr/", "http://net/es", "ftp://x.org"]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(odd + urls)), "page_id long, url string"), URL_RULES).collect()}
    assert len(rows) == len(odd + urls) and all(r.verdict in ("allow", "block") for r in rows.values())
    assert (rows[0].host, rows[0].path, rows[0].rule) == ("", "", None)
    assert (rows[3].host, rows[3].path, rows[3].rule, rows[3].verdict) == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert (rows[4].rule, rows[4].verdict, rows[5].rule) == ("net/fr/", "block", None)
    assert rows[7].rule == "example.com/en/" and rows[7].verdict == "block"


def test_toxic_words_are_found_in_held_out_documents(spark):
    # Made-up marker words stand for insults.
    marks = ["grumblefox", "snarkweed", "blightmoth"]
    texts = [(i, prose(i, 60) + (f" {marks[i % 3]} " + prose(i + 999, 5) if i % 4 == 0 else "")) for i in range(240)]
    table = spark.createDataFrame([*texts, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(160)] + [(161, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity(table, labels).collect()}
    assert len(scores) == 242 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in range(160, 240)]) > 0.95
    assert scores[500] < 0.3 and scores[501] < 0.3
    assert toxicity(table.limit(0), labels).count() == 0


def test_rare_toxic_words_count_beside_common_ones(spark):
    # Made-up marker words stand for insults; a tenth of the toxic documents has one of its own.
    def text(i):
        mark = "" if i % 4 else "snarkweed" if i % 40 == 0 else "grumblefox"
        return " ".join(f"{prose(1000 * i + k, 12)} {mark}" for k in range(2 if i % 40 == 0 else 6))

    table = spark.createDataFrame([(i, text(i)) for i in range(480)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity(table, labels).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(400, 480))


def test_toxicity_is_a_share_of_all_labels_not_of_the_sample(spark):
    table = spark.createDataFrame([(i, prose(i, 30)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = [r.score for r in toxicity(table, labels, examples=40).collect()]
    assert np.mean(scores) == pytest.approx(0.1, abs=0.02)


def test_every_subword_trains_the_language_model(monkeypatch):
    monkeypatch.setattr(attention_lm, "STEPS", 2)
    monkeypatch.setattr(attention_lm, "WINDOWS", 4)
    monkeypatch.setattr(attention_lm, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    followed = Counter()

    def gradient(p, x, y):
        followed.update(y.ravel().tolist())
        return np.zeros(size, np.float32)

    monkeypatch.setattr(attention_lm, "_gradient", gradient)
    size = sum(a * b for a, b in attention_lm.SHAPES.values())
    ids = np.arange(attention_lm.START, dtype="<u4")
    texts = [ids[:3], *[np.repeat(i, 40) for i in ids[3:300]], ids[300:305], ids[305:]]
    batch = pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in texts], pa.binary())], ["tokens"])
    for turn in range(attention_lm.ROUNDS):
        list(attention_lm._train(ids.astype(np.int64), np.zeros(size, np.float32), turn)(iter([batch])))
    assert all(followed[i] >= (40 if 3 <= i < 300 else 1) for i in ids.tolist())


def test_the_language_model_takes_little_memory_in_each_task():
    size = 49_152
    ids = np.random.default_rng(3).integers(0, size, 60_000).astype("<u4")
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([ids.tobytes()], pa.binary())], ["doc_id", "tokens"])
    classes = np.minimum(np.arange(size), attention_lm.FREQUENT)
    weights = np.zeros(sum(a * b for a, b in attention_lm.SHAPES.values()), np.float32)
    for step in (attention_lm._count_pairs(classes), attention_lm._score(classes, np.zeros(size), weights)):
        tracemalloc.start()
        list(step(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 80 << 20


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_language_model_learns_and_counts_are_exact(spark, odd_documents):
    held_out = F.col("doc_id") % 7 == 2
    counts = Counter()
    words = {r.doc_id: [*(r.text or "").lower().split(), None] for r in odd_documents.collect()}
    for i, w in words.items():
        if i % 7 != 2:
            counts.update(w)
    total, kinds = sum(counts.values()), len(counts)
    for r in unigram_scores(odd_documents, held_out).collect():
        w = words[r.doc_id]
        expected = sum(math.log10((counts[x] + 1) / (total + kinds + 1)) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert r.base_score == pytest.approx(expected)
    scores = {r.doc_id: r.score for r in log_probabilities(odd_documents, held_out, tokenizer_json("word_bpe_49k.json"), 2).collect()}
    assert len(scores) == len(words) and all(s < 0 for s in scores.values())
    # A held-out copy of a learned text is likelier than its length in random subwords would be.
    assert scores[2] / len(words[2]) > -5
