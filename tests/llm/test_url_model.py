"""The character models behind URL verdicts.  All URLs are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from math import log

import pytest

from wordloom.llm import url_model
from wordloom.llm.tables import Scratch

RULES = [("good.test/", "allow"), ("bad.test/", "block")]


def test_urls_that_differ_in_their_query_only_can_be_told_apart(spark):
    rng = random.Random(7)
    urls = [f"https://good.test/p?page={rng.randint(1, 99)}&sort=title" for _ in range(300)]
    urls += [f"https://bad.test/p?win={rng.randint(1, 99)}&bonus=casino" for _ in range(300)]
    urls += ["https://new.test/p?page=7&sort=title", "https://new.test/p?win=7&bonus=casino", None, "", "no scheme"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")], "page_id long, url string, address string")
    found = {r["page_id"]: r for r in url_model.judge_urls(pages, RULES).collect()}
    assert len(found) == len(urls)
    assert [found[600 + i]["verdict"] for i in range(2)] == ["allow", "block"]
    assert all(found[i]["host"] == found[i]["path"] == "" and found[i]["verdict"] for i in (602, 603, 604))
    assert url_model.judge_urls(pages.limit(0), RULES).count() == 0


def _ratio(run: str, ruled: list[tuple[str, str]]) -> float:
    """Log-likelihood difference of the last character of ``run``, counted anew for each context."""
    difference = 0.0
    for verdict, sign in (("allow", 1), ("block", -1)):
        p = url_model.BLANK
        for size in range(url_model.ORDER):
            context, follows = run[len(run) - 1 - size : -1], Counter()
            for text, v in ruled:
                whole = url_model.START + text + url_model.END
                places = range(url_model.ORDER - 1, len(whole)) if v == verdict else ()
                follows.update(whole[i] for i in places if whole[i - size : i] == context)
            if follows:
                p = (follows[run[-1]] + len(follows) * p) / (follows.total() + len(follows))
        difference += sign * log(p)
    return difference


def test_likelihoods_equal_counting_by_hand(spark):
    ruled = [("a/bab", "allow"), ("a/b", "allow"), ("b?aa", "block"), ("", "block")]
    texts = spark.createDataFrame([(t, v, 1) for t, v in ruled], "address string, verdict string, n long")
    wanted = url_model._runs(spark.createDataFrame([("ab?ba",), ("",)], "address string")).select("run").distinct()
    found = url_model._log_ratios(texts, wanted, Scratch(spark, "test")).collect()
    assert len(found) == 7
    assert all(r["ratio"] == pytest.approx(_ratio(r["run"], ruled)) for r in found)
