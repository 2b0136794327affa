"""Laws that hold for any input, checked on the sf0.01 tables and on small
made-up inputs against brute-force Python versions."""

from __future__ import annotations

import datetime
import math
import random

from pyspark.sql import functions as F

from wordloom.functions.text import whitespace_tokens
from wordloom.operators.graph import connected_components
from wordloom.operators.sessions import sessionize
from wordloom.plans import logs, prose, saved_counts


def test_word_count_sums_to_token_count(spark, sf001):
    lines = prose.prose_lines(spark, sf001)
    tokens = lines.select(F.sum(F.size(whitespace_tokens("line")))).first()[0]
    assert prose.word_frequencies(lines).select(F.sum("cnt")).first()[0] == tokens


def test_bucketed_count_equals_word_count(spark, sf001):
    lines = prose.prose_lines(spark, sf001)
    a = prose.bucketed_word_frequencies(lines).drop("bucket")
    assert a.exceptAll(prose.word_frequencies(lines)).count() == 0


def test_merge_of_halves_equals_whole(spark, sf001):
    lines = saved_counts.count_lines(spark, sf001)
    left = lines.where(F.col("byte_offset") % 2 == 0)
    right = lines.where(F.col("byte_offset") % 2 == 1)
    halves = saved_counts.merged_counts(left).unionByName(saved_counts.merged_counts(right))
    remerged = halves.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert remerged.exceptAll(saved_counts.merged_counts(lines).select("word", "cnt")).count() == 0


def test_positions_are_gapless(spark, sf001):
    ordered = prose.sorted_word_count(spark, sf001)
    stats = ordered.agg(F.min("position"), F.max("position"), F.count_distinct("position"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
    rows = ordered.orderBy("position").collect()
    assert all((a["cnt"], a["word"]) < (b["cnt"], b["word"]) for a, b in zip(rows, rows[1:]))


def test_join_size_law(spark, sf001):
    lines = logs.log_lines(spark, sf001)
    pairs = logs.join_sizes(lines).select(F.sum("pairs")).first()[0]
    assert pairs == logs.user_action_rows(lines).count()


def test_bigram_probabilities_sum_to_one(spark, sf001):
    sums = prose.bigram_language_model(spark, sf001).groupBy("first").agg(F.sum("prob").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_approximations_within_bounds(spark, sf001):
    exact = {r["path"]: r["distinct_words"] for r in prose.file_text_profile(spark, sf001).collect()}
    for r in prose.approx_distinct_words_per_file(spark, sf001).collect():
        assert abs(r["distinct_words_est"] - exact[r["path"]]) <= 0.05 * exact[r["path"]]
    days = {r["day"]: r["users"] for r in logs.daily_active_users(spark, sf001).collect()}
    for r in logs.approx_daily_users(spark, sf001).collect():
        assert abs(r["users_est"] - days[r["day"]]) <= 0.02 * days[r["day"]]


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r["word"]: r["cnt"] for r in prose.word_count(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r["word"]: r["est_cnt"] for r in prose.approx_heavy_hitters(spark, sf001).collect()}
    assert all(w in got for w, c in counts.items() if c >= 0.001 * total)
    assert all(counts[w] >= 0.0005 * total and abs(e - counts[w]) <= 0.0005 * total for w, e in got.items())


def test_sample_is_repeatable_and_scaled(spark, sf001):
    a = prose.sampled_word_frequency(spark, sf001)
    assert a.where(F.col("est_cnt") % 100 != 0).count() == 0
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, prose.sampled_word_frequency(spark, sf001).collect()))


def test_quantiles_are_line_lengths_near_rank(spark, sf001):
    lines = prose.prose_lines(spark, sf001)
    from wordloom.functions.text import utf16_length

    lengths = {}
    for r in lines.select("path", utf16_length("line").alias("n")).collect():
        lengths.setdefault(r["path"], []).append(r["n"])
    for r in prose.line_length_quantiles(spark, sf001).collect():
        values = sorted(lengths[r["path"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_connected_components_against_union_find(spark):
    rng = random.Random(7)
    nodes = [f"k{i:03d}" for i in range(120)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(40, 70)]  # a long chain
    edges += [("k000", n) for n in nodes[100:110]]  # a hub node
    n_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    e_df = spark.createDataFrame(edges, "u string, v string")
    got = {r["node"]: r["component"] for r in connected_components(n_df, e_df).collect()}
    assert got == _union_find(nodes, edges)


def test_ip_components_against_union_find(spark, sf001):
    from wordloom.operators.records import action_records

    actions = action_records(logs.log_lines(spark, sf001)).select("key", "ip").collect()
    keys = sorted({r["key"] for r in actions})
    by_ip = {}
    for r in actions:
        if r["ip"] not in ("", "-"):
            by_ip.setdefault(r["ip"], []).append(r["key"])
    edges = [(ks[0], k) for ks in by_ip.values() for k in ks]
    got = {r["key"]: r["component"] for r in logs.ip_user_components(spark, sf001).collect()}
    assert got == _union_find(keys, edges)


def _brute_sessions(events, gap):
    out = []
    for key in sorted({k for k, _ in events}):
        ts = sorted(t for k, t in events if k == key)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev, n))
    return sorted(out)


def test_sessions_against_brute_force(spark):
    rng = random.Random(3)
    base = datetime.datetime(2026, 1, 1)
    events = []
    for key in ["hot", "a", "b", ""]:
        t = 0
        for _ in range(400 if key == "hot" else 30):
            t += rng.choice([1, 60, 1799, 1800, 1801, 3600, 7200, 40000])
            events.append((key, t))
    events.append(("a", events[-1][1]))  # a repeated timestamp
    df = spark.createDataFrame([(k, base + datetime.timedelta(seconds=t)) for k, t in events], "key string, ts timestamp")
    got = sorted(
        (r["key"], int((r["session_start"] - base).total_seconds()), int((r["session_end"] - base).total_seconds()),
         r["actions"])
        for r in sessionize(df, "key", "ts", 1800, chunk_seconds=3600).collect()
    )
    assert got == _brute_sessions(events, 1800)


def test_tfidf_zero_for_words_in_every_file(spark, sf001):
    df = prose.tfidf_per_file(spark, sf001)
    n = prose.prose_lines(spark, sf001).select("path").distinct().count()
    row = df.where(F.col("df") == n).select(F.max(F.abs("tfidf"))).first()[0]
    assert row is None or math.isclose(row, 0.0, abs_tol=1e-12)


def test_word_count_plan_is_jvm_only_and_partial(spark, sf001):
    plan = prose.word_count(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan
    assert "partial_count" in plan
