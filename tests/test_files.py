"""Text-folder operators and the written outputs of the command-line jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from wordloom import jobs
from wordloom.sources import textfiles
from wordloom.sources.versions import FileTable


@pytest.fixture()
def folder(workdir):
    d = os.path.join(workdir, "files")
    os.makedirs(os.path.join(d, "sub"))
    with open(os.path.join(d, "a b+c.txt"), "wb") as f:
        f.write(b"\xef\xbb\xbfone\r\ntwo\rthree\n\nfour")
    open(os.path.join(d, "empty.txt"), "wb").close()
    for hidden in ("_skip", ".skip"):
        with open(os.path.join(d, hidden), "wb") as f:
            f.write(b"no\n")
    with open(os.path.join(d, "sub", "c.txt"), "wb") as f:
        f.write(b"deep\n")
    return d


def test_scan_lines_line_ends_and_bom(spark, folder):
    rows = textfiles.scan_lines(spark, folder).collect()
    assert [r["line"] for r in rows] == ["one", "two", "three", "", "four"]
    assert {r["file"] for r in rows} == {"a b+c.txt"}


def test_scan_replaces_invalid_utf8(spark, workdir):
    d = os.path.join(workdir, "bad")
    os.makedirs(d)
    with open(os.path.join(d, "x.txt"), "wb") as f:
        f.write(b"ok\xff\n")
    assert [r["line"] for r in textfiles.scan_lines(spark, d).collect()] == ["ok�"]


def test_list_files_visible_non_empty_only(spark, folder):
    assert [tuple(r) for r in textfiles.list_files(spark, folder).collect()] == [("a b+c.txt", 23)]


def test_copy_and_append(spark, folder, workdir):
    target = os.path.join(workdir, "copy")
    textfiles.copy_dataset(spark, folder, target)
    copied = sorted(r["line"] for r in textfiles.scan_lines(spark, target).collect())
    assert copied == sorted(["one", "two", "three", "", "four"])
    with pytest.raises(AnalysisException):
        textfiles.copy_dataset(spark, folder, target)
    before = {n: os.path.getsize(os.path.join(target, n)) for n in os.listdir(target)}
    extra = spark.createDataFrame([("five",), ("",)], "line string")
    textfiles.append_dataset(extra, target)
    assert all(os.path.getsize(os.path.join(target, n)) == s for n, s in before.items())
    assert len(textfiles.scan_lines(spark, target).collect()) == 7
    textfiles.append_dataset(extra, target)
    assert len(textfiles.scan_lines(spark, target).collect()) == 9


def _line_table(spark, workdir, lines, name="lines"):
    path = os.path.join(workdir, name)
    rows = [("/corpus/a.txt", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "path string, byte_offset bigint, line string").write.parquet(path)
    return path


def _read_parts(folder):
    parts = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    return [open(os.path.join(folder, p), encoding="utf-8").read().splitlines() for p in parts]


def test_word_count_job_writes_eight_ordered_shards(spark, workdir):
    source = _line_table(spark, workdir, ["b a c", "d e f g h i j k l m n o p", '"q', ""])
    out = os.path.join(workdir, "wc")
    jobs.word_count(spark, source, out)
    shards = _read_parts(out)
    assert len(shards) == 8
    words = [line.split("\t")[0] for shard in shards for line in shard]
    assert sorted(words) == sorted(set(words))
    assert all(shard == sorted(shard, key=lambda x: x.split("\t")[0].encode()) for shard in shards)
    assert '"q\t1' in [line for shard in shards for line in shard]
    with pytest.raises(AnalysisException):
        jobs.word_count(spark, source, out)


def test_length_buckets_written_per_folder(spark, workdir):
    source = _line_table(spark, workdir, ["abc abcd abcdef abcdefg z"])
    out = os.path.join(workdir, "buckets")
    jobs.word_count_by_length(spark, source, out)
    short = [line for shard in _read_parts(os.path.join(out, "bucket=1")) for line in shard]
    long = [line for shard in _read_parts(os.path.join(out, "bucket=0")) for line in shard]
    assert short == ["abc\t1", "abcd\t1", "z\t1"]
    assert long == ["abcdef\t1", "abcdefg\t1"]


def test_sort_job_writes_one_ordered_file_and_quarantine(spark, workdir):
    source = _line_table(spark, workdir, ["b\t10", "a\t2", "c 2 d -1 odd", "x 1.5", "a +007"])
    out = os.path.join(workdir, "sorted")
    jobs.word_sort(spark, source, out)
    shards = [s for s in _read_parts(out) if s]
    assert shards == [["d\t-1", "a\t2", "c\t2", "a\t7", "b\t10"]]
    bad = spark.read.parquet(out + ".quarantine").collect()
    assert [(r["byte_offset"], r["reason"]) for r in bad] == [(3, "bad_count")]


def test_join_job_four_shards(spark, workdir):
    rows = [("/l/users.txt", 0, "1\tAnn\tF"), ("/l/actions-2026-01-01.log", 0, "1\tlogin\tt\tip"),
            ("/l/users.txt", 9, "5\tDi")]
    path = os.path.join(workdir, "log")
    spark.createDataFrame(rows, "path string, byte_offset bigint, line string").write.parquet(path)
    out = os.path.join(workdir, "joined")
    jobs.user_action_join(spark, path, out)
    shards = [_read_parts(os.path.join(out, f)) for f in os.listdir(out) if f.startswith("shard=")]
    assert shards == [[["1\tAnn\tF\tlogin\tt\tip"]]]
    assert spark.read.parquet(out + ".quarantine").count() == 1


def test_join_job_spreads_a_key_with_many_rows_over_files_of_its_shard(spark, workdir):
    users = [("/l/users.txt", i, f"{i}\tAnn\tF") for i in range(40)]
    actions = [("/l/actions-1.log", i, f"{max(i - 3000, 7)}\tlogin\t{i}\tip") for i in range(3040)]
    path, out = os.path.join(workdir, "log"), os.path.join(workdir, "joined")
    spark.createDataFrame(users + actions, "path string, byte_offset bigint, line string").write.parquet(path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.user_action_join(spark, path, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = {f: _read_parts(os.path.join(out, f)) for f in os.listdir(out) if f.startswith("shard=")}
    keys = {f: {line.split("\t")[0] for part in parts for line in part} for f, parts in files.items()}
    assert len(files) == 4 and sum(map(len, keys.values())) == len(set.union(*keys.values())) == 33
    assert sum(len(part) for parts in files.values() for part in parts) == 3040
    hot = next(f for f in files if "7" in keys[f])
    assert sum(any(line.startswith("7\t") for line in part) for part in files[hot]) > 2
    in_order = [line.split("\t")[0] for part in files[hot] for line in part]
    assert in_order == sorted(in_order)


def test_reloading_files_replaces_their_rows(spark, workdir):
    table = FileTable(spark, os.path.join(workdir, "table"))
    first = spark.createDataFrame([("/a", 1, "x", "d1"), ("/b", 1, "y", "d1")], "path string, n int, v string, d string")
    table.load(first, partition_by=["d"])
    again = spark.createDataFrame([("/a", 1, "x2", "d1"), ("/a", 2, "z", "d2")], "path string, n int, v string, d string")
    table.load(again, partition_by=["d"])
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("/a", 1, "x2", "d1"), ("/a", 2, "z", "d2"), ("/b", 1, "y", "d1")]
    table.load(again, partition_by=["d"])
    assert table.read().count() == 3


def test_reloading_keeps_other_null_partitions_and_drops_moved_rows(spark, workdir):
    table, schema = FileTable(spark, os.path.join(workdir, "table")), "path string, n int, d string"

    def load(rows, files):
        loaded = spark.createDataFrame([(f,) for f in files], "path string")
        table.load(spark.createDataFrame(rows, schema), loaded, partition_by=["d"])
        return sorted((tuple(r) for r in table.read().collect()), key=repr)

    assert load([("/a", 1, None), ("/a", 2, "d1")], ["/a"]) == [("/a", 1, None), ("/a", 2, "d1")]
    assert load([("/b", 3, None)], ["/b"]) == [("/a", 1, None), ("/a", 2, "d1"), ("/b", 3, None)]
    # The only row of d1 moves to d2, and a file that is loaded without rows loses its own.
    assert load([("/a", 2, "d2")], ["/a", "/b"]) == [("/a", 2, "d2")]


def test_failed_and_repeated_runs_leave_the_quarantine_alone(spark, workdir):
    source, out = _line_table(spark, workdir, ["a 1", "b 1.5"]), os.path.join(workdir, "sorted")
    jobs.word_sort(spark, source, out)
    with pytest.raises(AnalysisException):
        jobs.word_sort(spark, source, out)
    assert spark.read.parquet(out + ".quarantine").count() == 1
    rows = [("/l/actions-1.log", 0, "1\tlogin\tnot-a-time\tip"), ("/l/actions-1.log", 9, "5\tDi"), ("/l/users.txt", 0, "5\tDi")]
    logs, table = os.path.join(workdir, "log"), os.path.join(workdir, "actions")
    spark.createDataFrame(rows, "path string, byte_offset bigint, line string").write.parquet(logs)
    for _ in range(2):
        jobs.action_log_table(spark, logs, table)
        bad = FileTable(spark, table + ".quarantine").read().select("line", "reason").collect()
        assert sorted(map(tuple, bad)) == [("1\tlogin\tnot-a-time\tip", "no_event_time"), ("5\tDi", "action_too_few_fields")]


def test_new_words_are_counted_as_often_as_they_occur(spark):
    from wordloom.operators.segment import Dictionary
    from wordloom.plans.han import new_word_candidates

    rows = [("/a", i, line) for i, line in enumerate(["甲乙", "丙", "甲乙", "丁戊己", "甲乙", "庚"])]
    lines = spark.createDataFrame(rows, "path string, byte_offset bigint, line string")
    terms = Dictionary(spark.createDataFrame([("辛", 1, None)], "term string, freq bigint, tag string"))
    found = new_word_candidates(lines, terms, min_count=3, min_cohesion=0.0).collect()
    assert [(r["word"], r["freq"]) for r in found] == [("甲乙", 3)]


def test_sort_job_spreads_a_large_result_over_ordered_files(spark, workdir):
    source, out = _line_table(spark, workdir, [f"w{i}\t{i * 37 % 500}" for i in range(500)]), os.path.join(workdir, "spread")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "false")
        jobs.word_sort(spark, source, out, many_files=True)
    finally:
        spark.conf.set(name, before)
    parts = sorted(n for n in os.listdir(out) if n.startswith("part-"))
    counts = [int(x.split("\t")[1]) for n in parts for x in open(os.path.join(out, n), encoding="utf-8")]
    assert len(parts) > 1 and counts == list(range(500))
