"""Tables that follow their inputs: growing text folders, repeated runs and reloaded files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wordloom.plans.folder_counts import FolderCounts
from wordloom.plans.saved_counts import LatestCounts, latest_counts
from wordloom.sources.datasets import TextDataset
from wordloom.sources.versions import FileTable, Totals


def _write(folder: str, **files: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)


def _state(data: TextDataset) -> tuple[dict, list]:
    return {r["file"]: r["run"] for r in data.files().collect()}, sorted(map(tuple, data.lines().collect()))


def test_ingest_loads_new_and_changed_files_only(spark, workdir):
    source, data = os.path.join(workdir, "in"), TextDataset(spark, os.path.join(workdir, "data"))
    _write(source, a="one\ntwo\n", b="three\n")
    assert data.ingest(source) == 2 and data.ingest(source) == 0
    _write(source, a="one\ntwo\nappended\n", **{"c d+%": "\nfour"})
    assert data.ingest(source) == 2
    expected = (
        {"a": 2, "b": 1, "c d+%": 2},
        [("a", 0, "one"), ("a", 4, "two"), ("a", 8, "appended"), ("b", 0, "three"), ("c d+%", 0, ""), ("c d+%", 1, "four")],
    )
    assert _state(data) == expected
    assert data.ingest(source) == 0 and _state(data) == expected


def test_a_failed_ingest_changes_nothing_and_the_next_one_makes_up_for_it(spark, workdir, monkeypatch):
    source, data = os.path.join(workdir, "in"), TextDataset(spark, os.path.join(workdir, "data"))
    _write(source, a="one\n")
    data.ingest(source)
    before = _state(data)
    _write(source, a="other\nlines\n", b="two\n")

    def fail(rows, version):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(data._table._list, "write", fail)
        with pytest.raises(OSError, match="made up"):
            data.ingest(source)
    assert _state(data) == before
    assert data.ingest(source) == 2
    assert _state(data) == ({"a": 2, "b": 2}, [("a", 0, "other"), ("a", 6, "lines"), ("b", 0, "two")])


def test_latest_counts_merge_in_any_order_and_again(spark, workdir):
    rows = [("r1", "a", 1), ("r1", "b", 2), ("r2", "a", 5), ("r3", "c", 7), ("r3", "", 1)]
    runs = spark.createDataFrame(rows, "run string, word string, cnt bigint")
    table = LatestCounts(spark, os.path.join(workdir, "latest"), parts=4)
    assert table.read().count() == 0
    for run in ("r1", "r3", "r2", "r1", "r2", "none"):
        table.merge(runs.where(F.col("run") == run))
    assert sorted(map(tuple, table.read().collect())) == sorted(map(tuple, latest_counts(runs).collect()))
    parts = {r["part"]: r["change"] for r in table._table.parts().collect()}
    table.merge(spark.createDataFrame([("r2", "a", 6), ("r1", "b", 9), ("r1", "c", 9)], runs.schema))
    assert sorted(map(tuple, table.read().collect())) == [("", 1, "r3"), ("a", 6, "r2"), ("b", 9, "r1"), ("c", 7, "r3")]
    table.merge(spark.createDataFrame([("r4", "a", 1)], runs.schema))
    now = {r["part"]: r["change"] for r in table._table.parts().collect()}
    assert sum(now[p] == max(now.values()) for p in now) == 1 and set(parts) == set(now)


@pytest.mark.parametrize("partition_by", [(), ("d",)])
def test_tables_survive_loads_without_rows(spark, workdir, partition_by):
    table, schema = FileTable(spark, os.path.join(workdir, "table")), "path string, n int, d string"
    files = spark.createDataFrame([("/a",)], "path string")
    for rows in ([], [("/a", 1, "x")], [], [], [("/a", 2, None)]):
        table.load(spark.createDataFrame(rows, schema), files, partition_by)
        assert [tuple(r) for r in table.read().collect()] == rows


def test_a_failed_load_leaves_the_table_as_it_was(spark, workdir):
    table, schema = FileTable(spark, os.path.join(workdir, "table")), "path string, n int, d string"
    with pytest.raises(ValueError, match="nothing has been loaded"):
        table.read()
    table.load(spark.createDataFrame([("/a", 1, "x"), ("/b", 2, "x")], schema), partition_by=["d"])
    bad = spark.createDataFrame([("/a", 3, "x"), ("/c", 4, "y")], schema)
    fails = bad.withColumn("n", F.when(F.col("n") == 4, F.raise_error("made up for the test").cast("int")).otherwise(F.col("n")))
    with pytest.raises(Exception, match="made up"):
        table.load(fails, partition_by=["d"])
    assert sorted(map(tuple, table.read().collect())) == [("/a", 1, "x"), ("/b", 2, "x")]
    table.load(bad, partition_by=["d"])
    assert sorted(map(tuple, table.read().collect())) == [("/a", 3, "x"), ("/b", 2, "x"), ("/c", 4, "y")]


def test_totals_count_a_repeated_batch_once_and_rewrite_touched_parts_only(spark, workdir):
    totals = Totals(spark, os.path.join(workdir, "totals"), "word string, day date", "cnt", parts=8)

    def add(batch_id, *rows):
        totals.add(spark.createDataFrame(rows, "word string, cnt bigint").withColumn("day", F.lit(None).cast("date")), batch_id)
        return {r["word"]: r["cnt"] for r in totals.read().collect()}

    assert totals.read().count() == 0
    assert add(0, ("a", 1), ("b", 2), ("a", 1), (None, 5)) == {"a": 2, "b": 2, None: 5}
    for _ in range(2):
        assert add(1, ("a", 3), ("c", 1)) == {"a": 5, "b": 2, "c": 1, None: 5}
    assert add(2) == {"a": 5, "b": 2, "c": 1, None: 5}
    assert add(3, ("b", 1)) == {"a": 5, "b": 3, "c": 1, None: 5}
    assert totals._table.parts().where("change = 3").count() == 1


def test_folder_counts_follow_new_changed_and_deleted_files(spark, workdir, monkeypatch):
    source, counts = os.path.join(workdir, "in"), FolderCounts(spark, os.path.join(workdir, "counts"))

    def now():
        return {r["word"]: r["cnt"] for r in counts.counts().collect()}

    _write(source, a="\ufeffone two\ntwo", b="two three\n", c=" \n")
    assert counts.refresh(source) == 3 and now() == {"one": 1, "two": 3, "three": 1}
    assert counts.refresh(source) == 0
    os.remove(os.path.join(source, "b"))
    _write(source, a="one two\ntwo\nappended\n", **{"d +%": "four"})

    def fail(rows, version):
        raise OSError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(counts._table._list, "write", fail)
        with pytest.raises(OSError, match="made up"):
            counts.refresh(source)
    assert now() == {"one": 1, "two": 3, "three": 1}
    assert counts.refresh(source) == 2 and now() == {"one": 1, "two": 2, "appended": 1, "four": 1}
    os.remove(os.path.join(source, "a"))
    assert counts.refresh(source) == 0 and now() == {"four": 1}
    _write(source, b="two three\n")
    assert counts.refresh(source) == 1 and now() == {"four": 1, "two": 1, "three": 1}
