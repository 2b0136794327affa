"""Line tables from folders of text files, whatever the splits, and jobs that read such folders."""

from __future__ import annotations

import os
import re
import random

import pytest

from wordloom import jobs
from wordloom.sources.textfiles import load_text_folder, scan_lines

MARK = b"\xef\xbb\xbf"


def _expected(data: bytes) -> list[tuple[int, str]]:
    """Offset and text of each line of a file."""
    begin, out = 0, []
    for end in [*re.finditer(rb"\r\n|\r|\n", data), None]:
        line = data[begin : end.start() if end else len(data)]
        if end or line:
            out.append((begin, (line[3:] if begin == 0 and line.startswith(MARK) else line).decode("utf-8", "replace")))
        begin = end.end() if end else begin
    return out


@pytest.fixture()
def texts(workdir) -> dict[str, bytes]:
    """Files made up for the test, with all line ends and marks in odd places."""
    rng = random.Random(6)
    pieces = [b"a", "é甲".encode(), b" ", b"\n", b"\r\n", b"\r", b"\n\n", b"longer text ", MARK]
    files = {f"mixed {i}+.txt": b"".join(rng.choices(pieces, k=900)) for i in range(3)}
    files |= {"marked.txt": MARK + b"one\ntwo", "marked-end.txt": MARK + b"one\n", "crlf.txt": b"x y\r\n" * 500, "bad.txt": b"ok\xff\nend"}
    files |= {"last-cr.txt": b"a\nb\r", "only-marked.txt": MARK + b"\nx\n", "none.txt": b""}
    for name, data in files.items():
        with open(os.path.join(workdir, name), "wb") as f:
            f.write(data)
    return files


@pytest.mark.parametrize("split", ["128m", "97b"])
def test_offsets_do_not_depend_on_splits(spark, workdir, texts, split):
    names = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1b"}
    before = {n: spark.conf.get(n) for n in names}
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        found = sorted(map(tuple, load_text_folder(spark, workdir).collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == sorted((name, at, line) for name, data in texts.items() for at, line in _expected(data))
    assert sorted((p, line) for p, _, line in found) == sorted(map(tuple, scan_lines(spark, workdir).collect()))


def test_jobs_read_text_folders(spark, workdir):
    logs = os.path.join(workdir, "logs", "web-01")
    os.makedirs(logs)
    files = {"users.txt": "1\tAnn\tF\r\n5\tDi\n", "actions-2026-01-01.log": "1\tlogin\t2026-01-01 00:00:00\tip\n"}
    for name, text in files.items():
        with open(os.path.join(logs, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    out = os.path.join(workdir, "joined")
    jobs.user_action_join(spark, os.path.dirname(logs), out, text=True)
    assert [r[0] for r in spark.read.text(out).collect()] == ["1\tAnn\tF\tlogin\t2026-01-01 00:00:00\tip"]
    bad = spark.read.parquet(out + ".quarantine").collect()
    assert [(r["path"].rsplit("/", 2)[1:], r["byte_offset"]) for r in bad] == [(["web-01", "users.txt"], 9)]
    jobs.word_count(spark, logs, out + "-words", text=True)
    assert "Ann\t1" in [r[0] for r in spark.read.text(out + "-words").collect()]
    jobs.load_text(spark, logs, out + "-table")
    assert spark.read.parquet(out + "-table").count() == 3
