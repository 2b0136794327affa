"""Streaming jobs give the batch results whatever the batching, repeats and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wordloom.plans import logs, prose, saved_counts
from wordloom.streaming import jobs, queries
from wordloom.streaming.__main__ import main


def test_word_count_survives_restarts_and_repeats(spark, sf001, workdir):
    incoming = os.path.join(workdir, "incoming")
    lines = spark.read.parquet(os.path.join(sf001, "book_lines.parquet"))
    pieces = lines.randomSplit([1.0, 1.0, 1.0], seed=5)
    totals, checkpoint = os.path.join(workdir, "totals"), os.path.join(workdir, "ckpt")
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(os.path.join(incoming, f"part-{i}"))
        if i == 2:
            pieces[0].limit(50).coalesce(1).write.parquet(os.path.join(incoming, "part-repeat"))
        jobs.stream_word_count(spark, os.path.join(incoming, "*"), totals, checkpoint).awaitTermination()
    got = jobs.word_totals(spark, totals).read()
    expected = prose.word_count(spark, sf001)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_copy_lines_exactly_once(spark, sf001, workdir):
    incoming = os.path.join(workdir, "incoming")
    lines = spark.read.parquet(os.path.join(sf001, "book_lines.parquet"))
    first, second = lines.randomSplit([1.0, 1.0], seed=9)
    target, checkpoint = os.path.join(workdir, "text"), os.path.join(workdir, "ckpt")
    first.write.parquet(os.path.join(incoming, "a"))
    jobs.stream_copy_lines(spark, os.path.join(incoming, "*"), target, checkpoint).awaitTermination()
    second.write.parquet(os.path.join(incoming, "b"))
    first.write.parquet(os.path.join(incoming, "c"))
    jobs.stream_copy_lines(spark, os.path.join(incoming, "*"), target, checkpoint).awaitTermination()
    got = jobs.read_text_target(spark, target)
    expected = prose.prose_lines(spark, sf001).select("line")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_hourly_watermark_drops_late_lines(spark, workdir):
    incoming = os.path.join(workdir, "logs")
    schema = "path string, byte_offset bigint, line string"
    p = "/logs/h/actions-2026-01-05.log"
    spark.createDataFrame([(p, 0, "1\tlogin\t2026-01-05 10:10:00\tip")], schema).write.parquet(f"{incoming}/a")
    totals, checkpoint = os.path.join(workdir, "hourly"), os.path.join(workdir, "ckpt")
    jobs.stream_hourly_actions(spark, f"{incoming}/*", totals, checkpoint, lateness="1 hour").awaitTermination()
    late = [(p, 40, "2\tlogin\t2026-01-05 07:00:00\tip"), (p, 80, "3\tlogin\t2026-01-05 10:20:00\tip")]
    spark.createDataFrame(late, schema).write.parquet(f"{incoming}/b")
    jobs.stream_hourly_actions(spark, f"{incoming}/*", totals, checkpoint, lateness="1 hour").awaitTermination()
    table = jobs.VersionedTable(spark, totals, "window_start timestamp, action string, lines bigint").read()
    rows = sorted((r["window_start"].hour, r["lines"]) for r in table.collect())
    assert rows == [(10, 2)]
    assert table.where(F.col("action") != "login").count() == 0


def _same(got, expected):
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def _deliver(lines, incoming, pieces=3):
    """Writes the lines as several files, and some of them twice."""
    for i, piece in enumerate(lines.randomSplit([1.0] * pieces, seed=3)):
        piece.coalesce(1).write.mode("append").parquet(incoming)
        if i == 0:
            piece.limit(40).coalesce(1).write.mode("append").parquet(incoming)


def test_saved_counts_from_the_command_line_equal_the_batch_job(spark, sf001, workdir):
    incoming, totals = os.path.join(workdir, "in"), os.path.join(workdir, "totals")
    lines = spark.read.parquet(os.path.join(sf001, "count_lines.parquet"))
    arguments = ["count_upsert", incoming, totals, os.path.join(workdir, "ckpt"), "--once", "--files-per-batch", "2"]
    _deliver(lines.where("byte_offset % 2 = 0"), incoming)
    main(arguments)
    _deliver(lines.where("byte_offset % 2 = 1"), incoming, pieces=1)
    main(arguments)
    assert _same(jobs.word_totals(spark, totals).read(), saved_counts.merge_saved_counts(spark, sf001).select("word", "cnt"))
    rejected = spark.read.parquet(totals + ".quarantine").select("path", "byte_offset", "line", "reason")
    assert _same(rejected, saved_counts.saved_count_quarantine(spark, sf001).where("reason = 'bad_count'"))


def test_joined_actions_from_the_command_line_equal_the_batch_job(spark, sf001, workdir):
    incoming, target = os.path.join(workdir, "in"), os.path.join(workdir, "joined")
    _deliver(spark.read.parquet(os.path.join(sf001, "log_lines.parquet")), incoming)
    main(["user_action_join", incoming, target, os.path.join(workdir, "ckpt"), "--once", "--files-per-batch", "2"])
    assert _same(spark.read.parquet(target), logs.user_action_join(spark, sf001))


def test_punctual_actions_do_not_depend_on_the_batches(spark, workdir):
    path, t = "/live/h/actions-2026-04-01.log", "2026-04-01 "
    rows = [
        (path, 0, f"1\tlogin\t{t}10:59:59\tip", f"{t}11:05:00"),
        (path, 0, f"1\tlogin\t{t}10:59:59\tip", f"{t}20:05:00"),  # sent again, too late
        (path, 50, f"2\tlogin\t{t}10:00:00\tip", f"{t}17:00:00"),  # just in time
        (path, 90, f"3\tlogin\t{t}10:30:00\tip", f"{t}17:00:01"),  # just too late
        (path, 130, f"4\tlogin\t{t}11:20:00\tip", f"{t}11:05:00"),  # the host's clock is ahead
        (path, 130, f"4\tlogin\t{t}11:20:00\tip", f"{t}12:05:00"),
        (path, 170, "5\tlogin\tnot-a-time\tip", f"{t}12:05:00"),
        (path, 210, "", f"{t}12:05:00"),
    ]
    lines = spark.createDataFrame(rows, "path string, byte_offset bigint, line string, at string")
    lines = lines.withColumn("arrived_at", F.to_timestamp("at")).drop("at")
    for name, files in (("one", [lines]), ("many", [lines.where(F.col("byte_offset") == o) for o in (130, 0, 210, 90, 50, 170)])):
        incoming, totals = os.path.join(workdir, name), os.path.join(workdir, name + "-totals")
        for rows_of_file in files:
            rows_of_file.coalesce(1).write.mode("append").parquet(incoming)
        jobs.stream_punctual_actions(spark, incoming, totals, os.path.join(workdir, name + "-ckpt"), files_per_batch=2).awaitTermination()
        assert sorted((r["window_start"].hour, r["lines"]) for r in jobs.action_totals(spark, totals).read().collect()) == [(10, 2), (11, 1)]


def test_punctual_actions_equal_sql(spark, sf001, duck):
    got = queries.streaming_punctual_actions(spark, sf001).select(F.unix_seconds("window_start"), "action", "lines").collect()
    expected = duck.execute(f"SELECT epoch(window_start)::BIGINT, action, lines FROM ({logs.PUNCTUAL_ACTIONS_SQL})").fetchall()
    assert expected and sorted(map(tuple, got)) == sorted(expected)
