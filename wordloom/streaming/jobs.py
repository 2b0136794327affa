"""Structured Streaming versions of the counting, joining and copying jobs.

Every job reads line tables as they arrive in a folder (parquet files with the
fixed line schema), drops lines already seen by ``(path, byte_offset)`` with
Spark's streaming de-duplication state, and keeps its progress and state in a
checkpoint folder, so a stop and restart resumes without losing or repeating a
row.

Totals are kept in a :class:`Totals` table: micro-batch ``n`` reads the state
before ``n`` and rewrites only the parts that it touches.  A batch that is
re-run after a failure therefore makes the same change from the same state,
which makes the upsert exactly-once without a transactional table format.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.time import utc_hour_start
from wordloom.operators.records import action_records, join_users_actions, malformed_records, user_records
from wordloom.operators.segment import Dictionary, segment_lines
from wordloom.operators.tokens import tokenize_whitespace
from wordloom.plans.saved_counts import line_quality, saved_pairs
from wordloom.sources.tables import LINE_SCHEMA
from wordloom.sources.versions import Totals, VersionedTable


def watch_lines(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of line-table rows from a folder or glob of parquet files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def new_lines(stream: DataFrame) -> DataFrame:
    """Lines not seen before in this stream, by ``(path, byte_offset)``."""
    return stream.dropDuplicates(["path", "byte_offset"])


def word_totals(spark: SparkSession, path: str) -> Totals:
    """The totals table ``(word, cnt)`` of the word-counting streams."""
    return Totals(spark, path, "word string", "cnt")


def action_totals(spark: SparkSession, path: str) -> Totals:
    """The totals table ``(window_start, action, lines)`` of :func:`stream_punctual_actions`."""
    return Totals(spark, path, "window_start timestamp, action string", "lines")


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def _start_totals(stream: DataFrame, per_batch: Callable[[DataFrame], DataFrame], table: Totals, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: table.add(per_batch(batch), batch_id))
    return _start(writer, checkpoint, available_now)


def stream_word_count(spark: SparkSession, source: str, totals: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int | None = None):
    """Keeps whitespace word counts of arriving prose lines in a totals table."""

    def counts(batch: DataFrame) -> DataFrame:
        return tokenize_whitespace(batch).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    stream = new_lines(watch_lines(spark, source, files_per_batch))
    return _start_totals(stream, counts, word_totals(spark, totals), checkpoint, available_now)


def stream_count_upsert(spark: SparkSession, source: str, totals: str, quarantine: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None):
    """Merges arriving saved-count lines into per-word totals; lines with a
    malformed pair are appended to a quarantine table."""
    table = word_totals(spark, totals)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        bad = line_quality(batch).where(F.col("bad_pairs") > 0).select(
            "path", "byte_offset", "line", F.lit("bad_count").alias("reason")
        )
        bad.write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")
        table.add(saved_pairs(batch).groupBy("word").agg(F.sum("cnt").alias("cnt")), batch_id)
        batch.unpersist()

    stream = new_lines(watch_lines(spark, source, files_per_batch))
    writer = stream.writeStream.foreachBatch(per_batch)
    return _start(writer, checkpoint, available_now)


def stream_segmented_count(spark: SparkSession, source: str, lexicon: DataFrame, totals: str, checkpoint: str,
                           available_now: bool = True, files_per_batch: int | None = None):
    """Dictionary-segmented word counts of arriving Han lines against a static lexicon."""
    dictionary = Dictionary(lexicon)

    def counts(batch: DataFrame) -> DataFrame:
        return segment_lines(batch, dictionary).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    stream = new_lines(watch_lines(spark, source, files_per_batch))
    return _start_totals(stream, counts, word_totals(spark, totals), checkpoint, available_now)


def stream_copy_lines(spark: SparkSession, source: str, target: str, checkpoint: str,
                      available_now: bool = True, files_per_batch: int | None = None):
    """Ingests arriving lines into a text folder, each line exactly once.

    The file sink records committed files in its metadata log, so Spark
    readers of ``target`` never see files of an unfinished batch.
    """
    stream = new_lines(watch_lines(spark, source, files_per_batch)).select("line")
    writer = stream.writeStream.format("text").option("path", target)
    return _start(writer, checkpoint, available_now)


def stream_user_action_join(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                            available_now: bool = True, files_per_batch: int | None = None):
    """Joins user and action lines as both arrive, in any order.

    A stream-stream inner join keeps both sides in state, so a user line
    matches actions that arrived before or after it.  Joined rows are appended
    to a parquet table; malformed lines go to a quarantine table from a
    second query on the same source.
    """
    lines = new_lines(watch_lines(spark, source, files_per_batch))
    joined = join_users_actions(user_records(lines), action_records(lines))
    writer = joined.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/join").option(
        "path", target
    )
    bad = malformed_records(new_lines(watch_lines(spark, source, files_per_batch)))
    bad_writer = bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/quarantine").option(
        "path", quarantine
    )
    if available_now:
        writer, bad_writer = writer.trigger(availableNow=True), bad_writer.trigger(availableNow=True)
    return writer.start(), bad_writer.start()


def stream_hourly_actions(spark: SparkSession, source: str, totals: str, checkpoint: str,
                          lateness: str = "1 day", available_now: bool = True, files_per_batch: int | None = None):
    """Hourly action counts over a live log stream.

    The event-time watermark trails the latest event time by ``lateness``;
    lines older than the watermark are dropped, and de-duplication state is
    evicted behind it.  Changed windows are upserted into a versioned table
    keyed by ``(window_start, action)``.
    """
    table = VersionedTable(spark, totals, "window_start timestamp, action string, lines bigint")
    actions = action_records(watch_lines(spark, source, files_per_batch)).where(F.col("event_time").isNotNull())
    counted = (
        actions.withWatermark("event_time", lateness)
        .dropDuplicates(["path", "byte_offset", "event_time"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "action")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.col("w.start").alias("window_start"), "action", "lines")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        previous = table.read(before=batch_id)
        kept = previous.join(batch.select("window_start", "action"), ["window_start", "action"], "left_anti")
        table.write(kept.unionByName(batch.select("window_start", "action", "lines")), batch_id)

    writer = counted.writeStream.outputMode("update").foreachBatch(upsert)
    return _start(writer, checkpoint, available_now)


def punctual_actions(lines: DataFrame, grace: str) -> DataFrame:
    """Timed actions that were taken in (``arrived_at``) at most ``grace`` after the hour of their event had ended."""
    actions = action_records(lines, keep=["arrived_at"]).withColumn("window_start", utc_hour_start("event_time"))
    return actions.where(F.col("arrived_at") <= F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {grace}"))


def stream_punctual_actions(spark: SparkSession, source: str, totals: str, checkpoint: str, grace: str = "6 hours",
                            resent_within: str = "2 days", available_now: bool = True, files_per_batch: int | None = None):
    """Hourly action counts over lines that a collector takes in late, or more than once.

    ``source`` holds line tables with the time of arrival, ``arrived_at``.  A line counts when it arrived by ``grace``
    after the end of its hour, so an hour's counts are final from then on.  That depends on the line alone, not on the
    batch that brings it.  A line sent again, by ``(path, byte_offset)``, counts once if the copies arrive within
    ``resent_within``; older lines leave the state, which therefore stays bounded.  Lines without an event time don't count.
    """
    reader = spark.readStream.schema(f"{LINE_SCHEMA}, arrived_at timestamp")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Copies in time are told from late ones first, as any copy may be the one that is kept.
    punctual = punctual_actions(reader.parquet(source), grace)
    once = punctual.withWatermark("arrived_at", resent_within).dropDuplicatesWithinWatermark(["path", "byte_offset"])

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_start", "action").agg(F.count(F.lit(1)).alias("lines"))

    return _start_totals(once, counts, action_totals(spark, totals), checkpoint, available_now)


def read_text_target(spark: SparkSession, target: str) -> DataFrame:
    """Lines committed by a streaming text sink."""
    return spark.read.text(target).select(F.col("value").alias("line"))

