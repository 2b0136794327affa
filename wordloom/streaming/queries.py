"""Streaming jobs run over a folder of tables until every row has arrived.

Each function starts the stream with an available-now trigger in fresh
folders under the shared checkpoint root, waits for it to finish, and returns
the resulting table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.plans.han import lexicon
from wordloom.session import scratch_path
from wordloom.sources.tables import table_path
from wordloom.streaming import jobs


def table_stream_source(tables_dir: str, name: str) -> str:
    """A glob matching exactly one table file: file streams watch folders or
    globs, not single files."""
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def streaming_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = scratch_path(spark, "stream-totals")
    jobs.stream_word_count(
        spark, table_stream_source(tables_dir, "book_lines"), totals, scratch_path(spark, "stream-checkpoint")
    ).awaitTermination()
    return jobs.word_totals(spark, totals).read()


def streaming_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = scratch_path(spark, "stream-totals")
    jobs.stream_count_upsert(
        spark,
        table_stream_source(tables_dir, "count_lines"),
        totals,
        scratch_path(spark, "stream-quarantine"),
        scratch_path(spark, "stream-checkpoint"),
    ).awaitTermination()
    return jobs.word_totals(spark, totals).read()


def streaming_segmented_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = scratch_path(spark, "stream-totals")
    jobs.stream_segmented_count(
        spark,
        table_stream_source(tables_dir, "han_lines"),
        lexicon(spark, tables_dir),
        totals,
        scratch_path(spark, "stream-checkpoint"),
    ).awaitTermination()
    return jobs.word_totals(spark, totals).read()


def streaming_copy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = scratch_path(spark, "stream-text")
    jobs.stream_copy_lines(
        spark, table_stream_source(tables_dir, "book_lines"), target, scratch_path(spark, "stream-checkpoint")
    ).awaitTermination()
    return jobs.read_text_target(spark, target)


def streaming_user_action_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = scratch_path(spark, "stream-join")
    queries = jobs.stream_user_action_join(
        spark,
        table_stream_source(tables_dir, "log_lines"),
        target,
        scratch_path(spark, "stream-quarantine"),
        scratch_path(spark, "stream-checkpoint"),
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(target)


def streaming_hourly_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = scratch_path(spark, "stream-hourly")
    jobs.stream_hourly_actions(
        spark, table_stream_source(tables_dir, "log_lines"), totals, scratch_path(spark, "stream-checkpoint")
    ).awaitTermination()
    return jobs.VersionedTable(spark, totals, "window_start timestamp, action string, lines bigint").read().select(
        "window_start", "action", F.col("lines").cast("long").alias("lines")
    )


def streaming_punctual_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly action counts of ``live_lines``: lines taken in up to 6 hours after their hour, each once."""
    totals = scratch_path(spark, "stream-punctual")
    jobs.stream_punctual_actions(
        spark, table_stream_source(tables_dir, "live_lines"), totals, scratch_path(spark, "stream-checkpoint")
    ).awaitTermination()
    return jobs.action_totals(spark, totals).read()
