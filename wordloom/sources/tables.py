"""Readers for the line tables and snapshots the jobs work on.

A *line table* holds the lines of text files as a line reader yields them:
``path`` of the file, ``byte_offset`` of the line start and ``line`` without its
terminator.  A retried load may store a line twice; both copies share
``(path, byte_offset)`` and are identical, so a line is identified by that
pair and counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "path string, byte_offset bigint, line string"
LEXICON_SCHEMA = "term string, freq bigint, tag string"
FS_ENTRY_SCHEMA = (
    "entry_id bigint, parent_id bigint, name string, path string, is_dir boolean, size bigint, "
    "modified timestamp, owner string, replication int, block_size bigint, storage_policy string"
)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a line table with its fixed schema (no inference)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Reads a segmentation dictionary table."""
    return spark.read.schema(LEXICON_SCHEMA).parquet(path)


def read_fs_entries(spark: SparkSession, path: str) -> DataFrame:
    """Reads a file-system namespace snapshot."""
    return spark.read.schema(FS_ENTRY_SCHEMA).parquet(path)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(path, byte_offset)``.

    The rows are hash-partitioned on ``(path, byte_offset)`` first, so the
    de-duplication is local to each task and later aggregations keyed by a
    superset of those columns (per-line or per-file work) reuse the same
    partitioning instead of shuffling again.  A hot file does not skew the
    exchange because its lines have distinct offsets.
    """
    return (
        lines.select("path", "byte_offset", "line")
        .repartition("path", "byte_offset")
        .distinct()
    )


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
