"""Text and table sinks.

Text outputs are ``key<TAB>value`` lines written with Spark's text writer
(never CSV, which would quote and escape).  Every writer fails when the target
already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import tsv_line


def write_tsv(rows: DataFrame, path: str, fields: Sequence[str]) -> None:
    """Writes one TAB-separated line per row; fails if ``path`` exists."""
    rows.select(tsv_line(*fields).alias("value")).write.mode("errorifexists").text(path)


def write_sharded(rows: DataFrame, path: str, key: str, shards: int, fields: Sequence[str]) -> None:
    """Writes exactly ``shards`` files, each key in one file, each file ordered by key."""
    (
        rows.repartition(shards, F.xxhash64(key))
        .sortWithinPartitions(key)
        .select(tsv_line(*fields).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_bucketed(rows: DataFrame, path: str, bucket: str, key: str, fields: Sequence[str]) -> None:
    """Writes each bucket to its own ``bucket=<value>`` folder.

    Rows are range-partitioned on ``bucket``, ``key`` and the other fields and
    sorted, so the part files of a folder read in name order are ordered by
    key.  Many tasks write each bucket, and also a key that holds many rows.
    """
    order = list(dict.fromkeys([bucket, key, *fields]))
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(bucket, tsv_line(*fields).alias("value"))
        .write.mode("errorifexists")
        .partitionBy(bucket)
        .text(path)
    )


def write_single_ordered(rows: DataFrame, path: str, order: Sequence[Column | str], fields: Sequence[str]) -> None:
    """Writes one text file holding all rows in ``order``.

    One file needs one writer, so a single task sorts and writes all rows,
    spilling to disk as needed.
    """
    (
        rows.repartition(1)
        .sortWithinPartitions(*order)
        .select(tsv_line(*fields).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_ordered(rows: DataFrame, path: str, order: Sequence[Column | str], fields: Sequence[str]) -> None:
    """Writes all rows in ``order`` over part files read in name order, each sorted and written by its own task."""
    write_tsv(rows.orderBy(*order), path, fields)


def write_quarantine(bad: DataFrame, path: str) -> None:
    """Writes rejected lines (with their ``path``, ``byte_offset`` and reason)
    to a new parquet table; fails if ``path`` exists."""
    bad.write.mode("errorifexists").parquet(path)
