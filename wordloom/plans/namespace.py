"""Storage reports over a snapshot of a cluster file-system namespace.

The snapshot lists every entry with its ``entry_id`` and the ``parent_id`` of
its directory.  Rolling totals up the tree uses the parent links, whose depth
is not known in advance, so it is done by pointer jumping on per-directory
aggregates, never per file (see :func:`subtree_totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root
from wordloom.sources.tables import read_fs_entries, table_path

FS_TABLE = "fs_entries"
SMALL_FILE_BYTES = 1 << 20


def fs_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_fs_entries(spark, table_path(tables_dir, FS_TABLE))


# ---------------------------------------------------------------- pure forms


def owner_storage(entries: DataFrame) -> DataFrame:
    files = entries.where(~F.col("is_dir"))
    return files.groupBy("owner").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("long").alias("bytes"),
        F.sum(F.col("size") * F.col("replication")).cast("long").alias("raw_bytes"),
    )


def small_file_dirs(entries: DataFrame, limit: int = SMALL_FILE_BYTES) -> DataFrame:
    """Directories with direct files: files, small files (0 < size < limit) and their bytes."""
    files = entries.where(~F.col("is_dir"))
    small = (F.col("size") > 0) & (F.col("size") < limit)
    per_dir = files.groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(small, 1)).alias("small_files"),
        F.coalesce(F.sum(F.when(small, F.col("size"))), F.lit(0)).cast("long").alias("small_bytes"),
    )
    dirs = entries.where(F.col("is_dir")).select(F.col("entry_id").alias("parent_id"), "path")
    return per_dir.join(dirs, "parent_id").select("path", "files", "small_files", "small_bytes")


def subtree_totals(entries: DataFrame) -> DataFrame:
    """``(entry_id, parent_id, path, files, bytes, raw_bytes, last_modified)`` of everything in and below each directory.

    Each directory begins with its own entries and a pointer to its parent.  In
    every round it takes over the totals of those that point to it, and then
    points to where its own target points.  After ``k`` rounds the totals cover
    ``2**k`` levels, so the rounds grow with the logarithm of the depth, and there
    is one row for each directory throughout.  ``last_modified`` includes the
    directory itself.  A parent that is missing from the snapshot ends the walk.
    """
    checkpoint_root(entries.sparkSession)
    totals = ("files", "bytes", "raw_bytes")
    is_file = ~F.col("is_dir")
    direct = entries.groupBy(F.col("parent_id").alias("of")).agg(
        F.count(F.when(is_file, 1)).alias("files"),
        F.sum(F.when(is_file, F.col("size"))).alias("bytes"),
        F.sum(F.when(is_file, F.col("size") * F.col("replication"))).alias("raw_bytes"),
        F.max(F.when(is_file, F.col("modified"))).alias("latest"),
    )
    dirs = entries.where("is_dir").select("entry_id", "parent_id", "path", "modified")
    reached = (
        dirs.join(direct, F.col("entry_id") == F.col("of"), "left")
        .join(dirs.select(F.col("entry_id").alias("up")), F.col("parent_id") == F.col("up"), "left")
        .select("entry_id", "up", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in totals], F.greatest("modified", "latest").alias("latest"))
        .checkpoint()
    )
    while not reached.where("up is not null").isEmpty():
        below = reached.where("up is not null").groupBy(F.col("up").alias("of")).agg(
            *[F.sum(c).alias(f"_{c}") for c in totals], F.max("latest").alias("_latest")
        )
        higher = reached.select(F.col("entry_id").alias("up"), F.col("up").alias("next"))
        reached = (
            reached.join(below, F.col("entry_id") == F.col("of"), "left")
            .join(higher, "up", "left")
            .select(
                "entry_id",
                F.col("next").alias("up"),
                *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in totals],
                F.greatest("latest", "_latest").alias("latest"),
            )
            .checkpoint()
        )
    return dirs.join(reached, "entry_id").select("entry_id", "parent_id", "path", *totals, F.col("latest").alias("last_modified"))


def directory_totals(entries: DataFrame) -> DataFrame:
    """Files, bytes and replicated bytes anywhere below every directory."""
    return subtree_totals(entries).select("path", "files", "bytes", "raw_bytes")


def cold_tops(entries: DataFrame, cutoff: str) -> DataFrame:
    """The topmost directories in and below which everything was last modified before ``cutoff``, a time with its zone."""
    cold = subtree_totals(entries).where(F.col("last_modified") < F.lit(cutoff).cast("timestamp")).checkpoint()
    above = cold.select(F.col("entry_id").alias("parent_id"))
    return cold.join(above, "parent_id", "left_anti").select("entry_id", "path", "files", "bytes", "raw_bytes", "last_modified")


# ---------------------------------------------------------------- table forms


def storage_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return owner_storage(fs_entries(spark, tables_dir))


def small_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return small_file_dirs(fs_entries(spark, tables_dir))


def directory_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory_totals(fs_entries(spark, tables_dir))


def cold_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directories without a change since the end of March 2025."""
    return cold_tops(fs_entries(spark, tables_dir), "2025-04-01 00:00:00+00:00")


# ------------------------------------------------------- the same results as DuckDB SQL

STORAGE_BY_OWNER_SQL = """
SELECT owner, count(*)::BIGINT AS files, sum(size)::BIGINT AS bytes, sum(size * replication)::BIGINT AS raw_bytes
FROM fs_entries WHERE NOT is_dir GROUP BY owner
"""

SMALL_FILES_REPORT_SQL = """
SELECT d.path, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE f.size > 0 AND f.size < 1048576)::BIGINT AS small_files,
       coalesce(sum(f.size) FILTER (WHERE f.size > 0 AND f.size < 1048576), 0)::BIGINT AS small_bytes
FROM fs_entries f JOIN fs_entries d ON f.parent_id = d.entry_id AND d.is_dir
WHERE NOT f.is_dir GROUP BY d.path
"""

# Recursive walk up the parent links, a different method from pointer doubling.
DIRECTORY_USAGE_SQL = """
WITH RECURSIVE dirs AS (SELECT entry_id, parent_id, path FROM fs_entries WHERE is_dir),
up(file_id, dir_id) AS (
  SELECT f.entry_id, d.entry_id FROM fs_entries f JOIN dirs d ON f.parent_id = d.entry_id WHERE NOT f.is_dir
  UNION ALL
  SELECT up.file_id, p.entry_id FROM up JOIN dirs c ON up.dir_id = c.entry_id JOIN dirs p ON c.parent_id = p.entry_id)
SELECT d.path, count(f.entry_id)::BIGINT AS files, coalesce(sum(f.size), 0)::BIGINT AS bytes,
       coalesce(sum(f.size * f.replication), 0)::BIGINT AS raw_bytes
FROM dirs d LEFT JOIN up ON up.dir_id = d.entry_id LEFT JOIN fs_entries f ON f.entry_id = up.file_id
GROUP BY d.path
"""

COLD_DIRECTORIES_SQL = """
WITH RECURSIVE below(top, id) AS (
  SELECT entry_id, entry_id FROM fs_entries WHERE is_dir
  UNION ALL SELECT below.top, e.entry_id FROM below JOIN fs_entries e ON e.parent_id = below.id),
t AS (SELECT top, count(*) FILTER (WHERE NOT is_dir)::BIGINT AS files,
             coalesce(sum(size) FILTER (WHERE NOT is_dir), 0)::BIGINT AS bytes,
             coalesce(sum(size * replication) FILTER (WHERE NOT is_dir), 0)::BIGINT AS raw_bytes, max(modified) AS last_modified
      FROM below JOIN fs_entries ON entry_id = id GROUP BY top
      HAVING max(modified) < TIMESTAMPTZ '2025-04-01 00:00:00+00')
SELECT e.entry_id, e.path, t.files, t.bytes, t.raw_bytes, t.last_modified
FROM t JOIN fs_entries e ON e.entry_id = t.top WHERE e.parent_id IS NULL OR e.parent_id NOT IN (SELECT top FROM t)
"""
