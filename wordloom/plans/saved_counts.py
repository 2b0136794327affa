"""Jobs over saved word-count outputs (``word<TAB>count`` part files of many runs).

A line is read as whitespace tokens taken two at a time from its start; an odd
last token is ignored.  A pair is well formed when its trimmed count is an
optional sign and ASCII digits within the signed 32-bit range.  A run is the
folder of a part file; run names begin with their date, so code point order
is run order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import parent_folder, whitespace_tokens
from wordloom.operators.frequency import with_position
from wordloom.operators.tokens import count_pairs, parse_count_pairs
from wordloom.session import checkpoint_root
from wordloom.sources.tables import distinct_lines, read_line_table, table_path
from wordloom.sources.versions import PartedTable

COUNT_TABLE = "count_lines"


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines of the saved-count table in a folder of tables."""
    return distinct_lines(read_line_table(spark, table_path(tables_dir, COUNT_TABLE)))


# ---------------------------------------------------------------- pure forms


def saved_pairs(lines: DataFrame) -> DataFrame:
    """Well-formed pairs: ``(path, byte_offset, pair_no, word, cnt)``."""
    pairs = parse_count_pairs(lines, keep=["path", "byte_offset"])
    return pairs.where(F.col("cnt").isNotNull()).select(
        "path", "byte_offset", F.col("pair_no").cast("int").alias("pair_no"), "word", "cnt"
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Per line: token count, well-formed pairs, their total and malformed pairs."""
    parsed = lines.select(
        "path",
        "byte_offset",
        "line",
        F.size(whitespace_tokens("line")).alias("tokens"),
        count_pairs("line").alias("_pairs"),
    )
    good = F.filter("_pairs", lambda p: p["cnt"].isNotNull())
    return parsed.select(
        "path",
        "byte_offset",
        "line",
        "tokens",
        F.size(good).alias("good_pairs"),
        (F.size("_pairs") - F.size(good)).alias("bad_pairs"),
        F.aggregate(good, F.lit(0).cast("long"), lambda acc, p: acc + p["cnt"]).alias("total"),
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not clean pairs, with ``bad_count``, ``odd_token`` or ``empty``."""
    q = line_quality(lines)
    reason = (
        F.when(F.col("bad_pairs") > 0, "bad_count")
        .when(F.col("tokens") % 2 == 1, "odd_token")
        .when(F.col("tokens") == 0, "empty")
    )
    return q.select("path", "byte_offset", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def ordered_pairs(lines: DataFrame) -> DataFrame:
    """Every well-formed pair by ascending count, then word, with its position."""
    return with_position(saved_pairs(lines).select("word", "cnt"), "cnt", "word")


def run_word_totals(lines: DataFrame) -> DataFrame:
    """``(run, word, cnt)``: sum of well-formed counts of each word within a run."""
    return (
        saved_pairs(lines)
        .groupBy(parent_folder("path").alias("run"), "word")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )


def merged_counts(lines: DataFrame) -> DataFrame:
    """One total per word over all runs, and the number of runs holding it."""
    return run_word_totals(lines).groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.count(F.lit(1)).alias("runs")
    )


def run_summary(lines: DataFrame) -> DataFrame:
    """Per run: part files, lines, well-formed pairs, their total and bad lines."""
    q = line_quality(lines).withColumn("run", parent_folder("path"))
    per_file = q.groupBy("run", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("good_pairs").alias("pairs"),
        F.sum("total").alias("total"),
        F.count(F.when(F.col("bad_pairs") > 0, 1)).alias("bad_lines"),
    )
    return per_file.groupBy("run").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("pairs").cast("long").alias("pairs"),
        F.sum("total").cast("long").alias("total"),
        F.sum("bad_lines").cast("long").alias("bad_lines"),
    )



def latest_counts(run_totals: DataFrame) -> DataFrame:
    """Each word's total from the greatest run holding it: ``(word, cnt, run)``."""
    latest = run_totals.groupBy("word").agg(F.max_by(F.struct("cnt", "run"), F.col("run")).alias("_l"))
    return latest.select("word", "_l.cnt", "_l.run")


class LatestCounts:
    """A stored table ``(word, cnt, run)`` with each word's count from its most recent run, merged run after run.

    Words are dealt by a hash to ``parts``, and a merge rewrites only the parts that hold one of its words.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 64):
        self._table, self._parts = PartedTable(spark, root, "word string, cnt bigint, run string"), parts

    def read(self) -> DataFrame:
        return self._table.read().select("word", "cnt", "run")

    def merge(self, run_totals: DataFrame) -> None:
        """Inserts or updates the words of ``run_totals (run, word, cnt)``.

        A count is replaced by one of the same or a later run.  So merging a run again changes nothing, a run with
        corrected counts replaces its old ones, and the order of the runs doesn't matter.  A word that a corrected run
        no longer holds keeps its count.
        """
        checkpoint_root(run_totals.sparkSession)
        part = F.pmod(F.xxhash64("word"), F.lit(self._parts)).cast("string")
        new = run_totals.select("word", "cnt", "run", part.alias("part"), F.lit(1).alias("sent")).checkpoint()
        touched = new.select("part", F.lit(None).cast("string").alias("mark")).distinct().checkpoint()
        old = self._table.read([r["part"] for r in touched.collect()]).withColumn("sent", F.lit(0))
        latest = old.unionByName(new).groupBy("part", "word").agg(F.max_by(F.struct("cnt", "run"), F.struct("run", "sent")).alias("_l"))
        merged = latest.select("word", "_l.cnt", "_l.run", "part").repartition("part").sortWithinPartitions("part", "word")
        if not touched.isEmpty():
            self._table.replace(merged, touched)


def first_appearances(lines: DataFrame) -> DataFrame:
    """``(run, word, cnt)`` for each word in the earliest run that holds it."""
    first = run_word_totals(lines).groupBy("word").agg(F.min_by(F.struct("run", "cnt"), F.col("run")).alias("_f"))
    return first.select("_f.run", "word", "_f.cnt")


# ---------------------------------------------------------------- table forms


def word_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordered_pairs(count_lines(spark, tables_dir))


def saved_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_pairs(count_lines(spark, tables_dir))


def merge_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_counts(count_lines(spark, tables_dir))


def saved_count_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_lines(count_lines(spark, tables_dir))


def count_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_summary(count_lines(spark, tables_dir))


def latest_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_counts(run_word_totals(count_lines(spark, tables_dir)))


def new_words_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_appearances(count_lines(spark, tables_dir))


# ------------------------------------------------------- the same results as DuckDB SQL

_PAIRS = """(
  SELECT path, byte_offset, (i - 1)::INTEGER AS pair_no, w AS word,
         CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS INTEGER)::BIGINT END AS cnt
  FROM (
    SELECT path, byte_offset, i,
           regexp_replace(toks[2 * i - 1], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS w,
           regexp_replace(toks[2 * i], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS c
    FROM (SELECT path, byte_offset, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS toks
          FROM (SELECT DISTINCT path, byte_offset, line FROM count_lines)) AS l,
         range(1, len(toks) // 2 + 1) AS r(i)))"""

SAVED_COUNTS_TABLE_SQL = f"SELECT path, byte_offset, pair_no, word, cnt FROM {_PAIRS} WHERE cnt IS NOT NULL"

WORD_SORT_SQL = f"""
SELECT word, cnt, row_number() OVER (ORDER BY cnt, word)::BIGINT AS position FROM {_PAIRS} WHERE cnt IS NOT NULL
"""

MERGE_SAVED_COUNTS_SQL = f"""
SELECT word, sum(cnt)::BIGINT AS cnt, count(DISTINCT regexp_replace(path, '/[^/]*$', ''))::BIGINT AS runs
FROM {_PAIRS} WHERE cnt IS NOT NULL GROUP BY word
"""

MERGED_TOTALS_SQL = f"SELECT word, cnt FROM ({MERGE_SAVED_COUNTS_SQL})"

SAVED_COUNT_QUARANTINE_SQL = f"""
WITH l AS (SELECT DISTINCT path, byte_offset, line FROM count_lines),
bad AS (SELECT DISTINCT path, byte_offset FROM {_PAIRS} WHERE cnt IS NULL)
SELECT l.path, l.byte_offset, l.line,
       CASE WHEN bad.path IS NOT NULL THEN 'bad_count'
            WHEN len(regexp_extract_all(l.line, '[^ \\t\\n\\r\\f]+')) % 2 = 1 THEN 'odd_token'
            WHEN len(regexp_extract_all(l.line, '[^ \\t\\n\\r\\f]+')) = 0 THEN 'empty' END AS reason
FROM l LEFT JOIN bad USING (path, byte_offset)
WHERE bad.path IS NOT NULL OR len(regexp_extract_all(l.line, '[^ \\t\\n\\r\\f]+')) % 2 = 1
   OR len(regexp_extract_all(l.line, '[^ \\t\\n\\r\\f]+')) = 0
"""

COUNT_RUN_SUMMARY_SQL = f"""
WITH l AS (SELECT DISTINCT path, byte_offset, line FROM count_lines),
p AS (SELECT path, byte_offset, count(cnt) AS good, coalesce(sum(cnt), 0) AS total,
             count(*) FILTER (WHERE cnt IS NULL) AS bad FROM {_PAIRS} GROUP BY path, byte_offset)
SELECT regexp_replace(l.path, '/[^/]*$', '') AS run, count(DISTINCT l.path)::BIGINT AS files,
       count(*)::BIGINT AS lines, coalesce(sum(good), 0)::BIGINT AS pairs, coalesce(sum(total), 0)::BIGINT AS total,
       count(*) FILTER (WHERE bad > 0)::BIGINT AS bad_lines
FROM l LEFT JOIN p USING (path, byte_offset) GROUP BY 1
"""

_RUN_TOTALS = f"""(
SELECT regexp_replace(path, '/[^/]*$', '') AS run, word, sum(cnt)::BIGINT AS cnt
FROM {_PAIRS} WHERE cnt IS NOT NULL GROUP BY 1, 2)"""

LATEST_WORD_COUNTS_SQL = f"""
SELECT word, cnt, run FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY run DESC) AS rn FROM {_RUN_TOTALS}) WHERE rn = 1
"""

NEW_WORDS_PER_RUN_SQL = f"""
SELECT run, word, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY run) AS rn FROM {_RUN_TOTALS}) WHERE rn = 1
"""
