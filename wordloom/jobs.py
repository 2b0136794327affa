"""Command-line batch jobs: read an input table, write the job's output.

Usage::

    spark-submit -m wordloom.jobs word_count <input> <output>
    python -m wordloom.jobs word_count_segmented <han table> <output> --lexicon <lexicon table>

``input`` is a line table (parquet with ``path, byte_offset, line``), or with
``--text`` a folder of text files.  ``load_text_folder`` makes the one from the other.  Text
outputs are ``key<TAB>value`` files, and every job fails if its output folder
already exists, except those that keep a table up to date.  Rejected lines go to ``<output>.quarantine`` with their
``path`` and ``byte_offset``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wordloom.functions.time import utc_date
from wordloom.operators.records import action_records, malformed_records, unparsed_time_records, user_records
from wordloom.operators.segment import Dictionary
from wordloom.plans import han, logs, prose, saved_counts
from wordloom.plans.folder_counts import FolderCounts
from wordloom.session import job_session
from wordloom.sources.archives import pack_files
from wordloom.sources.datasets import TextDataset
from wordloom.sources.sinks import (
    write_bucketed,
    write_ordered,
    write_quarantine,
    write_sharded,
    write_single_ordered,
    write_tsv,
)
from wordloom.sources.tables import distinct_lines, read_lexicon, read_line_table
from wordloom.sources.textfiles import load_text_folder
from wordloom.sources.versions import FileTable

log = logging.getLogger("wordloom.jobs")

COUNT_FIELDS = ("word", "cnt")


def _lines(spark: SparkSession, path: str, text: bool = False, **_):
    """The lines of a line table, each once, or those of a folder of text files and its subfolders."""
    return load_text_folder(spark, path, recursive=True, full_path=True) if text else distinct_lines(read_line_table(spark, path))


def _quarantine_path(output: str) -> str:
    return output.rstrip("/") + ".quarantine"


def word_count(spark, source, output, **options):
    """Whitespace word count in 8 shards, each word in one shard, shards ordered by word."""
    write_sharded(prose.word_frequencies(_lines(spark, source, **options)), output, "word", 8, COUNT_FIELDS)


def word_count_clean(spark, source, output, **options):
    """Cleaned single-space word count in 4 shards."""
    write_sharded(prose.clean_word_frequencies(_lines(spark, source, **options)), output, "word", 4, COUNT_FIELDS)


def word_count_by_length(spark, source, output, threshold: int = 5, **options):
    """Word count written to one folder per length bucket, ordered by word."""
    counts = prose.bucketed_word_frequencies(_lines(spark, source, **options), threshold)
    write_bucketed(counts, output, "bucket", "word", COUNT_FIELDS)


def word_count_followers(spark, source, output, **options):
    """Follower count; lines whose last token passed the test are reported and quarantined."""
    lines = _lines(spark, source, **options)
    errors = prose.follower_error_lines(lines)
    write_tsv(prose.follower_frequencies(lines), output, COUNT_FIELDS)
    write_quarantine(errors.withColumn("reason", F.lit("test_on_last_token")), _quarantine_path(output))
    log.warning("%d lines ended on a passing test", spark.read.parquet(_quarantine_path(output)).count())


def word_count_lowercase(spark, source, output, **options):
    write_tsv(prose.lowercase_word_frequencies(_lines(spark, source, **options)), output, COUNT_FIELDS)


def word_count_segmented(spark, source, output, lexicon: str, **options):
    dictionary = Dictionary(read_lexicon(spark, lexicon))
    write_tsv(han.segmented_frequencies(_lines(spark, source, **options), dictionary), output, COUNT_FIELDS)


def sorted_word_count(spark, source, output, **options):
    """Word count and sort chained: one text file by ascending count, then word."""
    counts = prose.word_frequencies(_lines(spark, source, **options))
    write_single_ordered(counts, output, ["cnt", "word"], COUNT_FIELDS)


def word_sort(spark, source, output, many_files: bool = False, **options):
    """Saved counts in ascending count order, in one file or over many; bad lines quarantined."""
    write = write_ordered if many_files else write_single_ordered
    lines = _lines(spark, source, **options)
    bad = saved_counts.quarantined_lines(lines).where(F.col("reason") == "bad_count")
    write(saved_counts.saved_pairs(lines), output, ["cnt", "word"], COUNT_FIELDS)
    write_quarantine(bad, _quarantine_path(output))


def merge_saved_counts(spark, source, output, **options):
    lines = _lines(spark, source, **options)
    bad = saved_counts.quarantined_lines(lines).where(F.col("reason") == "bad_count")
    write_tsv(saved_counts.merged_counts(lines), output, COUNT_FIELDS)
    write_quarantine(bad, _quarantine_path(output))


def user_action_join(spark, source, output, **options):
    """Joined user and action records in 4 shards (folders), each key in one of them; malformed lines quarantined."""
    lines = _lines(spark, source, **options)
    joined = logs.user_action_rows(lines).withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(4)))
    write_bucketed(joined, output, "shard", "key", ("key", "u1", "u2", "a1", "a2", "a3"))
    write_quarantine(malformed_records(lines), _quarantine_path(output))


def _load(lines, rows, bad, output, partition_by=()):
    """Replaces the rows of the files in ``lines``, and their rejected lines in the quarantine."""
    files = lines.select("path").distinct()
    FileTable(lines.sparkSession, output).load(rows, files, partition_by)
    FileTable(lines.sparkSession, _quarantine_path(output)).load(bad, files)


def saved_counts_table(spark, source, output, **options):
    """Loads saved counts into a stored table partitioned by run; reloading replaces a file's rows."""
    lines = _lines(spark, source, **options)
    bad = saved_counts.quarantined_lines(lines).where(F.col("reason") == "bad_count")
    rows = saved_counts.saved_pairs(lines).withColumn("run", F.regexp_replace("path", "/[^/]*$", ""))
    _load(lines, rows, bad, output, partition_by=["run"])


def action_log_table(spark, source, output, **options):
    """Loads action lines into a table partitioned by UTC event date; reloading replaces a file's rows."""
    lines = _lines(spark, source, **options)
    short = malformed_records(lines).where(F.col("reason").startswith("action"))
    rows = action_records(lines).withColumn("event_date", utc_date("event_time"))
    _load(lines, rows, short.unionByName(unparsed_time_records(lines)), output, partition_by=["event_date"])


def user_table(spark, source, output, **options):
    """Loads user lines into a table; reloading replaces a file's rows."""
    lines = _lines(spark, source, **options)
    short = malformed_records(lines).where(F.col("reason").startswith("user"))
    _load(lines, user_records(lines), short, output)


def latest_word_counts(spark, source, output, **options):
    """Merges the runs of saved counts into a table of each word's latest count, which may exist already."""
    saved_counts.LatestCounts(spark, output).merge(saved_counts.latest_counts(saved_counts.run_word_totals(_lines(spark, source, **options))))


def ingest_new_files(spark, source, output, **_):
    """Brings a stored line dataset up to date with a growing folder of text files."""
    log.warning("%d files loaded", TextDataset(spark, output).ingest(source))


def refresh_word_counts(spark, source, output, **_):
    """Brings stored word counts up to date with a folder of text files whose files come, change and go."""
    log.warning("%d files counted", FolderCounts(spark, output).refresh(source))


def pack_small_files(spark, source, output, **_):
    """Packs a folder of small files into few archives with an index."""
    pack_files(spark, source, output)


def load_text(spark, source, output, **_):
    """Loads a folder of text files into a new line table."""
    _lines(spark, source, text=True).write.mode("errorifexists").parquet(output)


JOBS: dict[str, Callable] = {
    "load_text_folder": load_text,
    "ingest_new_files": ingest_new_files,
    "latest_word_counts": latest_word_counts,
    "pack_small_files": pack_small_files,
    "refresh_word_counts": refresh_word_counts,
    "word_count": word_count,
    "word_count_clean": word_count_clean,
    "word_count_by_length": word_count_by_length,
    "word_count_followers": word_count_followers,
    "word_count_lowercase": word_count_lowercase,
    "word_count_segmented": word_count_segmented,
    "sorted_word_count": sorted_word_count,
    "word_sort": word_sort,
    "merge_saved_counts": merge_saved_counts,
    "user_action_join": user_action_join,
    "saved_counts_table": saved_counts_table,
    "action_log_table": action_log_table,
    "user_table": user_table,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordloom.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--lexicon", help="segmentation dictionary table (word_count_segmented)")
    parser.add_argument("--threshold", type=int, default=5, help="short-word length (word_count_by_length)")
    parser.add_argument("--many-files", action="store_true", help="spread a large sorted result over part files (word_sort)")
    parser.add_argument("--text", action="store_true", help="the input is a folder of text files, not a line table")
    options = vars(parser.parse_args(argv))
    job, source, output = (options.pop(name) for name in ("job", "input", "output"))
    JOBS[job](job_session(f"wordloom-{job}"), source, output, **options)


if __name__ == "__main__":
    main()
