"""Command-line streaming jobs: follow a folder of line tables and keep an output up to date.

Usage::

    spark-submit -m wordloom.streaming word_count <folder> <output> <checkpoint>
    spark-submit -m wordloom.streaming segmented_count <folder> <output> <checkpoint> --lexicon <lexicon table>

A job runs until it is stopped, or with ``--once`` until all present files are done.  Started again with the same
checkpoint folder it goes on where it stopped.  Rejected lines go to ``<output>.quarantine``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession

from wordloom.session import job_session
from wordloom.sources.tables import read_lexicon
from wordloom.streaming import jobs


def _with_quarantine(start: Callable) -> Callable:
    def run(spark: SparkSession, source: str, output: str, checkpoint: str, **options):
        return start(spark, source, output, output.rstrip("/") + ".quarantine", checkpoint, **options)

    return run


def _segmented_count(spark: SparkSession, source: str, output: str, checkpoint: str, lexicon: str, **options):
    return jobs.stream_segmented_count(spark, source, read_lexicon(spark, lexicon), output, checkpoint, **options)


JOBS: dict[str, Callable] = {
    "word_count": jobs.stream_word_count,
    "count_upsert": _with_quarantine(jobs.stream_count_upsert),
    "segmented_count": _segmented_count,
    "copy_lines": jobs.stream_copy_lines,
    "user_action_join": _with_quarantine(jobs.stream_user_action_join),
    "hourly_actions": jobs.stream_hourly_actions,
    "punctual_actions": jobs.stream_punctual_actions,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wordloom.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source", help="folder or glob of parquet files")
    parser.add_argument("output")
    parser.add_argument("checkpoint", help="folder for progress and state")
    parser.add_argument("--lexicon", help="segmentation dictionary table (segmented_count)")
    parser.add_argument("--once", action="store_true", help="stop when all present files are done")
    parser.add_argument("--files-per-batch", type=int)
    args = parser.parse_args(argv)
    if (args.job == "segmented_count") != bool(args.lexicon):
        parser.error("segmented_count, and no other job, takes --lexicon")
    options = {"lexicon": args.lexicon} if args.lexicon else {}
    spark = job_session(f"wordloom-stream-{args.job}")
    started = JOBS[args.job](
        spark, args.source, args.output, args.checkpoint,
        available_now=args.once, files_per_batch=args.files_per_batch, **options,
    )
    queries = started if isinstance(started, tuple) else (started,)
    if len(queries) > 1 and not args.once:
        # One query that fails ends the job, so that a restart can bring both back.
        spark.streams.awaitAnyTermination()
    else:
        for query in queries:
            query.awaitTermination()


if __name__ == "__main__":
    main()
