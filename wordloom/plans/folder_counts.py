"""Word counts that follow a folder of text files without counting unchanged files again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.plans.prose import per_file_word_frequencies
from wordloom.session import checkpoint_root
from wordloom.sources.datasets import file_states
from wordloom.sources.textfiles import scan_lines
from wordloom.sources.versions import PartedTable


class FolderCounts:
    """A stored table of the whitespace-separated words of each file, from which the folder's counts are summed up."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._table = PartedTable(spark, root, "word string, cnt bigint")

    def counts(self) -> DataFrame:
        """``(word, cnt)`` over all files as they were at the last refresh."""
        return self._table.read().groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))

    def refresh(self, folder: str) -> int:
        """Counts new and changed files and forgets deleted ones; returns the number of files that it counted.

        A file has changed when its size or modification time has.  All changes become visible at once: a run that
        fails leaves the counts as they were, and the next one makes up for it.
        """
        checkpoint_root(self.spark)
        # Checkpointed, so that a file that changes meanwhile is counted again by the next run.
        present = file_states(self.spark, folder).checkpoint()
        known = self._table.parts().where(F.col("mark").isNotNull()).select("part", "mark")
        changed = present.join(known, ["part", "mark"], "left_anti")
        # A deleted file stays on the list as a part without mark and rows.
        gone = known.join(present, "part", "left_anti").select("part", F.lit(None).cast("string").alias("mark"))
        parts = changed.select("part", "mark").unionByName(gone).checkpoint()
        if parts.isEmpty():
            return 0
        paths = [r["path"] for r in changed.select("path").collect()]
        if paths:
            lines = scan_lines(self.spark, paths).withColumnRenamed("file", "path")
            rows = per_file_word_frequencies(lines).withColumnRenamed("path", "part")
        else:
            rows = self.spark.createDataFrame([], "part string, word string, cnt bigint")
        self._table.replace(rows, parts)
        return len(paths)
