"""A stored dataset of lines that follows a growing folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import checkpoint_root
from wordloom.sources.textfiles import load_text_folder
from wordloom.sources.versions import PartedTable


def file_states(spark: SparkSession, folder: str) -> DataFrame:
    """``(part, path, mark)`` for each file directly in a folder: its name, where it is, and its size and time of change."""
    return spark.read.format("binaryFile").load(folder).select(
        F.substring_index("path", "/", -1).alias("part"), "path", F.concat_ws(" ", "length", F.unix_micros("modificationTime")).alias("mark")
    )


class TextDataset:
    """The lines of text files, where each file is a part that a later load can replace."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._table = PartedTable(spark, root, "byte_offset bigint, line string")

    def lines(self) -> DataFrame:
        """The present lines of all files as a line table; ``path`` is the file's name."""
        return self._table.read().select(F.col("part").alias("path"), "byte_offset", "line")

    def files(self) -> DataFrame:
        """``(file, run)``: the loaded files and the number of the run that loaded their present lines."""
        return self._table.parts().select(F.col("part").alias("file"), F.col("change").alias("run"))

    def ingest(self, folder: str) -> int:
        """Loads the new files of ``folder`` and reloads the changed ones; returns their number.

        A file has changed when its size or modification time has.  Unchanged files are not read, and files that have
        left the folder keep their lines, as do those that are now empty.  All loaded lines become visible at once, and
        a run without changes writes nothing.
        """
        checkpoint_root(self.spark)
        known = self._table.parts().select("part", "mark")
        # Checkpointed, so that a file that changes meanwhile is loaded again by the next run.
        changed = file_states(self.spark, folder).join(known, ["part", "mark"], "left_anti").checkpoint()
        paths = [r["path"] for r in changed.select("path").collect()]
        if paths:
            rows = load_text_folder(self.spark, paths).withColumnRenamed("path", "part")
            self._table.replace(rows, changed.select("part", "mark"))
        return len(paths)
