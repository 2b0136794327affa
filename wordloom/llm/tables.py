"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordloom.session import scratch_path


class Scratch:
    """Tables that one run of an operator writes to shared storage and reads back.

    A written table cuts the lineage, survives the loss of executors, can be
    read column by column and tells the planner its true size.  ``clear``
    removes the folders written through this object, except those in ``keep``.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label, self._made = spark, label, []

    def folder(self) -> str:
        """A new folder name for files of another format, removed by ``clear`` too."""
        path = scratch_path(self._spark, self._label)
        self._made.append(path)
        return path

    def write(self, df: DataFrame) -> DataFrame:
        """Writes ``df`` and returns it as read from storage."""
        path = self.folder()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self, keep: int = 0) -> None:
        """Deletes the tables written so far, but for the last ``keep`` ones."""
        jvm, conf = self._spark._jvm, self._spark._jsc.hadoopConfiguration()
        gone = self._made[: len(self._made) - keep]
        for path in gone:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
        self._made = self._made[len(gone) :]
