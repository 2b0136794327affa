"""Tables whose new state becomes visible in one step.

A new version is written beside the old one and counts only when Spark has marked
it as complete.  A run that fails leaves the table as it was, and readers never see
half of a change.  One writer at a time is expected.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wordloom.session import checkpoint_root


class VersionedTable:
    """A table stored as one parquet folder per version; a version counts once it is complete."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def read(self, before: int | None = None) -> DataFrame:
        """The latest complete version (before ``before`` when given)."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={versions[-1]}")

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/v={version}")


class PartedTable:
    """Rows in named parts, of which a change replaces some and leaves the others where they are.

    Each change writes its rows to a new folder.  A versioned list says in which folder the current rows of each part
    lie, with a ``mark`` for the caller's use and the number of the change.  ``schema`` are the columns beside ``part``;
    those named in ``partition_by`` become subfolders, so that filters on them skip files.
    Folders of failed changes and replaced rows stay on disk, unseen.
    """

    PARTS = "part string, mark string, change int, folder string"

    def __init__(self, spark: SparkSession, root: str, schema: str | StructType, partition_by: Sequence[str] = ()):
        self.spark, self.root, self.partition_by = spark, root.rstrip("/"), partition_by
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._list = VersionedTable(spark, f"{self.root}/parts", self.PARTS)

    def parts(self, before: int | None = None) -> DataFrame:
        """``(part, mark, change, folder)`` for each part that the table has (had ahead of change ``before``)."""
        return self._list.read(before)

    def read(self, only: list[str] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, with their ``part``; of the named parts if there are any names."""
        current = self.parts(before).select("part", "folder")
        if only is not None:
            current = current.where(F.col("part").isin(only))
        folders = [f"{self.root}/rows/folder={r['folder']}" for r in current.select("folder").distinct().collect()]
        schema = StructType([*self.schema.fields, StructField("part", StringType()), StructField("folder", StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema).drop("folder")
        rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/rows").parquet(*folders)
        if only is not None:
            rows = rows.where(F.col("part").isin(only))
        return rows.join(current, ["part", "folder"], "left_semi").select(*self.schema.names, "part")

    def replace(self, rows: DataFrame, parts: DataFrame, change: int | None = None) -> None:
        """Makes ``rows``, which name their ``part``, all that is in the given ``parts (part, mark)``.

        Changes are numbered in order.  A caller that numbers them itself can make the last one again.
        """
        change = max(self._list.versions(), default=0) + 1 if change is None else change
        folder = uuid.uuid4().hex
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.root}/rows/folder={folder}")
        changed = parts.select("part", "mark", F.lit(change).alias("change"), F.lit(folder).alias("folder"))
        self._list.write(self.parts(change).join(parts, "part", "left_anti").unionByName(changed), change)


class FileTable:
    """A table of rows made from files, where loading a file again replaces its rows.

    A load becomes visible in one step, and writes only the rows of its own files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _table(self, schema: str | StructType, partition_by: Sequence[str] = ()) -> PartedTable:
        return PartedTable(self.spark, self.root, schema, partition_by)

    def read(self) -> DataFrame:
        """All current rows, with the columns of the latest load."""
        latest = self._table("path string").parts().agg(F.max_by("mark", "change").alias("columns")).first()["columns"]
        if latest is None:
            raise ValueError(f"nothing has been loaded into {self.root}")
        return self._table(StructType.fromJson(json.loads(latest))).read().drop("part")

    def load(self, rows: DataFrame, files: DataFrame | None = None, partition_by: Sequence[str] = ()) -> None:
        """Replaces the rows of the loaded files by ``rows``, which name their file in ``path``.

        ``files`` lists the loaded files in its column ``path``; by default those of ``rows``.  A loaded file without a
        row loses its earlier rows.  Rows of other files are neither read nor written.
        """
        loaded = (rows if files is None else files).select(F.col("path").alias("part")).distinct()
        parts = loaded.withColumn("mark", F.lit(rows.schema.json()))
        self._table(rows.schema, partition_by).replace(rows.withColumn("part", F.col("path")), parts)


class Totals:
    """A stored table of sums by key, to which numbered batches add.

    Keys are dealt by a hash to ``parts``, and a batch rewrites only the parts that hold one of its keys.  A batch that
    is sent again after a failure starts from the state ahead of it, so it counts once.
    """

    def __init__(self, spark: SparkSession, root: str, keys: str, value: str, parts: int = 64):
        self._table, self._value, self._parts = PartedTable(spark, root, f"{keys}, {value} bigint"), value, parts
        self._keys = self._table.schema.names[:-1]

    def read(self) -> DataFrame:
        return self._table.read().drop("part")

    def add(self, amounts: DataFrame, batch_id: int) -> None:
        """Adds ``amounts`` (the keys and the value) as batch ``batch_id``; batches come in ascending order."""
        checkpoint_root(amounts.sparkSession)
        part = F.pmod(F.xxhash64(*self._keys), F.lit(self._parts)).cast("string")
        new = amounts.select(*self._keys, self._value, part.alias("part")).checkpoint()
        touched = new.select("part", F.lit(None).cast("string").alias("mark")).distinct().checkpoint()
        names = [r["part"] for r in touched.collect()]
        if names:
            old = self._table.read(names, before=batch_id)
            sums = old.unionByName(new).groupBy("part", *self._keys).agg(F.sum(self._value).cast("long").alias(self._value))
            self._table.replace(sums, touched, batch_id)
