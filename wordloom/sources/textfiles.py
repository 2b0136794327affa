"""Text-file datasets: scan as lines, list, copy and append.

These replace a single-machine file client with distributed dataset
operations: every executor reads and writes its own share of the files, and
no file content passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _decoded_file_name() -> F.Column:
    """Base name of the scanned file.  Spark reports it URL-encoded; a literal
    '+' is protected before decoding so it is not read as a space."""
    raw = F.col("_metadata.file_name")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def scan_lines(spark: SparkSession, path: str | list[str], recursive: bool = False) -> DataFrame:
    """Reads a file, folder or glob of text files, or several, as ``(file, line)`` rows.

    LF, CR and CR LF end a line, a last line without terminator still counts,
    a UTF-8 byte-order mark opening a file is dropped, and invalid UTF-8 is
    replaced by U+FFFD.  Names starting with '_' or '.' are skipped, and so
    are subfolders unless ``recursive`` is set.
    """
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower())
    return reader.text(path).select(
        _decoded_file_name().alias("file"), F.make_valid_utf8(F.col("value")).alias("line")
    )


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of records that end at LF, each with the bytes before it in its split.

    A task reads a split as a whole and in order, so a running sum is enough.  CR ends a line inside of a record, and is
    part of the terminator at its end.
    """
    split, at = None, 0
    for batch in batches:
        rows, lines, places = [], [], []
        names = zip(batch["file"].to_pylist(), batch["split"].to_pylist(), strict=True)
        for row, (name, record) in enumerate(zip(names, batch["record"].to_pylist(), strict=True)):
            if name != split:
                split, at = name, 0
            ended = record.endswith(b"\r")
            for line in (record[:-1] if ended else record).split(b"\r"):
                rows.append(row)
                lines.append(line)
                places.append(at)
                at += len(line) + 1
            at += ended
        kept = batch.select(["file", "split"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(places, pa.int64()), pa.array(lines, pa.binary())], ["file", "split", "place", "line"]
        )


def load_text_folder(spark: SparkSession, path: str | list[str], recursive: bool = False, full_path: bool = False) -> DataFrame:
    """A line table ``(path, byte_offset, line)`` of a file, folder or glob of text files, or several.

    Lines are those of :func:`scan_lines`.  ``byte_offset`` is the position of a line's first byte in its file, counted
    from 0; a byte-order mark opening a file counts although it is not part of the line.  ``path`` is the file's base
    name, or all of its path with ``full_path``.

    Large files are read in splits by many tasks.  Each task counts bytes within its splits, and the sizes of all splits,
    one row for each, give the bytes before them.  A line must fit into memory, and so must all lines between two LF.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))) if full_path else _decoded_file_name()
    # An explicit LF keeps each CR in the records, so that their lengths tell how many bytes were read.
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    records = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"),
        name.alias("path"),
        "value",
    )
    sizes = records.groupBy("file", "split", "size", "path").agg(F.sum(F.octet_length("value") + 1).cast("long").alias("bytes"))
    whole = Window.partitionBy("file")
    before = F.coalesce(F.sum("bytes").over(whole.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The reader skips a byte-order mark, three bytes that are missing in the sum; a missing last LF is one too many.
    mark = F.when(F.col("size") - F.sum("bytes").over(whole) >= 2, 3).otherwise(0)
    starts = sizes.select("file", "split", "path", before.alias("before"), mark.alias("mark"))
    lines = records.select("file", "split", F.col("value").cast("binary").alias("record")).mapInArrow(
        _count_bytes, "file string, split bigint, place bigint, line binary"
    )
    offset = F.col("before") + F.col("place")
    return lines.join(starts, ["file", "split"]).select(
        "path",
        F.when(offset > 0, offset + F.col("mark")).otherwise(0).cast("long").alias("byte_offset"),
        F.make_valid_utf8(F.col("line").cast("string")).alias("line"),
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``(name, size)`` of the visible, non-empty files directly in a folder.

    Only file metadata is read (the ``content`` column is never selected), so
    listing a folder of large files costs one status call per file.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.substring_index(F.col("path"), "/", -1).alias("name"), F.col("length").cast("long").alias("size")
    )


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", line_sep: str = "\n") -> None:
    """Writes the ``line`` column as text files, one line per row."""
    lines.select("line").write.mode(mode).option("lineSep", line_sep).text(path)


def copy_dataset(spark: SparkSession, source: str, target: str) -> None:
    """Copies the lines of a text dataset into a new folder in parallel.

    Fails before writing anything if ``target`` exists.  File names, file
    count and line order may change; the multiset of lines is kept.
    """
    write_lines(scan_lines(spark, source), target, mode="errorifexists")


def append_dataset(lines: DataFrame, target: str) -> None:
    """Adds the ``line`` rows as new files in an existing text folder,
    leaving its files untouched."""
    write_lines(lines, target, mode="append")
