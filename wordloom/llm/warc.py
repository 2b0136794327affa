"""Writes pages as WARC archives and reads archives back in parallel.

A record begins with a version line, but so may any text inside a payload.  The
reader therefore trusts no single match.  Tasks read splits of the files, cut
them at each version line, and note for every candidate record where its
successor must begin by its ``Content-Length``.  Only candidates that can be
reached from the start of their file over these links are records.  Candidates
that follow each other without a break form a chain, and pointer jumping over the
breaks decides in a logarithmic number of rounds which chains are reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.tables import Scratch

VERSION = "WARC/1.1\r\n"
BLANK_LINE = "\r\n\r\n"

#: Payloads below this size are stored in full even if they repeat.
LEAST_REVISIT_BYTES = 100


def _line(name: str, value: Column) -> Column:
    """A header line, or null if the value is null."""
    return F.concat(F.lit(f"\r\n{name}: "), value)


def _page(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def _page_number(column: str) -> Column:
    """The page of a record id, or null."""
    return F.nullif(F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1), F.lit("")).cast("long")


def write_archives(pages: DataFrame, path: str, scratch: Scratch, records_per_file: int = 100_000) -> None:
    """Writes one record for every row of ``pages (page_id, url, html)`` to new archives under ``path``.

    Of pages with equal payloads of ``LEAST_REVISIT_BYTES`` or more, the one with
    the smallest ``page_id`` is stored as response and the others as revisits
    without a payload.  A null ``html`` is an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    digests = scratch.write(
        pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).select("page_id", F.sha2("payload", 256).alias("digest"))
    )
    firsts = scratch.write(
        digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    )
    revisits = scratch.write(
        digests.join(firsts, "digest").where("page_id > first").select("page_id", F.col("first").alias("refers_to"), "digest")
    )
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
    clean = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    record = F.concat(
        F.lit(VERSION + "WARC-Type: "),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"),
        F.coalesce(_line("WARC-Record-ID", _page("page_id")), F.lit("")),
        _line("WARC-Target-URI", clean),
        F.coalesce(_line("WARC-Refers-To", _page("refers_to")), F.lit("")),
        F.coalesce(_line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))), F.lit("")),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.octet_length(body).cast("string")),
        F.lit(BLANK_LINE),
        body,
        F.lit("\r\n"),
    )
    # The writer ends each record with the line separator, which completes its closing blank line.
    writer = pages.join(revisits, "page_id", "left").select(record.alias("value")).write
    writer.option("lineSep", "\r\n").option("maxRecordsPerFile", records_per_file).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text after each version line with its file, the split it was read in and its order there."""
    meta = "_metadata"
    return (
        spark.read.option("lineSep", VERSION)
        .text(path)
        .select(
            F.col(f"{meta}.file_path").alias("file"),
            F.col(f"{meta}.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("nth"),
            (F.octet_length("value") + len(VERSION)).cast("long").alias("size"),
            "value",
        )
    )


def _located(pieces: DataFrame, *keep: str) -> DataFrame:
    """Adds ``at``, the byte at which each piece begins in its file.

    Pieces follow each other without a gap, so the place is the sum of the sizes
    before it: first within the split, then over the file's splits.
    """
    inside = Window.partitionBy("file", "split").orderBy("nth")
    across = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.groupBy("file", "split").agg(F.sum("size").alias("all")).select(
        "file", "split", F.coalesce(F.sum("all").over(across), F.lit(0)).alias("before")
    )
    at = F.col("before") + F.sum("size").over(inside) - F.col("size")
    return pieces.join(before, ["file", "split"]).select("file", at.alias("at"), "size", *keep)


def _header(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?m)^{name}: ([^\r\n]*)", 1), F.lit(""))


def _reached(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """The ``candidates (file, at, next, ...)`` that can be reached from the first one of their file."""
    along = Window.partitionBy("file").orderBy("at")
    broken = F.coalesce(F.lag("next").over(along) != F.col("at"), F.lit(True))
    chained = scratch.write(
        candidates.withColumn("broken", broken.cast("long")).withColumn("chain", F.sum("broken").over(along)).drop("broken")
    )
    # Where the successor of a chain's last record begins: in another chain, or nowhere.
    exits = chained.groupBy("file", "chain").agg(F.max("next").alias("at"))
    targets = chained.select("file", "at", F.col("chain").alias("to"))
    jumps = scratch.write(exits.join(targets, ["file", "at"]).select("file", "chain", "to", F.col("at").alias("entry")))
    reached = chained.groupBy("file").agg(F.min("chain").alias("chain"))
    step = jumps.select("file", "chain", "to")
    while not step.isEmpty():
        further = reached.join(step, ["file", "chain"]).select("file", F.col("to").alias("chain"))
        reached = scratch.write(reached.union(further).distinct())
        double = step.select("file", F.col("chain").alias("start"), F.col("to").alias("chain"))
        step = scratch.write(double.join(step, ["file", "chain"]).select("file", F.col("start").alias("chain"), "to"))
    entries = jumps.join(reached, ["file", "chain"]).groupBy("file", F.col("to").alias("chain")).agg(F.min("entry").alias("entry"))
    return (
        chained.join(reached, ["file", "chain"])
        .join(entries, ["file", "chain"], "left")
        .where("entry is null or at >= entry")
        .drop("chain", "entry")
    )


def read_archives(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """The records of the archives under ``path``.

    Returns ``(file, at, record_type, record_id, target_uri, refers_to,
    payload_bytes, payload_digest)``; ``payload_digest`` is the SHA-256 of the
    payload as read.  A payload may contain version lines or whole records.
    """
    head = F.substring_index("value", BLANK_LINE, 1)
    body_at = F.octet_length("head") + len(BLANK_LINE)
    pieces = _pieces(spark, path).withColumn("head", head).withColumn("length", _header("Content-Length").cast("long"))
    payload = F.expr("substring(cast(value as binary), octet_length(head) + 5, int(length))")
    fields = ["record_type", "record_id", "target_uri", "refers_to", "length", "body_at", "digest"]
    noted = scratch.write(
        pieces.select(
            "file",
            "split",
            "nth",
            "size",
            _header("WARC-Type").alias("record_type"),
            _header("WARC-Record-ID").alias("record_id"),
            _header("WARC-Target-URI").alias("target_uri"),
            _header("WARC-Refers-To").alias("refers_to"),
            "length",
            body_at.cast("long").alias("body_at"),
            F.sha2(payload, 256).alias("digest"),
        )
    )
    # The first piece of a file is what precedes its first version line.
    located = _located(noted, *fields).where("at > 0")
    following = F.col("at") + F.col("body_at") + F.col("length") + len(BLANK_LINE) + len(VERSION)
    records = scratch.write(_reached(located.withColumn("next", following), scratch))

    # A payload with version lines in it was cut into several pieces; these are put together again.
    cut = records.where(F.col("next") > F.col("at") + F.col("size")).select("file", F.col("at").alias("start"), "next", "body_at", "length")
    joined = None
    if not cut.isEmpty():
        cut = scratch.write(cut)
        files = cut.select("file").distinct()
        texts = _located(_pieces(spark, path).join(files, "file", "left_semi"), "value")
        within = (F.col("at") >= F.col("start")) & (F.col("at") < F.col("next"))
        text = F.expr(f"array_join(transform(array_sort(collect_list(struct(at, value))), x -> x.value), '{VERSION}')")
        joined = (
            texts.join(cut, "file")
            .where(within)
            .groupBy("file", "start", "body_at", "length")
            .agg(text.alias("value"))
            .select("file", F.col("start").alias("at"), F.expr("sha2(substring(cast(value as binary), int(body_at) + 1, int(length)), 256)").alias("whole"))
        )
    digest = F.col("digest")
    if joined is not None:
        records, digest = records.join(joined, ["file", "at"], "left"), F.coalesce("whole", "digest")
    return records.select(
        "file", "at", "record_type", "record_id", "target_uri", "refers_to", F.col("length").alias("payload_bytes"), digest.alias("payload_digest")
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Writes ``pages`` as archives, reads them back and returns one row per page.

    The columns are ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``; a revisit has the size and digest of the payload it refers to.
    A page without ``page_id`` keeps a row with a null id.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "warc")
    path = scratch.folder()
    write_archives(pages, path, scratch)
    records = scratch.write(
        read_archives(spark, path, scratch).select(
            _page_number("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            _page_number("refers_to").alias("refers_to"),
        )
    )
    wanted = records.where("refers_to is not null").select(F.col("refers_to").alias("page_id")).distinct()
    full = scratch.write(
        records.where("record_type = 'response'")
        .join(wanted, "page_id", "left_semi")
        .groupBy(F.col("page_id").alias("refers_to"))
        .agg(F.max(F.struct("payload_bytes", "payload_digest")).alias("full"))
    )
    result = scratch.write(
        records.join(full, "refers_to", "left").select(
            "page_id",
            F.coalesce("full.payload_bytes", "payload_bytes").alias("payload_bytes"),
            F.coalesce("full.payload_digest", "payload_digest").alias("payload_digest"),
            "record_type",
            "refers_to",
        )
    )
    scratch.clear(keep=1)
    return result
