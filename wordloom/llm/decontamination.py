"""Finds passages of benchmark items in documents, as a prefix-filtered set join.

Each item is cut into windows of ``window`` words, and each window is the set of
its runs of three words (*shingles*).  A document contains a window only if it
contains all shingles of it, so by the prefix filter one shingle is enough to
find every candidate: the one that is rarest over all documents.  The position
of that shingle fixes where the window would have to begin, and the candidate is
confirmed on all of its shingles in order.

The documents are read once.  Only occurrences of benchmark shingles leave that
scan, with one row per document that carries its number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.tables import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What separates words: ASCII characters other than digits and lower-case letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text: runs of a-z, digits and characters beyond ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATOR), "")


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item_id, words)`` for each distinct window of each item; a shorter item is one window."""
    n = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(n - window + 1, F.lit(1)))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w"))
        .where(n > 0)
        .select("item_id", "w", F.explode(starts).alias("at"))
        .select("item_id", F.slice("w", F.col("at"), F.lit(window)).alias("words"))
        .distinct()
    )


def _runs(words: Column, width: int) -> Column:
    """For each word the struct of it and the ``width - 1`` words after it, null beyond the end."""
    shifted = [F.slice(words, i + 1, F.greatest(F.size(words), F.lit(1))).alias(f"w{i}") for i in range(width)]
    return F.arrays_zip(*shifted)


def _hash(run: str, width: int) -> Column:
    return F.when(F.col(f"{run}.w{width - 1}").isNotNull(), F.xxhash64(*[f"{run}.w{i}" for i in range(width)]))


def _occurrences(documents: DataFrame, windows: DataFrame, width: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Where ``windows (words)`` occur, ``(doc_id, begin, end, words)``, and ``(doc_id, n_words)`` of all documents."""
    parts = scratch.write(
        windows.select("words", F.posexplode(_runs(F.col("words"), width)).alias("at", "run"))
        .select("words", "at", _hash("run", width).alias("shingle"))
        .where("shingle is not null")
    )
    known = scratch.write(parts.select("shingle", F.lit(True).alias("known")).distinct())

    # One null after the last word: its row has no shingle, and its position is the number of words.
    words = F.concat(words_of(F.col("text")), F.array(F.lit(None).cast("string")))
    places = scratch.write(
        documents.select("doc_id", words.alias("words"))
        .select("doc_id", F.posexplode(_runs(F.col("words"), width)).alias("at", "run"))
        .select("doc_id", "at", F.col("run.w0").isNull().alias("last"), _hash("run", width).alias("shingle"))
        .join(known, "shingle", "left")
        .where("known or last")
        .select("doc_id", "at", "shingle", "last")
    )
    sizes = places.where("last").select("doc_id", F.col("at").cast("long").alias("n_words"))
    places = places.where("not last")

    held = places.groupBy("shingle").agg(F.count(F.lit(1)).alias("held_by"))
    rarest = Window.partitionBy("words").orderBy("held_by", "at")
    absent = F.max(F.col("held_by").isNull()).over(Window.partitionBy("words"))
    shingles = F.collect_list("shingle").over(
        Window.partitionBy("words").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    anchors = scratch.write(
        parts.join(held, "shingle", "left")
        .select("words", "shingle", "at", absent.alias("absent"), shingles.alias("all"), F.row_number().over(rarest).alias("r"))
        .where("r = 1 and not absent")
        .select("words", "shingle", F.col("at").alias("offset"), "all")
    )
    longest = parts.agg(F.max("at")).first()[0] or 0
    near = Window.partitionBy("doc_id").orderBy("at").rowsBetween(-longest, longest)
    begin = F.col("at") - F.col("offset")
    found = (
        places.withColumn("near", F.collect_list(F.struct("at", "shingle")).over(near))
        .join(anchors, "shingle")
        .withColumn("begin", begin)
        .withColumn("end", F.col("begin") + F.size("all"))
        .where(F.expr("transform(filter(near, x -> x.at >= begin and x.at < end), x -> x.shingle) = all"))
        .select("doc_id", "begin", (F.col("end") + width - 1).alias("end"), "words")
    )
    return found, sizes


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5
) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every document.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  A word is hit if it lies in an
    occurrence of ``window`` consecutive words of an item, or of a whole item
    that is shorter.  ``n_items`` counts the items with such an occurrence, and
    ``items_sha256`` is the digest of their ids as sorted, comma-joined strings.
    A document is contaminated if ``least_percent`` of its words or more are hit.
    Null and empty texts have no words and are clean; items without words or
    without an id match nothing.  ``doc_id`` is expected to be unique.
    """
    scratch = Scratch(documents.sparkSession, "decontamination")
    documents = documents.select("doc_id", "text")
    windows = scratch.write(_windows(benchmark.where("item_id is not null"), window))
    distinct = windows.select("words").distinct()
    sizes, hits = None, []
    # Shingles have three words; items of one or two words need shingles as short as they are.
    for width, which in ((3, "size(words) >= 3"), (2, "size(words) = 2"), (1, "size(words) = 1")):
        wanted = distinct.where(which)
        if sizes is None or not wanted.isEmpty():
            found, n = _occurrences(documents, wanted, width, scratch)
            hits.append(found)
            sizes = sizes if sizes is not None else n
    found = hits[0]
    for more in hits[1:]:
        found = found.union(more)
    found = scratch.write(found)

    earlier = Window.partitionBy("doc_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("end").over(earlier), F.col("begin"))
    hit = (
        found.select("doc_id", "begin", "end")
        .distinct()
        .select("doc_id", F.greatest(F.lit(0), F.col("end") - F.greatest("begin", covered)).alias("new"))
        .groupBy("doc_id")
        .agg(F.sum("new").cast("long").alias("n_hit"))
    )
    items = (
        found.select("doc_id", "words")
        .distinct()
        .join(windows, "words")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    ids = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    result = scratch.write(
        sizes.join(hit, "doc_id", "left")
        .join(items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(ids).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", ids).cast("binary"), 256).alias("items_sha256"),
            ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * least_percent)).alias("contaminated"),
        )
    )
    scratch.clear(keep=1)
    return result


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5
) -> DataFrame:
    """``documents`` without the contaminated ones; all columns stay as they are."""
    marks = contamination(documents, benchmark, window, least_percent)
    gone = marks.where("contaminated").select(F.col("doc_id").alias("gone")).distinct()
    return documents.join(gone, documents["doc_id"] == gone["gone"], "left_anti")
