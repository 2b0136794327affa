"""Mixes documents of several sources so that each source gets its target share of the words.

The words of a source, its documents in shuffled order, are cut into blocks of
equal size.  A schedule says which source fills each slot of the mix: the points
of a van der Corput sequence fall on the sources' targets laid end to end.  These
points spread evenly in every stretch of the sequence, so every stretch of the mix
has nearly the target shares.  The slots of each source are numbered, and slot and
block of the same number are joined.  A source whose target exceeds its size
begins again with its first block.

No source, however large, is handled as one group: positions are sums within
parts of bounded size, on top of the totals of the parts before.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.llm.tables import Scratch
from wordloom.operators.frequency import with_position

WORD = r"[^\x20\x09-\x0D]+"

#: Rows that a part holds on average, when positions are summed up.
PART_ROWS = 1 << 14

#: Binary digits of a schedule point.
DIGITS = 52


@dataclass
class Mix:
    """``documents (doc_id, source, size, source_size, target, source_no, begin)`` has a row for each document.

    ``begin`` counts the words before it in its source.  ``pieces (slot, offset,
    source_no, begin, doc_id, start, length)`` are the runs of words that make up
    the mix, in the order of ``slot``, ``source_no`` and ``offset``.
    """

    documents: DataFrame
    pieces: DataFrame


def _with_begin(rows: DataFrame, group: str, part: Column, order: Sequence[Column | str], value: str, scratch: Scratch) -> DataFrame:
    """Adds ``begin``: the sum of ``value`` over the rows of the same group that come before, by ``part`` and ``order``."""
    rows = rows.withColumn("part", part)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "part").agg(F.sum(value).alias("total"))
    before = scratch.write(totals.select(group, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(before, [group, "part"])
        .withColumn("begin", F.col("before") + F.col("inside"))
        .drop("part", "before", "inside")
    )


def _targets(sizes: DataFrame, weights: Sequence[int], volume: float, repeats: int, scratch: Scratch) -> DataFrame:
    """``(source, source_no, source_size, target, quota, begin)``; ``quota`` is the target in whole words."""
    numbered = scratch.write(with_position(sizes, F.col("source").asc_nulls_last(), name="source_no"))
    turn = F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1
    weight = F.element_at(F.array(*map(F.lit, weights)), turn.cast("int"))
    most = F.col("source_size") * repeats
    total = numbered.agg(F.sum("source_size")).first()[0] or 0
    # A source gets this many words for each unit of its weight, up to its limit; what is cut off raises the level.
    level, limited = 0.0, -1
    while True:
        over = most < level * weight
        cut, open_weight, count = numbered.agg(
            F.sum(F.when(over, most)), F.sum(F.when(~over, weight)), F.count(F.when(over, 1))
        ).first()
        if count == limited or not open_weight:
            break
        level, limited = (volume * total - (cut or 0)) / open_weight, count
    target = F.least(most.cast("double"), F.lit(level) * weight)
    quotas = numbered.withColumn("target", target).withColumn("quota", F.round("target").cast("long")).withColumn("all", F.lit(0))
    part = F.floor(F.col("source_no") / PART_ROWS)
    return scratch.write(_with_begin(quotas, "all", part, ["source_no"], "quota", scratch).drop("all"))


def _schedule(sources: DataFrame, block: int, scratch: Scratch) -> DataFrame:
    """``(slot, source_no, block_no)``: the block of a source that fills each slot of the mix."""
    needed = F.ceil(F.col("quota") / block)
    slots, words, count = (x or 0 for x in sources.agg(F.sum(needed), F.sum("quota"), F.count(F.lit(1))).first())
    # Digits of the slot number, last one first, are those of a fraction.
    digits = F.rpad(F.reverse(F.bin("slot")), DIGITS, "0")
    word = F.floor(F.conv(digits, 2, 10).cast("double") / 2**DIGITS * words)
    # Targets meet points in stretches of equal width, about one for each source.
    width = max(1, -(-words // max(count, 1)))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot")).withColumn("word", word)
    ranges = sources.where("quota > 0").select(
        "source_no",
        F.col("begin").alias("low"),
        (F.col("begin") + F.col("quota")).alias("high"),
        F.explode(F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("begin") + F.col("quota") - 1) / width))).alias("stretch"),
    )
    hit = points.withColumn("stretch", F.floor(F.col("word") / width)).join(ranges, "stretch").where("low <= word and word < high")
    part = F.floor(F.col("slot") / PART_ROWS)
    ranked = _with_begin(hit.select("slot", "source_no", F.lit(1).alias("one")), "source_no", part, ["slot"], "one", scratch)
    ranked = scratch.write(ranked.select("slot", "source_no", F.col("begin").alias("block_no")))
    # The points may miss a target by a few blocks: surplus slots stay empty, and blocks still owed come last.
    wanted = sources.select("source_no", needed.alias("needed"))
    given = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("given"))
    owed = (
        wanted.join(given, "source_no", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .where("given < needed")
        .select("source_no", F.explode(F.sequence("given", F.col("needed") - 1)).alias("block_no"))
        .select((F.col("block_no") + slots).alias("slot"), "source_no", "block_no")
    )
    return ranked.join(wanted, "source_no").where("block_no < needed").drop("needed").unionByName(owed)


def mix_sources(
    documents: DataFrame, weights: Sequence[int] = (5, 2, 1), volume: float = 1.5, repeats: int = 2, block: int = 1024
) -> Mix:
    """A mix of ``documents (doc_id, text, source)`` with ``volume`` times their words.

    Sources in code point order, null last, take the ``weights`` in turn.  A
    source's target is its share of the mix by weight, but at most ``repeats``
    times its size; what is cut off goes to the others by weight.  The size of a
    text is its number of words between ASCII white space; null has none.  Each
    source's words in the mix are its target, rounded to whole words, and no
    document is used more than ``repeats`` times.  Texts without words are in no
    piece.  Repeated rows are documents of their own.  Results depend on the rows
    only, not on their order or partitions.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "source-mix")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = scratch.write(documents.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    sources = _targets(totals, weights, volume, repeats, scratch)

    known = sources.select(F.col("source").alias("of"), "source_no", "source_size", "target", "quota", "n")
    placed = sized.join(known, sized["source"].eqNullSafe(known["of"])).drop("of").withColumn("shuffled", F.xxhash64("doc_id"))
    part = F.pmod("shuffled", F.floor(F.col("n") / PART_ROWS) + 1)
    laid = scratch.write(_with_begin(placed, "source_no", part, ["shuffled", "doc_id", "size"], "size", scratch).drop("n", "shuffled"))

    first = F.col("begin") + F.col("again") * F.col("source_size")
    uses = (
        laid.where("size > 0")
        .withColumn("again", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("first", first)
        .withColumn("last", F.least(F.col("first") + F.col("size"), "quota"))
        .where("first < last")
    )
    blocks = F.sequence(F.floor(F.col("first") / block), F.floor((F.col("last") - 1) / block))
    low, high = F.greatest("first", F.col("block_no") * block), F.least("last", (F.col("block_no") + 1) * block)
    cut = uses.withColumn("block_no", F.explode(blocks)).select(
        "source_no",
        "begin",
        "doc_id",
        "block_no",
        (low - F.col("block_no") * block).alias("offset"),
        (low - F.col("first")).alias("start"),
        (high - low).alias("length"),
    )
    pieces = scratch.write(
        cut.join(scratch.write(_schedule(sources, block, scratch)), ["source_no", "block_no"]).select(
            "slot", "offset", "source_no", "begin", "doc_id", "start", "length"
        )
    )
    return Mix(laid.drop("quota"), pieces)
