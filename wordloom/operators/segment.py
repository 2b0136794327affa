"""Dictionary segmentation of unspaced Han text.

A line is lower-cased in ASCII only and split into runs: maximal runs of
U+4E00-U+9FA5 and maximal runs of ``a-z`` and ``0-9``; everything else
separates runs.  An ASCII run is one word.  A Han run is cut into dictionary terms
and single characters in one of two ways: by forward longest match, or so that the
words are the most probable ones by their corpus weights.

Each distinct run is cut once:

1. every position yields its substrings, up to the longest term;
2. these are joined with the dictionary, which leaves the terms found in the run;
3. with the terms of a run together, a helper chooses words in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import ALL_HAN, HAN_RUN, SEGMENT_RUN, lower_ascii, trim_unicode_space

#: Characters of a run from which substrings are taken at once.  Reaching a character takes time for all before it,
#: so long runs are handled in pieces.
PIECE = 256

#: Chooses words of a run of the given length among its terms ``(position, length, cost)``: the length of the term taken
#: at each position.  Other positions are single characters.
Choose = Callable[[int, list[tuple[int, int, int]]], dict[int, int]]


def dictionary_keys(lexicon: DataFrame) -> DataFrame:
    """Lexicon rows with their key: the term with Unicode white space trimmed."""
    return lexicon.select(trim_unicode_space("term").alias("term")).where(F.length("term") > 0)


def usable_terms(lexicon: DataFrame) -> DataFrame:
    """Distinct trimmed terms made wholly of U+4E00-U+9FA5: the only ones that can match."""
    return dictionary_keys(lexicon).where(F.col("term").rlike(ALL_HAN)).distinct()


class Dictionary:
    """Usable terms with the length of the longest one, measured once."""

    def __init__(self, lexicon: DataFrame):
        self.terms = usable_terms(lexicon)
        self.longest = int(self.terms.agg(F.max(F.length("term"))).first()[0] or 1)

    def costs(self) -> tuple[DataFrame, Choose]:
        """``(term, cost)``, and how words are chosen: the longest term at each place, whatever it costs."""
        return self.terms.select("term", F.lit(0).alias("cost")), longest_matches


class WeightedDictionary(Dictionary):
    """A dictionary whose terms cost the less the greater their corpus weight is.

    A term's weight is the greatest ``freq`` among its lexicon rows, and at least 1.  It costs a thousand times the
    logarithm of the sum of all weights over its own, in whole numbers, so the cheapest words are the most probable ones.
    """

    def __init__(self, lexicon: DataFrame):
        super().__init__(lexicon)
        keyed = lexicon.select(trim_unicode_space("term").alias("term"), "freq").where(F.col("term").rlike(ALL_HAN))
        self.weights = keyed.groupBy("term").agg(F.greatest(F.coalesce(F.max("freq"), F.lit(1)), F.lit(1)).alias("weight"))
        self.total = int(self.weights.agg(F.sum("weight")).first()[0] or 1)

    def costs(self) -> tuple[DataFrame, Choose]:
        cost = F.round(1000 * F.log(F.lit(self.total) / F.col("weight"))).cast("int")
        return self.weights.select("term", cost.alias("cost")), cheapest_words(round(1000 * log(self.total)))


def longest_matches(size: int, terms: list[tuple[int, int, int]]) -> dict[int, int]:
    """The longest term at each position; walking from the left skips those inside of earlier words."""
    longest: dict[int, int] = {}
    for at, length, _ in terms:
        longest[at] = max(length, longest.get(at, 0))
    return longest


def cheapest_words(single: int) -> Choose:
    """Words of the smallest total cost, where a character that is no term costs ``single``.

    Among equal totals, the split with the longer word at the first place where they differ is taken.
    """

    def choose(size: int, terms: list[tuple[int, int, int]]) -> dict[int, int]:
        by_place: dict[int, list[tuple[int, int]]] = {}
        for at, length, cost in terms:
            by_place.setdefault(at, []).append((length, cost))
        left, taken = [0] * (size + 1), {}
        for at in range(size - 1, -1, -1):
            # The negative length puts the longest of equally cheap words first.
            found = [(cost + left[at + length], -length) for length, cost in by_place.get(at, ())]
            left[at], length = min([*found, (single + left[at + 1], 0)])
            if length:
                taken[at] = -length
        return taken

    return choose


def line_runs(lines: DataFrame) -> DataFrame:
    """``(path, byte_offset, run_idx, run)``: the segmentable runs of each line, in order."""
    runs = F.regexp_extract_all(lower_ascii("line"), F.lit(SEGMENT_RUN), 0)
    return lines.select("path", "byte_offset", F.posexplode(runs).alias("run_idx", "run"))


def _terms_of_runs(runs: DataFrame, terms: DataFrame, longest: int) -> DataFrame:
    """``(run_id, terms)``: every place and length at which a term occurs in a run, with its cost."""
    size, piece = F.length("run"), F.length("piece")
    pieces = runs.select("run_id", "run", F.explode(F.sequence(F.lit(0), size - 1, F.lit(PIECE))).alias("from")).select(
        "run_id", "from", F.substring("run", F.col("from") + 1, F.lit(PIECE + longest - 1)).alias("piece")
    )
    places = pieces.select("*", F.explode(F.sequence(F.lit(0), F.least(piece, F.lit(PIECE)) - 1)).alias("at"))
    spans = places.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), piece - F.col("at")))).alias("length"))
    found = spans.select(
        "run_id", (F.col("from") + F.col("at")).alias("at"), "length", F.substring("piece", F.col("at") + 1, F.col("length")).alias("term")
    ).join(terms, "term")
    return found.groupBy("run_id").agg(F.collect_list(F.struct("at", "length", "cost")).alias("terms"))


def _cut(choose: Choose) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [0, *batch["terms"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum().tolist()]
            found = list(zip(*(x.to_pylist() for x in batch["terms"].flatten().flatten()), strict=True))
            words, matched, bounds = [], [], [0]
            for text, begin, end in zip(batch["run"].to_pylist(), ends[:-1], ends[1:], strict=True):
                taken, at = choose(len(text), found[begin:end]), 0
                while at < len(text):
                    length = taken.get(at, 0)
                    matched.append(length > 0)
                    words.append(text[at : at + max(length, 1)])
                    at += max(length, 1)
                bounds.append(len(words))
            both = pa.StructArray.from_arrays([pa.array(words, pa.string()), pa.array(matched, pa.bool_())], ["word", "matched"])
            yield pa.RecordBatch.from_arrays(
                [batch["run_id"], batch["n"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), both)], ["run_id", "n", "words"]
            )

    return run


def _cut_distinct(runs: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``(run_id, n, words)`` for each distinct Han run ``(run_id, run)``, with the number of its rows.

    ``words`` is ``array<struct<word, matched>>``, where ``matched`` marks dictionary terms.  The runs are partitioned by
    their digest ``run_id``, so neither their substrings nor the terms found in them are shuffled again.
    """
    terms, choose = dictionary.costs()
    distinct = runs.groupBy("run_id", "run").agg(F.count(F.lit(1)).alias("n")).repartition("run_id")
    found = distinct.join(_terms_of_runs(distinct, terms, dictionary.longest), "run_id", "left").select("run_id", "run", "n", "terms")
    return found.mapInArrow(_cut(choose), "run_id string, n bigint, words array<struct<word:string,matched:boolean>>")


def _split_runs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The Han runs of all lines, named by a digest, and the ASCII runs."""
    runs, han = line_runs(lines), F.col("run").rlike("^" + HAN_RUN)
    return runs.where(han).withColumn("run_id", F.sha2("run", 256)), runs.where(~han)


def segment_lines(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``(path, byte_offset, run_idx, widx, word, matched)``: one row per word."""
    han, ascii_runs = _split_runs(lines)
    cut = _cut_distinct(han, dictionary).select("run_id", "words")
    words = han.select("path", "byte_offset", "run_idx", "run_id").join(cut, "run_id").select(
        "path", "byte_offset", "run_idx", F.posexplode("words").alias("widx", "w")
    )
    whole = ascii_runs.select("path", "byte_offset", "run_idx", F.lit(0).alias("widx"), F.col("run").alias("word"), F.lit(False).alias("matched"))
    return words.select("path", "byte_offset", "run_idx", "widx", "w.word", "w.matched").unionByName(whole)


def segment_distinct_runs(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """``(word, n)``: the words of every distinct run, cut once, and how often the run occurs."""
    han, ascii_runs = _split_runs(lines)
    words = _cut_distinct(han, dictionary).select("n", F.explode("words").alias("w")).select("w.word", "n")
    return words.unionByName(ascii_runs.groupBy(F.col("run").alias("word")).agg(F.count(F.lit(1)).alias("n")))
