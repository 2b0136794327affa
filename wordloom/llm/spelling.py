"""Groups spelling variants: words that differ by one character from a far more frequent one.

Near words are found in an FM-index of the vocabulary, in which every word ends
with a delimiter.  If two words differ by one character, the difference lies in
one half of the searched word, and the other half matches exactly.  A search
therefore starts at the delimiter, matches one half exactly, and goes on across
the other half allowing one character to be inserted, deleted or replaced.  An
FM-index extends a match to the left only, so errors in the first half are
searched in an index of the words and errors in the second half in one of the
reversed words.

The exact half holds at least ``KEY`` characters, so only words that share these
need to meet.  The vocabulary is dealt by them into shards of bounded size, each
with an index of its own.  Where more words share a key than fit in a shard, each
shard takes a part of them and is searched for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.tables import Scratch

#: Characters that two near words share at one of their ends, and so the half of the shortest word that takes part.
KEY = 3
SHORTEST = 2 * KEY

#: Characters indexed in one shard, which bounds a task's memory.
SHARD_CHARACTERS = 1 << 19

#: Words searched at once.
SEARCHED_AT_ONCE = 1 << 13

LETTERS = "A-Za-z\\u00C0-\\u00FF"


def document_words(documents: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters of ``SHORTEST`` characters or more, with A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), 0)
    word = F.col("word")
    # ``lower`` is much faster than ``translate``, and does the same to words without accents.
    ascii_only = F.octet_length(word) == F.length(word)
    lower = F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(runs).alias("word")).select(
        "doc_id", F.when(ascii_only, F.lower(word)).otherwise(lower).alias("word")
    )


class WordIndex:
    """An FM-index of distinct words, which are given in order as code points with a 0 after each."""

    def __init__(self, text: np.ndarray):
        at = np.arange(len(text))
        ends = np.flatnonzero(text == 0)
        left = ends[np.searchsorted(ends, at)] - at
        # Prefix doubling up to the end of each word; equal suffixes keep the order of their words.
        rank, known = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
        while len(left) and known <= left.max():
            after = np.where(left >= known, rank[np.minimum(at + known, len(text) - 1)] + 1, 0)
            rank = np.unique(rank * (len(text) + 1) + after, return_inverse=True)[1]
            known *= 2
        before = text[np.argsort(rank, kind="stable") - 1].astype(np.int64)
        self.words, self.letters = len(ends), np.unique(text[text > 0]).astype(np.int64)
        self._size = len(text) + 1
        self._before = np.append(np.sort(before * self._size + at), np.iinfo(np.int64).max)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes that begin with ``letter`` and go on like those from rank ``low`` up to ``high``.

        Returns the places in the given arrays for which there are such suffixes, and their ranks.
        """
        first = letter * self._size
        begin = np.searchsorted(self._before, first + low)
        some = np.flatnonzero(self._before[begin] < first + high)
        return some, begin[some], np.searchsorted(self._before, (first + high)[some])

    def near(self, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(searched, found)`` of word numbers that differ by one character among the first ones.

        The searched words lie in ``text``; of each, only the first ``free``
        characters may differ.
        """
        rows = np.arange(len(begins))
        exact = (rows, sizes.copy(), np.zeros(len(rows), np.int64), np.full(len(rows), self.words))
        nothing = np.zeros(0, np.int64)
        changed = (nothing, nothing, nothing, nothing)
        pairs = []
        while len(exact[0]) or len(changed[0]):
            # Matches with their one error take the next character as it is, or the delimiter after the last one.
            row, rest, low, high = changed
            some, low, high = self.extend(low, high, np.where(rest == 0, 0, text[begins[row] + rest - 1]))
            row, rest = row[some], rest[some]
            done, on = rest == 0, rest > 0
            pairs.append((row[done], low[done]))
            changed = (row[on], rest[on] - 1, low[on], high[on])

            row, rest, low, high = exact
            open_ = rest <= free[row]
            changed = tuple(map(np.concatenate, zip(changed, *self._errors(text, begins, free, *(x[open_] for x in exact)), strict=True)))
            on = rest > 0
            row, rest = row[on], rest[on] - 1
            some, low, high = self.extend(low[on], high[on], text[begins[row] + rest])
            exact = (row[some], rest[some], low, high)
        return tuple(map(np.concatenate, zip(*pairs, strict=True)))

    def _errors(self, text, begins, free, row, rest, low, high):
        """One deletion, insertion or replacement before the matched part.

        In a run of equal characters only its last place counts, as the others give the same word.
        """
        here = begins[row] + rest
        follows = np.where(rest < free[row], text[here], -1)
        following = text[here - 1]
        more = rest > 0
        drop = more & (following != follows)
        yield row[drop], rest[drop] - 1, low[drop], high[drop]
        letter = np.tile(self.letters, len(row))
        some, low, high = self.extend(np.repeat(low, len(self.letters)), np.repeat(high, len(self.letters)), letter)
        letter, at = letter[some], some // len(self.letters)
        added = letter != follows[at]
        yield row[at][added], rest[at][added], low[added], high[added]
        other = more[at] & (letter != following[at])
        yield row[at][other], rest[at][other] - 1, low[other], high[other]


def _code_points(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(f"{w}\0" for w in words).encode("utf-32-le"), np.uint32).astype(np.int64)


def _search(shard: pa.Table) -> pa.Table:
    """The near words ``(word, near)`` in one shard of ``(text, indexed, back)``, where ``back`` marks reversed words."""
    texts, back = shard["text"].to_pylist(), shard["back"][0].as_py()
    known = sorted({t for t, indexed in zip(texts, shard["indexed"].to_pylist(), strict=True) if indexed})
    searched = sorted(set(texts))
    index, names = WordIndex(_code_points(known)), pa.array(known, pa.string())
    found = []
    for at in range(0, len(searched), SEARCHED_AT_ONCE):
        some = searched[at : at + SEARCHED_AT_ONCE]
        sizes = np.array([len(t) for t in some])
        begins = np.cumsum(sizes + 1) - sizes - 1
        # The first half may differ, or what is the second half of a reversed word.
        a, b = index.near(_code_points(some), begins, sizes, (sizes + back) // 2)
        found.append(pa.table({"word": pa.array(some, pa.string()).take(pa.array(a)), "near": names.take(pa.array(b))}))
    pairs = pa.concat_tables(found)
    return pa.table({c: pc.utf8_reverse(pairs[c]) for c in pairs.column_names}) if back else pairs


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, near)``: all pairs of the distinct ``words (word)`` that differ by exactly one character, both ways.

    Words must have ``SHORTEST`` characters or more.
    """
    forward = words.select(F.col("word").alias("text"), F.lit(0).alias("back"))
    ends = forward.union(words.select(F.reverse("word"), F.lit(1))).withColumn("key", F.right("text", F.lit(KEY)))
    size = F.sum(F.length("text") + 1)
    keys = scratch.write(ends.groupBy("back", "key").agg(size.alias("size")))
    total = keys.agg(F.sum("size")).first()[0] or 0
    parts = keys.select("back", "key", F.ceil(F.col("size") / SHARD_CHARACTERS).alias("parts"))
    dealt = (
        ends.join(parts, ["back", "key"])
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            "text",
            "back",
            (F.pmod(F.xxhash64("text"), "parts") == F.col("part")).alias("indexed"),
            F.pmod(F.xxhash64("key", "part"), F.lit(total // SHARD_CHARACTERS + 1)).alias("shard"),
        )
    )
    # So many tasks are asked for by name, as the planner would join the small shards into few.
    spread = dealt.repartition(2 * (total // SHARD_CHARACTERS + 1), "back", "shard")
    return spread.groupBy("back", "shard").applyInArrow(_search, "word string, near string").distinct()


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)``: where the steps ``forms (word, form)`` end that begin at each word.  Each round doubles the reach."""
    reached = scratch.write(forms.select("word", F.col("form").alias("root")))
    while True:
        steps = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(steps, "root", "left_semi").isEmpty():
            return reached
        reached = scratch.write(reached.join(steps, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, least: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every distinct word that occurs ``least`` times or more.

    ``words`` has a row ``(word string)`` for each occurrence; other columns are
    ignored.  Null words and those of less than ``SHORTEST`` characters are left
    out.  ``n_near`` counts the words that differ by exactly one inserted, deleted
    or replaced character.  ``form`` is the most frequent of these, the smallest
    of equally frequent ones, if it occurs ``ratio`` times as often as the word
    or more, and else null.  ``root`` is the last form that is reached from the
    word, or the word itself.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    counted = scratch.write(
        words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    )
    pairs = scratch.write(near_words(counted.select("word"), scratch))
    near = pairs.join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    frequent = -F.col("best.less") >= F.col("n") * ratio
    placed = scratch.write(
        counted.join(best, "word", "left").select(
            "word",
            F.when(frequent, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _roots(placed.where("form is not null"), scratch)
    result = scratch.write(
        placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
    scratch.clear(keep=1)
    return result
