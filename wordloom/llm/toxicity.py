"""Scores documents for toxicity by compressing their words with two dictionaries.

One zstandard dictionary is made of the words that are typical of toxic
documents, the other of ordinary words.  A toxic word costs fewer bytes with the
first than with the second.  The bytes that the distinct words of a document
save this way are added up, and labelled examples turn the sum into a
probability.

A word is typical of toxic documents if it clearly follows more different words
there than elsewhere, by a likelihood-ratio test.  How common it is does not
matter otherwise, so rarer languages have their words too.  Counting the words
before it, not the occurrences, keeps copies of one text from making its words
look typical.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.llm.decontamination import words_of
from wordloom.llm.hashing import BARE_WORD_VALUES, find_words, text_bytes
from wordloom.llm.tables import Scratch

#: Begins every window, and both dictionaries know it: zstandard stores a window without any match uncompressed.
LEAD = b"=== "
#: Lower levels miss words in a dictionary that begin like a later one.
LEVEL = 19

#: A toxic word has this many times its share elsewhere.
LEAST_RATIO = 4

#: An ordinary word has so many contexts.
LEAST_CONTEXTS = 3

#: Savings below this are noise; sums are counted up to ``MOST_SAVED``.
LEAST_SAVED, MOST_SAVED = 3, 40

REMEMBERED_WORDS = 1_000_000


def _window(word: bytes) -> bytes:
    return LEAD + word + b" "


def _dictionary(words: list[tuple[str, int]]) -> bytes:
    """A dictionary with one window for each word, the weightiest words last, where references are cheapest."""
    ordered = sorted(words, key=lambda w: (w[1], w[0]))
    return b"".join(_window(w.encode()) for w, _ in ordered) or LEAD * 2


class _Savings:
    """Bytes that the toxic dictionary saves on words, remembered between batches."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self._known: dict[int, int] = {}
        self._toxic, self._ordinary = (
            zstandard.ZstdCompressor(
                level=LEVEL,
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False,
                write_dict_id=False,
            )
            for d in (toxic, ordinary)
        )

    def of(self, texts: pa.Array) -> np.ndarray:
        """The savings of the distinct words of each text, added up."""
        data, offsets = text_bytes(texts)
        hashes, starts, first = find_words(data, offsets, BARE_WORD_VALUES)
        if len(self._known) > REMEMBERED_WORDS:
            self._known = {}
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        known, raw = self._known, None
        keys = distinct.tolist()
        for key, place in zip(keys, at.tolist(), strict=True):
            if key not in known:
                raw = raw or data.tobytes()
                window = _window(raw[starts[place] : self._end(raw, int(starts[place]), offsets)].lower())
                known[key] = len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
        saved = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        telling = np.flatnonzero(saved[back] >= LEAST_SAVED)
        text = np.searchsorted(first, telling, side="right") - 1
        pairs = np.unique(np.stack([text, back[telling]]), axis=1)
        sums = np.bincount(pairs[0], saved[pairs[1]], len(texts)) if len(telling) else np.zeros(len(texts))
        return np.minimum(sums, MOST_SAVED).astype(np.int64)

    @staticmethod
    def _end(raw: bytes, at: int, offsets: np.ndarray) -> int:
        end = int(offsets[np.searchsorted(offsets, at, side="right")])
        while at < end and BARE_WORD_VALUES[raw[at]]:
            at += 1
        return at


@lru_cache(maxsize=2)
def _savings(toxic: bytes, ordinary: bytes) -> _Savings:
    """The compressors of this process; later tasks of the same worker reuse what they know."""
    return _Savings(toxic, ordinary)


def _scorer(toxic: bytes, ordinary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = _savings(toxic, ordinary)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(savings.of(batch["text"]))], ["doc_id", "saved"])

    return run


def _calibration(counts: dict[int, tuple[float, float]]) -> list[float]:
    """Share of toxic examples for each number of saved bytes, never falling, from ``(toxic, all)`` counts.

    Neighbouring numbers are pooled until the shares rise.  Each pool is smoothed
    by one example of the overall share.
    """
    toxic, total = (sum(c[i] for c in counts.values()) for i in (0, 1))
    base = toxic / total if total else 0.0
    pools: list[list[float]] = []
    for saved in range(MOST_SAVED + 1):
        t, n = counts.get(saved, (0, 0))
        pools.append([t, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            t, n, width = pools.pop()
            pools[-1] = [pools[-1][0] + t, pools[-1][1] + n, pools[-1][2] + width]
    shares = [(t + base) / (n + 1) for t, n, width in pools for _ in range(width)]
    return np.maximum.accumulate(shares).tolist()


def _weights(sampled: dict[int, int], labelled: dict[int, int]) -> dict[int, float]:
    """How many examples one of each kind stands for, so that the kinds have their shares of all labels.

    The weights of all sampled examples add up to their number.
    """
    part = sum(sampled.values()) / max(sum(labelled.values()), 1)
    return {kind: part * labelled[kind] / n for kind, n in sampled.items()}


def _evidence(toxic: Column, ordinary: Column, all_toxic: int, all_ordinary: int) -> Column:
    """Log-likelihood ratio (G squared) of a word having different shares of the toxic and of the ordinary contexts."""

    def weight(n: Column) -> Column:
        return F.coalesce(n * F.ln(n), F.lit(0.0))

    inside, outside = toxic + ordinary, all_toxic + all_ordinary - toxic - ordinary
    cells = weight(toxic) + weight(ordinary) + weight(all_toxic - toxic) + weight(all_ordinary - ordinary)
    margins = weight(inside) + weight(outside) + weight(F.lit(all_toxic)) + weight(F.lit(all_ordinary))
    return 2 * (cells - margins + weight(F.lit(all_toxic + all_ordinary)))


def toxicity(documents: DataFrame, labels: DataFrame, examples: int = 10_000) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents (doc_id bigint, text string)``.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0, null is ignored).  At most
    ``examples`` labelled documents of each kind, picked by a hash of their id,
    make the dictionaries and the calibration, where each kind has the weight of
    all its labels; all documents are scored in full.  ``score`` is the probability of being toxic.  Null and empty texts,
    and all texts if one kind has no example, get the share of toxic documents
    among examples without a telling word.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    documents = documents.select("doc_id", "text")
    order = F.xxhash64("doc_id")
    kinds = [labels.where(F.col("toxic") == t).select("doc_id", "toxic").orderBy(order, "doc_id").limit(examples) for t in (0, 1)]
    picked = scratch.write(kinds[0].union(kinds[1]))
    sample = scratch.write(documents.join(picked, "doc_id"))
    sampled, labelled = (
        {r["toxic"]: r["count"] for r in x.where("toxic in (0, 1)").groupBy("toxic").count().collect()} for x in (picked, labels)
    )
    weights = _weights(sampled, labelled)

    # Four fifths of the examples choose the words; all of them calibrate the score.
    words = F.concat(F.array(F.lit("")), words_of(F.col("text")))
    pairs = (
        sample.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) > 0)
        .select("toxic", F.explode(F.arrays_zip(words.alias("before"), F.slice(words, 2, F.size(words)).alias("word"))).alias("p"))
        .where("p.word is not null")
        .select("toxic", "p.before", "p.word")
        .distinct()
    )
    contexts = scratch.write(
        pairs.groupBy("word").agg(
            F.sum((F.col("toxic") == 1).cast("long")).alias("toxic"), F.sum((F.col("toxic") == 0).cast("long")).alias("ordinary")
        )
    )
    all_toxic, all_ordinary, kinds = (x or 0 for x in contexts.agg(F.sum("toxic"), F.sum("ordinary"), F.count(F.lit(1))).first())
    # Chance alone gives less than one of ``kinds`` words this much evidence.
    clear = _evidence(F.col("toxic"), F.col("ordinary"), all_toxic, all_ordinary) >= 2 * math.log(max(kinds, 1))
    often = F.col("toxic") * all_ordinary >= LEAST_RATIO * (F.col("ordinary") + 1) * all_toxic
    marked = contexts.withColumn("telling", clear & often)
    toxic_words = [tuple(r) for r in marked.where("telling").select("word", "toxic").collect()]
    usual = marked.where(~F.col("telling") & (F.col("ordinary") >= LEAST_CONTEXTS))
    usual_words = [tuple(r) for r in usual.select("word", "ordinary").collect()]

    dictionaries = [_dictionary(toxic_words or usual_words), _dictionary(usual_words)]
    score = _scorer(*dictionaries)
    schema = "doc_id bigint, saved bigint"
    seen = sample.select("doc_id", "text").mapInArrow(score, schema).join(picked, "doc_id").groupBy("saved")
    found = seen.agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")).collect()
    toxic, ordinary = weights.get(1, 0.0), weights.get(0, 0.0)
    counts = {r["saved"]: (r["t"] * toxic, r["t"] * toxic + (r["n"] - r["t"]) * ordinary) for r in found}
    shares = F.array(*[F.lit(float(p)) for p in _calibration(counts)])
    scratch.clear()
    return documents.mapInArrow(score, schema).select("doc_id", F.element_at(shares, F.col("saved").cast("int") + 1).alias("score"))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more; all columns stay as they are."""
    scores = toxicity(documents, labels).where(F.col("score") >= threshold)
    gone = scores.select(F.col("doc_id").alias("gone")).distinct()
    return documents.join(gone, documents["doc_id"] == gone["gone"], "left_anti")
