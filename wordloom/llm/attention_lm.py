"""Scores texts with a small causal self-attention model over subword ids.

The model predicts the *class* of the next subword from the classes before it.
Frequent subwords are classes of their own; the others share classes with those
that follow the same frequent subwords.  Within a class, a subword has its share
of the corpus.  The product is a probability over all subwords.

Training is data-parallel: every task improves the weights on windows of its own
documents, and the weights are averaged in Spark after each round.  Their number
is fixed, but every subword of the corpus trains them.  Scoring moves a window over the
text so that each subword is scored once, with ``LEAD`` or more subwords before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wordloom.llm.hashing import find_words, text_bytes
from wordloom.llm.packing import encode_documents
from wordloom.llm.tables import Scratch

WINDOW, LEAD = 32, 8
FREQUENT, SHARED = 254, 128
CLASSES = FREQUENT + SHARED + 1  # and the start of a text
START = CLASSES - 1
CONTEXTS = FREQUENT + 2  # a frequent subword, another one, and the start of a text
WIDTH = 32

#: Training: rounds of averaging, least steps of a task in each round, and windows in a step.
ROUNDS, STEPS, WINDOWS = 3, 250, 64

#: Windows scored at once, and places whose next classes are predicted at once: what these take stays in a core's cache.
SCORED_AT_ONCE, PREDICTED_AT_ONCE = 128, 512

SHAPES = {
    "classes": (CLASSES, WIDTH),
    "places": (WINDOW, WIDTH),
    "ask": (WIDTH, WIDTH),
    "key": (WIDTH, WIDTH),
    "value": (WIDTH, WIDTH),
    "out": (2 * WIDTH + 1, CLASSES),  # the last row is added whatever the input
}
_MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def _unpack(weights: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([a * b for a, b in SHAPES.values()])
    return {k: w.reshape(s) for (k, s), w in zip(SHAPES.items(), np.split(weights, ends[:-1]), strict=True)}


def _flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[-1])


def _attend(p: dict[str, np.ndarray], x: np.ndarray, first: int = 0) -> tuple:
    """One row for each place from ``first`` on, of what it and those before it tell; and what the gradient needs."""
    e = p["classes"][x] + p["places"]
    ask, key, value = e[:, first:] @ p["ask"], e @ p["key"], e @ p["value"]
    seen = ask @ key.transpose(0, 2, 1)
    seen *= WIDTH**-0.5
    seen += _MASK[first:]
    seen -= seen.max(axis=2, keepdims=True)
    np.exp(seen, out=seen)
    seen /= seen.sum(axis=2, keepdims=True)
    h = np.ones((*ask.shape[:2], 2 * WIDTH + 1), np.float32)
    h[..., :WIDTH] = e[:, first:]
    np.matmul(seen, value, out=h[..., WIDTH:-1])
    return _flat(h), seen, ask, key, value, e


def _predict(p: dict[str, np.ndarray], h: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For some rows of ``h`` at a time: which, the weight of each class as the next one, and the sums of these weights."""
    for begin in range(0, len(h), PREDICTED_AT_ONCE):
        rows = slice(begin, min(begin + PREDICTED_AT_ONCE, len(h)))
        odds = h[rows] @ p["out"]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        yield rows, odds, odds @ np.ones(CLASSES, np.float32)


def _gradient(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean cross-entropy over all places but those where ``START`` follows, which only fills up."""
    h, seen, ask, key, value, e = _attend(p, x)
    y = y.ravel()
    share = (y != START).astype(np.float32)
    share /= share.sum()
    g = {"out": np.zeros(SHAPES["out"], np.float32)}
    dh = np.empty_like(h)
    for rows, d, total in _predict(p, h):
        d *= (share[rows] / total)[:, None]
        d[np.arange(len(d)), y[rows]] -= share[rows]
        g["out"] += h[rows].T @ d
        np.matmul(d, p["out"].T, out=dh[rows])
    dh = dh.reshape(*x.shape, -1)
    de, mixed = dh[..., :WIDTH].copy(), dh[..., WIDTH:-1]
    dvalue = seen.transpose(0, 2, 1) @ mixed
    dseen = mixed @ value.transpose(0, 2, 1)
    dscore = seen * (dseen - np.einsum("ijk,ijk->ij", dseen, seen)[..., None]) * np.float32(WIDTH**-0.5)
    dask, dkey = dscore @ key, dscore.transpose(0, 2, 1) @ ask
    for name, part in (("ask", dask), ("key", dkey), ("value", dvalue)):
        g[name] = _flat(e).T @ _flat(part)
        de += part @ p[name].T
    g["places"] = de.sum(0)
    g["classes"] = np.zeros(SHAPES["classes"], np.float32)
    order = np.argsort(x.astype(np.int16), axis=None, kind="stable")
    found, begins = np.unique(x.ravel()[order], return_index=True)
    g["classes"][found] = np.add.reduceat(_flat(de)[order], begins)
    return np.concatenate([g[k].ravel() for k in SHAPES])


def _windows(classes: np.ndarray) -> np.ndarray:
    """Rows of ``WINDOW + 1`` classes in which each one of a text follows others once; the last row is filled up."""
    n = -(-(LEAD + len(classes)) // WINDOW)
    text = np.full(n * WINDOW + 1, START, np.int16)
    text[LEAD + 1 : LEAD + 1 + len(classes)] = classes
    return text[np.arange(n)[:, None] * WINDOW + np.arange(WINDOW + 1)]


def _train(classes_of: np.ndarray, weights: np.ndarray, turn: int):
    """Improves the weights on windows of a task's documents, and returns them by index.

    The rounds take turns with the windows, so together they use each one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([turn, TaskContext.get().partitionId()])
        state = weights, np.zeros_like(weights), np.zeros_like(weights), weights, 0
        pool, waiting, seen = [], 0, 0
        for batch in batches:
            for tokens in batch["tokens"]:
                windows = _windows(classes_of[np.frombuffer(tokens.as_buffer(), "<u4")])
                pool.append(windows[(turn - seen) % ROUNDS :: ROUNDS])
                seen += len(windows)
                waiting += len(pool[-1])
                if waiting >= STEPS * WINDOWS:
                    state = _steps(state, random.permutation(np.concatenate(pool)))
                    pool, waiting = [], 0
        if waiting:
            rest = random.permutation(np.concatenate(pool))
            state = _steps(state, rest)
            while state[-1] < STEPS:  # few documents: their windows are used again
                state = _steps(state, rest[random.integers(0, len(rest), WINDOWS)])
        if state[-1]:
            mean = state[3]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(mean))), pa.array(mean.astype(np.float64))], ["at", "weight"])

    def _steps(state, windows):
        w, m, v, mean, step = state
        for at in range(0, len(windows), WINDOWS):
            used = windows[at : at + WINDOWS].astype(np.int64)
            g = _gradient(_unpack(w), used[:, :-1], used[:, 1:])
            m, v, step = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g, step + 1
            rate = 0.02 / (1 + turn) / (1 + step / 25) ** 0.5
            w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            mean = mean + (w - mean) * max(1 / step, 0.02)  # the last steps, without their noise
        return w, m, v, mean, step

    return run


def _score(classes_of: np.ndarray, shares: np.ndarray, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, scored = _unpack(weights), WINDOW - LEAD
        for batch in batches:
            sums = []
            for tokens in batch["tokens"]:
                ids = np.frombuffer(tokens.as_buffer(), "<u4")
                total = shares[ids].sum(dtype=np.float64)
                classes = np.concatenate([np.full(LEAD + 1, START), classes_of[ids], np.full(WINDOW, START)])
                for begin in range(0, len(ids), SCORED_AT_ONCE * scored):
                    end = min(begin + SCORED_AT_ONCE * scored, len(ids))
                    at = np.arange(begin, end, scored)
                    h = _attend(p, classes[at[:, None] + np.arange(WINDOW)], LEAD)[0][: end - begin]
                    for rows, odds, sum_of_odds in _predict(p, h):
                        found = odds[np.arange(len(odds)), classes_of[ids[begin:end][rows]]]
                        total += np.log10(found / sum_of_odds).sum(dtype=np.float64)
                sums.append(total)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sums, pa.float64())], ["doc_id", "score"])

    return run


def _cluster(profiles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Groups subwords by what stands before them: k-means on the roots of their shares, weighted by count."""
    points = np.sqrt(profiles / np.maximum(profiles.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    random = np.random.default_rng(0)
    weight = counts / counts.sum()
    centres = points[random.choice(len(points), SHARED, replace=len(points) < SHARED, p=weight)]
    for _ in range(12):
        group = np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)
        for g in np.unique(group):
            centres[g] = np.average(points[group == g], axis=0, weights=weight[group == g])
    return group


def _count_ids(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for tokens in batch["tokens"]:
                ids, n = np.unique(np.frombuffer(tokens.as_buffer(), "<u4"), return_counts=True)
                counts[ids] += n
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    return run


def _count_pairs(classes_of: np.ndarray):
    """How often each subword follows each context; ``classes_of`` knows only the frequent subwords yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(classes_of) * CONTEXTS, np.int32)
        for batch in batches:
            for tokens in batch["tokens"]:
                ids = np.frombuffer(tokens.as_buffer(), "<u4").astype(np.int64)
                before = np.concatenate([[CONTEXTS - 1], classes_of[ids[:-1]]])
                pairs, n = np.unique(ids * CONTEXTS + before, return_counts=True)
                counts[pairs] += n
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found].astype(np.int64))], ["id", "n"])

    return run


def _summed(counts: DataFrame, size: int) -> np.ndarray:
    """Counts of all tasks added up by id, as an array of ``size``, which only the vocabulary bounds."""
    found = counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[found["id"].to_numpy()] = found["n"].to_numpy()
    return total


def _classes(learned: DataFrame, size: int, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of every subword, and the log10 of its share in its class."""
    schema = "id bigint, n bigint"
    counts = _summed(learned.mapInArrow(_count_ids(size), schema), size)
    counts[end_id] += 1
    order = np.argsort(-counts, kind="stable")
    classes = np.full(size, FREQUENT, np.int64)
    classes[order[:FREQUENT]] = np.arange(FREQUENT)
    rest = order[FREQUENT:]
    rest = rest[counts[rest] > 0]
    if len(rest):
        pairs = _summed(learned.mapInArrow(_count_pairs(classes), schema), size * CONTEXTS)
        classes[rest] = FREQUENT + _cluster(pairs.reshape(size, CONTEXTS)[rest], counts[rest])
    smooth = counts + 0.01
    return classes, np.log10(smooth / np.bincount(classes, smooth, CLASSES)[classes])


def log_probabilities(documents: DataFrame, held_out: Column, tokenizer_json: str, end_id: int) -> DataFrame:
    """``(doc_id, score)``: the log10 probability of every whole text, with its end.

    ``documents`` has ``doc_id bigint`` and ``text``.  The model learns from the
    rows for which ``held_out`` is false.  A null or empty text consists of its
    end only.  Without training rows the untrained model is used.
    """
    scratch = Scratch(documents.sparkSession, "lm")
    encoded = scratch.write(encode_documents(documents, tokenizer_json, end_id))
    learned = encoded.where(~held_out).select("tokens")
    classes_of, shares = _classes(learned, Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id)

    random = np.random.default_rng(0)
    weights = random.normal(0, 0.1, sum(a * b for a, b in SHAPES.values())).astype(np.float32)
    for turn in range(ROUNDS):
        trained = learned.mapInArrow(_train(classes_of, weights, turn), "at bigint, weight double")
        mean = trained.groupBy("at").agg(F.avg("weight").alias("weight")).toArrow()
        if mean.num_rows:
            weights = weights.copy()
            weights[mean["at"].to_numpy()] = mean["weight"].to_numpy()
    return encoded.select("doc_id", "tokens").mapInArrow(_score(classes_of, shares, weights), "doc_id bigint, score double")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text with their numbers; 0 stands for its end."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch = whole.slice(at, 500)
            hashes, _, first = find_words(*text_bytes(batch["text"]))
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[: len(text)])
            n = np.diff(np.append(new, len(text)))
            every = np.arange(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(np.concatenate([text[new], every]))),
                    pa.array(np.concatenate([hashes[new].view(np.int64), np.zeros(len(every), np.int64)])),
                    pa.array(np.concatenate([n, np.ones(len(every), np.int64)])),
                ],
                ["doc_id", "word", "n"],
            )


def unigram_scores(documents: DataFrame, held_out: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score)`` under add-one smoothed word counts.

    Tokens are the words between ASCII white space, without the case of A-Z, and
    one end per text.  Counts come from the rows for which ``held_out`` is false.
    Words are told apart by a 64-bit hash.
    """
    scratch = Scratch(documents.sparkSession, "unigrams")
    words = scratch.write(documents.select("doc_id", "text").mapInArrow(_words, "doc_id bigint, word bigint, n bigint"))
    counts = scratch.write(words.where(~held_out).groupBy("word").agg(F.sum("n").alias("c")))
    total, kinds = (x or 0 for x in counts.agg(F.sum("c"), F.count(F.lit(1))).first())
    c = F.coalesce("c", F.lit(0))
    return (
        words.join(counts, "word", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(c > 0, F.col("n")).otherwise(0)).alias("n_known"),
            F.sum(F.col("n") * F.log10((c + 1) / F.lit(float(total + kinds + 1)))).alias("base_score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score")
    )
