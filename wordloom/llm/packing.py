"""Packs documents into training sequences in the order of a space-filling curve.

Each document becomes a vector of hashed words, which a fixed random projection
takes to three dimensions.  Its place on the Hilbert curve through that cube
orders the documents, so that those with similar words stand close together and
share sequences.  The rows are range-partitioned by this key, and each task cuts
its stretch of the curve into sequences.  What is left at the end of a stretch is
cut into sequences whose lengths are powers of two, so nothing is padded and no
task needs to know the others' lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.hashing import mix
from wordloom.llm.subwords import subword_encoder
from wordloom.llm.tables import Scratch

DIMENSIONS, BITS = 3, 20

#: Documents encoded at once, and token bytes cut at once, which bounds a task's memory.
DOCUMENTS_AT_ONCE = 100


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Position on the Hilbert curve of points with ``DIMENSIONS`` coordinates of ``BITS`` bits.

    After J. Skilling, "Programming the Hilbert curve" (2004), for all points at once.
    """
    x = points.astype(np.int64).T.copy()
    q = 1 << (BITS - 1)
    while q > 1:
        for i in range(DIMENSIONS):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, DIMENSIONS):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = 1 << (BITS - 1)
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for i in range(DIMENSIONS):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


def _places(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Curve keys of texts, given the hashes of their words and the index of each text's first word."""
    h = mix(hashes)
    n = np.diff(first)
    sums = np.zeros((len(n), DIMENSIONS))
    for i in range(DIMENSIONS):
        # 21 bits of the hash make a coordinate between -1 and 1 for each word.
        value = ((h >> np.uint64(21 * i)) & np.uint64(0x1FFFFF)).astype(np.float64) / 0x100000 - 1
        sums[:, i] = np.diff(np.concatenate([[0.0], np.cumsum(value)])[first])
    means = sums / np.maximum(n, 1)[:, None]
    return hilbert_keys(np.clip((means + 1) * (1 << (BITS - 1)), 0, (1 << BITS) - 1))


def _encoder(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subword_encoder(tokenizer_json)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                ids, offsets, hashes, first = encoder.encode(batch["text"])
                ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
                ends = (offsets + np.arange(len(offsets))) * 4
                tokens = pa.Array.from_buffers(
                    pa.large_binary(), batch.num_rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(_places(hashes, first)), tokens.cast(pa.binary())],
                    ["doc_id", "place", "tokens"],
                )

    return run


def _cuts(total: int, length: int, done: bool) -> np.ndarray:
    """Where sequences begin in a stretch of ``total`` tokens; an unfinished stretch keeps its rest for later."""
    begins = list(range(0, total - length + 1, length))
    at = len(begins) * length
    while done and at < total:
        begins.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return np.array([*begins, at], np.int64)


def _packer(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        # The documents, or their ends, that wait for their sequence to fill up.
        held = {"doc_id": pa.array([], pa.int64()), "start": np.zeros(0, np.int64), "all": np.zeros(0, np.int64)}
        rest = np.zeros(0, "<u4")

        def pack(ids, docs, starts, sizes, lengths, done):
            nonlocal sequence, rest, held
            ends = np.cumsum(lengths)
            begins = _cuts(len(ids), length, done)
            full = int(begins[-1])
            cuts = np.unique(np.concatenate([begins, (ends - lengths)[ends - lengths < full]]))
            a, b = cuts[:-1], cuts[1:]
            doc = np.searchsorted(ends, a, side="right")
            number = np.searchsorted(begins, a, side="right") - 1
            out = pa.RecordBatch.from_arrays(
                [
                    docs.take(pa.array(doc)),
                    pa.array(starts[doc] + a - (ends - lengths)[doc]),
                    pa.array(b - a),
                    pa.array(sizes[doc]),
                    pa.array(sequence + number),
                    pa.array(a - begins[number]),
                    pa.Array.from_buffers(
                        pa.binary(), len(a), [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids[:full])]
                    ),
                ],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"],
            )
            sequence += len(begins) - 1
            left = np.flatnonzero(ends > full)
            cut = np.maximum(full - (ends - lengths)[left], 0)
            held = {"doc_id": docs.take(pa.array(left)), "start": starts[left] + cut, "all": sizes[left]}
            rest = ids[full:]
            return out, lengths[left] - cut

        waiting = np.zeros(0, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                tokens = batch["tokens"]
                sizes = np.fromiter((len(t.as_buffer()) // 4 for t in tokens), np.int64, len(tokens))
                ids = np.concatenate([rest, *(np.frombuffer(t.as_buffer(), "<u4") for t in tokens)])
                out, waiting = pack(
                    ids,
                    pa.concat_arrays([held["doc_id"], batch["doc_id"]]),
                    np.concatenate([held["start"], np.zeros(len(sizes), np.int64)]),
                    np.concatenate([held["all"], sizes]),
                    np.concatenate([waiting, sizes]),
                    done=False,
                )
                if out.num_rows:
                    yield out
        if len(rest):
            yield pack(rest, held["doc_id"], held["start"], held["all"], waiting, done=True)[0]

    return run


def encode_documents(documents: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """``(doc_id, place, tokens)``: each document's place on the curve and its subword ids, closed by ``end_id``."""
    schema = "doc_id bigint, place bigint, tokens binary"
    return documents.select("doc_id", "text").mapInArrow(_encoder(tokenizer_json, end_id), schema)


def pack_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int, length: int = 4096
) -> DataFrame:
    """Pieces of sequences: ``(doc_id, start, length, doc_tokens, sequence_id, offset, tokens)``.

    ``documents`` has ``doc_id bigint`` and ``text``; other columns are ignored.
    A document's tokens are its subword ids and then ``end_id``; a null or empty
    text has only that one.  Every token lies in exactly one piece.  ``tokens``
    holds the piece's ids as unsigned little-endian 32-bit integers, ``start``
    counts the document's tokens before it and ``offset`` those before it in its
    sequence.  Sequences have ``length`` tokens, a power of two; the last ones of
    each partition are shorter powers of two.  Documents of equal place follow
    each other by ``doc_id``; repeated rows are packed each.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    encoded = scratch.write(encode_documents(documents, tokenizer_json, end_id))
    ordered = encoded.repartitionByRange(F.col("place"), F.col("doc_id")).sortWithinPartitions("place", "doc_id")
    return ordered.select("doc_id", "tokens").mapInArrow(
        _packer(length),
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, tokens binary",
    )
