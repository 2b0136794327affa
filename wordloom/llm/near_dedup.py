"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct runs of ``width`` words.  A few small
*collections* of minhashes are computed per document, and each pair of
collections forms one table key.  ``COLLECTIONS`` collections give
``COLLECTIONS * (COLLECTIONS - 1) / 2`` tables, so the number of minhashes grows
only with the square root of the number of tables.  With 14 collections of 3
minhashes, two documents of similarity 0.8 share a key with probability 0.999.
Candidates are confirmed on their full sets (see ``linking``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.hashing import BASE, add_to_sketch, find_words, mix, text_bytes, word_shingles
from wordloom.llm.linking import link_similar_sets
from wordloom.llm.tables import Scratch

COLLECTIONS, HASHES = 14, 3

#: Documents handled at once; so few that their shingles stay in the processor's cache.
DOCUMENTS_AT_ONCE = 100

#: Odd multipliers, one per minhash.
MULTIPLIERS = mix(np.arange(1, COLLECTIONS * HASHES + 1, dtype=np.uint64)) | np.uint64(1)

#: One key per pair of collections.
TABLE_KEYS = f"""flatten(transform(sequence(0, {COLLECTIONS - 2}), i ->
    transform(sequence(i + 1, {COLLECTIONS - 1}), j -> xxhash64(i, j, collections[i], collections[j]))))"""


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(texts)
    words, _, first = find_words(data, offsets)
    for a, b in zip(first[:-1], first[1:], strict=True):
        yield word_shingles(words[a:b], width)


def _collections(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One row per set, which must not be empty, with one combined hash per collection, and the sets' sketches."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out, sketch = np.zeros((len(sets), COLLECTIONS), np.uint64), np.zeros((len(sets), 2), np.uint64)
    for i, a in enumerate(MULTIPLIERS):
        least = np.minimum.reduceat((flat * a) >> np.uint64(20), starts)
        out[:, i // HASHES] = mix(out[:, i // HASHES] * BASE + least)
        add_to_sketch(sketch, i, least)
    return out.view(np.int64), sketch.view(np.int64)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                sets = list(_shingle_sets(batch["text"], width))
                size = np.array([len(s) for s in sets])
                full = np.flatnonzero(size)
                rows, sketches = np.zeros((len(sets), COLLECTIONS + 2), np.int64), np.zeros((len(sets), 2), np.int64)
                if len(full):
                    rows[full, 2:], sketches[full] = _collections([sets[i] for i in full])
                    rows[full, 0] = [s.sum().view(np.int64) for s in (sets[i] for i in full)]
                    rows[full, 1] = [np.bitwise_xor.reduce(mix(sets[i])).view(np.int64) for i in full]
                empty = size == 0
                keys = pa.FixedSizeListArray.from_arrays(pa.array(rows[:, 2:].ravel()), COLLECTIONS)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array(size, pa.int64()),
                        pa.array(rows[:, 0], mask=empty),
                        pa.array(rows[:, 1], mask=empty),
                        keys.cast(pa.list_(pa.int64())),
                        pa.FixedSizeListArray.from_arrays(pa.array(sketches.ravel()), 2).cast(pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "print_a", "print_b", "collections", "sketch"],
                )

    return run


def _load_sets(documents: DataFrame, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_AT_ONCE):
                batch = whole.slice(at, DOCUMENTS_AT_ONCE)
                sets = [s.view(np.int64) for s in _shingle_sets(batch["text"], width)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    def load(ids: DataFrame) -> DataFrame:
        wanted = documents.join(ids.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        return wanted.mapInArrow(run, "id bigint, shingles array<bigint>")

    return load


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents (doc_id bigint, text string)``.

    Two documents are linked if their sets of distinct ``width``-word shingles
    have a Jaccard similarity of ``percent`` or more; ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks that document.
    Words are separated by ASCII white space and compared without the case of
    A-Z.  A text of fewer words is one shingle.  Null, empty and blank texts
    have no shingle and are linked with nothing.  A row without a ``doc_id`` is
    linked with nothing, has no component and is kept.  Rows that share a
    ``doc_id`` count as one document.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession, "near-dedup")
    documents = documents.select("doc_id", "text")
    schema = "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, collections array<bigint>, sketch array<bigint>"
    signed = scratch.write(documents.mapInArrow(_signatures(width), schema))

    # Documents with equal sets form a class, represented by its smallest doc_id.
    prints = ["print_a", "print_b"]
    classes = scratch.write(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy(prints).agg(F.min("doc_id").alias("id"))
    )
    keyed = signed.join(classes, (signed["doc_id"] == classes["id"]) & (signed["print_a"] == classes["print_a"]))
    keyed = keyed.select("id", F.col("n_shingles").alias("n"), F.expr(TABLE_KEYS).alias("keys"), "sketch")
    linked = link_similar_sets(keyed, _load_sets(documents, width), percent, scratch, len(MULTIPLIERS))
    placed = scratch.write(
        classes.join(linked, "id", "left").select(*prints, F.coalesce("component", "id").alias("component"))
    )
    found = scratch.write(
        signed.withColumn("print_a", F.when(F.col("doc_id").isNotNull(), F.col("print_a")))
        .join(placed, prints, "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
    scratch.clear(keep=1)
    return found


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near duplicates; all columns stay as they are."""
    marks = near_duplicates(documents, width, percent)
    gone = marks.where("not kept").select(F.col("doc_id").alias("gone")).distinct()
    return documents.join(gone, documents["doc_id"] == gone["gone"], "left_anti")
