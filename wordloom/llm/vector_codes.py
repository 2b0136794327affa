"""Compresses vectors to a few bytes by product quantisation in exact integer arithmetic.

Components become integers and vectors are cut into equal parts.  Each part
position has a codebook, and a vector's code names the nearest entry for each of
its parts.  Every round Spark adds up the parts that each entry attracts, and
only these sums, whose number is fixed, reach the driver to improve the codebooks.

Distances come from matrix products of 64-bit floats, which are exact for sums
below 2**53.  Larger integers are broken into limbs small enough for that, and
the products of the limbs are joined again in 64-bit integers.  The result is
therefore the same on every machine and in every order of work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.tables import Scratch

#: Vectors compared with a codebook at once, which bounds a task's memory.
VECTORS_AT_ONCE = 1 << 12

#: Rows that one task may sort to find the first ones.
SORTED_AT_ONCE = 1 << 14


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Floats of ``bits`` bits, the lowest first, that make up the integers; the last limb has their sign."""
    limbs = []
    while np.abs(values).max(initial=0) > 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact dot products of the rows of two integer matrices, if they are below 2**63."""
    bits = (53 - (a.shape[1] - 1).bit_length()) // 2
    right = _limbs(b, bits)
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            out += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return out


def nearest_entries(cells: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``cells`` the first of the nearest ``entries``, and the squared distance to it."""
    far = (entries * entries).sum(axis=1) - 2 * products(cells, entries)
    nearest = far.argmin(axis=1)
    return nearest, far[np.arange(len(cells)), nearest] + (cells * cells).sum(axis=1)


def _matrices(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places in a batch and the vectors that follow, as an array by vector, part and place in the part."""
    for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
        rows = batch["cells"].slice(at, VECTORS_AT_ONCE)
        yield at, rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(rows), parts, -1)


def _add_up(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(part, entry, n, sums)``: how many parts of a task's vectors each entry attracts, and their sums."""
    sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
    for batch in batches:
        for _, cells in _matrices(batch, len(books)):
            for part, book in enumerate(books):
                entry = nearest_entries(cells[:, part], book)[0]
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                sums[part, used] += np.add.reduceat(cells[order, part], first)
                counts[part] += np.bincount(entry, minlength=books.shape[1])
    part, entry = np.nonzero(counts)
    found = pa.array(list(sums[part, entry]), pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), found], ["part", "entry", "n", "sums"])


def _encode(books: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, cells in _matrices(batch, len(books)):
            found = [nearest_entries(cells[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            error = pa.array(np.sum([far for _, far in found], axis=0))
            yield pa.RecordBatch.from_arrays(
                [batch["kept"].slice(at, len(cells)), pa.array([c.tobytes() for c in codes], pa.binary()), error],
                ["kept", "code", "error"],
            )


def _first_cells(rows: DataFrame, key: str, n: int) -> np.ndarray:
    """The vectors with the ``n`` smallest keys.

    Quantiles narrow the rows down first, so that no task gets the first rows of every partition.
    """
    near, left = rows, rows.count()
    while left > SORTED_AT_ONCE:
        # The quantile may be off by a ten-thousandth of the rows.
        bound = near.agg(F.percentile_approx(key, min(1.0, n / left + 2e-4), 10_000)).first()[0]
        closer = near.where(F.col(key) <= bound)
        fewer = closer.count()
        if not n <= fewer < left:
            break
        near, left = closer, fewer
    first = near.orderBy(F.col(key).asc_nulls_last(), "cells").limit(n).select("cells").collect()
    return np.array([r["cells"] for r in first], np.int64)


def compress_vectors(
    vectors: DataFrame,
    vector: str = "embedding",
    key: str = "vec_id",
    keep: Sequence[str] = ("vec_id",),
    scale: int = 1024,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
) -> tuple[DataFrame, np.ndarray]:
    """The columns ``keep`` with ``(code binary, error bigint)`` for each vector, and the codebooks.

    A component ``x`` counts as ``floor(scale * x)``.  ``code`` has one byte for
    each part, the number of the entry that is nearest by squared distance; the
    first of equally near ones.  ``error`` adds up these distances.  The codebooks
    are an array by part, entry and place.  They begin with the ``entries``
    vectors of the smallest keys, null keys last, or all of them if there are
    fewer.  After each round an entry is the mean of its parts, rounded down; one
    without parts stays.

    Vectors that are null or hold a null or non-finite component are left out, and
    so are those of another length than most.  Repeated rows count each.  Integers
    so large that distances reach 2**63 are an error.
    """
    if entries > 256:
        raise ValueError("a byte names at most 256 entries")
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    sizes = usable.groupBy(F.size(vector).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    size = most["size"] if most else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    # Squared distances between components within this bound add up to less than 2**63.
    limit = isqrt((1 << 61) // (size // parts)) - 1
    rows = scratch.write(
        usable.where(F.size(vector) == size).select(
            F.struct(*keep).alias("kept"),
            F.col(key).alias("key"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("cells"),
        )
    )
    largest = rows.agg(F.max(F.greatest(F.array_max("cells"), -F.array_min("cells")))).first()[0] or 0
    if largest > limit:
        raise ValueError(f"components reach {largest} after scaling; distances are exact up to {limit}")

    books = _first_cells(rows, "key", entries).reshape(-1, parts, size // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if books.size else 0):
        found = rows.select("cells").mapInArrow(partial(_add_up, books), "part bigint, entry bigint, n bigint, sums array<bigint>")
        totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size // parts)]
        for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums")).collect():
            books[row["part"], row["entry"]] = [int(s) // row["n"] for s in row["sums"]]
    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, code binary, error bigint"
    codes = scratch.write(rows.select("kept", "cells").mapInArrow(partial(_encode, books), schema))
    scratch.clear(keep=1)
    return codes.select("kept.*", "code", "error"), books
