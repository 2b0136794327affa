"""Vectorised hashing of words and shingles over Arrow batches of texts.

Everything here works inside Spark tasks on the bytes of one batch.  Bytes are
hashed with a polynomial over 64-bit integers, so the hash of any span is one
``reduceat`` away and no Python code runs per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))

#: The ASCII white space that separates words: space and U+0009 to U+000D.
SEPARATORS = np.zeros(256, dtype=bool)
SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _byte_values(separators: np.ndarray, fold_case: bool) -> np.ndarray:
    """A pseudo-random 64-bit value per byte, 0 for separators, equal for both cases of A-Z."""
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    values = mix(codes + np.uint64(1))
    values[separators] = 0
    return values


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (the SplitMix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


WORD_VALUES = _byte_values(SEPARATORS, fold_case=True)
#: For words of a-z, digits and bytes beyond ASCII only.
BARE_WORD_VALUES = _byte_values(np.array([c < 128 and not chr(c).isalnum() for c in range(256)]), fold_case=True)
CASED_WORD_VALUES = _byte_values(SEPARATORS, fold_case=False)

_tables = {"power": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def _powers(name: str, base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    if len(_tables[name]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _tables[name] = np.multiply.accumulate(steps)
    return _tables[name][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and ``len(texts) + 1`` offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def find_words(
    data: np.ndarray, offsets: np.ndarray, values: np.ndarray = WORD_VALUES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, and per text the index of its first word.

    ``values`` gives each byte a hash, or 0 if it separates words.  By default
    words are separated by ASCII white space, and A-Z count as a-z.  The bytes are taken in slices that end at a separator or
    between texts, so memory does not grow with the batch.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin, total = 0, len(data)
    separates = values == 0
    ends = np.zeros(total + 1, bool)
    ends[offsets] = True
    while begin < total:
        end = min(begin + SLICE_BYTES, total)
        while end < total and not ends[end] and not separates[data[end]]:
            ahead = np.flatnonzero(separates[data[end : end + SLICE_BYTES]] | ends[end : end + len(data[end : end + SLICE_BYTES])])
            end = end + int(ahead[0]) if len(ahead) else min(end + SLICE_BYTES, total)
        part = data[begin:end]
        gap = separates[part]
        first = ~gap
        first[1:] &= gap[:-1] | ends[begin + 1 : end]
        at = np.flatnonzero(first)
        if len(at):
            sums = np.add.reduceat(values[part] * _powers("power", BASE, len(part)), at)
            hashes.append(mix(sums * _powers("inverse", _INVERSE, len(part))[at]))
            starts.append(at + begin)
        begin = end
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.searchsorted(starts, offsets)


def word_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words; fewer words make one shingle, none make none."""
    if len(hashes) == 0:
        return hashes
    n = min(width, len(hashes))
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * BASE + hashes[i : len(hashes) - n + 1 + i])
    return np.unique(out)


def add_to_sketch(sketch: np.ndarray, number: int, minhashes: np.ndarray) -> None:
    """Adds a bit of each set's minhash with the given number to ``sketch``, which has two 64-bit integers per set."""
    bit = (minhashes.astype(np.uint64) * BASE) >> np.uint64(63)
    sketch[:, number % 2] |= bit << np.uint64(number // 2)
