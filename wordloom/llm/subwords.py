"""Subword ids of whole batches of texts, encoding each distinct word once.

The tokenizer must treat words between ASCII white space on their own, as those
do that drop white space.  The ids of a text are then those of its words, and a
word that was seen before in the same process costs only a lookup.
"""

from __future__ import annotations

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wordloom.llm.hashing import CASED_WORD_VALUES, find_words, text_bytes

#: Words kept between batches; beyond it the oldest knowledge is dropped and encoded anew when needed.
REMEMBERED_WORDS = 400_000

#: Words that the tokenizer gets at once.
ENCODED_AT_ONCE = 1000


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all spans ``starts[i]`` to ``starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class SubwordEncoder:
    """Encodes texts with a tokenizer given as the content of its JSON file."""

    def __init__(self, tokenizer_json: str):
        # Spark runs a task for each core, so threads of the tokenizer's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        # Ids that close a part of a word, and those of single signs.
        self._closes = np.zeros(max(vocabulary.values(), default=-1) + 1, bool)
        self._closes[[i for v, i in vocabulary.items() if v.endswith(suffix)]] = True
        self._signs = {c: vocabulary[c + suffix] for c in string.punctuation if suffix and c + suffix in vocabulary}
        self._forget()

    def _forget(self) -> None:
        # Known words by their hashes, in order, and where their ids lie in the pool.
        self._known = np.zeros(0, np.uint64)
        self._starts = self._lengths = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.uint32)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32)

    def _encode_joined(self, words: list[str], signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters only, in one call, which takes half the time.

        ``signs`` has the id of the sign that follows the letters of a word, or -1.  Letters should make one part
        and the sign another, so the closing ids tell where words end.  If they don't fit, words are encoded one by one.
        """
        ids = np.array(self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        closing = np.flatnonzero(self._closes[ids])
        last = np.cumsum(1 + (signs >= 0)) - 1
        if len(closing) == last[-1] + 1:
            expected = np.full(len(closing), -1)
            expected[last] = signs
            closed = ids[closing].astype(np.int64)
            if (np.where(np.isin(closed, list(self._signs.values())), closed, -1) == expected).all():
                return np.diff(closing[last], prepend=-1), ids
        return self._encode_each(words)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Adds new words, given with their hashes in ascending order."""
        signs = np.array([-1 if w.isalpha() else self._signs.get(w[-1], -2) if w[:-1].isalpha() else -2 for w in words])
        joined = (signs > -2) & self._closes.any()
        lengths, ids, order = [], [], []
        # Few at a time, as the tokenizer returns far more for each word than its ids.
        for some in (np.flatnonzero(joined), np.flatnonzero(~joined)):
            for begin in range(0, len(some), ENCODED_AT_ONCE):
                at = some[begin : begin + ENCODED_AT_ONCE]
                part = [words[i] for i in at.tolist()]
                n, found = self._encode_joined(part, signs[at]) if joined[at[0]] else self._encode_each(part)
                lengths.append(n)
                ids.append(found)
                order.append(at)
        lengths, order = np.concatenate(lengths), np.concatenate(order)
        starts, sizes = np.empty_like(lengths), np.empty_like(lengths)
        starts[order], sizes[order] = len(self._pool) + np.cumsum(lengths) - lengths, lengths
        places = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, places, hashes)
        self._starts = np.insert(self._starts, places, starts)
        self._lengths = np.insert(self._lengths, places, sizes)
        self._pool = np.concatenate([self._pool, *ids])

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._known):
            return np.zeros(len(hashes), bool)
        return self._known[np.minimum(np.searchsorted(self._known, hashes), len(self._known) - 1)] == hashes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in one array with ``len(texts) + 1`` offsets; word hashes with theirs."""
        data, offsets = text_bytes(texts)
        hashes, starts, first = find_words(data, offsets, CASED_WORD_VALUES)
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.flatnonzero(~self._is_known(distinct))
        if len(new):
            where = at[new]
            text_ends = offsets[np.searchsorted(first, where, side="right")]
            ends = np.minimum(np.append(starts[1:], len(data))[where], text_ends)
            # The bytes of all new words, each with the white space after it and one more space.
            sizes = ends - starts[where] + 1
            raw = data[np.minimum(spans(starts[where], sizes), len(data) - 1)]
            raw[np.cumsum(sizes) - 1] = 32
            self._learn(distinct[new], b" ".join(raw.tobytes().split()).decode().split(" "))
        places = np.searchsorted(self._known, distinct)[back]
        lengths = self._lengths[places]
        ids = self._pool[spans(self._starts[places], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, ends[first], hashes, first


@lru_cache(maxsize=2)
def subword_encoder(tokenizer_json: str) -> SubwordEncoder:
    """The encoder of this process for a tokenizer; later tasks of the same worker reuse it."""
    return SubwordEncoder(tokenizer_json)
