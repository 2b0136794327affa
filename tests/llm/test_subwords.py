"""Ids of texts whose words are encoded together equal those of the tokenizer itself."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wordloom.llm.queries import tokenizer_json
from wordloom.llm.subwords import SubwordEncoder

TEXTS = [
    "Plain words, some signs. Others!! it's don't' l'eau",
    None,
    "",
    " \t\n",
    "İstanbul, ﬁne ẞ, ª. éa, á",  # change their length when they are lower-cased or composed
    "a\x1cb a b 1a a1, 你好, ,,, , ǅ",
    "word " * 3000 + "x" * 5000,
]


def _check(content: str) -> None:
    plain, encoder = Tokenizer.from_str(content), SubwordEncoder(content)
    for _ in range(2):  # the second time, all words are known
        ids, offsets, _, _ = encoder.encode(pa.array(TEXTS))
        found = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_equals_the_tokenizer():
    _check(tokenizer_json("word_bpe_49k.json"))


def test_without_marks_at_the_ends_of_words():
    vocabulary = {"[UNK]": 0, "word": 1, ",": 2, "a": 3}
    model = {"type": "WordLevel", "vocab": vocabulary, "unk_token": "[UNK]"}
    _check(json.dumps({"version": "1.0", "added_tokens": [], "pre_tokenizer": {"type": "Whitespace"}, "model": model}))
