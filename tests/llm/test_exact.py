"""Operators with exact results: packing, archives and decontamination."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest

from wordloom.llm.decontamination import contamination
from wordloom.llm.packing import hilbert_keys, pack_documents
from wordloom.llm.queries import tokenizer_json
from wordloom.llm.warc import archive_round_trip

from .conftest import prose


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_pieces_hold_every_token_once(odd_documents, no_documents):
    from tokenizers import Tokenizer

    content = tokenizer_json("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(content)
    pieces = pack_documents(odd_documents, content, end_id=2, length=512).collect()
    for r in odd_documents.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.tokens, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own[:-1]]).tolist()
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n <= 512 and n & (n - 1) == 0 for n in sequences.values())
    assert pack_documents(no_documents, content, end_id=2).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.arange(8) << 17
    points = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    ordered = points[np.argsort(hilbert_keys(points))] >> 17
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("split", ["128m", "1k"])
def test_archives_return_every_payload(spark, split):
    # Payloads that contain whole records, a bare version line and a false length.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["a" * 120, "a" * 120, None, "x" + inner * 3 + "é", "WARC/1.1\r\n", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n", "", "y" * 99, "y" * 99]
    html += ["b" * 3000 + inner + "b" * 3000, inner]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h, i) for i, h in enumerate(html)], "page_id long, url string, html string, digest int")
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    try:
        spark.conf.set(names[0], split)
        spark.conf.set(names[1], "1")
        rows = {r.page_id: tuple(r)[1:] for r in archive_round_trip(pages.coalesce(2)).collect()}
    finally:
        for n, v in zip(names, before, strict=True):
            spark.conf.set(n, v)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        kind = ("revisit", 0) if i == 1 else ("response", None)
        assert rows[i] == (len(payload), hashlib.sha256(payload).hexdigest(), *kind)


def test_contamination_equals_brute_force(spark):
    item = prose(50, 40)
    items = [(1, item), (2, prose(51, 13)), (3, "tiny pair"), (4, "solo"), (5, None), (6, ""), (7, item), (None, "x y z")]
    texts = [item, f"{prose(52, 400)} {item.upper()}!", prose(53, 50), None, "", "a Tiny, pair b", "solo solo", " ".join(item.split()[:12]), item * 3]
    def words(x):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (x or "").lower())

    windows = {}
    for i, x in items:
        w = words(x)
        for at in range(max(1, len(w) - 12)) if w and i else ():
            windows.setdefault(tuple(w[at : at + 13]), set()).add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame([(i, x, 0) for i, x in enumerate(texts)], "doc_id long, text string, words int")
    rows = {r.doc_id: tuple(r)[1:] for r in contamination(documents, benchmark).collect()}
    for i, x in enumerate(texts):
        w, hit, found = words(x), set(), set()
        for window, ids in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert rows[i] == (len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))
    assert contamination(documents.limit(0), benchmark).count() == 0
    assert contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0
