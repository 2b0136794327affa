"""Removes lines that repeat, exactly or nearly, within and across documents.

A line is the set of its runs of ``WIDTH`` characters.  Its MinHash signature is
cut into ``BANDS`` bands of ``ROWS`` minhashes, and lines that agree in one band
are candidates: lines of similarity 0.8 do with probability 0.996, and those of
0.9 almost surely.  Candidates are confirmed on their full sets (see
``linking``), a distributed union-find joins them to components, and the first
line of each component stays.

Equal lines share an id, a 64-bit hash of their characters, and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wordloom.llm.hashing import BASE, add_to_sketch, mix, text_bytes
from wordloom.llm.linking import link_similar_sets
from wordloom.llm.tables import Scratch

#: One changed character breaks ``WIDTH`` runs, so short runs are needed to link short lines.  Long lines share many
#: short runs by chance, so a band takes many minhashes to tell them apart.
WIDTH, BANDS, ROWS = 5, 18, 6

#: Odd multipliers, one per minhash.
MULTIPLIERS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

#: Bytes of text handled at once, which bounds a task's memory.
TEXT_AT_ONCE = 1 << 18

#: Places for ids of lines that a task remembers, so that frequent ones are rarely signed again.
REMEMBERED_LINES = 1 << 19


class _Lines:
    """The lines of some texts: which text each is from, its number there, and the hashes of its runs."""

    def __init__(self, texts: pa.Array):
        data, offsets = text_bytes(texts)
        chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        if data.size and len(chars) != len(data):
            offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        breaks = np.flatnonzero(chars == 10)
        # A line begins with each text and after each line break; the end of a text closes its last line.
        begins = np.concatenate([offsets[:-1], breaks + 1])
        text = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, side="right") - 1])
        order = np.lexsort((begins, text))
        self.text, begins = text[order], begins[order]
        last = np.append(self.text[1:] != self.text[:-1], True)
        self.number = np.arange(len(begins)) - np.searchsorted(self.text, self.text)
        ends = np.where(last, offsets[self.text + 1], np.append(begins[1:] - 1, 0))
        self.size = ends - begins
        self._begins = begins
        values = mix(chars + np.uint64(1))
        self._runs = np.zeros(len(values), np.uint64)
        for i in range(min(WIDTH, len(values))):
            self._runs[: len(values) - i] += values[i:] * np.uint64(pow(int(BASE), i + 1, 1 << 64))
        self._runs = mix(self._runs)
        # The id adds up all characters by their place in the line; the runs alone would not see short lines.
        self.blank = np.ones(len(begins), bool)
        self.id = np.zeros(len(begins), np.uint64)
        full = np.flatnonzero(self.size > 0)
        if len(full):
            blank = (chars == 32) | ((chars >= 9) & (chars <= 13))
            inside = np.repeat(begins[full], self.size[full])
            at = np.arange(len(inside)) - np.repeat(np.cumsum(self.size[full]) - self.size[full], self.size[full])
            starts = np.cumsum(self.size[full]) - self.size[full]
            self.blank[full] = np.logical_and.reduceat(blank[inside + at], starts)
            keyed = mix(values[inside + at] + at.astype(np.uint64) * BASE)
            self.id[full] = mix(np.add.reduceat(keyed, starts) + self.size[full].astype(np.uint64))

    def runs(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of the given lines, and where each line's begin; a line shorter than a run has only its id."""
        n = np.maximum(self.size[lines] - WIDTH + 1, 1)
        starts = np.cumsum(n) - n
        at = np.arange(n.sum()) + np.repeat(self._begins[lines] - starts, n)
        runs = self._runs[np.minimum(at, len(self._runs) - 1)]
        short = self.size[lines] < WIDTH
        runs[starts[short]] = self.id[lines[short]]
        return runs, starts

    def bands(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of band keys and sketches for the given lines, which must not be blank, and their numbers of distinct runs."""
        runs, starts = self.runs(lines)
        runs = (runs >> np.uint64(32)).astype(np.uint32)
        placed = np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(32), np.diff(np.append(starts, len(runs)))) | runs
        placed.sort()
        distinct = np.add.reduceat(np.append(True, placed[1:] != placed[:-1]), starts, dtype=np.int32)
        keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(lines), axis=1)
        sketch = np.zeros((len(lines), 2), np.uint64)
        product = np.empty_like(runs)
        for i, a in enumerate(MULTIPLIERS):
            least = np.minimum.reduceat(np.multiply(runs, a, out=product), starts)
            key = keys[i % BANDS]
            key *= BASE
            key += least
            add_to_sketch(sketch, i, least)
        return mix(keys).T, sketch, distinct


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``TEXT_AT_ONCE`` bytes of text."""
    offsets, at = text_bytes(batch["text"])[1], 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + TEXT_AT_ONCE, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All lines with their ids; a line that a task has just seen gets no keys again, as one row with them is enough."""
    # Each id has one place, where a later one may replace it: this takes the same memory however many lines there are.
    signed = np.zeros(REMEMBERED_LINES, np.uint64)
    for whole in batches:
        for batch in _slices(whole):
            lines = _Lines(batch["text"])
            wanted = np.flatnonzero(~lines.blank)
            first = wanted[np.unique(lines.id[wanted], return_index=True)[1]]
            first = first[signed[lines.id[first] % np.uint64(REMEMBERED_LINES)] != lines.id[first]]
            first.sort()
            signed[lines.id[first] % np.uint64(REMEMBERED_LINES)] = lines.id[first]
            has = np.zeros(len(lines.id), np.int64)
            has[first] = 1
            keys, sketch, sizes = lines.bands(first) if len(first) else (np.zeros(0, np.uint64), np.zeros(0, np.uint64), 0)
            n = np.zeros(len(lines.id), np.int32)
            n[first] = sizes
            offsets = np.concatenate([[0], np.cumsum(has)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(lines.text)),
                    pa.array(lines.number.astype(np.int32)),
                    pa.array(lines.id.view(np.int64), mask=lines.blank),
                    pa.array(n),
                    pa.ListArray.from_arrays(pa.array(offsets * BANDS), pa.array(keys.view(np.int64).ravel())),
                    pa.ListArray.from_arrays(pa.array(offsets * 2), pa.array(sketch.view(np.int64).ravel())),
                ],
                ["doc_id", "line_no", "id", "n", "keys", "sketch"],
            )


def _load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The id and text of the lines whose numbers are in ``wanted``."""
    for whole in batches:
        for batch in _slices(whole):
            lines = _Lines(batch["text"])
            first = np.searchsorted(lines.text, np.arange(batch.num_rows))
            ids, texts = [], []
            for i, (text, numbers) in enumerate(zip(batch["text"].to_pylist(), batch["wanted"].to_pylist(), strict=True)):
                parts = text.split("\n")
                ids += [first[i] + n for n in numbers]
                texts += [parts[n] for n in numbers]
            found = pa.array(lines.id[np.array(ids, np.int64)].view(np.int64))
            yield pa.RecordBatch.from_arrays([found, pa.array(texts, pa.string())], ["id", "shingles"])


def _distinct_runs(texts: pa.Array) -> pa.Array:
    """The distinct runs of each text, which must be a single line and not blank."""
    lines = _Lines(texts)
    runs, starts = lines.runs(np.arange(len(texts)))
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(runs))))
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.append(True, (runs[1:] != runs[:-1]) | (text[1:] != text[:-1]))
    ends = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(runs[new].view(np.int64)))


def _expand(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replaces the text of lines in ``columns`` by their runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            at = 0
            sizes = np.sum([np.diff(text_bytes(whole[c])[1]) for c in columns], axis=0)
            ends = np.cumsum(sizes)
            while at < whole.num_rows:
                done = ends[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(ends, done + TEXT_AT_ONCE, side="right")))
                batch = whole.slice(at, end - at)
                values = [_distinct_runs(batch[c]) if c in columns else batch[c] for c in batch.schema.names]
                yield pa.RecordBatch.from_arrays(values, batch.schema.names)
                at = end

    types = [f"{f.name} {'array<bigint>' if f.name in columns else f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(run, ", ".join(types))


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``(doc_id, line_no, first_doc_id, first_line_no, kept)`` for every line of ``documents (doc_id, text)``.

    Lines end at a line feed and are numbered from 0.  Lines whose sets of runs
    have a Jaccard similarity of ``percent`` or more are linked, and the first
    line of all that are reachable over links, by ``doc_id`` and number, is kept.
    Lines shorter than a run are linked only if they are equal.  Blank lines are
    always kept and are their own first line; a null or empty text is one blank
    line.  ``doc_id`` is expected to be unique and not null.
    """
    scratch = Scratch(documents.sparkSession, "lines")
    documents = documents.select("doc_id", "text")
    schema = "doc_id bigint, line_no int, id bigint, n int, keys array<bigint>, sketch array<bigint>"
    lines = scratch.write(documents.mapInArrow(_sign, schema))

    def load_sets(ids: DataFrame) -> DataFrame:
        where = lines.where(F.size("keys") > 0).join(ids, "id", "left_semi").groupBy("id").agg(F.min("doc_id").alias("doc_id"))
        numbers = lines.where(F.size("keys") > 0).join(where, ["id", "doc_id"]).groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
        return documents.join(scratch.write(numbers), "doc_id").select("text", "wanted").mapInArrow(_load, "id bigint, shingles string")

    keyed = lines.where(F.size("keys") > 0).select("id", "n", "keys", "sketch")
    linked = link_similar_sets(keyed, load_sets, percent, scratch, len(MULTIPLIERS), _expand)
    placed = scratch.write(
        lines.where("id is not null")
        .select("doc_id", "line_no", "id")
        .join(scratch.write(linked), "id", "left")
        .select("doc_id", "line_no", F.coalesce("component", "id").alias("component"))
    )
    place = F.struct("doc_id", "line_no")
    firsts = scratch.write(
        placed.groupBy("component").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    )
    found = placed.join(firsts, "component", "left").select("doc_id", "line_no", F.coalesce("first", place).alias("first"))
    blank = lines.where("id is null").select("doc_id", "line_no", place.alias("first"))
    result = scratch.write(
        found.union(blank).select(
            "doc_id",
            "line_no",
            F.col("first.doc_id").alias("first_doc_id"),
            F.col("first.line_no").alias("first_line_no"),
            (F.col("first") == place).alias("kept"),
        )
    )
    scratch.clear(keep=1)
    return result


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Texts without the lines whose numbers are in ``gone``, which may be null."""

    def rest(text: str | None, numbers: list[int] | None) -> str | None:
        dropped = set(numbers or ())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped) if dropped else text

    return pa.array((rest(t.as_py(), n.as_py()) for t, n in zip(texts, gone, strict=True)), pa.string())


def drop_repeated_lines(documents: DataFrame, percent: int = 80, keep_emptied: bool = True) -> DataFrame:
    """``documents`` with only the first of repeated lines in ``text``; other columns stay as they are.

    Rows stay too, unless ``keep_emptied`` is false: then those that lose their
    last line with text are dropped.  Texts that were blank before always stay.
    """
    gone = (
        repeated_lines(documents, percent)
        .where("not kept")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_set("line_no").alias("gone"))
    )
    # The document is one column, so that its own columns may have any name.
    rows = documents.select(F.struct("*").alias("document")).join(gone, F.col("document.doc_id") == F.col("of"), "left")
    left = rows.withColumn("rest", _without_lines("document.text", "gone"))
    if not keep_emptied:
        left = left.where(F.col("gone").isNull() | F.col("rest").rlike(r"[^\x09-\x0D\x20]"))
    return left.select(*[F.col("rest" if c == "text" else f"document.`{c}`").alias(c) for c in documents.columns])
