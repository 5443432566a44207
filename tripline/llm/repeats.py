"""Removal of long passages that repeat anywhere in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts somewhere else, in
the same document or another. Strings are judged on the input, so every copy goes. Lengths can
also count words: then whole words are compared, whatever blanks stand between them, and a word
goes with the blanks after it.

Each block of documents is one batch with its own suffix array: the fingerprints of the
suffixes' first ``length`` bytes in sorted order, which is all the order that a match of that
length needs. Batches are merged into a family of sorted levels of doubling size
(``blocks.Levels``), and each batch is scanned against them. To keep the arrays short, suffixes are
first taken at sampled places. In every window of grams of half the length, the smallest hash
marks the anchor; equal strings have equal anchors at equal places. Neighbouring strings with
one anchor form a run, and

* a run whose whole content occurs elsewhere repeats as a whole,
* a run whose anchor gram occurs nowhere else holds no repeat,
* only where one gram has runs of different content, near the ends of repeated passages, is
  every suffix compared.

The result is exact but for collisions of 64-bit fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripline.llm import blocks as B
from tripline.llm import tokens

SLICE = 1 << 21
PLACE = np.uint64((1 << 28) - 1)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64, kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE + 1024), base, np.uint64)
        known[0] = 1
        _powers[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * B.MIX
    return x ^ (x >> np.uint64(29))


class Suffixes:
    """Fingerprints of strings and runs of equal anchors in some documents laid end to end.

    Strings are made of bytes, or of words if ``words`` is set; places and sizes count these.
    """

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, length: int, words: bool = False) -> None:
        self.length, self.begin, self.end = length, None, None
        if words:
            solid, self.begin = tokens.word_starts(raw, offsets)
            values = tokens.hashes(raw, solid, self.begin) if len(self.begin) else np.zeros(0, np.uint64)
            self.end = np.minimum(np.append(self.begin[1:], len(raw)), offsets[np.searchsorted(offsets, self.begin, "right")]) if len(self.begin) else self.begin
            offsets = np.searchsorted(self.begin, offsets)
        else:
            values = _BYTES[raw]
        n = len(values)
        values *= _power(_FACTOR, n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values, out=self.sums[1:])
        del values
        self.back = _power(_INVERSE, n + 1)
        valid = np.zeros(n + 1, np.int8)
        full = np.diff(offsets) >= length
        np.add.at(valid, offsets[:-1][full], 1)
        np.add.at(valid, offsets[1:][full] - length + 1, -1)
        self.low = self.high = np.zeros(0, np.int64)
        self.gram = self.whole = np.zeros(0, np.uint64)
        if not full.any():
            return
        size = length // 2
        grams = self.of(np.arange(n - size + 1), size)
        least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, window = 1, length - size + 1
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < window:
            least = np.minimum(least[: n - length + 1], least[window - width :])
        anchor = (least & PLACE).astype(np.int64)
        ok = np.cumsum(valid[: len(anchor)]) > 0
        begins = ok.copy()
        begins[1:] &= (anchor[1:] != anchor[:-1]) | ~ok[:-1] | (valid[1 : len(anchor)] != 0)
        ends = ok.copy()
        ends[:-1] &= begins[1:] | ~ok[1:]
        self.low, self.high = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.gram = _mixed(grams[anchor[self.low]])
        self.whole = _mixed(self.of(self.low, self.high - self.low + length - 1) + (self.high - self.low).astype(np.uint64) * B.MIX)

    def of(self, at: np.ndarray, size) -> np.ndarray:
        """Fingerprints of the strings of ``size`` bytes or words at ``at``."""
        return (self.sums[at + size] - self.sums[at]) * self.back[at]

    def edges(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte of the strings at ``at``, and the byte after their last."""
        return (at, at + self.length) if self.begin is None else (self.begin[at], self.end[at + self.length - 1])

    def places(self, runs: np.ndarray) -> np.ndarray:
        """All places where the strings of these runs start."""
        size = self.high[runs] - self.low[runs]
        return np.arange(size.sum()) + np.repeat(self.low[runs] - np.cumsum(size) + size, size)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return values[np.searchsorted(keys, wanted)] if len(wanted) else np.zeros(0)


def _parts_of(texts: pa.ChunkedArray, length: int, words: bool):
    raw, offsets = B.text_bytes(texts)
    for low, high in B.slices(offsets, SLICE):
        own = offsets[low : high + 1]
        yield low, raw[own[0] : own[-1]], own - own[0], Suffixes(raw[own[0] : own[-1]], own - own[0], length, words)


def removed_places(spark: SparkSession, docs: DataFrame, finish: Callable, schema, length: int = 400, text: str = "text", words: bool = False) -> DataFrame:
    """``finish(documents, [(first document, bytes, offsets, removed)])`` for each block of documents."""
    packed = B.pack(spark, docs, text)
    parts, steps = B.parts_for(packed)

    def sampled(table):
        keys = [k for *_, s in _parts_of(table.column(text), length, words) for k in (s.gram, s.whole)]
        return B.distinct(np.concatenate(keys)) if keys else (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def judged(table, answers):
        """By slice: its suffixes, runs that repeat whole, and the starts to compare one by one."""
        found = list(_parts_of(table.column(text), length, words))
        keys = B.distinct(np.concatenate([k for *_, s in found for k in (s.gram, s.whole)]))[0] if found else np.zeros(0, np.uint64)
        counts = B.answered(answers, 0, keys, parts)
        for low, raw, offsets, s in found:
            same = _lookup(keys, counts, s.whole)
            mixed = np.flatnonzero(_lookup(keys, counts, s.gram) > same)
            yield low, raw, offsets, s, np.flatnonzero(same > 1), s.places(mixed)

    def dense(block, table, answers):
        keys = [_mixed(s.of(at, length)) for *_, s, _, at in judged(table, answers)]
        return B.sent(block, 1, *B.distinct(np.concatenate(keys) if keys else np.zeros(0, np.uint64)), parts)

    def last(block, table, answers):
        found = [(low, raw, offsets, s, s.places(whole), at, _mixed(s.of(at, length))) for low, raw, offsets, s, whole, at in judged(table, answers)]
        keys = B.distinct(np.concatenate([x[-1] for x in found]))[0] if found else np.zeros(0, np.uint64)
        counts = B.answered(answers, 1, keys, parts)
        out = []
        for low, raw, offsets, s, sure, at, own in found:
            change = np.zeros(len(raw) + 1, np.int32)
            for starts in (sure, at[_lookup(keys, counts, own) > 1]):
                first_byte, after = s.edges(starts)
                change[first_byte] += 1
                change[after] -= 1
            out.append((low, raw, offsets, np.cumsum(change[:-1]) > 0))
        return finish(table, out)

    first = B.corpus_counts(B.send(packed, lambda block, table: B.sent(block, 0, *sampled(table), parts)), parts, steps)
    path = f"{B.shared_root(spark)}/answers-{B.uuid.uuid4().hex}"
    first.write.option("compression", "none").parquet(path)
    first = spark.read.schema(B.ANSWERS).parquet(path)
    second = B.corpus_counts(B.with_answers(packed, first, dense, B.ANSWERS), parts, steps)
    return B.with_answers(packed, first.unionByName(second), last, schema)


def repeat_report(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256, the digest of the bytes left.

    NULL and empty texts have no bytes; repeated rows count as copies of each other, so their
    text goes if it is long enough.
    """

    def finish(table, found):
        rows = []
        for _, raw, offsets, gone in found:
            starts = np.diff(gone.astype(np.int8), prepend=0) > 0
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                own = gone[a:b]
                spans = int(starts[a + 1 : b].sum()) + int(a < b and own[0])
                rows.append((b - a, int(own.sum()), spans, hashlib.sha256(raw[a:b][~own].tobytes()).hexdigest()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)]
        return pa.Table.from_arrays([table.column("doc_id").combine_chunks(), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return removed_places(spark, docs.select("doc_id", "text"), finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", length)


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = 400, words: bool = False) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; all rows and columns stay.

    ``length`` counts bytes, or words if ``words`` is set. A character that loses some of its bytes goes as a whole. A NULL text stays NULL.
    """

    def finish(table, found):
        texts = []
        for _, raw, offsets, gone in found:
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                texts.append(raw[a:b][~gone[a:b]].tobytes().decode("utf-8", "ignore"))
        at, old = table.schema.get_field_index("text"), table.column("text")
        new = pa.array([t if v else None for t, v in zip(texts, old.is_valid().to_pylist(), strict=True)], old.type)
        return table.set_column(at, table.schema.field(at), new)

    return removed_places(spark, docs, finish, docs.schema, length, words=words)
