"""Packing of tokenized documents into training sequences of equal attention cost.

Documents are tokenized where they are read and packed in windows of some million tokens, so
nothing is shuffled and a task's memory is bounded. In a window, whole sequences are cut from
long documents. The remaining pieces go, longest first, each to the sequence of lowest cost
that has room, where a piece of n tokens costs n + n * n / ``QUADRATIC``. A piece that fits
nowhere is cut. A window's last tokens form sequences whose lengths are powers of two, so no
sequence needs padding.
"""

from __future__ import annotations

import heapq
import os
import string
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tripline.llm import blocks as B
from tripline.llm import tokens

WINDOW = 1 << 22
SLICE = 1 << 20
#: New words encoded at a time: the tokenizer's results take a hundred times the memory of the ids.
AT_ONCE = 4096
#: A piece's length at which its quadratic attention cost equals its linear cost.
QUADRATIC = 4096
#: Marks that often follow a word and never form a token with its letters.
MARKS = ".,;:!?*$%&#|"
_MARK, _PLAIN = (np.isin(np.arange(256), list(map(ord, c))) for c in (MARKS, string.ascii_letters + string.digits))
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def word_parts(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and hash of each word between blanks or line feeds; marks at its end are a part of their own.

    Case counts only in words with a ``<``, which may be special tokens.
    """
    solid = (raw != 32) & (raw != 10)
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    docs = offsets[:-1][np.diff(offsets) > 0]
    begins[docs] = solid[docs]
    start = np.flatnonzero(begins)
    if not len(start):
        return start, start, np.zeros(0, np.uint64)
    end = start + np.add.reduceat(solid, start, dtype=np.int64)
    last = np.maximum.accumulate(np.where(_MARK[raw], 0, np.arange(len(raw), dtype=np.int32)))[end - 1]
    begins[last[(last >= start) & (last < end - 1) & _PLAIN[raw[last]]] + 1] = True
    lower = tokens.LOWER[raw]
    for i in np.unique(np.searchsorted(start, np.flatnonzero(raw == ord("<")), "right") - 1).tolist():
        lower[start[i] : end[i]] = raw[start[i] : end[i]]
    start = np.flatnonzero(begins)
    return start, np.add.reduceat(solid, start, dtype=np.int64), tokens.hashes(lower, solid, start)


class WordIds:
    """Token ids of texts, each distinct word encoded once.

    The tokenizer must ignore case and treat text between blanks or line feeds alike wherever it stands,
    with marks after a letter or digit as tokens of their own. Known words are kept as 64-bit hashes. When
    ``limit`` words are known, all are forgotten; that changes the time, not the ids.
    """

    def __init__(self, path: str, limit: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.model, self.limit = Tokenizer.from_file(path), limit
        self.forget()

    def forget(self) -> None:
        self.keys, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.flat, self.starts = array("I"), array("q", [0])

    def entries(self, keys: np.ndarray) -> np.ndarray:
        """Entry of each key, -1 for unknown ones."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.entry[at], -1)

    def learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new words; ``keys`` are sorted."""
        place = np.searchsorted(self.keys, keys)
        self.entry = np.insert(self.entry, place, len(self.starts) - 1 + np.arange(len(keys)))
        self.keys = np.insert(self.keys, place, keys)
        for low in range(0, len(words), AT_ONCE):
            for found in self.model.encode_batch_fast(words[low : low + AT_ONCE], add_special_tokens=False):
                self.flat.extend(found.ids)
                self.starts.append(len(self.flat))

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in ``raw`` end to end, and where each text's ids begin (one more at the end)."""
        start, size, keys = word_parts(raw, offsets)
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.keys) > self.limit:
            self.forget()
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        entry = self.entries(keys)
        new = np.flatnonzero(entry < 0)
        if len(new):
            data, at = raw.tobytes(), start[first[new]]
            self.learn(keys[new], [data[a:b].decode("utf-8", "replace") for a, b in zip(at.tolist(), (at + size[first[new]]).tolist(), strict=True)])
            entry = self.entries(keys)
        starts, flat, entry = np.frombuffer(self.starts, np.int64), np.frombuffer(self.flat or bytes(4), np.uint32), entry[which]
        count = starts[entry + 1] - starts[entry]
        ends = np.cumsum(count)
        ids = flat[np.arange(ends[-1]) + np.repeat(starts[entry] - ends + count, count)]
        return ids, np.concatenate(([0], ends))[np.searchsorted(start, offsets)]


_encoders: dict[str, WordIds] = {}


def _encoder(path: str) -> WordIds:
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]


def capacities(total: int, capacity: int) -> list[int]:
    """Lengths of sequences that hold ``total`` tokens: full ones, then powers of two."""
    left = total % capacity
    return [capacity] * (total // capacity) + [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]


def assign(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill all sequences without a gap."""
    pieces, sequence, rest = [], 0, []
    for doc, size in enumerate(sizes):
        for start in range(0, size - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
        if size % capacity:
            rest.append((size % capacity, doc, size - size % capacity))
    room = capacities(sum(r[0] for r in rest), capacity)
    # sequences by cost, and those without room for the present piece by room; pieces only get shorter
    full, ready, waiting = room[:], [(0.0, s) for s in range(len(room))], []
    todo = sorted((-size, doc, start) for size, doc, start in rest)
    while todo:
        size, doc, start = heapq.heappop(todo)
        size = -size
        while waiting and -waiting[0][0] >= size:
            heapq.heappush(ready, heapq.heappop(waiting)[1:])
        while ready and room[ready[0][1]] < size:
            cost, s = heapq.heappop(ready)
            heapq.heappush(waiting, (-room[s], cost, s))
        # if none has room for all, the roomiest takes what it can
        cost, s = heapq.heappop(ready) if ready else heapq.heappop(waiting)[1:]
        length = min(size, room[s])
        pieces.append((doc, start, length, sequence + s, full[s] - room[s]))
        room[s] -= length
        if room[s]:
            heapq.heappush(ready, (cost + length + length * length / QUADRATIC, s))
        if length < size:
            heapq.heappush(todo, (length - size, doc, start + length))
    return pieces


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, ids: bool = False) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizers file that every executor can read. Each
    document's ids are followed by ``end_id``; so NULL and empty texts are a piece of one
    token. ``ids=True`` adds the ids themselves. ``capacity`` must be a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def run(batches):
        encoder, task, made = _encoder(tokenizer), TaskContext.get().partitionId() << 32, 0
        held, tokens = [], 0

        def window():
            owners = [d for part, _, _ in held for d in part]
            sizes = np.concatenate([np.diff(at) for _, _, at in held])
            flat, begin = np.concatenate([x for _, x, _ in held]), np.concatenate(([0], np.cumsum(sizes)))
            rows = assign(sizes.tolist(), capacity)
            doc, start, length, sequence, offset = np.array(rows, np.int64).T
            first = begin[doc] + start
            parts = [flat[a : a + n] for a, n in zip(first.tolist(), length.tolist(), strict=True)]
            out = {
                "doc_id": pa.array([owners[d] for d in doc.tolist()], pa.int64()), "start": start, "length": length,
                "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()), "doc_tokens": sizes[doc],
                "sequence_id": sequence + task + made, "offset": offset}
            if ids:
                out["ids"] = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(length))), pa.int32()), np.concatenate(parts).astype(np.int32))
            return pa.RecordBatch.from_pydict(out), int(sequence.max()) + 1

        for batch in batches:
            raw, offsets = B.text_bytes(batch.column("text"))
            for low, high in B.slices(offsets, SLICE):
                found, at = encoder.encode(raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
                size = np.diff(at)
                whole = np.full(len(found) + len(size), end_id, np.uint32)
                whole[np.arange(len(found)) + np.repeat(np.arange(len(size)), size)] = found
                held.append((batch.column("doc_id").slice(low, high - low).to_pylist(), whole, at + np.arange(len(at))))
                tokens += len(whole)
                if tokens >= WINDOW:
                    rows, used = window()
                    yield rows
                    made, held, tokens = made + used, [], 0
        if held:
            yield window()[0]

    return docs.select("doc_id", "text").mapInArrow(run, PIECES + ", ids array<int>" * ids)
