"""Blocks of documents, and counts of keys that are shared by all blocks.

Several text operators need one fact about every key (an n-gram, a word, a fingerprint of a
string): how often it occurs in the whole corpus. Sending each occurrence through a shuffle
costs far more than the text itself, so documents are first packed into blocks, and

1. each block sends its *distinct* keys with their local counts, cut into parts by a hash of
   the key, so that copies within a block and hot keys fold before anything is shuffled;
2. each part merges what the blocks sent and answers each block's keys in the order sent;
3. each block is read once more together with its answers.

A block sends at most ``MOST_PARTS`` rows, so rows grow in proportion to the corpus. Where that
isn't enough parts, keys go there in several steps: the blocks of a bunch send to a few wide parts,
and each of these merges what it got and sends it on (``routed``). Answers return the same way.

Blocks are written once, compressed, to the shared folder named by ``spark.checkpoint.dir``.
That fixes which documents form a block, so lost executors only cause work to be repeated.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.sources.tables import shared_root

BLOCK_BYTES = 8 << 20
LEAST_PARTS, MOST_PARTS = 24, 1024
BLOCKS_PER_PART = 4
ANSWERS = "block long, kind int, part int, data binary"
MIX = np.uint64(0x9E3779B97F4A7C15)


def to_binary(table: pa.Table | pa.RecordBatch) -> bytes:
    """The rows as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def from_binary(data) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer() if isinstance(data, pa.Scalar) else data).read_all()


def release() -> None:
    """Give back what Arrow holds of earlier batches; Python workers live on from task to task."""
    pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset where each begins (one more at the end)."""
    release()
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of whole documents of about ``size`` bytes; a longer document has a run of its own."""
    low = 0
    while low < len(offsets) - 1:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def pack(spark: SparkSession, docs: DataFrame, text: str = "text", size: int = BLOCK_BYTES) -> DataFrame:
    """Write ``docs`` as blocks (block, payload) of about ``size`` bytes of text; all columns are kept."""

    def run(batches):
        task, made, held, held_bytes = TaskContext.get().partitionId(), 0, [], 0

        def block():
            table = pa.Table.from_batches(held).combine_chunks()
            return pa.RecordBatch.from_pydict({"block": [(task << 32) + made], "payload": pa.array([to_binary(table)], pa.binary())})

        for batch in batches:
            _, offsets = text_bytes(batch.column(text))
            for low, high in slices(offsets, size):
                held.append(batch.slice(low, high - low))
                held_bytes += int(offsets[high] - offsets[low]) + 16 * (high - low)
                if held_bytes >= size // 2:
                    yield block()
                    made, held, held_bytes = made + 1, [], 0
        if held:
            yield block()

    path = f"{shared_root(spark)}/blocks-{uuid.uuid4().hex}"
    docs.mapInArrow(run, "block long, payload binary").write.option("compression", "none").parquet(path)
    return spark.read.schema("block long, payload binary").parquet(path)


def payload(table: pa.Table) -> pa.Table:
    """The documents of the one block in ``table``."""
    return from_binary(table.column("payload")[0])


def parts_for(blocks: DataFrame) -> tuple[int, int]:
    """Parts to cut keys into at each step, and the number of steps.

    In the end there is a part for every few blocks, so that it stays as small as they are.
    """
    wanted, steps = max(LEAST_PARTS, blocks.count() // BLOCKS_PER_PART), 1
    while MOST_PARTS**steps < wanted:
        steps += 1
    return math.ceil(round(wanted ** (1 / steps), 6)), steps


def part_of(keys: np.ndarray, parts: int, shift: int = 0, step: int = 0) -> np.ndarray:
    """Part of each key at a step, from a hash of all but its lowest ``shift`` bits."""
    mixed = ((keys >> np.uint64(shift)) + np.uint64(1)) * MIX
    for _ in range(step):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    return (mixed >> np.uint64(33)).astype(np.int64) % parts


def distinct(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of their counts (1 each by default)."""
    if counts is None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        return keys[first], np.diff(np.append(first, len(keys)))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def sent(block: int, kind: int, keys: np.ndarray, counts: np.ndarray, parts: int, shift: int = 0, step: int = 0, within: int = 0) -> pa.Table:
    """Rows (block, kind, part, data) that carry sorted distinct keys and counts to their parts,
    after the first step to those ``within`` a wider part."""
    part = part_of(keys, parts, shift, step)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    rows = [(p, order[edges[p] : edges[p + 1]]) for p in range(parts) if edges[p] < edges[p + 1]]
    data = [to_binary(pa.table({"key": keys[own], "count": counts[own].astype(np.int64)})) for _, own in rows]
    return pa.table({
        "block": pa.array([block] * len(rows), pa.int64()), "kind": pa.array([kind] * len(rows), pa.int32()),
        "part": pa.array([within * parts + p for p, _ in rows], pa.int32()), "data": pa.array(data, pa.binary()),
    })


def answered(answers: pa.Table, kind: int, keys: np.ndarray, parts: int, shift: int = 0, step: int = 0) -> np.ndarray:
    """Values for sorted distinct ``keys``, from the answers to what ``sent`` carried."""
    own = sorted((a["part"], i) for i, a in enumerate(answers.select(["kind", "part"]).to_pylist()) if a["kind"] == kind)
    out = np.zeros(len(keys))
    if own:
        data = answers.column("data")
        order = np.argsort(part_of(keys, parts, shift, step), kind="stable")
        out[order] = np.concatenate([from_binary(data[i]).column("value").to_numpy() for _, i in own])
    return out


class Levels:
    """A family of sorted key arrays with counts, each about twice as large as the next.

    A new array is merged into the last level while that is not clearly larger, so each key
    is merged a logarithmic number of times however many arrays arrive.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        while self.levels and len(self.levels[-1][0]) < 2 * len(keys):
            more, n = self.levels.pop()
            keys, counts = distinct(np.concatenate((more, keys)), np.concatenate((n, counts)))
        self.levels.append((keys, counts))

    def scan(self, keys: np.ndarray) -> np.ndarray:
        """Sum of each key's counts over all levels."""
        total = np.zeros(len(keys), np.int64)
        for known, counts in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            total += np.where(known[at] == keys, counts[at], 0) if len(known) else 0
        return total


def answer_rows(rows: pa.Table, values: Callable[[np.ndarray], np.ndarray]) -> pa.Table:
    """One answer for each row sent: ``values`` of its keys, in the same order."""
    data = [to_binary(pa.table({"value": values(from_binary(x).column("key").to_numpy())})) for x in rows.column("data")]
    return pa.table({k: rows.column(k) for k in ("block", "kind", "part")} | {"data": pa.array(data, pa.binary())}).cast(
        pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("part", pa.int32()), ("data", pa.binary())]))


def merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys of all rows made by ``sent``, and their counts."""
    levels = Levels()
    for data in rows.column("data"):
        batch = from_binary(data)
        levels.add(batch.column("key").to_numpy(), batch.column("count").to_numpy())
    return distinct(np.concatenate([k for k, _ in levels.levels]), np.concatenate([n for _, n in levels.levels]))


def routed(rows: DataFrame, parts: int, steps: int, shifts: Mapping[int, int] = MappingProxyType({}), step: int = 1) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The rows that arrive at the last parts, and a function that takes the answers to them back
    to the senders of ``rows``.

    A bunch has as many senders as there are parts in a step, so a wide part merges about as many
    keys as one sender has. ``shifts`` holds the ``shift`` of those kinds that have one.
    """
    if step == steps:
        return rows, lambda answers: answers
    spark, path = rows.sparkSession, f"{shared_root(rows.sparkSession)}/routed-{uuid.uuid4().hex}"
    rows.write.option("compression", "none").parquet(path)
    bunch = F.pmod(F.xxhash64("block"), F.lit(BLOCKS_PER_PART * parts ** (steps - step)))
    own = spark.read.schema(ANSWERS).parquet(path).withColumn("bunch", bunch).groupBy("bunch", "kind", "part")

    def forward(group: pa.Table) -> pa.Table:
        release()
        bunch, kind, part = (group.column(c)[0].as_py() for c in ("bunch", "kind", "part"))
        return sent(bunch, kind, *merged(group), parts, shifts.get(kind, 0), step, part)

    def respond(group: pa.Table, answers: pa.Table) -> pa.Table:
        release()
        kind, keys = group.column("kind")[0].as_py(), merged(group)[0]
        values = answered(answers, kind, keys, parts, shifts.get(kind, 0), step)
        return answer_rows(group, lambda asked: values[np.searchsorted(keys, asked)])

    arrived, back = routed(own.applyInArrow(forward, ANSWERS), parts, steps, shifts, step + 1)

    def returned(answers: DataFrame) -> DataFrame:
        replies = back(answers).withColumn("wide", F.floor(F.col("part") / parts).cast("int"))
        return own.cogroup(replies.groupBy("block", "kind", "wide")).applyInArrow(respond, ANSWERS)

    return arrived, returned


def corpus_counts(rows: DataFrame, parts: int, steps: int) -> DataFrame:
    """Answer rows made by ``sent`` with the number of times each key occurs in all blocks."""

    def run(group: pa.Table) -> pa.Table:
        release()
        levels = Levels()
        for data in group.column("data"):
            batch = from_binary(data)
            levels.add(batch.column("key").to_numpy(), batch.column("count").to_numpy())
        return answer_rows(group, levels.scan)

    arrived, back = routed(rows, parts, steps)
    return back(arrived.groupBy("kind", "part").applyInArrow(run, ANSWERS))


def send(blocks: DataFrame, rows_of: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
    """What ``rows_of(block, documents)`` sends, for each block."""

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                one = pa.Table.from_batches([batch.slice(i, 1)])
                yield from rows_of(one.column("block")[0].as_py(), payload(one)).to_batches()

    return blocks.mapInArrow(run, ANSWERS)


def with_answers(blocks: DataFrame, answers: DataFrame, run: Callable[[int, pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """Apply ``run(block, documents, answers)`` to each block and what was answered to it."""

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        return run(left.column("block")[0].as_py(), payload(left), right)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(pair, schema)
