"""Groups of near copies: documents whose word shingles overlap by a given share at least.

Candidates come from chosen paths. Every set of shingles has a signature of minimum hashes.
From the root of each of some trees a document follows one randomly chosen signature
token per node, and a second one in a share of nodes that makes up for what a pair at the
threshold loses by differing tokens. Documents that meet in a node at full depth are candidates.
All trees read one signature, so a pair that shares few of its tokens can miss them all. ``plan``
counts that in and takes as many trees as a pair at the threshold needs to be missed at most
once in 50,000.

Documents that share nodes, directly or through others, form a candidate group, and each
group is compared exhaustively on the full sets: every member with all members it isn't yet
linked with. Groups larger than ``GROUP`` are compared in blocks by several tasks. Identical
sets count as one throughout, and tasks return the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import blocks as B
from tripline.llm import tokens
from tripline.operators import graph
from tripline.sources.tables import ensure_checkpoint_dir

#: Share of pairs at the threshold that may be missed.
MISSED = 1 / 50_000
#: Signature sizes to choose from, the greatest depth, and the most nodes a document may reach.
SIGNATURES, DEPTH, NODES = (128, 256, 512), 6, 512
#: Signature tokens that weigh as much as one more node of a document, which is stored and shuffled.
NODE_WEIGHT = 20
GROUP = 2000
SLICE = 1 << 20
_SEEDS = np.random.default_rng(5).integers(1, 1 << 32, max(SIGNATURES), dtype=np.uint32) | np.uint32(1)
FOUND = "block long, row int, doc_id long, n_shingles long, print long, nodes array<long>"


def shingles(raw: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each document, and where they begin (one more at the end).

    A document with fewer words than ``size`` has its whole sequence as one shingle; one
    without words has none.
    """
    word, begin = tokens.words(raw, offsets)
    count = np.diff(begin)
    value = np.zeros(len(word), np.uint64)
    doc = np.repeat(np.arange(len(count)), count)
    left = begin[1:][doc] - np.arange(len(word))
    for i in range(size):
        inside = np.flatnonzero(left > i)
        value[inside] += tokens.mixed(word[inside + i] ^ np.uint64(i << 56))
    value = tokens.mixed(value)
    keep = (left >= size) | ((count[doc] < size) & (left == count[doc]))
    value, doc = value[keep], doc[keep]
    order = np.lexsort((value, doc))
    value, doc = value[order], doc[order]
    first = np.ones(len(value), bool)
    first[1:] = (value[1:] != value[:-1]) | (doc[1:] != doc[:-1])
    return value[first], np.concatenate(([0], np.cumsum(np.bincount(doc[first], minlength=len(count)))))


def missed(percent: int, size: int, trees: int, depth: int) -> float:
    """Share of the pairs with this overlap that meet in no tree, over all signatures of ``size`` tokens."""
    share, second = percent / 100, min(1.0, 100 / percent - 1)
    equal = np.arange(size + 1)
    chance = np.array([math.comb(size, k) * share**k * (1 - share) ** (size - k) for k in range(size + 1)])
    one, both, meets = equal / size, equal * (equal - 1) / (size * (size - 1)), np.ones(size + 1)
    for _ in range(depth):
        meets = (1 - second) * one * meets + second * (2 * one * meets - both * meets**2)
    return float(chance @ (1 - meets) ** trees)


def plan(percent: int) -> tuple[int, int, int]:
    """Signature size, trees and depth that miss at most ``MISSED`` of the pairs at the threshold."""
    for depth in range(DEPTH, 0, -1):
        per_tree, fits = min(2.0, 100 / percent) ** depth, []
        for size in SIGNATURES:
            trees = next((t for t in range(1, int(NODES / per_tree) + 1) if missed(percent, size, t, depth) <= MISSED), None)
            if trees:
                fits.append((size + NODE_WEIGHT * trees * per_tree, size, trees))
        if fits:
            return *min(fits)[1:], depth
    raise ValueError(f"an overlap of {percent} % is too low to find")


def signatures(value: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """``size`` minimum hashes of each set that isn't empty, one row each."""
    low = (value >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begin) - 1, size), np.uint32)
    for i, seed in enumerate(_SEEDS[:size]):
        mixed = (low ^ (low >> np.uint32(15))) * seed
        mixed = (mixed ^ (mixed >> np.uint32(13))) * np.uint32(0x85EBCA6B)
        out[:, i] = np.minimum.reduceat(mixed, begin[:-1])
    return out


def paths(signature: np.ndarray, second: float, trees: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (set, node) of the nodes each set reaches at full depth."""
    n, size = signature.shape
    own, node = np.tile(np.arange(n), trees), np.repeat(tokens.mixed(np.arange(1, trees + 1).astype(np.uint64) * B.MIX), n)
    for _ in range(depth):
        pick = tokens.mixed(node + np.uint64(1))
        fork = np.flatnonzero((pick >> np.uint64(40)).astype(np.float64) < second * 2**24)
        own, node = np.concatenate((own, own[fork])), np.concatenate((node, node[fork]))
        one = (pick & np.uint64(0xFFFF)).astype(np.int64) % size
        two = (one[fork] + 1 + ((pick[fork] >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64) % (size - 1)) % size
        token = np.concatenate((one, two))
        node = tokens.mixed(node ^ (signature[own, token].astype(np.uint64) | (token.astype(np.uint64) << np.uint64(32))) * B.MIX)
    return own, node


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over the sets whose overlap reaches ``percent`` of their union."""
    size = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    begin = np.concatenate(([0], np.cumsum(size)[:-1]))
    root, links = np.arange(len(sets)), []
    mark = np.zeros(flat.max() + 1, np.int64)
    for i in range(len(sets) - 1):
        open_to = (root != root[i]) & (np.arange(len(sets)) > i) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i]))
        if not open_to.any():
            continue
        own = flat[begin[i] : begin[i] + size[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[flat], begin)
        mark[own] = 0
        for j in np.flatnonzero(open_to & (100 * shared >= percent * (size + size[i] - shared))).tolist():
            if root[j] != root[i]:
                root[root == root[j]] = root[i]
                links.append((i, j))
    return links


def groups(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """The documents as blocks, and per document: block, row, doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id among the documents reachable by links, NULL only if
    none of them has one; ``kept`` marks one row of each component. Documents without words are
    linked with nothing. Of rows with equal doc_id in a component just one is kept.
    """
    packed = B.pack(spark, docs)
    second = max(0.0, 100 / percent - 1)
    size, trees, depth = plan(percent)

    def sets_of(table):
        raw, offsets = B.text_bytes(table.column("text"))
        for low, high in B.slices(offsets, SLICE):
            yield low, *shingles(raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], words)

    def sign(block, table):
        ids, parts = table.column("doc_id").combine_chunks(), []
        for low, value, begin in sets_of(table):
            count = np.diff(begin)
            some = np.flatnonzero(count)
            prints, nodes, at = np.zeros(len(count), np.int64), np.zeros(0, np.int64), np.zeros(len(count) + 1, np.int32)
            if len(some):
                starts = begin[:-1][some]
                prints[some] = tokens.mixed(np.add.reduceat(tokens.mixed(value), starts)).view(np.int64)
                own, node = paths(signatures(value, np.append(starts, len(value)), size), second, trees, depth)
                order = np.argsort(own, kind="stable")
                nodes = node[order].view(np.int64)
                per = np.zeros(len(count), np.int64)
                per[some] = np.bincount(own, minlength=len(some))
                at[1:] = np.cumsum(per)
            parts.append(pa.table({
                "block": np.full(len(count), block), "row": (low + np.arange(len(count))).astype(np.int32), "doc_id": ids.slice(low, len(count)),
                "n_shingles": count, "print": pa.array(prints, mask=count == 0), "nodes": pa.ListArray.from_arrays(at, nodes)}))
        return pa.concat_tables(parts)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                one = pa.Table.from_batches([batch.slice(i, 1)])
                yield from sign(one.column("block")[0].as_py(), B.payload(one)).to_batches()

    path = f"{B.shared_root(spark)}/signatures-{uuid.uuid4().hex}"
    packed.mapInArrow(run, FOUND).write.parquet(path)
    found = spark.read.schema(FOUND).parquet(path)

    # few pairs meet, and they are read several times below
    ensure_checkpoint_dir(spark)
    reached = found.where("print is not null").select("print", F.explode("nodes").alias("node"))
    hubs = reached.groupBy("node").agg(F.min("print").alias("hub"), F.max("print").alias("other")).where("hub < other").drop("other")
    met = reached.join(hubs, "node").where("print != hub").select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct().checkpoint()
    places = found.where("print is not null").groupBy("print").agg(F.min(F.struct("block", "row")).alias("at"))
    vertices = met.select(F.col("a").alias("v")).union(met.select("b")).distinct()
    candidates = graph.connected_components(vertices, met)
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / F.lit(GROUP)).cast("int").alias("cuts"))
    members = (candidates.join(sizes, "component").join(places.withColumnRenamed("print", "v"), "v")
               .select("at.block", "at.row", F.col("v").alias("print"), F.col("component").alias("candidate"), "cuts"))

    def full_sets(_, table, wanted):
        if not wanted.num_rows:
            return wanted.select(["print", "candidate", "cuts"]).append_column("shingles", pa.array([], pa.binary()))
        rows = np.sort(wanted.column("row").to_numpy())
        wanted = wanted.sort_by("row")
        texts = table.column("text").take(pa.array(rows))
        sets = [value[a:b].tobytes() for _, value, begin in sets_of(pa.table({"text": texts})) for a, b in zip(begin[:-1], begin[1:], strict=True)]
        return wanted.select(["print", "candidate", "cuts"]).append_column("shingles", pa.array(sets, pa.binary()))

    full = B.with_answers(packed, members, full_sets, "print long, candidate long, cuts int, shingles binary")
    cut = F.pmod(F.xxhash64("print"), F.col("cuts")).cast("int")
    spread = full.withColumn("cut", cut).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).select(
        "candidate", F.least("cut", "with").alias("one"), F.greatest("cut", "with").alias("two"), "print", "shingles")

    def compare(group):
        prints = group.column("print").to_pylist()
        links = linked([np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("shingles")], percent)
        return pa.table({"a": pa.array([prints[i] for i, _ in links], pa.int64()), "b": pa.array([prints[j] for _, j in links], pa.int64())})

    links = spread.groupBy("candidate", "one", "two").applyInArrow(compare, "a long, b long")
    tied = graph.connected_components(vertices, links)
    named = found.drop("nodes").join(tied.withColumnRenamed("v", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = named.where("component is not null").groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "block", "row")).alias("first"))
    result = named.join(first, "component", "left").select(
        "block", "row", "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce((F.col("first.block") == F.col("block")) & (F.col("first.row") == F.col("row")), F.lit(True)).alias("kept"))
    return packed, result


def copy_report(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, and kept where that is its own doc_id.

    Of copies that all lack a doc_id, one is kept.
    """
    found = groups(spark, docs.select("doc_id", "text"), words, percent)[1]
    return found.select("doc_id", "n_shingles", "component_id", F.expr("if(component_id is null, kept, doc_id <=> component_id)").alias("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every component left; all columns stay."""
    packed, found = groups(spark, docs, words, percent)

    def keep(_, table, rows):
        return table.take(rows.column("row").combine_chunks().cast(pa.int64()).sort())

    return B.with_answers(packed, found.where("kept").select("block", "row"), keep, docs.schema)
