"""Ranked search for many queries over all documents, one term at a time with few accumulators.

Documents are stored once as their counts of the queries' terms. A task then takes some of these
documents and goes through each query's terms from the rarest to the most common. Every document
met gets an accumulator, until what the remaining terms can add at most falls short of the k-th
partial score. From then on no accumulator is made, and those that exist are updated to their
exact scores. The best k of every task are merged into the best k of all.

A term is a run of letters, digits and characters beyond ASCII; A-Z count as a-z. Scores are whole
numbers, so they are the same on every machine and equal scores are real ties.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tripline.llm import blocks, tokens
from tripline.sources.tables import shared_root

#: Bytes of query texts that are answered in one pass over the documents.
QUERY_BYTES = 4 << 20
#: Term counts that a task ranks at a time.
POSTINGS = 4 << 20
NO_TERM = np.ones(256, bool)
NO_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(texts: pa.Array | pa.ChunkedArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts in order, and where each text's terms begin (one more at the end)."""
    raw, offsets = blocks.text_bytes(texts)
    solid, starts = tokens.word_starts(raw, offsets, NO_TERM)
    return tokens.strings(tokens.LOWER[raw], solid, starts).dictionary_encode(), np.searchsorted(starts, offsets)


def term_counts(docs: DataFrame, vocabulary: pa.Array, doc_id: str, text: str) -> DataFrame:
    """Each document as its number of terms ``n`` and its counts of terms from ``vocabulary``."""
    size = len(vocabulary)

    def run(batches):
        for batch in batches:
            _, offsets = blocks.text_bytes(batch.column("text"))
            for low, high in blocks.slices(offsets, blocks.BLOCK_BYTES // 2):
                found, begins = terms(batch.column("text").slice(low, high - low))
                known = pc.fill_null(pc.index_in(found.dictionary, vocabulary), -1).to_numpy(zero_copy_only=False)
                term = known[found.indices.to_numpy()].astype(np.int64) if len(found) else np.zeros(0, np.int64)
                doc = np.repeat(np.arange(high - low), np.diff(begins))
                keys, counts = blocks.distinct((doc * size + term)[term >= 0])
                ends = np.searchsorted(keys, np.arange(high - low + 1) * size).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(low, high - low), "n": np.diff(begins),
                    "term": pa.ListArray.from_arrays(ends, pa.array((keys % max(size, 1)).astype(np.int32))),
                    "tf": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))})

    kind = docs.select(F.col(doc_id).alias("doc_id")).schema["doc_id"].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, n long, term array<int>, tf array<long>")


def best(impacts: list[tuple[np.ndarray, np.ndarray]], docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that can be among the best ``k``, and their exact scores.

    ``impacts`` has the documents and what they gain for each term, in the order to go through.
    """
    scores, growing = np.zeros(docs, np.int64), True
    ahead = np.cumsum([int(gain.max()) for _, gain in impacts][::-1])[::-1].tolist() + [0]
    for (doc, gain), rest in zip(impacts, ahead[1:], strict=False):
        if not growing:
            held = scores[doc] > 0
            doc, gain = doc[held], gain[held]
        scores[doc] += gain
        if growing and np.count_nonzero(scores) >= k:
            growing = rest >= np.partition(scores, docs - k)[docs - k]
    found = np.flatnonzero(scores)
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], len(found) - k)[len(found) - k]]
    return found, scores[found]


def _rank(index: DataFrame, queries: list[tuple[object, np.ndarray]], weights: np.ndarray, rarest: np.ndarray, n_docs: int, n_terms: int, k: int, schema: StructType) -> DataFrame:
    """The best ``k`` documents that each task finds for each query."""

    def rank(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        term, tf = (np.concatenate([c.flatten().to_numpy() for c in table.column(x).chunks]) for x in ("term", "tf"))
        sizes = np.concatenate([c.value_lengths().to_numpy() for c in table.column("term").chunks])
        doc = np.repeat(np.arange(len(table)), sizes)
        length = 50 + 50 * table.column("n").to_numpy() * n_docs // n_terms
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[doc]))
        order = np.argsort(term, kind="stable")
        edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
        ids, place = table.column("doc_id"), pc.rank(table.column("doc_id"), sort_keys="ascending", null_placement="at_end").to_numpy()
        out = []
        for query, wanted in queries:
            own = [order[edges[t] : edges[t + 1]] for t in wanted[np.argsort(rarest[wanted], kind="stable")] if edges[t] < edges[t + 1]]
            if own:
                found, scores = best([(doc[o], gain[o]) for o in own], len(table), k)
                top = np.lexsort((place[found], -scores))[:k]
                out.append((np.full(len(top), query), found[top], scores[top]))
        query, found, scores = (np.concatenate(x) if out else np.zeros(0, np.int64) for x in (zip(*out, strict=True) if out else [()] * 3))
        return pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(found)).combine_chunks(), pa.array(scores)], ["query", "doc_id", "score"])

    def run(batches):
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += len(batch.column("term").flatten()) + batch.num_rows
            if postings >= POSTINGS:
                yield rank(held)
                held, postings = [], 0
        if postings:
            yield rank(held)

    return index.mapInArrow(run, schema)


def search(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int, query_id: str = "item_id", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: (query_id, rank, doc_id, score).

    With N documents that hold a term, L terms in all and df documents that hold a certain term,
    that term weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms that holds it
    tf times gains w * (10^9 tf div (1000 tf + 20 (50 + 50 n N div L))).

    Equal scores go by ascending document id, NULL last. Rows with equal query ids are one query,
    a term counts once in it, and queries or documents without terms match nothing. Queries are
    taken in groups of bounded size, each answered in one pass over the documents.
    """
    asked = queries.select(F.col(query_id).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    groups = -(-(asked.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 1) // QUERY_BYTES)
    kinds = [docs.select(F.col(doc_id).alias("doc_id")).schema["doc_id"], StructField("score", LongType())]
    found = []
    for group in range(groups):
        # No more than about QUERY_BYTES of queries, whatever the size of either table.
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toArrow()
        seen, begins = terms(rows.column("text"))
        wanted = defaultdict(set)
        for i, key in enumerate(rows.column("id").to_pylist()):
            wanted[key].update(seen.indices[begins[i] : begins[i + 1]].to_pylist())
        path = f"{shared_root(spark)}/term-counts-{uuid.uuid4().hex}"
        term_counts(docs, seen.dictionary, doc_id, text).write.parquet(path)
        index = spark.read.parquet(path)
        n_docs, n_terms = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(seen.dictionary), np.int64)
        for term, count in index.select(F.explode("term").alias("term")).groupBy("term").count().collect():
            df[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
        numbers = [(i, np.array(sorted(own), np.int64)) for i, own in enumerate(wanted.values())]
        ranked = _rank(index, numbers, weights, df, n_docs, max(n_terms, 1), k, StructType([StructField("query", LongType()), *kinds]))
        names = spark.createDataFrame([(i, key) for i, key in enumerate(wanted)], StructType([StructField("query", LongType()), StructField("id", asked.schema["id"].dataType)]))
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        top = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(top.join(names, "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
