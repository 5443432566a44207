"""Phrases whose words occur together more often than apart, counted over a dictionary of chunks.

Texts are parsed into chunks that begin wherever two successive words have a certain hash, so equal
passages fall into equal chunks in whatever document they stand. A chunk reaches into the next one
by as many words as a phrase can still need, and a phrase belongs to the chunk that its first word
belongs to: phrases across a border are counted, and counted once. Distinct chunks with their
frequencies are the dictionary, and phrases are counted within distinct chunks only.

Counted phrases travel packed. Each task folds what it holds and sends sorted, compressed lists to
cells, chosen by a hash of the whole phrase: neither a common word nor a common phrase can fill one.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.llm import blocks, tokens
from tripline.sources.tables import ensure_checkpoint_dir

#: One in so many word pairs begins a chunk.
CHUNK_WORDS = 32
#: Bytes of chunks whose phrases a task folds before it sends them, and of texts for each cell.
FOLD_BYTES = 8 << 20
CELL_BYTES = 12 << 20
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
GAP = BREAK.copy()
GAP[[9, 32]] = True
CODEC = "zstd"
#: Odd factors that tell a phrase's words apart by their place.
MIXERS = np.random.default_rng(3).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def chunks(docs: DataFrame, words: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """The dictionary: distinct chunks (lang, chunk, owned) and how often each occurs (copies).

    ``owned`` words begin phrases of this chunk; those behind them belong to the next.
    """

    def parse(batch):
        raw, offsets = blocks.text_bytes(batch.column("text"))
        raw = tokens.LOWER[raw]
        solid, starts = tokens.word_starts(raw, offsets, GAP)
        if not len(starts):
            return
        data, value = raw.tobytes(), tokens.hashes(raw, solid, starts)
        doc = np.searchsorted(offsets, starts, "right") - 1
        first = np.append(True, doc[1:] != doc[:-1])
        begins = np.flatnonzero(first | (tokens.mixed(value + np.append(value[1:], value[-1:]) * blocks.MIX) % np.uint64(CHUNK_WORDS) == 0))
        ends = np.append(begins[1:], len(starts))
        stop = np.append(np.flatnonzero(first)[1:], len(starts))[np.cumsum(first)[begins] - 1]
        # the text of a chunk ends where the first word that it doesn't reach begins
        reach = np.minimum(ends + words - 1, stop)
        edge = np.where(reach == stop, offsets[doc[begins] + 1], np.append(starts, len(raw))[reach])
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(pa.array(doc[begins])), pa.array([data[a:b] for a, b in zip(starts[begins].tolist(), edge.tolist(), strict=True)], pa.binary()).cast(pa.string()), pa.array(ends - begins)],
            ["lang", "chunk", "owned"])

    def run(batches):
        for batch in batches:
            _, sizes = blocks.text_bytes(batch.column("text"))
            for low, high in blocks.slices(sizes, blocks.BLOCK_BYTES // 4):
                yield from parse(batch.slice(low, high - low))

    parsed = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).mapInArrow(run, "lang string, chunk string, owned long")
    return parsed.groupBy("lang", "chunk", "owned").agg(F.count(F.lit(1)).alias("copies"))


def _fold(held: pa.Table, words: int, cells: int) -> pa.RecordBatch:
    """Phrases of up to ``words`` words in chunks of one language, counted and packed by cell.

    The phrase of no words stands for every word there is.
    """
    raw, offsets = blocks.text_bytes(held.column("chunk"))
    solid, starts = tokens.word_starts(raw, offsets, GAP)
    chunk = np.searchsorted(offsets, starts, "right") - 1
    place = np.arange(len(starts)) - np.searchsorted(starts, offsets)[chunk]
    piece = np.cumsum(BREAK[raw], dtype=np.int64)[starts]
    joined = np.append((chunk[1:] == chunk[:-1]) & (piece[1:] == piece[:-1]), False)
    coded = tokens.strings(raw, solid, starts).dictionary_encode()
    # words are numbered in alphabetical order, so phrases come sorted and pack well
    order = pc.sort_indices(coded.dictionary).to_numpy()
    known, word = coded.dictionary.take(pa.array(order)), np.argsort(order)[coded.indices.to_numpy()]
    value = np.zeros(len(order), np.uint64)
    value[word] = tokens.hashes(raw, solid, starts)

    copies = held.column("copies").to_numpy()[chunk]
    at = np.flatnonzero(place < held.column("owned").to_numpy()[chunk])
    phrases, counts, hashes = [pa.array([""], pa.large_string())], [copies[at].sum(keepdims=True)], [np.zeros(1, np.uint64)]
    number = np.zeros(len(at), np.int64)
    for size in range(words):
        # phrases of one more word: the number of the phrase so far, then that of the next word
        keys = number * len(order) + word[at + size]
        by = np.argsort(keys, kind="stable")
        new = np.append(True, np.diff(keys[by]) != 0)
        own = word[at[by[new]][:, None] + np.arange(size + 1)]
        phrases.append(pc.binary_join_element_wise(*[known.take(pa.array(w)) for w in own.T], pa.scalar(" ", pa.large_string())))
        counts.append(np.add.reduceat(copies[at[by]], np.flatnonzero(new)))
        hashes.append(tokens.mixed((value[own] * MIXERS[: size + 1]).sum(axis=1)))
        number[by] = np.cumsum(new)
        more = joined[at + size]
        at, number = at[more], number[more]
        if not len(at):
            break
    cell = (np.concatenate(hashes) % np.uint64(cells)).astype(np.int64)
    by = np.argsort(cell, kind="stable")
    edges = np.append(np.flatnonzero(np.append(True, np.diff(cell[by]) != 0)), len(by))
    lists = pa.ListArray.from_arrays(edges.astype(np.int32), pa.concat_arrays(phrases).take(pa.array(by)).cast(pa.string()))
    texts, counts = [x.as_buffer() for x in pc.binary_join(lists, "\n")], np.concatenate(counts)[by]
    return pa.RecordBatch.from_pydict({
        "lang": held.column("lang").slice(0, 1).combine_chunks().take(pa.array(np.zeros(len(texts), int))), "cell": cell[by[edges[:-1]]],
        "phrases": np.diff(edges), "size": [len(t) for t in texts],
        "texts": pa.array([pa.compress(t, CODEC, asbytes=True) for t in texts], pa.binary()),
        "counts": pa.array([pa.compress(counts[a:b].tobytes(), CODEC, asbytes=True) for a, b in pairwise(edges)], pa.binary())})


def _unpacked(row: dict) -> pa.Table:
    """Phrases and counts of a row made by ``_fold``."""
    raw = np.frombuffer(pa.decompress(row["texts"], row["size"], CODEC), np.uint8)
    ends = np.append(np.flatnonzero(raw == 10), len(raw)) - np.arange(row["phrases"])
    texts = pa.LargeStringArray.from_buffers(row["phrases"], pa.py_buffer(np.append(0, ends)), pa.py_buffer(raw[raw != 10]))
    return pa.table({"phrase": texts, "f": np.frombuffer(pa.decompress(row["counts"], 8 * row["phrases"], CODEC), np.int64)})


def phrase_counts(docs: DataFrame, words: int, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of up to ``words`` words that occur ``least`` times in a language: (lang, phrase, f).

    The empty phrase has the number of all words.
    """
    cells = -(-(docs.agg(F.sum(F.octet_length(text))).first()[0] or 1) // CELL_BYTES)

    def fold(batches):
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += batch.column("chunk").nbytes
            if held and (batch is None or size >= FOLD_BYTES):
                table = pa.Table.from_batches(held)
                for name in pc.unique(table.column("lang")):
                    yield _fold(table.filter(pc.equal(table.column("lang"), name)), words, cells)
                held, size = [], 0

    def add(group: pa.Table) -> pa.Table:
        blocks.release()
        parts = pa.concat_tables(_unpacked(row) for row in group.select(["phrases", "size", "texts", "counts"]).to_pylist()).combine_chunks()
        coded = parts.column("phrase").chunk(0).dictionary_encode()
        total = np.zeros(len(coded.dictionary), np.int64)
        np.add.at(total, coded.indices.to_numpy(), parts.column("f").to_numpy())
        kept = np.flatnonzero((total >= least) | pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False))
        lang = pa.array([group.column("lang")[0].as_py()] * len(kept), pa.string())
        return pa.table({"lang": lang, "phrase": coded.dictionary.take(pa.array(kept)).cast(pa.string()), "f": total[kept]})

    sent = chunks(docs, words, text, lang).mapInArrow(fold, "lang string, cell long, phrases long, size long, texts binary, counts binary")
    return sent.groupBy("lang", "cell").applyInArrow(add, "lang string, phrase string, f long")


def _parts(words: Column, sizes: Column) -> Column:
    """All runs of successive ``words`` that have one of the ``sizes``, as texts."""
    return F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))))


def collocations(spark: SparkSession, docs: DataFrame, words: int = 3, least: int = 10, percent: int = 50, text: str = "text", lang: str = "lang") -> DataFrame:
    """Phrases of 2 to ``words`` words with ``least`` occurrences: (lang, phrase, a, l, r, n, score).

    ``a`` counts the phrase, ``l`` and ``r`` the two parts that its weakest cut leaves, ``n`` all words
    of the language; ``score`` is floor(10^6 a^2 / (l r)), exactly. A phrase is left out where a
    longer one around it has ``percent`` of its occurrences. A-Z count as a-z, phrases don't cross
    punctuation or line ends, a NULL language is ``und`` and a NULL text has no words.
    """
    ensure_checkpoint_dir(spark)
    counts = phrase_counts(docs, words, least, text, lang).checkpoint()
    split = F.split("phrase", " ")
    found = counts.where(F.col("phrase").contains(" ")).select("lang", "phrase", F.col("f").alias("a"), split.alias("words"))

    longer = found.where(F.size("words") > 2).select("lang", "a", F.explode(_parts(F.col("words"), F.sequence(F.lit(2), F.size("words") - 1))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = found.join(around, ["lang", "phrase"], "left").where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a")))

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = kept.select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    # a is at most l and r, so the quotient fits a long; the products may need 38 digits
    wide = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    scored = cuts.withColumns({"square": F.lit(1_000_000).cast("decimal(7,0)") * (wide["a"] * wide["a"]).cast("decimal(31,0)"), "apart": wide["l"] * wide["r"]})
    scored = scored.withColumn("score", F.expr("square div apart"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return weakest.join(totals, "lang").select("lang", "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(spark: SparkSession, docs: DataFrame, top: int, **options) -> DataFrame:
    """The ``top`` collocations of each language by score, then occurrences, then phrase, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(spark, docs, **options).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
