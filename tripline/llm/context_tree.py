"""Language-model scores by context-tree weighting, beside a word-frequency score.

Texts are read as bytes with A-Z in lower case, each closed by an end byte. A byte is eight
binary choices, and every choice has a tree over the bytes before it, up to ``DEPTH`` of them.
Each node holds how often the corpus chose 0 and 1 there and so a Krichevsky-Trofimov
estimate. The weight of a node against all deeper ones comes from how well either explains
the corpus, so estimates of all depths are mixed. Where the corpus never saw a longer
context, the longest one it saw decides. The probabilities of the 256 next bytes sum to 1.

Counts come from all training documents. The tree is cut by the two nearest context bytes
into parts that no task or broadcast holds together; only the two upper levels (at most
65,536 byte pairs) are gathered. A block's distinct strings of ``DEPTH`` + 1 bytes travel to
their part and return with the logarithm of the last byte's probability.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm import blocks as B
from tripline.llm import tokens

DEPTH = 5
BITS = 8 * (DEPTH + 1)
EDGE = 0xFF  # never part of a UTF-8 text: stands before its first byte and after its last
SLICE = 1 << 21
GRAM, WORD = 0, 1
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double, n_bytes long, bits_per_byte double")


def grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end: the bytes before it, nearest highest, then itself; and its document."""
    size = np.diff(offsets)
    padded = np.full(len(raw) + len(size) * (DEPTH + 1), EDGE, np.uint8)
    doc = np.repeat(np.arange(len(size)), size)
    padded[np.arange(len(raw)) + doc * (DEPTH + 1) + DEPTH] = tokens.LOWER[raw]
    ends = np.concatenate((doc, np.arange(len(size))))
    at = np.concatenate((np.arange(len(raw)) + doc * (DEPTH + 1), offsets[1:] + np.arange(len(size)) * (DEPTH + 1))) + DEPTH
    key = np.zeros(len(at), np.uint64)
    for back in (*range(1, DEPTH + 1), 0):
        key = (key << np.uint64(8)) | padded[at - back]
    return key, ends


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0, by Stirling's series from x + 6 on."""
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(
        x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def log_block(n: np.ndarray) -> np.ndarray:
    """Logarithm of the Krichevsky-Trofimov probability of n[0] zeros and n[1] ones."""
    return log_gamma(n[0] + 0.5) + log_gamma(n[1] + 0.5) - log_gamma(n[0] + n[1] + 1.0) - np.log(np.pi)


def nodes(keys: np.ndarray, counts: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted (context, higher bits) before choice ``bit`` and how often 0 and 1 followed."""
    own = keys >> np.uint64(8 - bit)
    first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
    one = (keys >> np.uint64(7 - bit)) & np.uint64(1) == 1
    return own[first], np.array([np.add.reduceat(np.where(one == v, counts, 0), first) for v in (False, True)], np.float64)


def parent(node: np.ndarray, bit: int) -> np.ndarray:
    """The node of the same choice with the farthest context byte left out."""
    return ((node >> np.uint64(bit + 8)) << np.uint64(bit)) | (node & np.uint64((1 << bit) - 1))


def subtree(keys: np.ndarray, counts: np.ndarray, least: int, below: dict | None = None, depth: int = DEPTH) -> dict:
    """By (depth, bit): nodes, probability of a 1, weight and weighted evidence, from the deepest up.

    ``keys`` hold ``depth`` context bytes. ``below`` gives the evidence under the deepest
    nodes, by bit, where the tree goes on elsewhere.
    """
    tree: dict = {}
    for d in range(depth, least - 1, -1):
        for bit in range(8):
            node, n = nodes(keys, counts, bit)
            evidence = log_block(n)
            weight, weighted = np.ones(len(node)), evidence
            deeper = below[bit] if below is not None and d == depth else None
            if d < depth:
                child, _, _, value = tree[d + 1, bit]
                deeper = np.bincount(np.searchsorted(node, parent(child, bit)), value, len(node))
            elif deeper is not None:
                deeper = np.array([deeper[int(x)] for x in node])
            if deeper is not None:
                weighted = np.logaddexp(evidence, deeper) - np.log(2)
                weight = np.exp(evidence - np.log(2) - weighted)
            tree[d, bit] = node, (n[1] + 0.5) / (n[0] + n[1] + 1), weight, weighted
        if d > least:
            keys, counts = B.distinct(((keys >> np.uint64(16)) << np.uint64(8)) | (keys & np.uint64(255)), counts)
    return tree


def log_probability(tree: dict, keys: np.ndarray) -> np.ndarray:
    """log10 of the probability of each key's last byte after its context."""
    total = np.zeros(len(keys))
    for bit in range(8):
        one, known = np.full(len(keys), 0.5), np.zeros(len(keys), bool)
        for d in range(DEPTH, -1, -1):
            node, p, weight, _ = tree[d, bit]
            if not len(node):
                continue
            context = keys >> np.uint64(8 * (DEPTH - d) + 8)
            own = (context << np.uint64(bit)) | ((keys & np.uint64(255)) >> np.uint64(8 - bit))
            at = np.minimum(np.searchsorted(node, own), len(node) - 1)
            here = node[at] == own
            one = np.where(here, np.where(known, weight[at] * p[at] + (1 - weight[at]) * one, p[at]), one)
            known |= here
        total += np.log10(np.where((keys >> np.uint64(7 - bit)) & np.uint64(1) == 1, one, 1 - one))
    return total


def score_texts(spark: SparkSession, docs: DataFrame, held_out) -> DataFrame:
    """Scores of every text in ``docs`` (doc_id, text), learnt from the rows where ``held_out`` is false.

    ``score`` is the log10 probability of the text's bytes and its end. ``base_score`` sums
    log10((c + 0.1) / (N + 0.1 * (V + 1))) over its words and one end: c is the token's count,
    N the number and V the number of different tokens in the training texts. ``n_known``
    counts tokens with c > 0. A NULL text is an empty one: it has just its end.
    """
    packed = B.pack(spark, docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))
    parts, steps = B.parts_for(packed)

    def block_keys(table):
        """Sorted distinct grams and words of a block with their training counts."""
        raw, offsets = B.text_bytes(table.column("text"))
        train = ~table.column("held_out").to_numpy()
        found = {GRAM: [], WORD: []}
        for low, high in B.slices(offsets, SLICE):
            own = raw[offsets[low] : offsets[high]]
            key, doc = grams(own, offsets[low : high + 1] - offsets[low])
            word, at = tokens.words(own, offsets[low : high + 1] - offsets[low])
            for kind, keys, learnt in ((GRAM, key, train[low:high][doc]), (WORD, word, np.repeat(train[low:high], np.diff(at)))):
                # training rows count; the others are only asked about
                seen = B.distinct(keys[learnt])
                asked = B.distinct(keys[~learnt])[0]
                found[kind].append((np.concatenate((seen[0], asked)), np.concatenate((seen[1], np.zeros(len(asked), np.int64)))))
        return {k: B.distinct(*(np.concatenate(x) for x in zip(*v, strict=True))) for k, v in found.items()} if len(table) else {}

    def rows(block, table):
        own = block_keys(table)
        return pa.concat_tables([B.sent(block, GRAM, *own[GRAM], parts, BITS - 16), B.sent(block, WORD, *own[WORD], parts)])

    path = f"{B.shared_root(spark)}/keys-{uuid.uuid4().hex}"
    arrived, back = B.routed(B.send(packed, rows), parts, steps, {GRAM: BITS - 16})
    arrived.write.option("compression", "none").parquet(path)
    keys_sent = spark.read.schema(B.ANSWERS).parquet(path)

    def summary(group):
        """Of grams: counts of byte pairs, and evidence of the subtrees under each nearest byte. Of words: totals."""
        kind = group.column("kind")[0].as_py()
        keys, counts = B.merged(group)
        keys, counts = keys[counts > 0], counts[counts > 0]
        if kind == WORD:
            out = [("words", 0, 0, float(len(keys))), ("tokens", 0, 0, float(counts.sum()))]
        elif not len(keys):
            out = []
        else:
            pair, n = B.distinct(((keys >> np.uint64(BITS - 8)) << np.uint64(8)) | (keys & np.uint64(255)), counts)
            out = [("pair", 0, int(k), float(c)) for k, c in zip(pair, n, strict=True)]
            tree = subtree(keys, counts, 2)
            for bit in range(8):
                child, _, _, value = tree[2, bit]
                up, at = np.unique(parent(child, bit), return_inverse=True)
                out += [("below", bit, int(k), float(v)) for k, v in zip(up, np.bincount(at, value), strict=True)]
        return pa.Table.from_pylist([dict(zip(("what", "bit", "node", "value"), x, strict=True)) for x in out], pa.schema(
            [("what", pa.string()), ("bit", pa.int32()), ("node", pa.int64()), ("value", pa.float64())]))

    top = keys_sent.groupBy("kind", "part").applyInArrow(summary, "what string, bit int, node long, value double")
    total = {(r.what, r.bit, r.node): r.value for r in top.groupBy("what", "bit", "node").agg(F.sum("value").alias("value")).collect()}
    learnt = int(docs.where(~F.coalesce(held_out, F.lit(False))).count())
    n_train = int(total.get(("tokens", 0, 0), 0)) + learnt
    spread = n_train + 0.1 * (int(total.get(("words", 0, 0), 0)) + (learnt > 0) + 1)
    pairs = sorted((k[2], int(v)) for k, v in total.items() if k[0] == "pair")
    below = {bit: {k[2]: v for k, v in total.items() if k[:2] == ("below", bit)} for bit in range(8)}
    upper = {(d, bit): (np.zeros(0, np.uint64),) * 4 for d in (0, 1) for bit in range(8)}
    if pairs:
        upper = subtree(np.array([k for k, _ in pairs], np.uint64), np.array([n for _, n in pairs]), 0, below, 1)

    def answer(group):
        keys, counts = B.merged(group)
        if group.column("kind")[0].as_py() == WORD:
            values = counts.astype(np.float64)
        else:
            known = counts > 0
            tree = subtree(keys[known], counts[known], 2) if known.any() else {(d, b): (np.zeros(0, np.uint64),) * 4 for d in range(2, DEPTH + 1) for b in range(8)}
            # single precision halves what travels back; sums stay right to six digits
            values = log_probability(tree | upper, keys).astype(np.float32)
        return B.answer_rows(group, lambda own: values[np.searchsorted(keys, own)])

    def scored(_, table, answers):
        raw, offsets = B.text_bytes(table.column("text"))
        own = block_keys(table)
        value = {GRAM: B.answered(answers, GRAM, own[GRAM][0], parts, BITS - 16), WORD: B.answered(answers, WORD, own[WORD][0], parts)}
        columns = []
        for low, high in B.slices(offsets, SLICE):
            text, at = raw[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
            key, doc = grams(text, at)
            score = np.bincount(doc, value[GRAM][np.searchsorted(own[GRAM][0], key)], high - low)
            word, begin = tokens.words(text, at)
            count = value[WORD][np.searchsorted(own[WORD][0], word)] if len(word) else np.zeros(0)
            of = np.repeat(np.arange(high - low), np.diff(begin))
            base = np.bincount(of, np.log10((count + 0.1) / spread), high - low) + np.log10((learnt + 0.1) / spread)
            known = np.bincount(of, count > 0, high - low).astype(np.int64) + (learnt > 0)
            columns.append((np.diff(begin) + 1, known, base, score, np.diff(at), -score / np.log10(2) / (np.diff(at) + 1)))
        n_tokens, known, base, score, size, rate = (np.concatenate(c) for c in zip(*columns, strict=True))
        return pa.table({
            "doc_id": table.column("doc_id"), "held_out": table.column("held_out"), "n_tokens": n_tokens, "n_known": known,
            "train_tokens": np.full(len(score), n_train), "base_score": base, "score": score, "n_bytes": size, "bits_per_byte": rate})

    answers = keys_sent.groupBy("kind", "part").applyInArrow(answer, B.ANSWERS)
    return B.with_answers(packed, back(answers), scored, SCORES)
