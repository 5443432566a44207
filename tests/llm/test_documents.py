"""Text operators against brute force, library results and held-out accuracy.

All texts are made up for the tests. Every table holds odd rows too: NULL and empty texts,
repeated rows, a long text, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripline.llm import blocks, context_tree, near_copies, packing, personal_data, pieces, quality, repeats, token_counts

SPACE = "\x20\x09-\x0d"


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "en", 3) for i, t in rows], "doc_id long, text string, lang string, score int")


def _words(text):
    return re.findall(f"[^{SPACE}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = ["ab", "Ba", "c.", "été", "漢字", "dd", "xyx", "1,5", "the", "q\n", "r\t\ts"]
    passages = [" ".join(rng.choices(vocabulary, k=40)) for _ in range(12)]
    rows = [(i, " ".join(rng.choice(passages)[rng.randrange(20) :] for _ in range(rng.randrange(5)))) for i in range(200)]
    near = " ".join(f"w{i}" for i in range(200))
    rows += [(300 + i, near.replace(f"w{9 * i} ", "other ")) for i in range(8)]
    return [*rows, (400, None), (401, ""), (402, " \n"), (403, "one"), (404, "One two"), (405, "z" * 30_000), (406, "z" * 30_000), (None, "no id")]


def test_repeats_match_brute_force(spark, texts):
    length, rows = 40, [(i, t) for i, t in texts if i not in (405, 406)] + [(410, "a" * 90), (411, "é" * 30)]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[p : p + length] for _, b in data for p in range(len(b) - length + 1))
    want = {}
    for i, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for p in range(len(b) - length + 1):
            if seen[b[p : p + length]] > 1:
                gone[p : p + length] = True
        kept = bytes(c for c, g in zip(b, gone, strict=False) if not g)
        want[i] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()), hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_report(spark, _table(spark, rows), length).collect()}
    assert got == want and any(w[1] for w in want.values())


def test_repeated_words_match_brute_force(spark, texts):
    length, rows = 12, [*texts, (410, "  A b\n" * 9), (411, " \n lead"), (412, "x" * 500 + " " + "x" * 500)]
    data = [(i, re.findall(f"[^{SPACE}]+[{SPACE}]*", t or ""), t) for i, t in rows]
    runs = [[tuple(w.rstrip() for w in ws[p : p + length]) for p in range(len(ws) - length + 1)] for _, ws, _ in data]
    seen = Counter(r for own in runs for r in own)
    want = {}
    for (i, ws, t), own in zip(data, runs, strict=True):
        gone = {p + k for p, r in enumerate(own) if seen[r] > 1 for k in range(length)}
        blanks = re.match(f"[{SPACE}]*", t or "")[0]
        want[i] = t if t is None else blanks + "".join(w for k, w in enumerate(ws) if k not in gone)
    got = {r.doc_id: r.text for r in repeats.remove_repeats(spark, _table(spark, rows), length, words=True).collect()}
    assert got == want and sum(want[i] != t for i, t in rows) > 100


def test_keys_that_travel_in_steps_get_the_same_answers(spark, texts, monkeypatch):
    docs = _table(spark, texts)

    def results():
        scores = context_tree.score_texts(spark, docs, F.col("doc_id") % 10 == 0).select("doc_id", "n_known", "train_tokens", F.round("score", 2))
        return [Counter(map(tuple, df.collect())) for df in (repeats.repeat_report(spark, docs, 40), scores)]

    monkeypatch.setattr(blocks, "BLOCKS_PER_PART", 1)
    once = results()
    monkeypatch.setattr(blocks, "MOST_PARTS", 3)
    assert blocks.parts_for(docs)[1] > 1 and results() == once


def test_rows_a_block_sends_stay_bounded(spark):
    for n in (10_000, 1_000_000, 100_000_000):
        parts, steps = blocks.parts_for(spark.range(n))
        assert parts * steps <= 1500 and parts**steps * blocks.BLOCKS_PER_PART >= n


def test_corpus_loses_short_passages_of_over_50_words(spark):
    shared = [f"w{i}" for i in range(51)]
    rows = [(1, " ".join(["one", *shared, "end"])), (2, " ".join(["two", *shared, "stop"])), (3, " ".join(["x", *shared[:50]]))]
    kept = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, _table(spark, rows), "").collect()}
    assert kept == {1: "one end", 2: "two stop", 3: rows[2][1]}


def test_near_copies_match_brute_force(spark, texts):
    sets = {}
    for i, t in texts:
        w = _words(t)
        sets[i] = {tuple(w[j : j + 3]) for j in range(len(w) - 2)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    ids = sorted(i for i in sets if i is not None)
    for x, i in enumerate(ids):
        for j in ids[x + 1 :]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.copy_report(spark, _table(spark, texts), 3, 85).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_copies_without_an_id_join_their_group(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(30)) for c in "ab")
    rows = [(None, text), (7, text), (5, text), (9, text), (None, other), (None, other)]
    got = near_copies.copy_report(spark, _table(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, False), (0, 0, True), (0, 5, False), (5, 5, True), (7, 5, False), (9, 5, False)]


@pytest.mark.parametrize("percent", [80, 85])
def test_pairs_at_the_threshold_meet(percent):
    # pairs that share fewer signature tokens than usual are drawn more often and weigh less
    size, trees, depth = near_copies.plan(percent)
    rng, n, share, drawn = np.random.default_rng(1), 20_000, percent / 100, percent / 100 - 0.09
    one, other = rng.integers(0, 1 << 32, (2, n, size), dtype=np.uint32)
    same = rng.random((n, size)) < drawn
    equal = same.sum(axis=1)
    weight = (share / drawn) ** equal * ((1 - share) / (1 - drawn)) ** (size - equal)
    found = [near_copies.paths(s, 100 / percent - 1, trees, depth) for s in (one, np.where(same, one, other))]
    met = np.zeros(n, bool)
    met[found[0][0][np.isin(found[0][1], found[1][1])]] = True
    assert weight[~met].sum() / n < 1 / 25_000


def test_operators_on_an_empty_table(spark):
    none = _table(spark, [(1, "x")]).where("false")
    assert repeats.remove_repeats(spark, none).count() == 0
    assert near_copies.drop_near_copies(spark, none).count() == 0
    assert context_tree.score_texts(spark, none, F.lit(False)).count() == 0
    assert quality.keep_good(none, quality.fit(np.zeros((0, 12)), np.zeros(0))).count() == 0
    assert personal_data.mask(none).count() == 0


def test_filters_keep_rows_and_columns(spark, texts):
    docs = _table(spark, texts)
    cut, kept = repeats.remove_repeats(spark, docs, 40), near_copies.drop_near_copies(spark, docs)
    assert cut.columns == kept.columns == docs.columns
    assert cut.count() == len(texts) and 0 < kept.count() < len(texts)
    assert cut.where("text is null").count() == 1


def test_next_byte_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    keys = rng.integers(97, 100, (500, 6)).astype(np.uint64) @ (np.uint64(1) << np.arange(40, -1, -8).astype(np.uint64))
    tree = context_tree.subtree(*context_tree.B.distinct(keys), 0)
    for context in (int(keys[0]) >> 8, 0x616161616161 >> 8, 0):
        follow = np.array([context << 8 | b for b in range(256)], np.uint64)
        assert abs(sum(10 ** context_tree.log_probability(tree, follow)) - 1) < 1e-9


def test_text_scores_and_base(spark, texts):
    held = {i for i, _ in texts if i is not None and i % 5 == 0}
    rows = {r.doc_id: r for r in context_tree.score_texts(spark, _table(spark, texts), F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*_words(t), None] for i, t in texts}
    count = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    total = sum(count.values())
    for i, ws in tokens.items():
        base = sum(np.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(ws), sum(w in count for w in ws), total)
        assert abs(rows[i].base_score - base) < 1e-6 and rows[i].score < 0
    assert sum(rows[i].score for i in held) > sum(rows[i].base_score for i in held)


def test_pieces_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rng = SentencePieceProcessor(model_file=path), random.Random(1)
    parts = ["a", " ", "  ", "▁", "\n", "the", "é", "ß", "😀", "漢", "\x00", "<s>", "<0x41>", "aaaa", "ing", "tion", "　"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(20)))) for i in range(500)] + [(900, None), (901, "a" * 3000)]
    got = {r.doc_id: (list(r.ids), r.decoded) for r in pieces.encode(_table(spark, rows), path).collect()}
    assert got == {i: (model.encode(t or ""), model.decode(model.encode(t or ""))) for i, t in rows}


def test_personal_data_matches_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return {"email": True, "ip": all(int(p) < 256 for p in text.split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    # made-up addresses and numbers
    parts, rng = ["a", "b@", "@", ".", "c.d", "2.", "25", "+", "4539 1488 0343 6467", " ", "-", "(", "1.2.3.4", "300.1.1.1", "é"], random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(20)))
        assert personal_data.base_spans(text) == {k: [m.span() for m in re.finditer(p, text) if holds(k, m[0])] for k, p in patterns.items()}
    assert personal_data.luhn("4539148803436467") and not personal_data.luhn("4539148803436468")
    # made-up contact line with a published example account number
    assert personal_data.masked("Mail a@b.co, phone 555 123 4567, GB82 WEST 1234 5698 7654 32.") == "Mail [email], phone [phone], [iban]."
    assert personal_data.masked("In 2019 it sold 123 456 789 copies") == "In 2019 it sold 123 456 789 copies"


@pytest.mark.parametrize("after", ["", " BIC", " BANK", " SWIFT", " BANK CODE 12", " 2024", " Bic", ", BIC"])
def test_account_numbers_end_before_the_next_word(after):
    # published example account numbers in made-up lines
    for number in ("ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "PL61 1090 1014 0000 0712 1981 2874", "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32"):
        assert personal_data.masked(f"To {number}{after}") == f"To [iban]{after}"
        assert personal_data.masked(f"{number} {number}{after}") == f"[iban] [iban]{after}"
        assert personal_data.masked(f"AB12 CDEF GHIJ {number}{after}") == f"AB12 CDEF GHIJ [iban]{after}"


def test_pieces_are_cut_only_where_none_has_room():
    rng = random.Random(2)
    for _ in range(30):
        sizes = [rng.choice((rng.randrange(1, 12), rng.randrange(1, 300))) for _ in range(3000)]
        room, left = dict(enumerate(packing.capacities(sum(s % 256 for s in sizes), 256))), [s % 256 for s in sizes]
        whole = sum(s // 256 for s in sizes)
        for doc, _, length, sequence, _ in packing.assign(sizes, 256):
            if sequence >= whole:
                assert length == left[doc] or max(room.values()) < left[doc]
                room[sequence - whole] -= length
                left[doc] -= length
        assert not any(left) and not any(room.values())


def test_packing_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    rows = [*((i, t) for i, t in texts if i is not None), (500, "It's THE end... İstanbul ΣΑΣ é don't!! 12,5% a|b")]
    found = packing.pack_sequences(_table(spark, rows), path, 256, ids=True).toPandas().sort_values(["sequence_id", "offset"])
    want = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    got = {i: [x for ids in own.sort_values("start").ids for x in ids] for i, own in found.groupby("doc_id")}
    assert got == want
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in found.itertuples())
    ends = found.groupby("sequence_id").length.cumsum()
    assert (ends - found.length == found.offset).all()
    assert all(n <= 256 and n & (n - 1) == 0 for n in ends.groupby(found.sequence_id).max())


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id % 4 != 2"))
    held = quality.score_texts(docs, model).join(labels.where("doc_id % 4 = 2 and quality is not null"), "doc_id")
    assert held.select(F.avg(((F.col("score") >= 0.7) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.95


def test_token_totals_follow_signed_changes(spark, texts, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _table(spark, texts).withColumn("source", F.lit(None).cast("string"))
    rollup = token_counts.Rollup(spark, str(tmp_path / "log"))
    rollup.commit("load", docs.withColumn("sign", F.lit(1)), ranks, "v1")
    before = rollup.totals().first()
    for other in (docs, docs.where("doc_id = 403"), docs.withColumn("lang", F.lit("de"))):
        rollup.commit("load", other.withColumn("sign", F.lit(1)), ranks, "v1")
    assert rollup.totals().collect() == [before] and before.n_docs == len(texts)
    revised = docs.where("doc_id = 403")
    rollup.commit("revise", revised.withColumn("sign", F.lit(-1)).union(revised.withColumns({"text": F.lit("one more"), "sign": F.lit(1)})), ranks, "v1")
    after = rollup.totals().first()
    assert (after.n_docs, after.n_tokens) == (before.n_docs, before.n_tokens + 1)
    rollup.commit("delete", docs.where("doc_id = 404").withColumn("sign", F.lit(-1)), ranks, "v1")
    assert rollup.totals().first().n_docs == before.n_docs - 1


def test_tokens_of_long_blanks():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = token_counts.encoding(ranks).encode_ordinary
    for blanks in (" " * 20_000, "\n" * 12_345, " \t" * 9_000, "\u3000" * 11_000):
        for text in (blanks, f"a{blanks}", f"{blanks}b", f"a 1{blanks}word{blanks}."):
            assert token_counts.token_number(ranks, text) == len(encode(text))
    assert token_counts.token_number(ranks, "a" + " " * 5_000_000 + "b") > 1000


def test_many_spans_take_linear_time():
    # made-up addresses and numbers
    text = "\n".join(f"mail a{i}@example.org, phone 555 01{i % 100:02d} {1000 + i % 9000}" for i in range(40_000))
    began = time.process_time()
    base, _ = personal_data.find(text)
    assert len(base) == 40_000 and time.process_time() - began < 20
