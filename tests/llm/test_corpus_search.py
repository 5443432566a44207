"""Sharding, collocations and ranked search against brute force.

All texts are made up for the tests, with odd rows among them: NULL and empty texts, repeated rows,
a long text, NULL ids and languages, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tripline.llm import collocations, ranked_search, sharding


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["ab", "Ba", "c", "été", "漢字", "dd\x00", "xyx", "15", "The", "of", "new", "york", "city"]
    passages = [" ".join(rng.choices(vocabulary, range(13, 0, -1), k=30)) for _ in range(15)]
    out = []
    for i in range(300):
        text = rng.choice(["  ", ". ", "\n"]).join(rng.choice(passages)[rng.randrange(40) :] for _ in range(rng.randrange(1, 5)))
        out.append((i, text + rng.choice(["", ",", " new york city!", "\tof the"]), rng.choice(["en", "en", "de", None])))
    long = " ".join(rng.choices(vocabulary, k=20_000))
    return [*out, (400, None, "en"), (401, "", "xx"), (402, " .\n", "en"), (403, "one", "fr"), (404, long, "en"), (405, "ab " * 9_000, "de"), (None, "no id york", "en"), *out[:20]]


def _table(spark, rows):
    return spark.createDataFrame([(*r, i % 3, "x") for i, r in enumerate(rows)], "doc_id long, text string, lang string, score int, row string")


def test_shards_hold_every_row_once_in_equal_numbers(spark, rows, tmp_path):
    docs, seen = _table(spark, rows), []
    for name, seed in (("a", 1), ("b", 1), ("c", 2)):
        sharding.write_shuffled(docs, f"{tmp_path}/{name}", seed=seed, size=20_000)
        got = sharding.read_shards(spark, f"{tmp_path}/{name}", 7).collect()
        assert Counter(r.row for r in got) == Counter(docs.collect())
        slots = defaultdict(list)
        for r in got:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert sorted(slots) == list(range(7)) and {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
        seen.append(sorted((r.shard, r.slot, str(r.row)) for r in got))
    assert seen[0] == seen[1] != seen[2]


def test_equal_rows_spread_over_all_shards(spark, tmp_path):
    docs = spark.createDataFrame([(None, "same")] * 4000 + [(i, "other") for i in range(4000)], "doc_id long, text string")
    sharding.write_shuffled(docs, f"{tmp_path}/s", size=50_000)
    same = Counter(r.shard for r in sharding.read_shards(spark, f"{tmp_path}/s", 8).where("row.doc_id is null").collect())
    assert all(400 < same[i] < 600 for i in range(8))


def test_empty_tables(spark, tmp_path):
    none = _table(spark, [])
    sharding.write_shuffled(none, f"{tmp_path}/e")
    assert sharding.read_shards(spark, f"{tmp_path}/e", 4).count() == 0
    assert collocations.top_collocations(spark, none, 5).count() == 0
    some = _table(spark, [(1, "a b", "en")])
    assert ranked_search.search(spark, none, some, 3, "doc_id").count() == ranked_search.search(spark, some, none, 3, "doc_id").count() == 0


def _collocations(rows, words=3, least=10, percent=50):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            ws = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(ws)
            f[lang or "und"].update(tuple(ws[i : i + k]) for k in range(1, words + 1) for i in range(len(ws) - k + 1))
    out = {}
    for lang, count in f.items():
        many = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in many.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], a)
        found = []
        for p, a in many.items():
            if not inside[p] or 100 * inside[p] < percent * a:
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out[lang] = [(i + 1, p.decode(), -a, x, y, n[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(found))]
    return out


@pytest.mark.parametrize("words", [2, 3, 4])
def test_collocations_match_brute_force(spark, rows, words, monkeypatch):
    monkeypatch.setattr(collocations, "CELL_BYTES", 20_000)
    want = _collocations(rows, words)
    got = defaultdict(list)
    for r in collocations.top_collocations(spark, _table(spark, rows), 100, words=words).collect():
        got[r.lang].append(tuple(r)[1:])
    assert {k: sorted(v) for k, v in got.items()} == {k: v[:100] for k, v in want.items() if v} and len(got) == 3


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, left, right = 3 * 10**12 + 1, 10**13 + 7, 9 * 10**12 + 5
    counts = spark.createDataFrame([("en", "", 10**14), ("en", "x", left), ("en", "y", right), ("en", "x y", a)], "lang string, phrase string, f long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)
    assert collocations.collocations(spark, counts).first().score == 10**6 * a * a // (left * right)


def _search(rows, queries, k):
    docs = [(i, Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", _lower(t)))) for i, t, _ in rows]
    n_docs, n_terms = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = {}
    for key, text in queries:
        wanted, found = set(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", _lower(text))), []
        for i, c in docs:
            m = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            if score:
                found.append((-score, i is None, i or 0))
        out[key] = [(r + 1, None if no else i, -s) for r, (s, no, i) in enumerate(sorted(found)[:k])]
    return {key: v for key, v in out.items() if v}


@pytest.mark.parametrize("postings", [1 << 20, 200])
@pytest.mark.parametrize("k", [3, 50])
def test_search_matches_brute_force(spark, rows, k, postings, monkeypatch):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 200)
    queries = [(1, "New York city, new"), (2, "été of THE 15"), (3, None), (4, "zzz"), (5, "one"), (6, "漢字 ab ba xyx"), (7, "no id york"), (8, " . ")]
    got = defaultdict(list)
    for r in ranked_search.search(spark, _table(spark, rows), spark.createDataFrame(queries, "item_id int, text string"), k).collect():
        got[r.item_id].append((r.rank, r.doc_id, r.score))
    assert {key: sorted(v) for key, v in got.items()} == _search(rows, queries, k)
