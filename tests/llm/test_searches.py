"""Searches over texts and vectors against brute-force versions, on small tables made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import hard_negatives, lexical_search, top_matches, vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, k):
    """BM25 in whole numbers, one document and item at a time."""
    counted = {i: Counter(terms_of(t)) for i, t in docs}
    held = [c for c in counted.values() if c]
    n, length = len(held), sum(map(Counter.total, held))
    holders = Counter(t for c in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counted.items():
            m = 10 + 90 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms_of(text)) if c[t])
            scored += [(-score, doc)] if score > 0 else []
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("terms_at_once", [lexical_search.TERMS_AT_ONCE, 3])
def test_lexical_search_equals_brute_force(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(lexical_search, "CHUNK_ITEMS", 4)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(200)] + ["Ñandú", "ñandú", "É", "x_y", "a-b", " ", "東京", "\x7f"]
    text = lambda n: " ".join(draw.choice(words[: draw.choice([20, len(words)])]) for _ in range(n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(300)] + [(i, "w1 W1 w2") for i in range(300, 420)]
    docs += [(500, None), (501, ""), (502, " .,! "), (503, text(9000)), (504, "w7")]
    items = [(i, text(draw.randint(1, 30))) for i in range(9)] + [(20, None), (21, "absent"), (22, "w1 w1 w2"), (23, "?")]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.search_documents(table, asked, 10).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, got)) == ranking(docs, items, 10)
    assert lexical_search.search_documents(table.limit(0), asked, 10).count() == 0
    assert lexical_search.search_documents(table, asked.limit(0), 10).count() == 0


def made_vectors():
    """Clusters of vectors with odd rows: a crowd of equal ones, nulls, NaN, huge values and other lengths."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 8))
    rows = []
    for i in range(900):
        c = int(draw.integers(6))
        rows.append((i, [float(x) for x in (centres[c] + draw.normal(size=8) * 0.3) / 4], c))
    rows += [(i, rows[3][1], i % 2) for i in range(900, 1500)]
    rows += [(1500, None, 1), (1550, [1.0, None], 1), (1600, [math.nan] * 8, 1), (1650, [math.inf] * 8, 2), (1700, [], 1)]
    return rows + [(1750, [1e30, 0.5], 0), (1800, [0.5] * 12, 1), (1801, [0.25] * 8, None), (None, [0.25] * 8, 1), (1850, [-0.3] * 8, 3)]


def usable(rows):
    out = []
    for i, v, label in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            out.append((i, [max(-(1 << 24), min(1 << 24, math.floor(256 * x))) for x in v], label))
    return out


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(params=[vectors.SHARD_COMPONENTS, 3000])
def table(spark, monkeypatch, request):
    monkeypatch.setattr(vectors, "SHARD_COMPONENTS", request.param)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 20)
    monkeypatch.setattr(top_matches, "LEAST_ROWS", 16)
    rows = [(i, v, label, "x") for i, v, label in made_vectors()]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string").repartition(4)


def test_top_matches_equal_brute_force(table):
    rows = usable(made_vectors())
    want = []
    for q, v, _ in rows:
        if q % 50 == 0:
            best = sorted((-product(v, w), i) for i, w, _ in rows if i != q)[:5]
            want += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    got = top_matches.top_matches(table, table.where("vec_id % 50 = 0"), "vec_id", "embedding", 5)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert top_matches.top_matches(table.limit(0), table, "vec_id", "embedding", 5).count() == 0
    assert top_matches.top_matches(table, table.limit(0), "vec_id", "embedding", 5).count() == 0


def test_hard_negatives_equal_brute_force(table):
    rows = [r for r in usable(made_vectors()) if r[2] is not None]
    want = []
    for a, v, label in rows:
        if a % 50 == 0:
            scored = sorted((-product(v, w), i, other) for i, w, other in rows if i != a)
            for s, p, _ in [x for x in scored if x[2] == label][:5]:
                near = [(-n, i) for n, i, other in scored if other != label and 50 * -s <= 100 * -n <= 95 * -s][:3]
                want += [(a, p, r, i, -s, n) for r, (n, i) in enumerate(near, 1)]
    got = hard_negatives.hard_negatives(table, "vec_id", "embedding", "label", F.col("vec_id") % 50 == 0)
    assert len(want) > 50 and sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.hard_negatives(table.limit(0), "vec_id", "embedding", "label", F.col("vec_id") % 50 == 0).count() == 0
