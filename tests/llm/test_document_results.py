"""What the queries over the documents table return, against plain versions that compare everything with everything."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest

from starload.llm import benchmark, languages, merkle, near_duplicates, passages, sharding, suffixes, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{os.environ['TEST_DATA_DIR']}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in sorted(rows)}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def by_id(df):
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_shards_follow_the_key_and_grow_only_into_the_new_one(spark, folder, texts):
    got = by_id(sharding.document_shards(spark, folder))
    slots = defaultdict(list)
    for i, text in texts.items():
        r = got[i]
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text.encode()) + 8, zlib.crc32(text.encode()), "key")
        assert 0 <= r["shard"] < 24 and r["grown_shard"] in (r["shard"], 24)
        slots[r["shard"]].append(r["slot"])
    assert got.keys() == texts.keys() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r["grown_shard"] == 24 for r in got.values()) < 0.1 * len(got)


def test_words_left_after_earlier_passages(spark, folder, texts):
    seen, want = set(), {}
    for i, text in texts.items():
        words = WORD.findall(text)
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = hash(tuple(words[j : j + 20]))
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        want[i] = (i, len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    got = by_id(passages.documents_without_repeats(spark, folder))
    assert {i: tuple(r)[:4] for i, r in got.items()} == want and any(w[2] for w in want.values())


def test_bytes_left_without_repeated_strings(spark, folder, texts):
    raw = {i: t.encode() for i, t in texts.items()}
    counts = Counter(hash(b[j : j + 200]) for b in raw.values() for j in range(len(b) - 199))
    want = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for j in range(len(b) - 199):
            if counts[hash(b[j : j + 200])] > 1:
                gone[j : j + 200] = b"\1" * 200
        want[i] = (i, len(b), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    got = by_id(suffixes.documents_without_repeated_strings(spark, folder))
    assert {i: tuple(r)[:5] for i, r in got.items()} == want


def test_no_link_between_near_copies_is_lost(spark, folder, texts):
    sets, holders = {}, defaultdict(list)
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
        for s in sets[i]:
            holders[s].append(i)
    lowest = {i: i for i in texts}

    def root(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for i, own in sets.items():
        for other, both in Counter(o for s in own for o in holders[s] if o > i).items():
            if 100 * both >= 80 * (len(own) + len(sets[other]) - both):
                a, b = sorted((root(i), root(other)))
                lowest[b] = a
    got = by_id(near_duplicates.document_groups(spark, folder))
    want = {i: (len(sets[i]), root(i), root(i) == i) for i in texts}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == want
    assert sum(not w[2] for w in want.values()) > 10


def test_fingerprints_of_texts_and_edited_texts(spark, folder, texts):
    got = by_id(merkle.document_fingerprints(spark, folder))
    order = sorted(texts, reverse=True)
    prints = defaultdict(set)
    for k, i in enumerate(order):
        text, following = texts[i], texts[order[(k + 1) % len(order)]]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), sha(edited))
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
        prints[text].add(got[i]["fingerprint"])
        prints[edited].add(got[i]["edited_fingerprint"])
    assert all(len(p) == 1 for p in prints.values()) and len({min(p) for p in prints.values()}) == len(prints)


def test_every_contained_benchmark_item_is_found(spark, folder, texts):
    items = {r["item_id"]: benchmark.normalised(r["text"]) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    found = {(r["doc_id"], r["item_id"]) for r in benchmark.leaked_items(spark, folder).collect()}
    held = {(i, item) for i, text in texts.items() for item, passage in items.items() if passage and passage in benchmark.normalised(text)}
    assert held and held <= found


def test_held_out_languages(spark, folder, texts):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = by_id(languages.document_languages(spark, folder))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items()) and got.keys() == texts.keys()
    judged = [r["lang_pred"] == truth[i] for i, r in got.items() if r["held_out"] and truth[i] and re.search(r"[^\W\d_]", texts[i])]
    assert sum(judged) >= 0.97 * len(judged)


def test_held_out_toxic_texts_score_higher(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"  # the smaller tables hold out a handful of toxic texts
    toxic = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = by_id(toxicity.document_toxicity(spark, folder))
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for i, r in scored.items())
    held = [(toxic[i], r["score"]) for i, r in scored.items() if r["held_out"] and toxic.get(i) is not None]
    high, low = ([s for t, s in held if t == label] for label in (1, 0))
    ahead = sum((h > o) + 0.5 * (h == o) for h in high for o in low)
    assert len(high) > 50 and ahead >= 0.95 * len(high) * len(low)
