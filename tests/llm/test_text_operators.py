"""Text operators against brute-force versions, on small texts made up for these tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.llm import benchmark, components, languages, merkle, near_duplicates, packing, pages, passages, sharding, suffixes, toxicity

SCHEMA = "doc_id long, text string, lang string"
WORDS = [f"w{i}" for i in range(60)]


def made_texts() -> dict[int, str | None]:
    """Random texts with copies, near copies, shared passages, and odd rows."""
    draw = random.Random(3)
    text = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    shared, base = text(45), text(120)
    out = {i: text(draw.randint(1, 90)) for i in range(20)}
    out |= {i: f"{text(30)}\n{shared} {text(30)}" for i in range(20, 26)}
    out |= {i: base for i in (30, 33, 36)} | {31: base + " tail", 32: "Head " + base.upper()}
    return out | {40: None, 41: "", 42: " \n\t", 43: "one", 44: "two words", 45: "ñ é ü " * 60, 46: "a" * 700, 47: text(4000)}


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in texts.items()], SCHEMA).repartition(3).cache()


@pytest.fixture()
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_equal_brute_force(docs, none, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        gone = [False] * len(words)
        for j in range(len(words) - 19):
            window = tuple(words[j : j + 20])
            if window in seen:
                gone[j : j + 20] = [True] * 20
            seen.add(window)
        want[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    clashing = docs.withColumn("n_words", F.lit("x"))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in passages.without_repeats(clashing).collect()}
    assert got == want and any(w[1] for w in want.values())
    assert passages.without_repeats(none).count() == 0


@pytest.mark.parametrize("most_kinds", [suffixes.MOST_KINDS, 1])
def test_repeated_strings_equal_brute_force(docs, none, texts, monkeypatch, most_kinds):
    monkeypatch.setattr(suffixes, "MOST_KINDS", most_kinds)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    counts: dict[bytes, int] = {}
    for b in raw.values():
        for j in range(len(b) - 199):
            counts[b[j : j + 200]] = counts.get(b[j : j + 200], 0) + 1
    want = {}
    for i, b in raw.items():
        gone = bytearray(len(b))
        for j in range(len(b) - 199):
            if counts[b[j : j + 200]] > 1:
                gone[j : j + 200] = b"\1" * 200
        want[i] = (bytes(x for x, g in zip(b, gone, strict=True) if not g), sum(gone), len(re.findall(b"\1+", gone)))
    got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in suffixes.without_repeated_strings(docs).collect()}
    assert got == want
    assert suffixes.without_repeated_strings(none).count() == 0


def test_suffixes_around_a_common_line_are_dealt_over_all_ranges():
    draw = random.Random(7)
    text = lambda n: "".join(draw.choices("abcdefgh", k=n))
    line = text(150)
    batch = pa.RecordBatch.from_pydict({"text": [text(190) + line + text(190) for _ in range(300)]})
    every = lambda anchors: np.ones(len(anchors), dtype=bool)
    held: dict[bytes, list[int]] = {}  # for each anchor, the range of each different suffix
    for found in suffixes._sorted_runs(iter([batch]), 200, 64, every, every, 8):
        for row in found.to_pylist():
            for _, string, _ in suffixes.merged([suffixes._decoded(row)]):
                held.setdefault(string[:8], []).append(row["part"])
    largest = max(held.values(), key=len)
    assert len(largest) > 100 and all(largest.count(part) < len(largest) / 3 for part in set(largest))


def test_merge_of_front_coded_runs():
    draw = random.Random(5)
    for _ in range(100):
        runs = [sorted(bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 7))) for _ in range(draw.randint(0, 6))) for _ in range(draw.randint(1, 9))]
        got = list(suffixes.merged([iter([(n, rest, None) for n, rest in zip(*suffixes.front_coded(r), strict=True)]) for r in runs]))
        assert [g[1] for g in got] == sorted(x for r in runs for x in r)
        assert all(b[0] == suffixes.common_prefix(a[1], b[1]) for a, b in zip(got, got[1:], strict=False))


def test_near_duplicate_groups(spark, docs, none, texts):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {got[i][1] for i in range(30, 34)} == {30} and got[36][1] == 30
    assert got[40] == (0, 40) and got[41] == (0, 41) and got[42] == (0, 42) and got[43] == (1, 43)
    assert all(got[i][1] == i for i in range(26))
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(chain).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_packing_is_an_exact_round_trip(docs, none, texts):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    whole = {i: Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    rows = packing.pack_documents(docs, path, length=256).collect()
    joined: dict[int, list[int]] = {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(joined.setdefault(r["doc_id"], [])) and r["doc_tokens"] == len(whole[r["doc_id"]])
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r["ids"]))
        joined[r["doc_id"]] += r["ids"]
    assert joined == whole
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert all(n <= 256 and n & (n - 1) == 0 for n in filled.values())
    assert packing.pack_documents(none, path).count() == 0


def test_fingerprints(docs, none, texts):
    order = sorted(texts, reverse=True)
    following = {i: texts[order[(k + 1) % len(order)]] or "" for k, i in enumerate(order)}
    filled = docs.withColumn("text", F.coalesce("text", F.lit("")))
    got = {r["doc_id"]: r["next"] for r in merkle.with_next(filled, "doc_id", "text", "next").collect()}
    assert got == following
    prints = {r["doc_id"]: r["p"] for r in docs.select("doc_id", merkle.fingerprint(F.col("text")).alias("p")).collect()}
    assert len(set(prints.values())) == len({t or "" for t in texts.values()})
    assert merkle.with_next(none, "doc_id", "text", "next").count() == 0
    row = docs.limit(1).select(merkle.fingerprint(F.lit("One. Two.\nThree.\n\nFour.")).alias("a"), merkle.fingerprint(F.lit("One. Two.\nOther.\n\nFour.")).alias("b"))
    assert row.select(merkle.changed_paragraphs(F.col("a"), F.col("b")), merkle.likeness(F.col("a"), F.col("b"))).first()[:] == ([1], 0.75)


def test_shards(docs, none):
    weights = {i: 1.0 for i in range(5)}
    rows = sharding.shard_records(docs.unionByName(docs.limit(5)), "doc_id", "text", weights).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 5)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["doc_id"]: r["size"] for r in rows}[40] == 8
    assert sharding.shard_records(none, "doc_id", "text", weights).count() == 0


def test_benchmark_items_with_edits(spark, docs, none):
    item = "The quick brown fox jumps over the lazy dog while seven wizards boil a large kettle of soup."
    edited = item.replace("quick", "quack").replace("seven", "sven")
    far = item.replace("quick", "slow").replace("lazy", "happy").replace("wizards", "witches")
    rows = [(1, f"x {item.upper()} y", None), (2, f"so: {edited}", None), (3, far, None), (4, None, None), (5, "", None)]
    items = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "")], "item_id long, text string")
    found = benchmark.find_leaks(spark.createDataFrame(rows, SCHEMA), items).select("doc_id", F.inline("leaks")).collect()
    assert sorted((r["doc_id"], r["item_id"], r["edits"]) for r in found) == [(1, 7, 0), (1, 8, 0), (2, 7, 2), (2, 8, 2)]
    assert benchmark.find_leaks(none, items).count() == 0
    assert benchmark.find_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0


def test_languages(spark):
    draw = random.Random(1)
    parts = {"en": ["the", "ing", "th", "er", "wh"], "es": ["ción", "que", "los", "ar", "ñ"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 3))) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "es"] * 40)]
    model = languages.fit_languages(spark.createDataFrame(rows, SCHEMA))
    fresh = [(i, text(lang), lang) for i, lang in enumerate(["en", "es"] * 10)] + [(90, None, "und"), (91, "12 !!", "und"), (92, "", "und")]
    got = model.predict(spark.createDataFrame(fresh, SCHEMA).withColumn("score", F.lit("x"))).collect()
    assert all(r["lang_pred"] == r["lang"] and r["lang_rejected"] == (r["lang"] == "und") for r in got)


def test_texts_in_an_unlearnt_language_are_rejected(spark):
    draw = random.Random(4)
    parts = {"en": ["the", "ing", "th", "er", "wh"], "es": ["ción", "que", "los", "ar", "ñ"], "it": ["gli", "zione", "che", "are", "tto"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 3))) for _ in range(40))
    short = [(1000 + i, word, "en") for i, word in enumerate(["A.", "De."] * 3)]
    model = languages.fit_languages(spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["en", "es"] * 60)] + short, SCHEMA))
    fresh = spark.createDataFrame([(i, text("it"), None) for i in range(20)] + short, SCHEMA)
    assert {r["doc_id"] for r in model.predict(fresh).where("lang_rejected").collect()} == set(range(20))


def test_toxicity_reads_clauses():
    model = toxicity.ToxicityModel({"idiot": 2.0}, {"hurt": 3.0}, {"mor": 1.0})
    read = lambda text: toxicity.clause_weights(text.split(), model.weigh)
    assert read("an idiot") == [2, 0, 0, 0, 0, 0] and read("you idiot") == [0, 2, 0, 0, 0, 0]
    assert read("i hurt you") == [0, 0, 0, 3, 0, 0]
    assert read("not an idiot") == [0, 0, 0, 0, 2, 0] and read("he said idiot") == [0, 0, 0, 0, 0, 2]


def test_toxicity_learns_words(spark, none):
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(WORDS, k=30)) + (" grumbolt" if i % 4 == 0 else ""), None) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    test = spark.createDataFrame([(1, "such a Grumbolt w1", None), (2, "w1 w2", None), (3, None, None), (4, "", None)], SCHEMA)
    assert {r["doc_id"]: r["predicted"] for r in model.predict(test).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    assert toxicity.fit_toxicity(none, labels).insults["idiot"] == 2.0


def test_pages(spark):
    article = '<nav>menu</nav><article><header><h1>T</h1></header><p>x &amp;amp;\n y<p>z<section id="comments"><p>no</section></article><footer>f'
    menu = "home news sport weather travel food music film"
    rows = [(1, "http://h.example/1", article), (2, None, None), (3, "x", "")]
    rows += [(10 + i, "http://h.example/a", f"<div>{menu}</div><p>own text {i}</p>") for i in range(4)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "T x &amp; y z", 2: "", 3: ""} | {10 + i: f"own text {i}" for i in range(4)}

