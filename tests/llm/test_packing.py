"""Packing brings related documents together, however they are stored."""

import os
import random

from starload.llm.packing import pack_documents


def test_neighbours_meet_from_any_partition(spark):
    # Made up for the test: documents on five subjects, each with words of its own among common ones.
    draw = random.Random(3)
    subjects = ["tiger whale eagle", "bread butter cheese", "engine wheel brake", "violin piano guitar", "doctor nurse clinic"]
    common = "the of and to in is was for on with as by at from it an be this that are".split()
    rows = []
    for i in range(200):
        own = subjects[i % len(subjects)].split()
        rows.append((i, " ".join(draw.choice(own if draw.random() < 0.3 else common) for _ in range(60))))
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = []
    for stored in (docs.coalesce(1), docs.repartition(7)):
        pieces = pack_documents(stored, path, length=512).collect()
        packed.append({(r["doc_id"], r["start"], r["sequence_id"], r["offset"]) for r in pieces})
    assert packed[0] == packed[1]
    together: dict[int, list[int]] = {}
    for doc, _, sequence, _ in packed[0]:
        together.setdefault(sequence, []).append(doc % len(subjects))
    same = sum(max(map(held.count, held)) for held in together.values())
    assert same > 0.8 * sum(map(len, together.values()))
