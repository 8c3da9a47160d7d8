"""Remove long byte strings that occur more than once anywhere in a corpus.

Every byte covered by a 200-byte string that also starts elsewhere goes.  Such
strings are found by sorting suffixes, with two savings.  Neighbouring strings
with the same anchor (the least hash of their 64-byte parts) stand in one suffix,
which starts with the first and ends with the last of them.  And only suffixes
whose anchor may be repeated, by a count-min sketch, are sorted at all.

Sorting is a distributed merge sort that knows common prefixes:

1. Each block of texts sorts its suffixes, behind their anchor's hash, and sends
   every range of hashes its part, front-coded: how many leading bytes equal the
   suffix before, and the rest.
2. Each range merges the sorted parts in a loser tree.  A contest between two
   suffixes starts from what they are known to share with the last winner, so no
   known prefix is compared again.
3. Equal suffixes come out side by side and are repeated in full.  Different
   suffixes with the same anchor follow each other, and share repeated strings
   only with their neighbours around that anchor.

A line in many surroundings gives its anchors any number of different suffixes.
Those are dealt over ranges of their own by the whole suffix, and Spark counts
their strings by hash, so no task ever holds all suffixes of a common anchor.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.columns import append_columns, blocks, told_apart
from starload.llm.hashing import BYTE_VALUES, anchored_runs, spans, text_bytes
from starload.llm.repeated_counts import MaybeAmong, MaybeRepeated, maybe_repeated
from starload.session import shared_root

LENGTH = 200
ANCHOR = 64
#: Text bytes for each range of the merge.
RANGE_BYTES = 2 << 20
#: An anchor with more different suffixes is common: they are not compared in one task.
MOST_KINDS = 256


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    end = min(len(a), len(b))
    differ = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (differ.bit_length() + 7) // 8


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each of the sorted ``strings``: the length it shares with the one before, and its rest."""
    shared = [0] + [common_prefix(a, b) for a, b in zip(strings[:-1], strings[1:], strict=True)] if strings else []
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def merged(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merge front-coded sorted runs of (shared length, rest, payload) in a loser tree.

    Yields (length shared with the string before, string, payload) in order.  Each
    waiting string remembers what it shares with the last winner it lost to: of two
    strings the one that shares more comes first, and only a tie compares bytes,
    from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads: list[tuple[int, bytes, object] | None] = [None] * size

    def advance(k: int) -> None:
        before = heads[k][1] if heads[k] else b""
        found = next(runs[k], None)
        heads[k] = found and (found[0], before[: found[0]] + found[1], found[2])

    def first(a: int, b: int) -> tuple[int, int]:
        """The winner and the loser of two runs; the loser then knows what it shares with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if x[0] != y[0]:
            return (a, b) if x[0] > y[0] else (b, a)
        same = common_prefix(x[1], y[1], x[0])
        if x[1][same:] > y[1][same:]:
            a, b = b, a
        heads[b] = (same, *heads[b][1:])
        return a, b

    for k in range(len(runs)):
        advance(k)
    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = first(winners[2 * node], winners[2 * node + 1])
    top = winners[1] if size > 1 else 0
    while heads[top] is not None:
        yield heads[top]
        advance(top)
        node = (top + size) // 2
        while node:
            top, losers[node] = first(top, losers[node])
            node //= 2


def _suffixes(texts: pa.Array, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, where each text starts, and each suffix's start, end and anchor."""
    raw, edges = text_bytes(texts)
    ends = np.repeat(edges[1:], np.diff(edges))
    first = np.flatnonzero(np.arange(len(raw)) + length <= ends)
    starts = np.arange(max(0, len(raw) - anchor + 1))
    runs, anchors = anchored_runs(first, spans(BYTE_VALUES[raw], starts, starts + anchor), length - anchor + 1)
    if not len(anchors):
        return raw, edges, first, first, anchors
    return raw, edges, first[runs[:-1]], first[runs[1:] - 1] + length, anchors


PLACE = T.StructType([T.StructField(c, T.LongType()) for c in ("anchor", "suffix", "start")])


def _places(texts: pa.Array, length: int, anchor: int, maybe: MaybeRepeated) -> list[pa.Array]:
    """Where each text has suffixes that may be repeated."""
    raw, edges, starts, ends, anchors = _suffixes(texts, length, anchor)
    kept = np.flatnonzero(maybe(anchors))
    text = np.searchsorted(edges, starts[kept], side="right") - 1
    names = spans(BYTE_VALUES[raw], starts[kept], ends[kept])
    rows = pa.StructArray.from_arrays([pa.array(anchors[kept].view(np.int64)), pa.array(names.view(np.int64)), pa.array(starts[kept] - edges[text])], names=["anchor", "suffix", "start"])
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), rows)]


SORTED = "part long, shared binary, sizes binary, rests binary, suffixes binary, copies binary"


def _sorted_runs(batches: Iterator[pa.RecordBatch], length: int, anchor: int, maybe: MaybeRepeated, common: MaybeAmong, ranges: int) -> Iterator[pa.RecordBatch]:
    """Each block's suffixes, equal ones once, sorted, front-coded and cut by range.

    Those of common anchors go to as many further ranges, by the hash of the suffix.
    """
    names = ["part", "shared", "sizes", "rests", "suffixes", "copies"]
    for batch in batches:
        for block in blocks(batch, "text"):
            raw, _, starts, ends, anchors = _suffixes(block.column(0), length, anchor)
            kept = np.flatnonzero(maybe(anchors))
            if not len(kept):
                continue
            data, heads = raw.tobytes(), anchors[kept].astype(">u8").tobytes()
            named = spans(BYTE_VALUES[raw], starts[kept], ends[kept])
            spread = common(anchors[kept])
            into = ((np.where(spread, named, anchors[kept]) >> np.uint64(32)).astype(np.int64) * ranges >> 32) + spread * ranges
            strings = [heads[8 * i : 8 * i + 8] + data[s:e] for i, (s, e) in enumerate(zip(starts[kept].tolist(), ends[kept].tolist(), strict=True))]
            copies, name, range_of = Counter(strings), dict(zip(strings, named.tolist(), strict=True)), dict(zip(strings, into.tolist(), strict=True))
            ordered = sorted(copies)
            part = np.array([range_of[s] for s in ordered])
            by_part = np.argsort(part, kind="stable")
            rows = []
            for at in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
                own = [ordered[i] for i in at.tolist()]
                shared, rests = front_coded(own)
                rows.append(
                    (int(part[at[0]]), np.array(shared, np.uint32).tobytes(), np.array([len(r) for r in rests], np.uint32).tobytes(), b"".join(rests))
                    + (np.array([name[s] for s in own], np.uint64).tobytes(), np.array([copies[s] for s in own], np.uint32).tobytes())
                )
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows, strict=True))], names=names)


def _decoded(row: dict) -> Iterator[tuple[int, bytes, tuple[int, int]]]:
    at = 0
    columns = (np.frombuffer(row[c], t).tolist() for c, t in (("shared", np.uint32), ("sizes", np.uint32), ("suffixes", np.int64), ("copies", np.uint32)))
    for shared, size, suffix, copies in zip(*columns, strict=True):
        yield shared, row["rests"][at : at + size], (suffix, copies)
        at += size


#: Rows that a merge hands on at once.
FOUND_ROWS = 1024
FOUND = "anchor long, suffix long, offset long, count long, strings array<long>"


def _found(rows: list[tuple]) -> pa.RecordBatch:
    *columns, strings = list(zip(*rows, strict=True)) or [()] * 5
    return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns], pa.array(strings, pa.list_(pa.int64()))], names=["anchor", "suffix", "offset", "count", "strings"])


def _kinds_in_range(runs: list[Iterator], length: int) -> Iterator[pa.RecordBatch]:
    """Merge a range of common anchors; give each different suffix once, with the hashes of its strings.

    ``count`` is 0 for a suffix without copies, whose strings are still to be counted.
    """
    out: list[tuple] = []
    size = 0
    for shared, string, (name, copies) in merged(runs):
        if out and shared == len(string) == size:
            out[-1] = (*out[-1][:3], len(out[-1][4]), out[-1][4])
            continue
        if len(out) == FOUND_ROWS:
            yield _found(out)
            out.clear()
        size = len(string)
        at = np.arange(size - 8 - length + 1)
        hashes = spans(BYTE_VALUES[np.frombuffer(string, np.uint8, offset=8)], at, at + length).view(np.int64)
        out.append((int.from_bytes(string[:8], "big", signed=True), name, 0, len(at) if copies > 1 else 0, hashes))
    yield _found(out)


def _repeated_in_range(runs: list[Iterator], length: int) -> Iterator[pa.RecordBatch]:
    """Merge a range's sorted runs; give each suffix's repeated strings as (offset, count)."""
    out: list[tuple] = []
    group: list[tuple[bytes, int, int]] = []  # the different suffixes of one anchor, with name and copies

    def close() -> None:
        owner: dict[bytes, int] = {}
        marks = [bytearray(len(s) - 8 - length + 1) for s, _, _ in group]
        if len(group) > 1:
            for k, (string, _, _) in enumerate(group):
                for i in range(len(marks[k])):
                    other = owner.setdefault(string[8 + i : 8 + i + length], (k << 32) | i)
                    if other != (k << 32) | i:
                        marks[k][i] = marks[other >> 32][other & 0xFFFFFFFF] = 1
        for (string, name, copies), marked in zip(group, marks, strict=True):
            head = int.from_bytes(string[:8], "big", signed=True)
            if copies > 1:
                out.append((head, name, 0, len(marked), None))
                continue
            start = marked.find(1)
            while start >= 0:
                end = marked.find(0, start)
                end = len(marked) if end < 0 else end
                out.append((head, name, start, end - start, None))
                start = marked.find(1, end)

    for shared, string, (name, copies) in merged(runs):
        if group and shared == len(string) == len(group[-1][0]):
            group[-1] = (string, name, group[-1][2] + copies)
            continue
        if shared < 8:
            close()
            group.clear()
            if len(out) >= FOUND_ROWS:
                yield _found(out)
                out.clear()
        group.append((string, name, copies))
    close()
    yield _found(out)


def repeated_strings(docs: DataFrame, key: str, text: str, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``id`` and ``found``: an array of (``start``, ``count``) for the repeated strings of each text."""
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    maybe = maybe_repeated(texts, "text", lambda t: _suffixes(t, length, anchor)[4], (length - anchor) // 2)
    places = append_columns(texts, "text", [T.StructField("places", T.ArrayType(PLACE))], lambda t: _places(t, length, anchor, maybe), ["id"]).select("id", F.inline("places")).checkpoint()
    kinds = places.select("anchor", "suffix").distinct().groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"))
    # Each common anchor has hundreds of suffixes, so there are few, and every Python worker holds these bits.
    common = MaybeAmong(kinds.where(F.col("kinds") > MOST_KINDS), "anchor", maybe.width // 16)

    ranges = size // RANGE_BYTES + 1
    runs = texts.select("text").mapInArrow(lambda b: _sorted_runs(b, length, anchor, maybe, common, ranges), SORTED)

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_runs = [_decoded(row) for batch in batches for row in batch.to_pylist()]
        yield from (_repeated_in_range if key[0].as_py() < ranges else _kinds_in_range)(sorted_runs, length)

    found = runs.groupBy("part").applyInArrow(merge, FOUND).checkpoint()

    # Equal strings have equal anchors, so both hashes together tell strings apart.
    strings = found.where("strings is not null").select("anchor", "suffix", "count", F.posexplode("strings").alias("offset", "string"))
    twice = strings.groupBy("anchor", "string").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("anchor", "string")
    single = strings.where("count = 0").join(twice, ["anchor", "string"]).select("anchor", "suffix", F.col("offset").cast("long"), F.lit(1).cast("long").alias("count"))
    repeated = found.where("count > 0").select("anchor", "suffix", "offset", "count").unionByName(single)
    at = F.struct((F.col("start") + F.col("offset")).alias("start"), "count")
    # A document has at most as many repeated strings as bytes.
    return places.join(repeated, ["anchor", "suffix"]).groupBy("id").agg(F.collect_list(at).alias("found"))


def _remaining(texts: pa.Array, found: pa.Array, length: int) -> list[pa.Array]:
    raw, edges = text_bytes(texts)
    covered = np.zeros(len(raw) + 1, dtype=np.int32)
    for i, places in enumerate(found.to_pylist()):
        for p in places or ():
            covered[edges[i] + p["start"]] += 1
            covered[edges[i] + p["start"] + p["count"] + length - 1] -= 1
    gone = np.cumsum(covered[:-1]) > 0
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    full = edges[:-1][np.diff(edges) > 0]
    opens[full] = gone[full]
    removed, count = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, opens))
    kept = [raw[a:b][~gone[a:b]].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
    return [pa.array(kept, pa.binary()), pa.array(np.diff(edges)), pa.array(removed[edges[1:]] - removed[edges[:-1]]), pa.array(count[edges[1:]] - count[edges[:-1]])]


def without_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """``key``, ``kept`` (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    All occurrences go, the first included, and matches never cross texts.  A cut
    may fall within a character, so ``kept`` is binary.  Null and empty texts have
    no bytes.  Rows with a null or repeated ``key`` are texts of their own.
    """
    docs = told_apart(docs.select(F.col(key), F.col(text).alias("_text")), key, "_text", "_id")
    found = repeated_strings(docs, "_id", "_text", length).withColumnRenamed("id", "_id")
    joined = docs.join(found, "_id", "left").select(key, "_text", "found")
    longs = [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    schema = T.StructType([joined.schema[0], T.StructField("kept", T.BinaryType()), *longs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "_text"):
                yield pa.RecordBatch.from_arrays([block.column(0), *_remaining(block.column(1), block.column(2), length)], names=schema.fieldNames())

    return joined.mapInArrow(run, schema)


def documents_without_repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once all repeated 200-byte strings are removed."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_repeated_strings(documents).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
