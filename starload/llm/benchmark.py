"""Find benchmark items that documents contain, with a few edits.

An item of length n may differ by n / 25 edits (insertions, deletions and
replacements of a character).  Cut into one piece more than that, at least one
piece must occur unchanged, so an exact search for all pieces finds every
possible place.  Myers' bit-parallel edit distance then checks each place.
Texts are compared in lower case, with each run of white space as one blank.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.columns import append_columns

CHARS_PER_EDIT = 25
BLOCK_CHARS = 1_000_000


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_distance_within(item: str, text: str, masks: dict[str, int]) -> tuple[int, int]:
    """The lowest edit distance of ``item`` to any part of ``text``, and where that part ends.

    ``masks`` has for each character the bits of its positions in ``item``.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = (score, 0)
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        vertical = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        up, down = minus | (full & ~(across | plus)), plus & across
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        if score < best[0]:
            best = (score, at)
    return best


class ItemSearch:
    """Search of whole texts for a set of items by their pieces."""

    def __init__(self, items: list[tuple[int, str]]):
        by_text: dict[str, list[int]] = defaultdict(list)
        for item_id, text in items:
            by_text[normalised(text)].append(item_id)
        by_text.pop("", None)
        self.items = sorted(by_text.items())
        self.masks = []
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (text, _) in enumerate(self.items):
            masks: dict[str, int] = defaultdict(int)
            for i, char in enumerate(text):
                masks[char] |= 1 << i
            self.masks.append(dict(masks))
            parts = len(text) // CHARS_PER_EDIT + 1
            cuts = [len(text) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                pieces[text[start:end]].append((k, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """Each item that ``text`` contains, with the fewest edits and where it then ends."""
        if not self.items:
            return []
        text = normalised(text)
        places: dict[int, set[int]] = defaultdict(set)
        for end, hits in self.automaton.iter(text):
            for k, offset in hits:
                places[k].add(end + 1 - offset)
        found = []
        for k, starts in places.items():
            item, ids = self.items[k]
            edits = len(item) // CHARS_PER_EDIT
            best, reach = (edits + 1, 0), -1
            for start in sorted(starts):
                if text.startswith(item, start) and start >= 0:
                    best = (0, start + len(item))
                    break
                # Neighbouring places whose windows lie within one another share a check.
                if edits and start > reach:
                    near = [s for s in starts if start <= s <= start + 2 * edits]
                    reach = max(near)
                    low = max(0, start - edits)
                    distance, end = edit_distance_within(item, text[low : reach + len(item) + edits], self.masks[k])
                    best = min(best, (distance, low + end))
            if best[0] <= edits:
                found += [{"item_id": i, "edits": best[0], "ends_at": best[1]} for i in ids]
        return sorted(found, key=lambda x: x["item_id"])


LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("edits", T.IntegerType()), T.StructField("ends_at", T.LongType())]))
ARROW_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("ends_at", pa.int64())]))


def find_leaks(df: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``leaks``: the benchmark items that each text contains (an empty array if none).

    Null and empty texts contain nothing, and null and empty items occur nowhere.
    The benchmark (``item_id``, ``text``) is read in blocks of about a million
    characters, so its size is not limited by memory.
    """
    items = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("long").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = chars // BLOCK_CHARS + 1
    columns = [c for c in (keep if keep is not None else df.columns) if c.lower() != "leaks"]
    out = df.select(*columns, F.col(text).alias("_searched"), F.array().cast(LEAKS).alias("leaks"))
    for block in range(count):
        part = [(r["item_id"], r["text"]) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toLocalIterator()]
        made: list[ItemSearch] = []

        def compute(texts: pa.Array, part=part, made=made) -> list[pa.Array]:
            if not made:
                made.append(ItemSearch(part))
            return [pa.array([made[0].find(t) for t in texts.to_pylist()], ARROW_LEAKS)]

        last = block == count - 1
        out = append_columns(out, "_searched", [T.StructField("_found", LEAKS)], compute, [*columns, "leaks"] + ["_searched"] * (not last))
        out = out.withColumn("leaks", F.concat("leaks", "_found")).drop("_found")
    return out


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains: one row for each document and item."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_leaks(documents, benchmark, keep=["doc_id"]).select("doc_id", F.inline("leaks"))
