"""Main text of web pages.

Markup bounds what can be main text: the text of ``article`` and ``main`` elements, or of
the whole page without them, less menus, forms, adverts, comments and the like.  The
page's host decides in it.  Every word starts a run of words, and Spark brings together
equal runs over all pages of a host.  Runs that several different pages share are the
host's boilerplate.  Of several elements, those that are boilerplate go; the others stay
whole, whatever they quote.  A page without such elements keeps what it has for itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.columns import append_columns, blocks
from starload.llm.hashing import BYTE_VALUES, Words, spans, text_bytes
from starload.llm.repeated_counts import MaybeAmong
from starload.session import shared_root

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|svg)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

MAIN = {"article", "main"}
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = set("nav aside footer form button select textarea iframe title object".split())
#: Words in an element's class, id or role that mark it as no part of the main text.
DROPPED_NAMES = set(
    "ad ads advert advertisement advertising sponsored promo banner cookie cookies consent notice newsletter subscribe sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs comment comments disqus share sharing social related popup modal".split()
)

#: Names of parts that hold texts of others, which may be articles of their own.
OTHERS = {"comment", "comments", "disqus", "related"}
#: First words of names such as has-sidebar, which describe the page around an element and not the element.
LAYOUT = {"has", "with", "no", "without"}
#: Elements whose closing tag may be missing, with the lists that may stand inside them.
OPEN_ENDED = {"p": set(), "li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}}

#: A run of this many words that this many different pages of a host share is boilerplate.
SHARED_WORDS = 8
SHARING_PAGES = 3
#: At most so many bits tell which runs are asked for; with more of them, more other runs are compared too.
MOST_BITS = 1 << 30


def _names(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    if "=" not in attributes:
        return set()
    names = (re.split(r"[^a-z]+", name) for found in NAMES.findall(attributes) for name in "".join(found).lower().split())
    return {word for words in names if words[0] not in LAYOUT for word in words}


def _drops(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not in_main):
        return True
    names = _names(attributes)
    return bool(names & DROPPED_NAMES) or (not in_main and bool(names & {"header", "footer"}))


def _ends_open(dropped: str, tag: str, end: bool, lists: int) -> bool:
    """Whether a tag ends a dropped element that has no closing tag; ``lists`` are still open inside it."""
    if dropped == "p":
        return tag not in INLINE and tag not in EMPTY and tag != "p" or (tag == "p" and not end)
    if dropped in OPEN_ENDED and not lists:
        return tag in OPEN_ENDED[dropped] if end else tag in OPEN_ENDED and tag != "p"
    return False


def page_blocks(page: str | None) -> tuple[list[str], list[int]]:
    """The blocks of text that markup leaves, and the number of the main element that each is in.

    A page without text in such an element gives all its blocks, with number 0.

    Character references are decoded, and white space in a block is one blank.
    Elements that are never closed end with the element around them or the page.
    """
    page = page or ""
    main: list[str] = []
    other: list[str] = []
    parts: list[str] = []
    elements: list[int] = []
    inside: list[int] = []  # numbers of the main elements that are open
    dropped, depth, lists, others, opened, at = "", 0, 0, False, 0, 0

    def close() -> None:
        block = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if block and inside:
            main.append(block)
            elements.append(inside[-1])
        elif block:
            other.append(block)

    for mark in MARKUP.finditer(page):
        if not dropped:
            parts.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if not tag:
            continue
        if dropped and _ends_open(dropped, tag, bool(mark["end"]), lists):
            dropped, depth = "", 0
        if dropped:
            if tag in OPEN_ENDED.get(dropped, ()):
                lists += -1 if mark["end"] else 1
            if tag == dropped and not mark["attributes"].endswith("/"):
                depth += -1 if mark["end"] else 1
            if depth and not (tag in MAIN and not mark["end"] and not inside and not main and not others):
                continue
            if not depth:
                dropped = ""
                continue
            dropped, depth = "", 0  # the element was never closed, or holds the main text
        if tag not in INLINE:
            close()
        if tag in MAIN and (mark["end"] or not _drops(tag, mark["attributes"], bool(inside))):
            if not mark["end"]:
                opened += 1
                inside.append(opened)
            elif inside:
                inside.pop()
        elif not mark["end"] and tag not in EMPTY and _drops(tag, mark["attributes"], bool(inside)):
            close()
            dropped, depth, lists, others = tag, 1, 0, bool(_names(mark["attributes"]) & OTHERS)
    if not dropped:
        parts.append(page[at:])
    close()
    return (main, elements) if main else (other, [0] * len(other))


def word_runs(texts: pa.Array, size: int = SHARED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``size`` words in one line of one text: the text, the place of the first word in it, and the words' hash."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    words = Words(lines.flatten())
    owner = lines.value_parent_indices().to_numpy()
    first, runs = words.windows(size)
    text = owner[np.searchsorted(words.edges, first, side="right") - 1]
    start = words.edges[np.searchsorted(owner, np.arange(len(texts)))]
    return text, first - start[text], runs.view(np.int64)


def _lists(text: np.ndarray, hashes: np.ndarray, texts: int) -> pa.Array:
    """The ``hashes`` of each text, as lists."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), pa.array(hashes))


def _lines(pages: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array, pa.Array]:
    """Each page's blocks as the lines of one text, a hash that equal texts share, the blocks' elements, and whether there is a choice.

    A page's only main element is its main text, whatever other pages share of it.
    """
    found = [page_blocks(p) for p in pages.to_pylist()]
    texts = pa.array(["\n".join(lines) for lines, _ in found], pa.string())
    raw, edges = text_bytes(texts)
    names = spans(BYTE_VALUES[raw], edges[:-1], edges[1:]).view(np.int64)
    elements = [numbers for _, numbers in found]
    return texts, pa.array(names), pa.array(elements, pa.list_(pa.int32())), pa.array([len(set(e)) > 1 or 0 in e for e in elements])


def own_text(text: str, elements: list[int], shared: np.ndarray) -> str:
    """What a page has for itself; ``shared`` has the places of the words that start a run of the host's boilerplate.

    An element is boilerplate if all its lines that are long enough for a run are.
    If all elements are, they stay, as the page has no other main text.
    """
    lines = [line.split(" ") for line in text.split("\n")]
    edges = np.cumsum([0, *map(len, lines)])
    covered = np.zeros(edges[-1], dtype=bool)
    covered[(shared[:, None] + np.arange(SHARED_WORDS)).ravel()] = True
    if not any(elements):
        return " ".join(w for w, c in zip(text.replace("\n", " ").split(" "), covered.tolist(), strict=True) if not c)
    long = [(e, covered[a:b].all()) for e, a, b in zip(elements, edges[:-1], edges[1:], strict=True) if b - a >= SHARED_WORDS]
    gone = {e for e, _ in long} - {e for e, common in long if not common}
    kept = [" ".join(line) for e, line in zip(elements, lines, strict=True) if e not in gone]
    return " ".join(kept) or text.replace("\n", " ")


def main_text(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the ``page`` column.

    The text is empty for null and empty pages and for pages without any.  Pages with
    several main elements or none ask which of their runs of words all pages of their
    host share, and every page answers for the runs that it may have.  Pages with the
    same text count as one, so a copied page keeps its text.
    """
    shared_root(pages.sparkSession)
    columns = [c for c in pages.columns if c.lower() not in ("text", page.lower())]
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)))
    hosted = pages.withColumn("_host", host)
    size = pages.agg(F.sum(F.octet_length(page))).first()[0] or 0
    width = 1 << 18
    while width < size // 16 and width < MOST_BITS:
        width *= 2
    name, choice = T.StructField("_page", T.LongType()), T.StructField("_choice", T.BooleanType())

    def asked(html_pages: pa.Array) -> list[pa.Array]:
        texts, _, _, choice = _lines(html_pages)
        text, _, found = word_runs(pc.if_else(choice, texts, ""))
        return [_lists(text, found, len(texts))]

    asks = append_columns(hosted, page, [T.StructField("_runs", T.ArrayType(T.LongType()))], asked, [])
    wanted = MaybeAmong(asks.select(F.explode("_runs").alias("_run")), "_run", width)

    def runs(html_pages: pa.Array) -> list[pa.Array]:
        texts, names, _, choice = _lines(html_pages)
        text, _, found = word_runs(texts)
        kept = wanted(found)
        return [names, choice, _lists(text[kept], found[kept], len(texts))]

    each = append_columns(hosted, page, [name, choice, T.StructField("_runs", T.ArrayType(T.LongType()))], runs, ["_host"])
    # One shuffle serves to tell runs apart, to count them and to join the counts.
    each = each.select("_host", "_page", "_choice", F.explode("_runs").alias("_run")).repartition("_host", "_run")
    each = each.groupBy("_host", "_run", "_page").agg(F.max("_choice").alias("_choice"))
    counted = each.groupBy("_host", "_run").agg(F.count(F.lit(1)).alias("_pages"), F.max("_choice").alias("_asked"))
    common = counted.where((F.col("_pages") >= SHARING_PAGES) & F.col("_asked")).select("_host", "_run")
    gone = each.where("_choice").join(common, ["_host", "_run"]).groupBy("_host", "_page").agg(F.collect_list("_run").alias("_gone")).checkpoint()
    sharing = MaybeAmong(gone, "_page", width)

    def told(html_pages: pa.Array) -> list[pa.Array]:
        texts, names, elements, choice = _lines(html_pages)
        return [texts, names, elements, pc.and_(choice, pa.array(sharing(names.to_numpy())))]

    fields = [T.StructField("text", T.StringType()), name, T.StructField("_elements", T.ArrayType(T.IntegerType())), choice]
    texts = append_columns(hosted, page, fields, told, [*columns, "_host"])
    alone = texts.where(~F.col("_choice")).select(*columns, F.translate("text", "\n", " ").alias("text"))
    joined = texts.where("_choice").join(gone, ["_host", "_page"], "left").select(*columns, "text", "_elements", "_gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                *kept, lines, elements, shared = block.columns
                text, first, found = word_runs(lines)
                edges = np.searchsorted(text, np.arange(len(lines) + 1))
                own = []
                for i, (line, numbers, hashes) in enumerate(zip(lines.to_pylist(), elements.to_pylist(), shared, strict=True)):
                    here = slice(edges[i], edges[i + 1])
                    starts = first[here][np.isin(found[here], hashes.values.to_numpy())] if hashes.is_valid else first[:0]
                    own.append(own_text(line, numbers, starts))
                yield pa.RecordBatch.from_arrays([*kept, pa.array(own, pa.string())], names=[*columns, "text"])

    return alone.unionByName(joined.mapInArrow(cut, alone.schema))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
