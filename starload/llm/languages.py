"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character-trigram counts, damped, weighted by
inverse document frequency and normalised.  Each language has a few centroids,
found by spherical k-means, since one language may hold several kinds of text.
A text takes the language of the centroid with the highest cosine, and is
rejected if that cosine is lower than nearly all labelled texts of its length have.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.columns import append_columns, bounded_sample, fold

UNKNOWN = "und"
BITS = 12
#: So many labelled texts of about one length tell which cosines are too low for it.
FEWEST = 20
LETTER = regex.compile(r"\p{L}")

# ASCII letters and all bytes of non-ASCII characters stay; the rest separates.
_FOLDED = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Damped counts of hashed byte trigrams, a row for each text (null: zeros)."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    ends = np.frombuffer(lowered.buffers()[1], dtype=np.int64)[lowered.offset : lowered.offset + len(lowered) + 1]
    raw = np.frombuffer(lowered.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    out = np.zeros((len(lowered), 1 << BITS), dtype=np.float32)
    if len(raw) < 3:
        return out
    folded = _FOLDED[raw]
    grams = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
    bins = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    bins[(folded[:-2] == 32) & (folded[1:-1] == 32)] = 0
    for i, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        if end - start >= 3:
            out[i] = np.bincount(bins[start : end - 2], minlength=1 << BITS)
    out[:, 0] = 0
    return np.log1p(out, out=out)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _clusters(rows: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means, started from rows that are far from each other."""
    chosen = [int(np.argmax(rows @ rows.mean(axis=0)))]
    nearest = rows @ rows[chosen[0]]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    centres = rows[chosen]
    for _ in range(rounds):
        own = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.stack([rows[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))]))
    return centres


def _centroids(rows: np.ndarray, names: np.ndarray, per_language: int) -> tuple[list[str], np.ndarray]:
    """The language of each centroid, and the centroids."""
    found = {name: _clusters(rows[names == name], per_language) for name in sorted(set(names))}
    return [name for name, centres in found.items() for _ in centres], np.concatenate(list(found.values()))


def _lengths(counts: np.ndarray) -> np.ndarray:
    """The number of different trigrams of each text, as a power of two, rounded down."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def _least_cosines(rows: np.ndarray, names: np.ndarray, lengths: np.ndarray, per_language: int) -> np.ndarray:
    """For each length, the cosine that nearly all texts reach with centroids learnt from other texts.

    Cosines grow with the length, so a length with too few texts takes the value of
    the next shorter one, and the shortest texts are all let through.  No text needs
    a higher cosine than longer ones do.
    """
    half, alone = np.zeros(len(names), dtype=int), np.zeros(len(names), dtype=bool)
    for name in set(names):
        own = np.flatnonzero(names == name)
        half[own], alone[own] = np.arange(len(own)) % 2, len(own) == 1
    least = np.zeros(BITS + 1)
    if alone.all():
        return least
    cosines = np.zeros(len(names))
    for k in (0, 1):
        cosines[half == k] = (rows[half == k] @ _centroids(rows[half != k], names[half != k], per_language)[1].T).max(axis=1)
    for length in range(BITS + 1):
        those = cosines[(lengths == length) & ~alone]
        if len(those) >= FEWEST:
            # Hundreds of texts don't show the lowest thousandth; their spread tells how low it may be.
            least[length] = max(0.0, min(np.quantile(those, 0.001), those.mean() - 3.09 * those.std()))
        elif length:
            least[length] = least[length - 1]
    return np.minimum.accumulate(least[::-1])[::-1]


@dataclass
class LanguageModel:
    """Languages by centroid, and for each length the cosine below which a text is rejected."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def predict(self, df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
        """Add ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``lang_rejected``.

        A text that is null or has no letter gets ``und``, score 0, and is
        rejected.  Of equally near languages the first by name wins.
        """
        languages, centroids, weights, least = self.languages, self.centroids, self.weights, self.least

        def compute(texts: pa.Array) -> list[pa.Array]:
            if not languages:
                return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts))), pa.array([True] * len(texts))]
            known = np.array([bool(t and LETTER.search(t)) for t in texts.to_pylist()], dtype=bool)
            counts = trigram_counts(texts)
            cosines = _unit(counts * weights) @ centroids.T
            best = np.argmax(cosines, axis=1)
            score = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0.0).astype(float)
            names = [languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            return [pa.array(names, pa.string()), pa.array(score), pa.array(~known | (score < least[_lengths(counts)]))]

        fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("lang_rejected", T.BooleanType())]
        return append_columns(df, text, fields, compute, keep)


def fit_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = 4000, per_language: int = 4
) -> LanguageModel:
    """Learn centroids from at most about ``rows`` labelled texts, chosen by key hash.

    Texts without a label or a letter are left out.  ``per_language`` bounds the
    centroids of a language.  If nothing is left to learn from, the model knows no
    language and gives every text ``und``.
    """
    wanted = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sample = bounded_sample(wanted, key, rows).select(F.col(key).alias("_key"), F.col(lang).alias("_lang"), F.col(text).alias("_text"))

    def vectors(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([r.astype(np.float16).tobytes() for r in trigram_counts(texts)], pa.binary())]

    found = append_columns(sample, "_text", [T.StructField("vector", T.BinaryType())], vectors, ["_key", "_lang"]).toArrow().sort_by("_key")
    if not len(found):
        none = np.zeros((0, 1 << BITS), dtype=np.float32)
        return LanguageModel([], none, none, np.zeros(BITS + 1))
    counts = np.stack([np.frombuffer(v, dtype=np.float16) for v in found["vector"].to_pylist()]).astype(np.float32)
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    rows_, names = _unit(counts * weights), np.array(found["_lang"].to_pylist())
    languages, centroids = _centroids(rows_, names, per_language)
    least = _least_cosines(rows_, names, _lengths(counts), per_language)
    return LanguageModel(languages, centroids, weights, least)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from labelled documents outside the held-out fold."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_languages(documents.where(fold("doc_id", 3) != 1))
    return model.predict(documents, keep=["doc_id"]).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "lang_rejected")
