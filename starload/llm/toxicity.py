"""Toxicity scores from a weighted finite-state grammar of clauses.

Single insulting words say little about a text: they may be denied ("not an
idiot") or quoted ("he called them scum").  So texts are read clause by clause.
Five small transducers read a clause's words together: insult and threat words
give weights, and target, negation and reported-speech words change the state
that decides under which reading a weight counts.  A text's score is a logistic
function of its weights by reading.

The grammar starts from short word lists.  Labelled texts add insult words and
word beginnings, weigh them, and show how much each reading counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.llm.columns import append_columns, bounded_sample, fold

WORD = re.compile(r"[^\W_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")

# Starting word lists: English, German, French, Spanish.
INSULTS = "idiot moron stupid scum trash worthless pathetic disgusting loser clown dumb idiotisch dumm abschaum trottel stupide crétin ordure estúpido imbécil basura".split()
THREATS = "kill hurt destroy punch umbringen töten verletzen tuer frapper matar golpear".split()
TARGETS = frozenset("you your yours he she they them du dich dein ihr euch tu toi vous tú usted vosotros".split())
NEGATIONS = frozenset("not no never isn aren don nicht kein keine nie pas jamais nunca jamás".split())
REPORTS = frozenset("said says called wrote quoted told sagte schrieb nannte disait écrit appelé dijo escribió llamó".split())

#: A negation reaches this many words further.
NEGATION_REACH = 3
#: Log-likelihood ratio from which a term's link with toxic texts is no accident, among some million terms.
SURPRISE = 30
READINGS = ("insult", "aimed insult", "threat", "aimed threat", "negated", "reported")


def clause_weights(words: list[str], weigh) -> list[float]:
    """Weights of one clause by reading, in the order of ``READINGS``.

    ``weigh`` maps a word to ``(insult weight, threat weight)``.  The state is the
    product of the negation transducer (words its reach still covers), the report
    transducer (on from a reporting word to the clause's end) and the target
    transducer (on if the clause names a target anywhere).
    """
    out = [0.0] * len(READINGS)
    aimed = not TARGETS.isdisjoint(words)
    negated, reported = 0, False
    for word in words:
        if word in NEGATIONS:
            negated = NEGATION_REACH + 1
        elif word in REPORTS:
            reported = True
        else:
            for kind, weight in enumerate(weigh(word)):
                if weight:
                    out[5 if reported else 4 if negated else 2 * kind + aimed] += weight
        negated = max(0, negated - 1)
    return out


@dataclass
class ToxicityModel:
    """Weights of insult and threat words, of insult word beginnings, and of readings."""

    insults: dict[str, float]
    threats: dict[str, float]
    beginnings: dict[str, float]
    readings: np.ndarray = field(default_factory=lambda: np.array([1.0, 1.5, 1.0, 1.5, 0.2, 0.4]))
    bias: float = -3.0

    def weigh(self, word: str) -> tuple[float, float]:
        longest = next((self.beginnings[word[:n]] for n in (6, 5, 4) if word[:n] in self.beginnings), 0.0)
        return self.insults.get(word, longest), self.threats.get(word, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in {*self.insults, *self.threats, *self.beginnings}:
            found.add_word(term, len(term))
        found.make_automaton()
        return found

    def features(self, text: str | None, automaton: ahocorasick.Automaton) -> list[float]:
        """Weights of a whole text by reading; only clauses with a weighted word are read."""
        out = [0.0] * len(READINGS)
        text, done = (text or "").lower(), -1
        for end, size in automaton.iter(text) if len(automaton) else ():
            start = end - size + 1
            if start < done or (start and text[start - 1].isalnum()):
                continue
            first = max(text.rfind(mark, 0, start) for mark in ".!?;:\n") + 1
            last = CLAUSE_END.search(text, end)
            done = last.start() if last else len(text)
            for k, weight in enumerate(clause_weights(WORD.findall(text, first, done), self.weigh)):
                out[k] += weight
        return out

    def predict(self, df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

        Null and empty texts, and texts without a weighted word, get the lowest
        score that the grammar gives.
        """

        made: list[ahocorasick.Automaton] = []

        def compute(texts: pa.Array) -> list[pa.Array]:
            if not made:
                made.append(self.automaton())
            rows = np.array([self.features(t, made[0]) for t in texts.to_pylist()]).reshape(-1, len(READINGS))
            score = 1 / (1 + np.exp(-np.clip(np.log1p(rows) @ self.readings + self.bias, -30, 30)))
            return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

        return append_columns(df, text, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], compute, keep)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each word and each word beginning (marked ``*``), by label."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            words = set(WORD.findall((text or "").lower()))
            counts[label].update(words | {w[:n] + "*" for w in words for n in (4, 5, 6) if len(w) >= n})
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_pydict({"term": terms, "clean": [counts[0][t] for t in terms], "toxic": [counts[1][t] for t in terms]})


def _logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, with coefficients drawn towards ``prior``."""
    at = prior.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (p - y) + pull * (at - prior)
        at -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + pull * np.eye(len(at)), slope)
    return at


def fit_toxicity(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = 8000) -> ToxicityModel:
    """Learn the grammar's weights from at most about ``rows`` labelled texts, chosen by key hash.

    Labels other than 0 and 1 are left out.  Without labelled texts the model
    keeps its starting word lists and weights.
    """
    wanted = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")).dropDuplicates(["_key"])
    # At most about ``rows`` keys, so the sample can be broadcast.
    sample = texts.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(bounded_sample(wanted, "_key", rows)), "_key").checkpoint()
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    model = ToxicityModel({w: 2.0 for w in INSULTS}, {w: 2.0 for w in THREATS}, {})
    if not toxic or not clean:
        return model

    counts = sample.select("text", "label").mapInArrow(_term_counts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = toxic / (toxic + clean)
    known = F.col("term").isin(INSULTS + THREATS)
    seen = F.col("toxic") + F.col("clean")
    surprise = 2 * (F.col("toxic") * F.ln(F.col("toxic") / (seen * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.ln(F.col("clean") / (seen * (1 - share)))).otherwise(0.0))
    # Only terms that are much likelier in toxic texts, and hardly so by chance, are learnt.
    learnt = (F.col("toxic") >= 3) & (F.col("toxic") * clean > 4 * F.col("clean") * toxic) & (surprise > SURPRISE)
    for r in counts.where(known | learnt).toLocalIterator():
        weight = float(np.log((r["toxic"] + 0.5) / (toxic + 1)) - np.log((r["clean"] + 0.5) / (clean + 1)))
        term = r["term"]
        if term.endswith("*"):
            model.beginnings[term[:-1]] = weight
        elif term in model.threats:
            model.threats[term] = max(0.0, weight)
        else:
            model.insults[term] = max(0.0, weight)
    for terms in (model.insults, model.threats):
        for term in [t for t, w in terms.items() if not w]:
            del terms[term]

    def features(texts: pa.Array) -> list[pa.Array]:
        automaton = model.automaton()
        return [pa.array([model.features(t, automaton) for t in texts.to_pylist()], pa.list_(pa.float64()))]

    found = append_columns(sample, "text", [T.StructField("features", T.ArrayType(T.DoubleType()))], features, ["_key", "label"]).toArrow().sort_by("_key")
    x = np.log1p(np.array(found["features"].to_pylist()))
    fitted = _logistic(np.column_stack([x, np.ones(len(x))]), found["label"].to_numpy().astype(float), np.array([*model.readings, model.bias]))
    model.readings, model.bias = np.maximum(fitted[:-1], 0), float(fitted[-1])
    return model


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fold."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_toxicity(documents, labels.where(fold("doc_id", 5) != 0))
    return model.predict(documents, keep=["doc_id"]).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
