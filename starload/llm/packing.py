"""Pack documents into training sequences with related documents side by side.

1. Every document is turned into token ids once, which are written.
2. Spark counts in how many documents each token occurs.  There are no more counts
   than the tokenizer has tokens, so every task can have them all.
3. Documents are dealt to the shards of an inverted index by their most telling
   tokens: those with the highest BM25 weights.  Related documents meet in one
   shard, wherever they were stored, and a shard takes as many tokens as any other.
4. In a shard, a seed document opens a sequence, and BM25, with the statistics of the
   whole corpus, finds its nearest unused neighbours, which fill the sequence in order.

The last document of a sequence runs on into as many further ones as it needs and seeds
the one that it ends in, so no sequence needs padding.  Only a shard's last tokens can't
fill one; they form sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from starload.llm.columns import blocks
from starload.session import new_run_root

LENGTH = 4096
END = 2
#: Tokens that a shard's index holds at a time, in the order of their documents' topics.
POOL_TOKENS = 1 << 21
#: Tokens for each task; with more than MOST_TASKS of them, tasks grow instead.
TASK_TOKENS, MOST_TASKS = 1 << 22, 1 << 16
#: So many telling tokens order the documents.
TOPICS = ["_topic1", "_topic2", "_topic3"]
CACHED_WORDS = 1 << 20
K1, B = 1.2, 0.75
#: A token is common in an index if one in so many of its documents holds it.
COMMON = 16


def _stem_and_marks(word: str) -> tuple[str, str]:
    """A word without its closing marks, in lower case if it is plain ASCII, and the marks.

    The tokenizer folds case and always parts letters from marks, so both have
    the ids that they have together.
    """
    stem = word.rstrip(".,!?")
    if not (stem.isascii() and stem.isalpha()):
        return word, ""
    return stem.lower(), word[len(stem) :]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps its known words from task to task.

    It runs on one thread, since Spark already has a task for every core.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


class WordTokenizer:
    """Token ids of whole texts, with the ids of words seen before looked up.

    The tokenizer must drop white space and never join what it separates, so a
    text's ids are those of its words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}  # ids as 32-bit numbers

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text and the end mark; a null or empty text has only that."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        known = self.known
        new = {w: _stem_and_marks(w) for w in set().union(*split).difference(known)}
        parts = list({p for both in new.values() for p in both}.difference(known))
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False), strict=True):
            known[part] = array("I", found.ids).tobytes()
        for word, (stem, marks) in new.items():
            known[word] = known[stem] + known[marks]
        end = array("I", [END]).tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, words)) + end, dtype=np.uint32) for words in split]


class Statistics:
    """What BM25 needs to know of the whole corpus: each token's rarity and the mean length."""

    def __init__(self, documents: int, tokens: int, holding: dict[int, int]):
        self.tokens = tokens
        held = np.zeros(max(holding, default=0) + 1)
        held[list(holding)] = list(holding.values())
        self.rarity = np.log1p((documents - held + 0.5) / (held + 0.5))
        self.shared = held > 1
        self.mean = tokens / max(documents, 1)

    def weights(self, tokens: np.ndarray, times: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """BM25 weights of tokens that occur so many times in documents of these sizes."""
        return self.rarity[tokens] * times * (K1 + 1) / (times + K1 * (1 - B + B * sizes / self.mean))


def token_times(ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different tokens of a document and how often each occurs; ``places`` is scratch space with a place for each token."""
    places[ids] = np.arange(len(ids))
    times = np.bincount(places[ids], minlength=len(ids))
    last = np.flatnonzero(times)
    return ids[last], times[last]


def _documents(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype=np.uint32) for x in batch["ids"].to_pylist()]


def corpus_statistics(tokens: DataFrame, vocabulary: int) -> Statistics:
    """Statistics of all documents in ``tokens``; each task adds up its own before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, places = np.zeros(vocabulary + 2, dtype=np.int64), np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids in _documents(batch):
                held[token_times(ids, places)[0]] += 1
                held[vocabulary:] += (1, len(ids))
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["token", "documents"])

    counts = tokens.select("ids").mapInArrow(run, "token long, documents long").groupBy("token").agg(F.sum("documents")).collect()
    holding = dict(map(tuple, counts))
    documents, total = holding.pop(vocabulary, 0), holding.pop(vocabulary + 1, 0)
    return Statistics(documents, total, holding)


def by_topic(tokens: DataFrame, corpus: Statistics) -> DataFrame:
    """``tokens`` over shards of about equal size, documents with the same most telling tokens next to each other.

    Tokens that no other document has tell nothing.  The key decides between
    documents with the same topics, so any number of copies spreads over shards.
    """
    fields = [*tokens.schema.fields, *[T.StructField(c, T.IntegerType()) for c in TOPICS]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.zeros(len(corpus.rarity), dtype=np.int64)
        for batch in batches:
            topics = np.full((batch.num_rows, len(TOPICS)), -1, dtype=np.int32)
            for row, ids in zip(topics, _documents(batch), strict=True):
                found, times = token_times(ids, places)
                weights = corpus.weights(found, times, len(ids)) * corpus.shared[found]
                for place in range(min(len(row), len(found))):
                    best = weights.argmax()
                    if weights[best] <= 0:
                        break
                    row[place], weights[best] = found[best], 0
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, topics.T.copy())], names=[f.name for f in fields])

    shards = min(-(-corpus.tokens // TASK_TOKENS), MOST_TASKS)
    dealt = tokens.mapInArrow(run, T.StructType(fields)).repartitionByRange(max(shards, 1), *TOPICS, "key")
    return dealt.sortWithinPartitions(*TOPICS, "key", "ids").select("key", "ids")


class Neighbours:
    """A BM25 inverted index over the token ids of a pool of documents."""

    def __init__(self, docs: list[np.ndarray], corpus: Statistics):
        self.count = len(docs)
        sizes = np.array([len(d) for d in docs])
        keys, times = np.unique(np.concatenate(docs).astype(np.int64) * self.count + np.repeat(np.arange(self.count), sizes), return_counts=True)
        terms, self.docs = np.divmod(keys, self.count)
        fresh = np.concatenate([[True], terms[1:] != terms[:-1]])
        self.starts = np.append(np.flatnonzero(fresh), len(terms))
        self.list_of = np.cumsum(fresh) - 1
        self.weights = corpus.weights(terms, times, sizes[self.docs])
        self.by_doc = np.argsort(self.docs, kind="stable")
        self.doc_starts = np.searchsorted(self.docs[self.by_doc], np.arange(self.count + 1))
        # Lists with many of the documents are rows of a matrix, which add up faster.
        common = np.flatnonzero(np.diff(self.starts) * COMMON > self.count)
        self.row_of = np.full(len(self.starts), -1)
        self.row_of[common] = np.arange(len(common))
        rows = self.row_of[self.list_of]
        self.rows = np.zeros((len(common), self.count), dtype=np.float32)
        self.rows[rows[rows >= 0], self.docs[rows >= 0]] = self.weights[rows >= 0]

    def nearest(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents, best match first (ties by position)."""
        lists = self.list_of[self.by_doc[self.doc_starts[seed] : self.doc_starts[seed + 1]]]
        rows = self.row_of[lists]
        lists = lists[rows < 0]
        starts, sizes = self.starts[lists], self.starts[lists + 1] - self.starts[lists]
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(self.docs[at], weights=self.weights[at], minlength=self.count) + self.rows[rows[rows >= 0]].sum(axis=0)
        left = np.flatnonzero(unused)
        return left[np.argsort(-scores[left], kind="stable")]


class Packer:
    """Packs one shard's documents; gives rows of (key, start, ids, document's ids, sequence, offset)."""

    def __init__(self, first_sequence: int, length: int, corpus: Statistics):
        self.sequence, self.length, self.filled, self.corpus = first_sequence, length, 0, corpus

    def _put(self, key: int, ids: np.ndarray, start: int) -> Iterator[tuple]:
        """Add a document from ``start`` on to the open sequence and, where it is full, to the next ones."""
        while start < len(ids):
            taken = min(self.length - self.filled, len(ids) - start)
            yield key, start, ids[start : start + taken], len(ids), self.sequence, self.filled
            start += taken
            self.filled += taken
            if self.filled == self.length:
                self.sequence, self.filled = self.sequence + 1, 0

    def pool(self, docs: list[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        if not docs:
            return
        index = Neighbours([ids for _, ids in docs], self.corpus)
        unused = np.ones(len(docs), dtype=bool)
        seed = 0
        while unused.any():
            if unused[seed]:
                unused[seed] = False
                yield from self._put(*docs[seed], 0)
            for near in index.nearest(seed, unused).tolist():
                unused[near] = False
                opened = self.sequence
                yield from self._put(*docs[near], 0)
                if self.sequence != opened:  # the neighbour that was cut is the next seed
                    seed = near
                    break


def _split_tail(rows: list[tuple], length: int) -> Iterator[tuple]:
    """The rows of an unfilled sequence over sequences whose lengths are powers of two."""
    total, sequence = sum(len(r[2]) for r in rows), rows[0][4] if rows else 0
    room, offset = 0, 0
    for key, start, ids, size, _, _ in rows:
        at = 0
        while at < len(ids):
            if not room:
                room, offset, sequence = 1 << (total.bit_length() - 1), 0, sequence + 1
                total -= room
            taken = min(room, len(ids) - at)
            yield key, start + at, ids[at : at + taken], size, sequence - 1, offset
            at, room, offset = at + taken, room - taken, offset + taken


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """Every token of every document in exactly one piece of a sequence.

    Returns a row for each piece: ``key``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence, and ``ids`` unless ``with_ids`` is off.  ``key`` must be an
    integer; rows with a repeated key are packed one by one.  ``tokenizer`` is a
    tokenizer file that the driver and every executor can read.  Token ids are
    written to the shared folder once.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    fields = [T.StructField(key, source.schema["key"].dataType), *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    names = [f.name for f in fields]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        keys, starts, ids, sizes, sequences, offsets = zip(*rows, strict=True)
        columns = [keys, starts, [len(x) for x in ids], [zlib.crc32(x.astype("<u4").tobytes()) for x in ids], sizes, sequences, offsets]
        arrays = [pa.array(c, pa.int64()) for c in columns]
        if with_ids:
            arrays.append(pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for batch in batches:
            for block in blocks(batch, "text"):
                ids = [x.tobytes() for x in words.ids(block["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([block["key"], pa.array(ids, pa.binary())], names=["key", "ids"])

    path = f"{new_run_root(spark, 'packing')}/tokens"
    source.mapInArrow(tokenized, T.StructType([source.schema["key"], T.StructField("ids", T.BinaryType())])).write.parquet(path)
    tokens = spark.read.parquet(path)
    corpus = corpus_statistics(tokens, Tokenizer.from_file(tokenizer).get_vocab_size())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 36, length, corpus)
        waiting: list[tuple[int, np.ndarray]] = []
        open_rows: list[tuple] = []  # of the sequence that isn't full yet
        held = 0

        def finished(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            done: list[tuple] = []
            for row in rows:
                if open_rows and row[4] != open_rows[0][4]:
                    done += open_rows
                    open_rows.clear()
                open_rows.append(row)
                if len(done) > 2000:
                    yield batch_of(done)
                    done = []
            if done:
                yield batch_of(done)

        for batch in batches:
            for key_, ids in zip(batch["key"].to_pylist(), _documents(batch), strict=True):
                waiting.append((key_, ids))
                held += len(ids)
                if held >= POOL_TOKENS:
                    yield from finished(packer.pool(waiting))
                    waiting, held = [], 0
        yield from finished(packer.pool(waiting))
        if open_rows:
            tail = open_rows if sum(len(r[2]) for r in open_rows) < length else []
            rows = list(_split_tail(tail, length)) if tail else open_rows
            yield batch_of(rows)

    return by_topic(tokens, corpus).mapInArrow(run, T.StructType(fields))


def packed_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens; ``tokenizers`` is a folder, by default that of TOKENIZER_DIR."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack_documents(documents, f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", with_ids=False)
