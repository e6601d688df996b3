"""Exact top-k search by posting lists in blocks of like documents.

Documents are reduced to their words that some query asks for. Each task holds
a shard of them and keeps, for every word, the list of documents that hold it,
cut into blocks of documents pointing in a like direction. A block stores the
largest weight of each word in it, so the best score that any of its documents
could reach is known without looking at them. A block is skipped only if that
score is below the k-th best found so far, so no result is lost.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.corpus import materialize

QUERIES_TOGETHER = 2000  # queries answered in one pass over the documents; more take further passes
SHARD_CELLS = 16_000_000  # documents times words in a task's shard, 4 bytes each
DIRECTIONS = 5  # hyperplanes; documents on the same sides of all of them share a block
SEEDED_WITH = 256  # documents scored outright, for a first k-th best score

# ASCII letters and digits, and all bytes of other characters, make up words; A-Z is lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Totals(NamedTuple):
    documents: int  # that hold a word
    words: int  # with repeats

    def weight(self, holders: int) -> int:
        """What a word counts that stands in so many documents."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def impact(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How far a document of ``length`` words is about a word that stands in it so many times: under a million."""
        relative = 50 + 50 * length * self.documents // max(1, self.words)
        return 1_000_000_000 * times // (1000 * times + 20 * relative)


def _word_counts(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document with a word: ``doc_id``, ``length`` in words, and the asked words in it with their counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, words, times = [], [], []
            for text in batch["text"]:
                found = words_of(text)
                ids = np.fromiter(filter(None, map(number.get, found)), np.int32)
                held, n = np.unique(ids, return_counts=True)
                lengths.append(len(found))
                words.append((held - 1).astype(np.int32).tobytes())
                times.append(n.astype(np.int32).tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "length": lengths, "words": words, "times": times})

    rows = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    return rows.mapInPandas(count, "doc_id long, length long, words binary, times binary").where("length > 0")


def _holders(counts: DataFrame, n_words: int) -> np.ndarray:
    """In how many documents each asked word stands; tasks send one row a word."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(n_words, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["words"]), np.int32), minlength=n_words)
        yield pd.DataFrame({"word": np.flatnonzero(held), "n": held[held > 0]})

    out = np.zeros(n_words, np.int64)
    for word, n in counts.select("words").mapInPandas(add_up, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        out[word] = n
    return out


class PostingList(NamedTuple):
    documents: np.ndarray  # rows of the shard, block by block
    starts: np.ndarray
    words: np.ndarray  # those that some query asks for together with this list's
    largest: np.ndarray  # each block's largest impact of each of them


class Shard:
    """The posting lists of some documents, and the search through them."""

    def __init__(self, doc_ids: np.ndarray, impacts: np.ndarray, weights: np.ndarray, partners: list[np.ndarray]):
        """``impacts`` has a row a document and a column a word; ``partners`` lists the words asked for along with each."""
        score = impacts * weights.astype(np.float32)
        planes = np.random.default_rng(0).standard_normal((len(weights), DIRECTIONS)).astype(np.float32)
        sides = (score - score.mean(axis=0)) @ planes > 0
        direction = sides @ (1 << np.arange(DIRECTIONS))
        order = np.argsort(direction, kind="stable")
        self.doc_ids, self.impacts, self.direction = doc_ids[order], impacts[order], direction[order]
        self.weights, self.partners = weights, partners
        self.most = impacts.max(axis=0) * weights.astype(np.float64)
        self.lists: dict[int, PostingList] = {}

    def posting_list(self, word: int) -> PostingList:
        if word not in self.lists:
            held = np.flatnonzero(self.impacts[:, word])
            starts = np.flatnonzero(np.diff(self.direction[held], prepend=-1))
            words = self.partners[word]
            self.lists[word] = PostingList(held, starts, words, np.maximum.reduceat(self.impacts[np.ix_(held, words)], starts, axis=0))
        return self.lists[word]

    def scores(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Exact: whole numbers far below 2^53."""
        return self.impacts[np.ix_(rows, words)].astype(np.float64) @ self.weights[words].astype(np.float64)

    def best(self, words: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query, equal scores by ascending id."""
        words = words[np.argsort(-self.most[words], kind="stable")]
        left = np.cumsum(self.most[words][::-1])[::-1]  # what the words from here on can add up to at most
        seen = np.zeros(len(self.doc_ids), bool)
        rows = np.arange(min(SEEDED_WITH, len(seen)))
        found, scores = [], []

        def look_at(rows: np.ndarray) -> float:
            seen[rows] = True
            found.append(rows)
            scores.append(self.scores(rows, words))
            together = np.concatenate(scores)
            return np.partition(together, -k)[-k] if len(together) >= k else 0.0

        least = look_at(rows)
        for word, rest in zip(words.tolist(), left.tolist()):
            if rest < least or not self.most[word]:
                break  # documents with none of the words before can't get there any more
            blocks = self.posting_list(word)
            bounds = blocks.largest[:, np.searchsorted(blocks.words, words)].astype(np.float64) @ self.weights[words].astype(np.float64)
            open_blocks = np.repeat(bounds >= least, np.diff(blocks.starts, append=len(blocks.documents)))
            rows = blocks.documents[open_blocks]
            rows = rows[~seen[rows]]
            if len(rows):
                least = look_at(rows)
        rows, scores = np.concatenate(found), np.concatenate(scores)
        rows, scores = rows[scores > 0], scores[scores > 0]
        first = np.lexsort((self.doc_ids[rows], -scores))[:k]
        return self.doc_ids[rows[first]], scores[first]


def _search(counts: DataFrame, queries: list[tuple[int | None, np.ndarray]], weights: np.ndarray, totals: Totals, k: int) -> DataFrame:
    """The ``k`` best documents of each shard for each query."""
    n_words = len(weights)
    held = max(SEEDED_WITH, SHARD_CELLS // n_words)
    asked_with = [[] for _ in range(n_words)]
    for _, words in queries:
        for word in words.tolist():
            asked_with[word].append(words)
    partners = [np.unique(np.concatenate(sets)) for sets in asked_with]

    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = itertools.chain.from_iterable(batch.itertuples(index=False) for batch in batches)
        for part in itertools.batched(rows, held):
            words = [np.frombuffer(r.words, np.int32) for r in part]
            impacts = np.zeros((len(part), n_words), np.float32)
            at = np.repeat(np.arange(len(part)), [*map(len, words)])
            times = np.frombuffer(b"".join(r.times for r in part), np.int32).astype(np.int64)
            lengths = np.array([r.length for r in part], np.int64)
            impacts[at, np.concatenate(words)] = totals.impact(times, lengths[at])
            yield Shard(np.array([r.doc_id for r in part], np.int64), impacts, weights, partners)

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in shards(batches):
            doc_ids, scores = zip(*(shard.best(words, k) for _, words in queries))
            yield pd.DataFrame({"query": np.repeat(np.arange(len(queries)), [*map(len, doc_ids)]),
                                "doc_id": np.concatenate(doc_ids), "score": np.concatenate(scores).astype(np.int64)})

    return counts.mapInPandas(answer, "query int, doc_id long, score long")


def ranked_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best ``documents`` (``doc_id``, ``text``) for each of ``queries`` (``item_id``, ``text``).

    One row each: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, equal
    scores by ascending ``doc_id``. A score sums the weight of each distinct word
    of the query times its impact on the document, in whole numbers; documents
    with score 0 are left out. Rows of ``queries`` that share an ``item_id`` (null
    is one too) are one query with the words of all; one without words, or with
    words that no document holds, has no results. Null and empty texts hold no
    words and count nowhere. Rows of ``documents`` without ``doc_id`` can't be
    named and are left out; repeated rows are each ranked. Other columns are
    ignored. Queries are answered ``QUERIES_TOGETHER`` at a time against all
    documents.
    """
    spark = documents.sparkSession
    texts = materialize(queries.select(F.col("item_id").cast("long"), "text").where("text is not null"), "queries")
    passes = max(1, -(-texts.select("item_id").distinct().count() // QUERIES_TOGETHER))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for turn in range(passes):
        asked: dict[int | None, set[bytes]] = {}
        for item_id, text in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == turn).toLocalIterator():
            asked.setdefault(item_id, set()).update(words_of(text))
        number = {word: i for i, word in enumerate(sorted(set().union(*asked.values())), 1)}
        if not number:
            continue
        counts = materialize(_word_counts(documents, number), "word-counts")
        totals = Totals(*counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first())
        holders = _holders(counts, len(number))
        weights = np.array([totals.weight(n) for n in holders.tolist()], np.int64)
        items = [(item, np.array(sorted(number[w] - 1 for w in words), np.int64)) for item, words in asked.items() if words]
        found = materialize(_search(counts, items, weights, totals, k), "shard-results")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query int, item_id long")
        out = out.union(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return out
