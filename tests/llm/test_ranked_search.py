"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from stridelake.llm import ranked_search

WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return [w.translate(LOWER) for w in WORD.findall(text or "")]


def every_score(documents, queries, k):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in documents if doc_id is not None and words(text)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(w for _, c in counts for w in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(words(text))
    for item, terms in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                        for w in terms if c[w])
            scores += [(-score, doc_id)] if score else []
        for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc_id, -score


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with ties, copies, common and rare words."""
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünï", "漢字", "THE", "the", "x1"]
    draw = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.02)), len(vocabulary) - 1)] for _ in range(n))
    documents = [(i, draw(rng.randrange(1, 80))) for i in range(1500)]
    documents += [(2000 + i, documents[7][1]) for i in range(90)]
    documents += [(3000, None), (3001, "?! --"), (3002, draw(40_000)), (None, "w1 w2"), (3, documents[3][1]), (3003, "w1_w2 w3;W4")]
    queries = [(i, draw(12)) for i in range(40)] + [(50, documents[7][1]), (51, None), (52, "..."), (53, "unheard"), (None, "w5 w9"),
                                                    (0, "w1 w200"), (54, "ÜNÏ the 漢字")]
    return documents, queries


@pytest.mark.parametrize("k, cells, together", [(50, 16_000_000, 2000), (3, 60_000, 2000), (5, 60_000, 9)])
def test_results_equal_scoring_all(spark, tables, monkeypatch, k, cells, together):
    monkeypatch.setattr(ranked_search, "SHARD_CELLS", cells)
    monkeypatch.setattr(ranked_search, "QUERIES_TOGETHER", together)
    documents, queries = (spark.createDataFrame(rows, f"{key} long, text string, score string").repartition(3)
                          for rows, key in (([(*r, "clash") for r in tables[0]], "doc_id"), ([(*r, "clash") for r in tables[1]], "item_id")))
    got = [tuple(r) for r in ranked_search.ranked_documents(documents, queries, k).collect()]
    order = lambda r: (str(r[0]), r[1])
    assert sorted(got, key=order) == sorted(every_score(*tables, k), key=order)


def test_blocks_are_skipped():
    """With one document far ahead, most posting lists need not be opened."""
    rng = np.random.default_rng(2)
    impacts = (rng.random((2000, 60)) * 1000 * (rng.random((2000, 60)) < 0.2)).astype(np.float32)
    impacts[:5] = 900_000
    every = np.arange(60)
    shard = ranked_search.Shard(np.arange(2000), impacts, np.full(60, 100), [every] * 60)
    assert shard.best(every, 5)[0].tolist() == [0, 1, 2, 3, 4]
    assert len(shard.lists) < 5


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = documents.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.ranked_documents(documents.limit(0), queries).count() == 0
    assert ranked_search.ranked_documents(documents, queries.limit(0)).count() == 0
