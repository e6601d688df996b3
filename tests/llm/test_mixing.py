"""Source mixing against plain water-filling, and its odd rows."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pytest

from stridelake.llm import source_mixing

# Made-up texts. Columns "copies" and "target" clash with the operator's own.
SCHEMA = "doc_id long, text string, source string, copies int, target string"


def plain_targets(sizes: dict, weights: dict, share: float, most: float) -> dict:
    target, free, left = {}, {s for s in sizes if weights.get(s, 0) > 0}, share * sum(sizes.values())
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > most * sizes[s]}
        if not over:
            return {s: 0.0 for s in sizes} | target | {s: level * weights[s] for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return {s: 0.0 for s in sizes} | target


@pytest.fixture(scope="module")
def documents(spark):
    names = ["b", "a", "Z", "é", None, "", "😀", "c"]
    rows = [(i, " ".join(["word"] * (1 + i * 7 % 40)), names[min(i % 11, 7)], 9, "x") for i in range(3000)]
    rows += [(3000, None, "a", 1, "x"), (3001, " \t\n", "empty", 1, "x"), (None, "no id", "a", 1, "x"), (5, rows[5][1], rows[5][2], 9, "x"),
             (3002, "long word " * 50_000, "é", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_are_numbered_by_code_point_with_null_last(documents):
    got = {r["source"]: r["number"] for r in source_mixing.numbered_sources(documents).collect()}
    assert [name for name, _ in sorted(got.items(), key=lambda x: x[1])] == ["", "Z", "a", "b", "c", "empty", "é", "😀", None]
    assert sorted(got.values()) == list(range(9))


@pytest.mark.parametrize("share, most", [(1.5, 2.0), (0.3, 1.0), (5.0, 2.5)])
def test_targets_equal_plain_water_filling_and_are_met(spark, documents, share, most):
    weights = {"a": 3, "b": 1, "c": 2, "é": 9, None: 4, "": 1, "😀": 0, "empty": 2}
    table = spark.createDataFrame([*weights.items()], "source string, weight int")
    rows = source_mixing.copies_to_take(documents, table, share, most, seed=3).collect()
    assert len(rows) == documents.count()
    words, sizes, taken = {r["doc_id"]: r["text"] for r in documents.collect()}, defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", words[r["doc_id"]] or ""))
        assert 0 <= r["copies"] <= -(-most // 1)
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
    expected = plain_targets(sizes, weights, share, most)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    for source in sizes:  # within four standard deviations of independent draws
        rate = expected[source] / sizes[source] if sizes[source] else 0
        spread = math.sqrt(sum(r["size"] ** 2 for r in rows if r["source"] == source) * (rate % 1) * (1 - rate % 1))
        assert abs(taken[source] - expected[source]) <= 4 * spread + 1e-6


def test_reruns_agree_and_the_mixture_repeats_rows(spark, documents):
    table = spark.createDataFrame([("a", 1), ("b", 2), ("c", 1)], "source string, weight int")
    once, again = (sorted((str(r["doc_id"]), r["copies"]) for r in source_mixing.copies_to_take(d, table, 1.2).collect())
                   for d in (documents, documents.repartition(7)))
    assert once == again
    mixed = source_mixing.mixture(documents, table, 1.2)
    assert set(mixed.columns) == {*documents.columns, "copy"}
    assert mixed.count() == sum(n for doc_id, n in once if doc_id != "None")


def test_an_empty_table_gives_an_empty_mix(spark, documents):
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert source_mixing.copies_to_take(documents.limit(0), weights).count() == 0
    assert source_mixing.numbered_sources(documents.limit(0)).count() == 0
