"""Near-duplicates, repeated lines and passages, fingerprints and address rules against plain versions."""

from __future__ import annotations

import hashlib
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stridelake.llm import line_dedup, near_dedup, order_minhash, passage_dedup, url_rules

SCHEMA = "doc_id long, text string, key string, node long, line string, block int"  # with columns that clash with the operators' own


def table(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "k", None, "l", 1) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def prose(rng, n):
    return ["".join(rng.choices("bcdfglmnprst", k=2)) + rng.choice("aeiou") + str(rng.randrange(300)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented documents: originals, a large group of like ones at every distance, exact copies and odd rows."""
    rng = random.Random(11)
    base, out = prose(rng, 120), [None, "", " \n", "one", "one", "two words"]
    for _ in range(150):
        out.append(" ".join(w if rng.random() > 0.03 else rng.choice(prose(rng, 3)) for w in base))
    out += [" ".join(prose(rng, rng.randrange(3, 80))) for _ in range(40)]
    return out + out[20:30]


def plain_components(texts, n, percent):
    sets = [set(near_dedup.shingle_set(t, n).tolist()) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("task_shingles", [near_dedup.TASK_SHINGLES, 6000])
def test_near_duplicates_equal_comparing_all_pairs(spark, texts, task_shingles):
    got = near_dedup.near_duplicates(table(spark, texts), 3, 85, task_shingles).orderBy("doc_id").collect()
    want = plain_components(texts, 3, 85)
    assert [r["component_id"] for r in got] == want and len(set(want)) > 30
    assert [r["kept"] for r in got] == [i == c for i, c in enumerate(want)]


def test_near_duplicates_of_odd_tables(spark):
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0
    rows = near_dedup.near_duplicates(table(spark, ["same words"] * 4, [5, 5, None, 9])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)]


def test_memory_to_index_signatures_does_not_grow_with_the_batch():
    signatures = np.random.default_rng(1).integers(0, 1 << 16, (10_000, near_dedup.PLACES), np.uint16)
    batch = pd.DataFrame({"node": range(10_000), "signature": [s.tobytes() for s in signatures]})
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in near_dedup.key_meetings(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows >= 10_000 * near_dedup.PLACES and peak < 40_000_000


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_equal_comparing_all_pairs(spark):
    rng = random.Random(2)
    lines = ["".join(rng.choices("abcé 漢", k=rng.randrange(20, 34))).strip(" ").ljust(20, "z") for _ in range(12)]
    for _ in range(150):  # made-up lines with up to four typing errors
        line = list(rng.choice(lines[:30]))
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(line))
            line[at:at + rng.randrange(2)] = rng.choice(["", "x", "y"])
        lines.append("".join(line).strip(" ").ljust(20, "z"))
    texts = ["\n".join([*lines[i:i + 6], "short"]) for i in range(0, len(lines), 6)] + [None, ""]
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(table(spark, texts)).collect()}
    seen = []
    for i, text in enumerate(texts):
        gone = []
        for k, line in enumerate((text or "").split("\n")):
            if line:
                if any(line == other or min(len(line), len(other)) >= 20 and edit_distance(line, other) <= 2 for other in seen):
                    gone.append(k)
                seen.append(line)
        assert got[i]["repeated_lines"] == gone
        assert got[i]["text"] == (text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone))
    assert line_dedup.without_repeated_lines(table(spark, [])).count() == 0


def test_short_lines_go_only_as_exact_copies_with_a_word(spark):
    texts = ["Read more\n}\n漢字", "Read mode\n Read more \n}\n\n漢字", "7\n--\n7\n--"]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(table(spark, texts)).collect()}
    assert got == {0: texts[0], 1: "Read mode\n}\n", 2: "7\n--\n--"}


def test_repeated_passages_are_found_and_cut(spark):
    rng = random.Random(8)
    passage = prose(rng, 60)
    changed = [w if i % 20 != 9 else "changed" for i, w in enumerate(passage)]
    parts = [(prose(rng, 40), p, prose(rng, 30)) for p in (passage, passage, changed, prose(rng, 60), passage[:30])]
    texts = [" ".join(sum(p, [])) for p in parts] + [None, "", "short text"]
    docs = table(spark, texts)
    found = passage_dedup.repeated_passages(docs)
    rows = sorted(found.collect())
    assert [(r["doc_id"], r["source_id"]) for r in rows] == [(1, 0), (2, 0)]
    assert (rows[0]["start_word"], rows[0]["end_word"], rows[0]["source_start"], rows[0]["common"]) == (40, 100, 40, 1.0)
    assert rows[1]["end_word"] - rows[1]["start_word"] >= 50 and 0.9 < rows[1]["common"] < 1
    cut = {r["doc_id"]: r["text"] for r in passage_dedup.without_passages(docs, found).collect()}
    assert cut[1] == " ".join(parts[1][0] + parts[1][2]) and cut[0] == texts[0] and cut[5] is None and len(cut) == len(texts)
    assert passage_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_passages_apart_in_both_texts_are_all_found(spark):
    rng = random.Random(4)
    head, foot = prose(rng, 60), prose(rng, 60)
    texts = [" ".join(head + prose(rng, gap) + foot) for gap in (100, 100, 300, 500)]
    rows = sorted(passage_dedup.repeated_passages(table(spark, texts)).collect())
    assert [(r["doc_id"], r["start_word"], r["end_word"]) for r in rows] == [
        (1, 0, 60), (1, 160, 220), (2, 0, 60), (2, 360, 420), (3, 0, 60), (3, 560, 620)]


def test_passages_with_a_changed_part_between_them_are_judged_alone(spark):
    rng = random.Random(3)
    head, foot = prose(rng, 52), prose(rng, 52)
    docs = table(spark, [" ".join(head + prose(rng, 30) + foot) for _ in range(2)])
    rows = sorted(passage_dedup.repeated_passages(docs).collect())
    assert [(r["start_word"], r["end_word"], r["source_start"], r["common"]) for r in rows] == [(0, 52, 0, 1.0), (82, 134, 82, 1.0)]


@pytest.mark.parametrize("rows_a_batch", [1, 2, 10_000])
def test_every_long_copy_is_found_though_earlier_documents_hold_parts(spark, rows_a_batch):
    """All words in runs of 73 that an earlier document has too lie in reported passages, as a search over all pairs says."""
    rng = random.Random(21)
    passages = [prose(rng, 85) for _ in range(4)]
    texts = []
    for i in range(48):
        passage, kind = passages[i % 4], i // 4 % 6
        part = {0: passage[:45], 1: passage[41:], 2: passage, 3: passage, 4: passage[20:], 5: passage[:20] + prose(rng, 3) + passage[20:]}[kind]
        texts.append(prose(rng, rng.randrange(40)) + part + prose(rng, rng.randrange(40)))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, rows_a_batch)
    try:
        found = passage_dedup.repeated_passages(table(spark, [" ".join(t) for t in texts]).repartition(3)).collect()
    finally:
        spark.conf.set(setting, before)
    reported = {(r["doc_id"], w) for r in found for w in range(r["start_word"], r["end_word"])}
    earlier, expected = set(), set()
    for doc, words in enumerate(texts):
        runs = [tuple(words[i:i + 73]) for i in range(len(words) - 72)]
        expected |= {(doc, i + k) for i, run in enumerate(runs) if run in earlier for k in range(73)}
        earlier.update(runs)
    assert len(expected) > 1000 and not expected - reported
    assert all(r["source_id"] < r["doc_id"] and r["common"] >= 0.8 for r in found)


@pytest.mark.parametrize("batch_rows", [1, 10_000])
def test_a_passage_that_stands_twice_is_found_twice(spark, batch_rows):
    rng, setting = random.Random(9), "spark.sql.execution.arrow.maxRecordsPerBatch"
    passage = prose(rng, 60)
    docs = table(spark, [" ".join(passage), " ".join(passage + prose(rng, 100) + passage)])
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        rows = sorted(passage_dedup.repeated_passages(docs).collect())
    finally:
        spark.conf.set(setting, before)
    assert [(r["doc_id"], r["start_word"], r["end_word"]) for r in rows] == [(1, 0, 60), (1, 160, 220)]


def test_common_words_is_the_longest_common_subsequence():
    rng = np.random.default_rng(1)
    for _ in range(100):
        a, b = rng.integers(0, 5, rng.integers(1, 30)), rng.integers(0, 5, rng.integers(1, 30))
        table_ = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table_[i + 1, j + 1] = table_[i, j] + 1 if x == y else max(table_[i, j + 1], table_[i + 1, j])
        assert passage_dedup.common_words(a, b) == table_[-1, -1]


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(6)
    words = prose(rng, 400)
    near = [w if i % 80 else "new" for i, w in enumerate(words)]
    texts = [" ".join(words), " ".join(near), " ".join(words[200:] + words[:200]), " ".join(prose(rng, 400)), " ".join(words), None, "", "one", "a b " * 5000]
    docs = table(spark, texts)
    rows = {r["doc_id"]: r for r in order_minhash.edited_fingerprints(docs, blocks=3).collect()}
    full = [t or "" for t in texts]
    for i, text in enumerate(full):
        half = len(text) // 2
        edited = text[:len(text) - half] + full[(i + 1) % len(full)][:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0]["fingerprint"] == rows[4]["fingerprint"] != rows[1]["fingerprint"]
    assert rows[0]["near_next"] > 0.7 > rows[2]["near_next"] and rows[5]["near_next"] == 1 and rows[6]["near_next"] == 0
    assert order_minhash.edited_fingerprints(docs.limit(0)).count() == 0


def test_address_rules():
    trie = url_rules.RuleTrie([url_rules.Rule("org", "/", "allow"), url_rules.Rule("Example.org", "/es/", "block"),
                               url_rules.Rule("example.org", "/en/1", "block"), url_rules.Rule("com", "/de/", "block")])
    def verdict(url):
        rule = trie.match(*url_rules.split_address(url))
        return rule and (rule.verdict, rule.path)
    assert verdict("http://a.EXAMPLE.org/es/x?q=/") == ("block", "/es/")
    assert verdict("http://example.org/en/17") == ("block", "/en/1") and verdict("http://example.org/en/27") == ("allow", "/")
    assert verdict("http://example.org") is None and verdict("https://notexample.org/es") == ("allow", "/")
    assert verdict("http://x.com/de/") == ("block", "/de/") and verdict("http://x.com/de") is None and verdict(None) is None and verdict("x.org/") is None


def test_address_rules_over_rows(spark):
    pages = spark.createDataFrame([(1, "http://x.org/a#b", "h"), (None, None, None)], "page_id long, url string, host string")
    rows = url_rules.judge_pages(pages, [url_rules.Rule("org", "/a", "block")]).orderBy("page_id").collect()
    assert [tuple(r) for r in rows] == [(None, "", "", None, "allow"), (1, "x.org", "/a", "org/a", "block")]


def test_pipeline_keeps_columns_and_clean_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.materialize(stage(spark, docs, data_root), "stage")
        assert docs.schema.simpleString() == before.schema.simpleString() and 0 < docs.count() <= before.count(), name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_root)
    assert packed.count() == docs.count() and packed.where(F.col("padded_tokens") < F.col("n_tokens")).count() == 0
