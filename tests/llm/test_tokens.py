"""Tokenisation, packing, token shards and quality rules against the libraries and plain versions."""

from __future__ import annotations

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridelake.llm import fertility, length_buckets, pair_bpe, token_shards, word_pieces
from stridelake.llm.jobs import BYTE_LEVEL, WITH_BYTE_FALLBACK, vocabulary
from stridelake.llm.wavelet import WaveletMatrix

TEXTS = [None, "", " ", "word", "The cat, the cat's hat.\nA line", "two  spaces\t\ttabs\r\n\n end ", "Ünïcödé 漢字 ひらがな 🙂 ñandú",
         "<|endoftext|> in <|endoftext|>text", "a" * 5000, "don't we'll I'm 12345 !!??", "x\x1cy   z \x00 q", " lead", "\nnew\n", "naïve " * 3000]
SCHEMA = "doc_id long, text string, ids string, known int"  # with columns that clash with the operators' own


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "clash", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[3:5] + [(None, "no id", None, 1)], SCHEMA)


def library_ids(text):
    return Tokenizer.from_file(vocabulary(BYTE_LEVEL)).encode(text or "", add_special_tokens=False).ids


def test_pair_index_encoding_equals_the_library_and_round_trips(spark, documents):
    encoded = pair_bpe.encode_documents(documents, vocabulary(BYTE_LEVEL))
    got = pair_bpe.decode_documents(encoded, vocabulary(BYTE_LEVEL)).collect()
    assert len(got) == len(TEXTS) + 3
    for row in got:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]]
        assert np.frombuffer(row["ids"], np.uint32).tolist() == library_ids(text), text
        assert row["text"] == (text or "")
    assert pair_bpe.encode_documents(documents.limit(0), vocabulary(BYTE_LEVEL)).count() == 0


def test_longest_match_counts_equal_cutting_piece_by_piece():
    pieces = [b"ab", b"abc", b"abcde", b"bcd", b"cd", b"deab", b"aaaa", b"aa"]
    counter, rng = word_pieces.LongestMatchCounter(pieces), random.Random(5)
    for _ in range(3000):
        word = bytes(rng.choice(b"abcde") for _ in range(rng.randrange(20)))
        rest, n = word, 0
        while rest:
            rest = rest[max([len(p) for p in pieces if rest.startswith(p)], default=1):]
            n += 1
        assert counter.count(word) == n


def test_token_counts_of_odd_rows(documents):
    got = {r["doc_id"]: r for r in word_pieces.token_counts(documents, vocabulary(BYTE_LEVEL)).collect()}
    assert got[0]["n_tokens"] == got[1]["n_tokens"] == got[2]["n_words"] == 0
    assert (got[4]["n_words"], got[3]["n_tokens"]) == (7, 1) and None in got


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(3)
    for _ in range(40):
        lengths = np.unique(rng.integers(1, 40, 8))
        counts = rng.integers(1, 9, len(lengths))
        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
        from itertools import combinations
        best = min(padding([*some, lengths[-1]]) for k in range(3) for some in combinations(lengths[:-1], k))
        found = length_buckets.best_boundaries(lengths, counts, 3)
        assert len(found) <= 3 and padding(found) == best


def test_batches_hold_every_document_within_the_budget(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, 5, 5, 5, rng.randrange(1, 300), 5000]), "x") for i in range(3000)] + [(7, None, "x"), (None, 3, "x")]
    packed = length_buckets.pack(spark.createDataFrame(rows, "doc_id long, n_tokens long, batch string"), 1000, 4).toPandas()
    assert len(packed) == len(rows) and (packed.n_tokens <= packed.padded_tokens).all()
    sizes = packed.groupby(["padded_tokens", "slice", "batch"]).size().reset_index(name="n")
    assert ((sizes.n * sizes.padded_tokens <= 1000) | (sizes.n == 1)).all()
    assert not packed.duplicated(["padded_tokens", "slice", "batch", "place"]).any()
    assert length_buckets.pack(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0


def test_a_very_long_document_leaves_the_other_boundaries_exact(spark):
    lengths = [5, 7, 11, 5_000_000]
    packed = length_buckets.pack(spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n_tokens long"), 1000, 4)
    assert sorted(r["padded_tokens"] for r in packed.collect()) == lengths


def test_wavelet_matrix_answers_like_the_plain_sequence():
    rng = np.random.default_rng(2)
    for size, high in ((0, 1), (1, 1), (700, 3), (3000, 60000), (513 * 8, 300)):
        values = rng.integers(0, high, size).astype(np.uint32)
        matrix = WaveletMatrix.build(values)
        assert (matrix.values() == values).all()
        for at in rng.integers(0, size, 20) if size else []:
            value = int(values[at])
            places = np.flatnonzero(values == value)
            assert matrix.access(at) == value and matrix.rank(value, at) == (places < at).sum()
            assert matrix.select(value, len(places) - 1) == places[-1]
        assert matrix.rank(high + 5, size) == 0


def test_shards_give_every_document_back_in_order(spark, documents):
    path = os.path.join(tempfile.mkdtemp(prefix="shards-"), "out")
    rows = documents.union(documents.where("doc_id in (3, 9)"))  # equal rows, and shards that are equal
    token_shards.write_shards(rows, vocabulary(BYTE_LEVEL), path, shard_tokens=50)
    got = sorted(token_shards.read_documents(spark, path).collect(), key=lambda row: row["start"])
    start, expected = 0, sorted((r["doc_id"], r["text"]) for r in rows.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect())
    for row, (doc_id, text) in zip(got, expected, strict=True):
        assert row["doc_id"] == doc_id
        ids = np.array(library_ids(text) + [0], np.uint32)
        assert row["start"] == start and zlib.crc32(row["ids"]) == zlib.crc32(ids.tobytes())
        start += len(ids)
    assert spark.read.parquet(path).count() > 3
    token_shards.write_shards(documents.limit(0), vocabulary(BYTE_LEVEL), path + "-empty")
    assert token_shards.read_documents(spark, path + "-empty").count() == 0


def test_new_words_go_straight_to_the_model(monkeypatch):
    class Counting:
        """The library's tokenizer, with a count of the texts that pass through all its steps."""

        texts = 0

        def __init__(self, model):
            self.inner = Tokenizer(model)

        @classmethod
        def from_file(cls, path):
            out = cls.__new__(cls)
            out.inner = Tokenizer.from_file(path)
            return out

        def encode_batch_fast(self, texts, **options):
            Counting.texts += len(texts)
            return self.inner.encode_batch_fast(texts, **options)

        def __getattr__(self, name):
            return getattr(self.inner, name)

    monkeypatch.setattr(token_shards, "Tokenizer", Counting)
    rng = random.Random(12)
    words = ["".join(rng.choices("aeiourstlnéß漢", k=rng.randrange(1, 12))) + rng.choice(["", "", ".", ","]) for _ in range(3000)]
    text = " ".join(words)
    ids = next(token_shards.LibraryEncoder(vocabulary(BYTE_LEVEL)).encode([text]))
    assert ids.tolist() == library_ids(text) and Counting.texts <= 2  # the two marks


def test_word_statistics_equal_a_plain_count():
    rng = random.Random(9)
    for _ in range(200):
        words = [rng.choice("a b c d e f g".split()).encode() for _ in range(rng.randrange(40))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert fertility.repeated_words(words) == len(covered)
    text = "one #two\n one #two\n\n\t\none #two\n$|"
    assert fertility.word_statistics(text, text.encode().split()) == (7, 23, 5, 1, 6)


def test_quality_verdicts(spark):
    rng = random.Random(4)
    syllables = "ta re min sol ver an the ing con der pli mar to be light ques".split()
    prose = " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(300))
    rows = [(1, prose, "en"), (2, "spam words here " * 100, "en"), (3, None, None), (4, " ".join("%&#"[i % 3] * (1 + i * i % 7) for i in range(300)), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in fertility.judge_quality(docs, vocabulary(WITH_BYTE_FALLBACK)).collect()}
    assert got[1] == (False, True) and got[2] == (True, False) and got[3] == (True, False) and not got[4][1]
    assert fertility.good_documents(docs, vocabulary(WITH_BYTE_FALLBACK)).collect() == [docs.first()]
