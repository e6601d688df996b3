"""The corpus queries: one function of (spark, tables_dir) each, over the whole table named in it.

Vocabulary files of public tokenizers are read from ``tokenizer_dir``, by
default the folder that the environment variable ``TOKENIZER_DIR`` names; the
path must be valid on every executor.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import (
    conversation_repair, fertility, length_buckets, line_dedup, near_dedup, order_minhash, pair_bpe, passage_dedup, ranked_search,
    source_mixing, token_shards, url_rules, word_pieces,
)
from stridelake.llm.corpus import materialize, read_table
from stridelake.session import scratch_path

BYTE_LEVEL = "byte_bpe_50k.json"
WITH_BYTE_FALLBACK = "piece_bpe_32k.model"

PAGE_RULES = [
    url_rules.Rule("org", "/", "allow"),
    url_rules.Rule("example.org", "/es/", "block"),
    url_rules.Rule("example.org", "/en/1", "block"),
    url_rules.Rule("com", "/fr/", "allow"),
    url_rules.Rule("com", "/de/", "block"),
]


def vocabulary(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return word_pieces.token_counts(read_table(spark, tables_dir, "documents"), vocabulary(BYTE_LEVEL, tokenizer_dir))


def packed_batches(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The batch of every document, padded to the best length boundaries."""
    return length_buckets.pack(materialize(token_counts(spark, tables_dir, tokenizer_dir), "lengths"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    encoded = pair_bpe.encode_documents(read_table(spark, tables_dir, "documents"), vocabulary(BYTE_LEVEL, tokenizer_dir), decode=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the longest rule that fits its address."""
    return url_rules.judge_pages(read_table(spark, tables_dir, "pages"), PAGE_RULES)


def token_shard_index(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token shards and list every document's place and checksum, read back from them."""
    def crc32(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "start": batch["start"], "n_tokens": [len(ids) // 4 for ids in batch["ids"]],
                                "ids_crc32": [zlib.crc32(ids) for ids in batch["ids"]]})

    path = scratch_path(spark, "token-shards")
    token_shards.write_shards(read_table(spark, tables_dir, "documents"), vocabulary(BYTE_LEVEL, tokenizer_dir), path)
    return token_shards.read_documents(spark, path).mapInPandas(crc32, "doc_id long, start long, n_tokens long, ids_crc32 long")


def quality_verdicts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word statistics, tokenizer fertility and verdict of every document."""
    return fertility.judge_quality(read_table(spark, tables_dir, "documents"), vocabulary(WITH_BYTE_FALLBACK, tokenizer_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by a likeness of 0.85 of their three-word shingles, one kept of each component."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-MinHash fingerprint of every document, held against an edited text and the next document."""
    return order_minhash.edited_fingerprints(read_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line within two edits, and the numbers of those lines."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(documents)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat those of an earlier document."""
    return passage_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a mix of one and a half times all words takes each document: sources weigh 3, 1, 2 in turn and at most double."""
    documents = read_table(spark, tables_dir, "documents")
    number = source_mixing.numbered_sources(documents)
    weights = number.select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("number") % 3 + 1).cast("int")).alias("weight"))
    mixed = source_mixing.copies_to_take(documents, weights, share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that rank highest for the words of each benchmark item."""
    return ranked_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What it takes to repair the turns of every conversation: faults, edits, their cost and a digest of the result."""
    turns = read_table(spark, tables_dir, "conversations")
    return conversation_repair.repair_reports(conversation_repair.repaired_turns(turns))
