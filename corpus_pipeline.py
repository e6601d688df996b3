"""From raw documents to training batches, in five stages.

Quality rules, line deduplication, near-duplicate documents, repeated passages
and packing. Each stage is a function of (spark, docs, tables_dir); all but the
last return the columns of ``docs``. ``run`` writes each stage's result to the
shared working folder and starts the next one from there, so a lost executor
never sends the pipeline back beyond the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm import fertility, length_buckets, line_dedup, near_dedup, passage_dedup, word_pieces
from stridelake.llm.corpus import join_checked, materialize, read_table
from stridelake.llm.jobs import BYTE_LEVEL, WITH_BYTE_FALLBACK, vocabulary


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed ``text``, if there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that pass the word and tokenizer rules."""
    return fertility.good_documents(docs, vocabulary(WITH_BYTE_FALLBACK))


def unique_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier one; documents with no word left go."""
    cleaned = line_dedup.without_repeated_lines(docs)
    emptied = (F.size("repeated_lines") > 0) & ~F.coalesce("text", F.lit("")).rlike("[^\\x20\\x09-\\x0D]")
    return _measured(cleaned.where(~emptied).select(*docs.columns))


def unique_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    copies = materialize(near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct(), "copies")
    return join_checked(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def unique_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages that repeat an earlier document's; documents with no word left go."""
    return _measured(passage_dedup.without_passages(docs, passage_dedup.repeated_passages(docs)))


def batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into batches of like length."""
    return length_buckets.pack(materialize(word_pieces.token_counts(docs, vocabulary(BYTE_LEVEL)), "lengths"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", unique_lines),
    ("near dedup", unique_documents),
    ("passage dedup", unique_passages),
    ("packing", batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; the batches of what is kept."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
