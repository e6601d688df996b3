"""Mixing sources to target weights by repeating documents.

Each source has a target number of words. Its repetition rate is that target
over the words it holds; every document is taken as often as the whole part of
the rate says, and once more with the probability of the rest, drawn from a hash
of the document. So a document decides for itself, and every run agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.corpus import join_checked, materialize

WORD = "[^\\x20\\x09-\\x0D]+"


def _key(source: Column) -> Column:
    """A key that joins null sources too and keeps them apart from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def numbered_sources(documents: DataFrame) -> DataFrame:
    """``source`` and ``number``: the distinct sources in code point order from 0, null last.

    Sources are sorted in ranges; each range adds the number of sources before it.
    """
    names = documents.select(F.col("source").cast("string").alias("source")).distinct()
    placed = names.withColumn("_last", F.col("source").isNull()).repartitionByRange("_last", "source")
    placed = materialize(placed.sortWithinPartitions("_last", "source").select("source", F.monotonically_increasing_id().alias("_id")), "sources")
    part = F.shiftright("_id", 33)  # Spark's ids hold the partition above the row's place in it
    held = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    first = held.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    return placed.withColumn("_part", part).join(F.broadcast(first), "_part").select(
        "source", (F.col("_first") + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))).alias("number"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source in ``sizes`` (``source``, ``size``).

    All targets together are ``share`` times all sizes and stand to each other
    as ``weights`` (``source``, ``weight``) say, but none is above ``most`` times
    its source's size: what is above is dealt to the others by weight, until
    none is. Sources without a positive weight get 0. Each turn aggregates
    the sources to three numbers.
    """
    held = sizes.groupBy(_key(F.col("source")).alias("_source")).agg(F.sum("size").alias("source_size"))
    known = weights.groupBy(_key(F.col("source")).alias("_source")).agg(F.max("weight").cast("double").alias("weight"))
    table = materialize(held.join(known, "_source", "left").select(
        "_source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight"), (F.lit(float(most)) * F.col("source_size")).alias("_most")), "source-sizes")
    level, capped = 0.0, -1
    while True:  # the level, words per unit of weight, only rises, and with it the number of sources at their limit
        above = F.col("_most") < F.lit(level) * F.col("weight")
        total, full, rest, n = table.agg(F.sum("source_size"), F.sum(F.when(above, F.col("_most"))),
                                         F.sum(F.when(~above, F.col("weight"))), F.count_if(above)).first()
        if n == capped or not rest:
            break
        level, capped = (share * total - (full or 0.0)) / rest, n
    return table.select("_source", "source_size", F.least(F.col("_most"), F.lit(level) * F.col("weight")).alias("target"))


def copies_to_take(documents: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` and ``copies`` to take.

    ``weights`` holds ``source`` and ``weight``; see ``source_targets`` for
    ``share`` and ``most``. A null or empty text has size 0; a null source is a
    source like any other. Sources without words have target 0 and none of their
    documents is taken. Equal rows are taken equally often; a null ``doc_id`` is
    passed on and other columns are ignored. The texts are read once, and only
    sizes and draws go on from there.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    sized = materialize(documents.select("doc_id", F.col("source").cast("string").alias("source"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), draw.alias("_draw")), "document-sizes")
    targets = materialize(source_targets(sized, weights, share, most), "source-targets")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    # A name in a hash table takes about as much as ten numbers.
    return join_checked(sized.withColumn("_source", _key(F.col("source"))), targets, "_source", values=F.lit(12)).select(
        "doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.floor(rate) + (F.col("_draw") < rate - F.floor(rate)).cast("long")).alias("copies"))


def mixture(documents: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as ``copies_to_take`` says, numbered from 1 by ``copy``.

    Rows without ``doc_id`` can't be told apart by it and are left out. A column
    of ``documents`` that is itself named ``copy`` is replaced.
    """
    taken = copies_to_take(documents, weights, share, most, seed).where("copies > 0 and doc_id is not null")
    taken = materialize(taken.groupBy("doc_id").agg(F.max("copies").alias("_copies")), "copies")
    return join_checked(documents, taken, "doc_id").select(
        *(c for c in documents.columns if c != "copy"), F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy"))
