"""Removing lines that repeat an earlier line, exactly or within a few edits.

Two lines within ``e`` edits share one of the ``e + 1`` segments that the shorter
is cut into, near the same place. So each distinct line is indexed under its
segments, and looks up the substrings of its own that could be a segment of a
line up to ``e`` characters shorter. Pairs that meet are compared with an edit
distance that computes only the diagonals within ``e`` and stops beyond it.
Everything is expressed in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.llm.corpus import join_checked, materialize

SPACES = " \t\x0b\f\r"
COMMON = 8  # lines that share a segment


def _segment(length: Column, k: int, segments: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``k``; the last ones are a character longer if the cut isn't even."""
    short, longer = F.floor(length / segments).cast("int"), length % segments
    late = F.greatest(F.lit(0), F.lit(k - segments) + longer)
    return short * k + late, short + F.when(longer > segments - 1 - k, 1).otherwise(0)


def _key(k: int, length: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(k), length, text)


def segment_keys(line: Column, length: Column, edits: int) -> Column:
    """The keys under which a line of ``length`` characters is indexed."""
    out = []
    for k in range(edits + 1):
        start, size = _segment(length, k, edits + 1)
        out.append(_key(k, length, F.substring(line, start + 1, size)))
    return F.array(*out)


def lookup_keys(line: Column, length: Column, edits: int) -> Column:
    """The keys under which lines within ``edits``, of ``length`` characters as ``line`` or shorter, may be indexed.

    With ``k`` segments before it and ``edits - k`` after it, a segment that is
    free of edits can have moved by at most ``k`` from the left and, seen from
    the right end, by at most ``edits - k``.
    """
    out = []
    for shorter in range(edits + 1):
        other = length - shorter
        for k in range(edits + 1):
            start, size = _segment(other, k, edits + 1)
            for moved in range(max(-k, shorter - edits + k), min(k, shorter + edits - k) + 1):
                at = start + moved
                out.append(F.when((at >= 0) & (at + size <= length), _key(k, other, F.substring(line, at + 1, size))))
    return F.array_compact(F.array(*out))


def odd_letters(line: Column) -> Column:
    """One bit for each letter a to z: whether ``line`` has an odd number of them.

    An edit changes at most two of the bits, so lines within ``e`` edits differ
    in at most ``2 * e``.
    """
    out = F.lit(0)
    for i in range(26):
        rest = F.octet_length(F.replace(line, F.lit(chr(ord("a") + i)), F.lit("")))
        out = out.bitwiseOR(F.shiftleft((F.octet_length(line) - rest) % 2, i))
    return out


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """The lines that take part, trimmed: ``doc_id``, ``line_no`` (from 0), ``line`` and its hash ``id``.

    Those are all of ``min_chars`` characters or more, and shorter ones with a letter or digit.
    """
    split = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    trimmed = split.select("doc_id", "line_no", F.btrim("line", F.lit(SPACES)).alias("line"))
    return trimmed.where((F.char_length("line") >= min_chars) | F.col("line").rlike(r"[\p{L}\p{N}]")).withColumn("id", F.xxhash64("line"))


def similar_lines(documents: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """Pairs ``a``, ``b`` of hashes of different lines of ``min_chars`` or more within ``edits``, each pair once.

    Lines that share one of the few common segments are compared as they meet,
    so that a segment in very many lines yields no more than their true pairs.
    """
    lines = _lines(documents, min_chars).withColumn("length", F.char_length("line")).where(F.col("length") >= min_chars)
    text = F.col("line"), F.col("length"), edits
    common = materialize(lines.select(F.explode(segment_keys(*text)).alias("key")).groupBy("key").count().where(
        F.col("count") > COMMON).select("key", F.lit(True).alias("common")), "common-segments")
    distinct = lines.select("id", "line", "length").distinct()

    def keyed(keys: Column) -> DataFrame:
        """A row for each key; under a common one, with the line and its letters."""
        rows = join_checked(distinct.select("id", "line", F.explode(keys).alias("key")), common, "key", "left")
        return rows.select("key", "id", F.when(F.col("common"), odd_letters(F.col("line"))).alias("letters"),
                           F.when(F.col("common"), F.col("line")).alias("line"))

    a, b = keyed(segment_keys(*text)).alias("a"), keyed(lookup_keys(*text)).alias("b")
    alike = F.coalesce(F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))), F.lit(0)) <= 2 * edits
    near = F.coalesce(F.levenshtein("a.line", "b.line", edits), F.lit(0)) >= 0
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") != F.col("b.id")) & alike & near).select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
    pairs = materialize(met.distinct(), "line-pairs")
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "line-ids")
    texts = materialize(join_checked(lines.select("id", "line"), wanted, "id", values=F.lit(1)).distinct(), "line-texts")
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("line").alias("a_line")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("line").alias("b_line")), "b")
    return both.where(F.levenshtein("a_line", "b_line", edits) >= 0).select("a", "b")


def repeated_lines(documents: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``doc_id`` and ``line_nos`` (from 0): the lines of each document that repeat an earlier one.

    Lines are ordered by ``doc_id``, then by place. A line repeats an earlier one
    if the two are equal or within ``edits``, white space at the ends aside. So
    the earliest line of any group of like lines always stays. In lines under
    ``min_chars`` characters a few edits make another word, so only equal ones
    are copies. Short lines without a letter or digit, such as closing brackets,
    are layout and always stay.
    """
    lines = _lines(documents, min_chars).select("id", "doc_id", "line_no")
    at = F.struct("doc_id", "line_no")
    first = materialize(lines.groupBy("id").agg(F.min(at).alias("first"), F.count("*").alias("n")), "first-lines")
    pairs = similar_lines(documents, edits, min_chars)
    ends = pairs.join(first.select(F.col("id").alias("a"), F.col("first").alias("a_first")), "a").join(
        first.select(F.col("id").alias("b"), F.col("first").alias("b_first")), "b")
    later = ends.select(F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("id")).distinct()
    repeated = materialize(first.join(later.withColumn("similar", F.lit(True)), "id", "left").where("n > 1 or similar").select(
        "id", F.when(F.col("similar").isNull(), F.col("first")).alias("stays")), "repeated-lines")
    found = join_checked(lines, repeated, "id", values=F.lit(3)).where(~F.col("stays").eqNullSafe(at))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def without_repeated_lines(documents: DataFrame, edits: int = 2, min_chars: int = 20) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and ``repeated_lines``, their numbers from 0.

    See ``repeated_lines`` for which lines go. All rows and columns are
    returned; a text whose lines all go becomes empty, a null one stays null. Rows
    without ``doc_id`` are passed on unread. Repeated rows count as one document.
    """
    found = materialize(repeated_lines(documents, edits, min_chars), "repeats").withColumnsRenamed(
        {"doc_id": "__doc", "line_nos": "__lines"})
    rows = documents.withColumn("__doc", F.col("doc_id").cast("long"))
    joined = join_checked(rows, found, "__doc", "left", values=2 + F.size("__lines"))
    text = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__lines", i)), "\n")
    changed = F.when(F.col("__lines").isNull(), F.col("text")).otherwise(text)
    return joined.withColumn("text", changed).select(*documents.columns, F.coalesce("__lines", F.array().cast("array<int>")).alias("repeated_lines"))
