"""Document fingerprints that follow edit distance: order MinHash over two-word k-mers.

Every k-mer is numbered by its occurrence in the text, so repeats count. A hash
deals the numbered k-mers to 64 bins; in each, the two with the least hashes
are taken and hashed as a pair in the order in which the text has them. Moved
or replaced passages change both which k-mers are least and how they are
ordered. Everything is expressed in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 28  # of a packed number; the k-mer's place in the text
PLACE = (1 << PLACE_BITS) - 1
BIN_BITS = 6
SPACES = " \t\n\x0b\f\r"


def _packed(value: Column, place: Column) -> Column:
    """The high bits of ``value`` with the place in the low bits: sorts by value, then by place."""
    return value.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))


def _value(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _bin(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, 64 - BIN_BITS)


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the fingerprint of column ``text``: for each bin that has k-mers, its number and a 26-bit hash.

    An empty text has an empty fingerprint. A text of one word has that word
    as its only k-mer.
    """
    step = "__order_minhash"
    kept = [c for c in df.columns if c != out]
    # Each step is a column of its own: the functions below look up neighbours in the array made before.
    words = df.select(*kept, F.split(F.btrim(F.col(text), F.lit(SPACES)), "[\\x20\\x09-\\x0D]+").alias(step))
    n = F.size(step)
    kmers = words.select(*kept, F.when(F.get(step, F.lit(0)) == "", F.array().cast("array<bigint>")).otherwise(F.sort_array(F.transform(
        F.when(n > 1, F.slice(step, 1, n - 1)).otherwise(F.col(step)),
        lambda word, i: _packed(F.xxhash64(word, F.get(step, i + 1)), i)))).alias(step))
    runs = kmers.select(*kept, step, F.filter(F.transform(step, lambda x, i: F.when(
        (i == 0) | (_value(x) != _value(F.get(step, i - 1))), i)), lambda i: i.isNotNull()).alias(step + "_runs"))
    # Equal k-mers now stand side by side in text order, which numbers them.
    numbered = runs.select(*kept, F.sort_array(F.flatten(F.transform(step + "_runs", lambda start, run: F.transform(
        F.slice(step, start + 1, F.coalesce(F.get(step + "_runs", run + 1), F.size(step)) - start),
        lambda x, nth: _packed(F.xxhash64(_value(x), nth), x))))).alias(step))
    least = numbered.select(*kept, F.filter(step, lambda x, i: (i < 2) | (_bin(x) != _bin(F.get(step, F.greatest(i - 2, F.lit(0)))))).alias(step))

    def pair(x: Column, i: Column) -> Column:
        """The bin's hash at its first k-mer, null at its second."""
        second = F.get(step, i + 1)
        alone = second.isNull() | (_bin(second) != _bin(x))
        in_order = x.bitwiseAND(F.lit(PLACE)) < second.bitwiseAND(F.lit(PLACE))
        both = F.when(alone, F.xxhash64(_value(x))).when(in_order, F.xxhash64(_value(x), _value(second))).otherwise(
            F.xxhash64(_value(second), _value(x)))
        first = (i == 0) | (_bin(x) != _bin(F.get(step, F.greatest(i - 1, F.lit(0)))))
        return F.when(first, F.shiftleft(_bin(x), 26).bitwiseOR(both.bitwiseAND(F.lit((1 << 26) - 1))))

    return least.select(*kept, F.filter(F.transform(step, pair), lambda x: x.isNotNull()).alias(out))


def likeness(a: str, b: str) -> Column:
    """Share of equal bins among those filled in either fingerprint, 0 to 1; 1 for two empty ones."""
    def bins(c: str) -> Column:
        return F.transform(c, lambda x: F.shiftright(x, 26))

    either = F.size(F.array_union(bins(a), bins(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(fingerprint: str) -> Column:
    """Eight hexadecimal digits for each filled bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def with_next_text(documents: DataFrame, blocks: int) -> tuple[DataFrame, Window]:
    """Add ``next_text``, the text of the next document in ascending ``doc_id``; the last is followed by the first.

    Documents are dealt to blocks of neighbouring ids, cut at quantiles, and
    each block also gets a copy of the next block's first document
    (``follower``, to be dropped by the caller once looked at). So each text
    moves once and no task sees the whole order. Also returned is the window
    that steps through a block.
    """
    share = [k / blocks for k in range(1, blocks)]
    row = documents.agg(F.min("doc_id"), F.percentile_approx("doc_id", share, 10 * blocks) if share else F.lit(None)).first()
    bounds = sorted({*(row[1] or []), row[0]} - {None})
    starts = F.array(*map(F.lit, bounds)).cast("array<bigint>")
    block = F.size(F.filter(starts, lambda b: b <= F.col("doc_id")))
    before = F.when(block > 1, block - 1).otherwise(F.lit(len(bounds)))
    own = F.struct(block.alias("block"), F.lit(False).alias("follower"))
    copy = F.struct(before.alias("block"), F.lit(True).alias("follower"))
    dealt = documents.select("doc_id", "text", F.explode(F.when(F.array_contains(starts, F.col("doc_id")), F.array(own, copy)).otherwise(
        F.array(own))).alias("at")).select("doc_id", "text", "at.*")
    order = Window.partitionBy("block").orderBy("follower", "doc_id")
    return dealt.withColumn("next_text", F.lead("text").over(order)), order


def edited_fingerprints(documents: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprints of every text and of the text with its later half replaced by the next document's beginning.

    Returned are ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Null texts count as
    empty. Rows without ``doc_id`` have no place in the order and are left out.
    Repeated rows follow each other. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    followed, order = with_next_text(rows, blocks or 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    texts = followed.select("doc_id", "block", "follower", n.cast("long").alias("n_chars"), "text", edited.alias("edited"))
    own = with_fingerprint(texts, "text", "own").drop("text")
    both = with_fingerprint(own, "edited", "other").select(
        "doc_id", "block", "follower", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "other")
    beside = both.withColumn("next", F.lead("own").over(order)).where("not follower")
    return beside.select("doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("other").alias("edited_fingerprint"),
                         likeness("own", "other").alias("near_edited"), likeness("own", "next").alias("near_next"))
