"""Passages that repeat text of another document, allowing for small changes.

Sampled word k-mers (the least hash in every run of 8, so that any two equal
runs of 12 words share one) are joined across documents, each with one earlier
holder. That holder may have only a part of a passage, so sampled runs of 50
words are joined too: their holders have all 50. The matches of a
document are chained in text order on both sides, each match following the best
one within reach under a gap cost, and each chain is aligned word by word with
its source.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.corpus import join_checked, materialize
from stridelake.llm.near_dedup import mixed, word_hashes

KMER = 5
RUN = 8
LONG = 50  # words in a long seed
LONG_RUN = 24  # of so many places in a row one begins a long seed, so equal passages of 73 words share one
DENSE = 10  # with a match in so few words on average, some 85 in 100 words are equal
GAP_COST = 0.01  # for each word skipped on either side; a match gains 1
REACH = 48  # words from one match of a chain to the next, on either side
MARGIN = 64  # words looked at beyond each end of a chain
LONG_FACTORS = np.random.default_rng(7).integers(1, 2**63, LONG // KMER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
GRID = 32  # slices of text start and end at multiples, so that copies of a passage ask for the same slice


def sampled(hashes: np.ndarray, run: int) -> np.ndarray:
    """Places that are least in some run of ``run``; the later one of equals."""
    runs = np.lib.stride_tricks.sliding_window_view(hashes, min(run, len(hashes)))
    return np.unique(np.arange(len(runs)) + runs.shape[1] - 1 - np.argmin(runs[:, ::-1], axis=1))


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of sampled k-mers and of sampled long runs.

    Third, how far on in a long run its last sampled k-mer begins; 0 for a k-mer itself.
    """
    n = len(words) - KMER + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = words[:n]
    for k in range(1, KMER):
        hashes = mixed(hashes) + words[k:k + n]
    hashes = mixed(hashes)
    places = sampled(hashes, RUN)
    short, none = hashes[places], np.zeros(len(places), np.int64)
    if len(words) < LONG:
        return places, short, none
    begins = sampled(hashes[:len(words) - LONG + 1], LONG_RUN)
    long = mixed((hashes[begins[:, None] + np.arange(0, LONG, KMER)] * LONG_FACTORS).sum(axis=1, dtype=np.uint64))
    last = places[np.searchsorted(places, begins + LONG - KMER, "right") - 1]
    return np.concatenate([places, begins]), np.concatenate([short, long]), np.concatenate([none, last - begins])


def chains(own: np.ndarray, source: np.ndarray) -> list[tuple[list[int], list[int]]]:
    """Chain matches at words ``own`` of a text and ``source`` of another; both places of each chain's matches.

    Matches are visited by place in the text. Each continues the best chain
    that ends at most ``REACH`` words before it on both sides. Only matches
    within that reach are compared, so a high score further back never hides them.
    """
    order = np.lexsort((source, own))
    own, source = own[order].tolist(), source[order].tolist()
    score, before, low = [], [], 0
    for i, (x, y) in enumerate(zip(own, source)):
        while x - own[low] > REACH:
            low += 1
        best, follows = 0.0, -1
        for j in range(low, i):
            if own[j] < x and 0 < y - source[j] <= REACH:
                gain = score[j] - GAP_COST * (x - own[j] + y - source[j])
                if gain >= best:
                    best, follows = gain, j
        score.append(1.0 + best)
        before.append(follows)
    used, out = set(), []
    for end in sorted(range(len(score)), key=lambda i: (-score[i], i)):
        i, path = end, []
        while i >= 0 and i not in used:
            used.add(i)
            path.append(i)
            i = before[i]
        if len(path) > 1:
            out.append(([own[i] for i in reversed(path)], [source[i] for i in reversed(path)]))
    return out


def telling_chains(found: list[tuple[int, list[int], list[int]]], min_words: int) -> list[tuple[int, list[int], list[int]]]:
    """The chains of a text without those inside a longer one that is dense with matches there.

    A chain is its source's id and both places of its matches. Near copies share
    a passage with many documents; one of those is enough.
    """
    kept: list[tuple[int, list[int], list[int]]] = []
    for chain in sorted(found, key=lambda c: (-len(c[1]), c[0], c[1])):
        first, last = chain[1][0], chain[1][-1]
        if not any(own[0] <= first and last <= own[-1] and own[-1] + KMER - own[0] >= min_words
                   and (bisect_right(own, last) - bisect_left(own, first)) * DENSE >= last + KMER - first for _, own, _ in kept):
            kept.append(chain)
    return kept


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, its table's rows kept as the bits of one number."""
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        match = row & where.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def extension(same: np.ndarray) -> tuple[int, int]:
    """How many words to add at an end of a chain, and how many of them are equal.

    ``same`` tells, from the chain outwards, whether words are equal. A changed
    word is bridged if more than three equal ones follow.
    """
    gain = np.cumsum(np.where(same, 1, -3))
    if not len(gain) or gain.max() <= 0:
        return 0, 0
    n = int(np.argmax(gain)) + 1
    return n, int(same[:n].sum())


def aligned(a: np.ndarray, b: np.ndarray, a_from: int, a_to: int, b_from: int, b_to: int) -> tuple[int, int, int, int, float]:
    """Extend a chain at both ends; its new ends and the share of words in common."""
    n = min(a_from, b_from)
    left, left_same = extension((a[a_from - n:a_from] == b[b_from - n:b_from])[::-1])
    n = min(len(a) - a_to, len(b) - b_to)
    right, right_same = extension(a[a_to:a_to + n] == b[b_to:b_to + n])
    inner_a, inner_b = a[a_from:a_to], b[b_from:b_to]
    common = len(inner_a) if np.array_equal(inner_a, inner_b) else common_words(inner_a, inner_b)
    longer = max(len(inner_a), len(inner_b)) + left + right
    return a_from - left, a_to + right, b_from - left, b_to + right, (common + left_same + right_same) / longer


def passages(a: np.ndarray, b: np.ndarray, own: np.ndarray, source: np.ndarray, min_words: int,
             min_common: float) -> list[tuple[int, int, int, int, float]]:
    """The passages of a chain that are long enough and have enough words in common, as ``aligned`` returns them.

    A chain with too few words in common is split at its widest gap, and each
    part is judged alone. Parts extend no further than to the next match.
    """
    out, parts = [], [(0, len(own))]
    while parts:
        i, j = parts.pop()
        a_from, a_to, b_from, b_to = int(own[i]), int(own[j - 1]) + KMER, int(source[i]), int(source[j - 1]) + KMER
        a_low, b_low = (min(int(own[i - 1]) + KMER, a_from), min(int(source[i - 1]) + KMER, b_from)) if i else (0, 0)
        a_high, b_high = (max(int(own[j]), a_to), max(int(source[j]), b_to)) if j < len(own) else (len(a), len(b))
        start, end, source_start, source_end, common = aligned(
            a[a_low:a_high], b[b_low:b_high], a_from - a_low, a_to - a_low, b_from - b_low, b_to - b_low)
        if end - start < min_words:
            continue
        if common >= min_common:
            out.append((a_low + start, a_low + end, b_low + source_start, b_low + source_end, common))
        elif j - i > 1:
            cut = i + 1 + int(np.argmax(np.maximum(np.diff(own[i:j]), np.diff(source[i:j]))))
            parts += [(i, cut), (cut, j)]
    return out


def _word_slices(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc``, ``low``, ``high`` and ``words``, the hashes of those words, for each distinct row of ``wanted``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text, lows, highs in zip(batch["doc"], batch["text"], batch["lows"], batch["highs"]):
                words = word_hashes(text)
                yield pd.DataFrame({"doc": doc, "low": lows, "high": highs, "words": [words[a:b].tobytes() for a, b in zip(lows, highs)]})

    spans = F.sort_array(F.collect_list(F.struct("low", "high")))
    by_doc = materialize(wanted.distinct().groupBy("doc").agg(spans.alias("s")).select(
        "doc", F.col("s.low").alias("lows"), F.col("s.high").alias("highs")), "wanted-words")
    texts = join_checked(documents.select(F.col("doc_id").cast("long").alias("doc"), "text"), by_doc, "doc", values=1 + 2 * F.size("lows"))
    return materialize(texts.mapInPandas(cut, "doc long, low long, high long, words binary"), "words")


def repeated_passages(documents: DataFrame, min_words: int = 50, min_common: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that stand, little changed, in a document with a smaller ``doc_id``.

    One row per passage: ``doc_id``, ``start_word``, ``end_word`` (from 0, end
    excluded), the same for the source as ``source_id``, ``source_start`` and
    ``source_end``, and ``common``, the share of words in common, at least
    ``min_common``. A passage in many documents leads from each of them to an
    earlier one, not to all others. Words are separated by ASCII white space
    and compared without regard to the case of A-Z. Null and empty texts have
    no passages, nor have rows without ``doc_id``; repeated rows count as one
    document; other columns are ignored.
    """
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The first place that a batch has each seed at, with ``more`` places in the same document.

        Places in the batch's other documents are matched to the first one right here.
        """
        for batch in batches:
            batch = batch.sort_values("doc_id")
            found = [seeds(word_hashes(text)) for text in batch["text"]]
            places, hashes, ends = (np.concatenate([f[k] for f in found]) for k in range(3))
            docs = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f[0]) for f in found])
            distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            again = docs[first][inverse] == docs
            again[first] = False
            again = np.flatnonzero(again)
            again = again[np.argsort(inverse[again], kind="stable")]
            repeated, starts = np.unique(inverse[again], return_index=True)
            more = np.full(len(first), None, object)
            for seed, own in zip(repeated, np.split(places[again], starts[1:])):
                more[seed] = own
            yield pd.DataFrame({"seed": distinct.view(np.int64), "doc": docs[first], "place": places[first], "end": ends[first], "more": more,
                                "source": pd.array([None] * len(first), "Int64"), "source_place": pd.array([None] * len(first), "Int64")})
            source, source_place = docs[first][inverse], places[first][inverse]
            other = source != docs
            yield pd.DataFrame({"seed": mixed(docs[other].view(np.uint64)).view(np.int64), "doc": docs[other], "place": places[other],
                                "end": ends[other], "more": None,
                                "source": pd.array(source[other], "Int64"), "source_place": pd.array(source_place[other], "Int64")})

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            matches = batch.column("matches")
            ends = np.asarray(matches.offsets)
            source, own, place = (np.asarray(matches.values.field(k)) for k in range(3))
            for doc, low, high in zip(batch.column("doc").to_pylist(), ends[:-1], ends[1:]):
                cuts = np.flatnonzero(np.diff(source[low:high])) + 1 + low
                found = [(int(source[a]), *places) for a, b in zip([low, *cuts], [*cuts, high]) if b - a > 1
                         for places in chains(own[a:b], place[a:b])]
                out += [(doc, *chain) for chain in telling_chains(found, min_words)]
            types = {"doc": pa.int64(), "source": pa.int64(), "places": pa.list_(pa.int32()), "source_places": pa.list_(pa.int32())}
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types.values())], [*types])

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples():
                a, b = np.frombuffer(r.words, np.uint64), np.frombuffer(r.source_words, np.uint64)
                found = passages(a, b, r.places - r.low, r.source_places - r.source_low, min_words, min_common)
                out += [(r.doc, r.low + start, r.low + end, r.source, r.source_low + source_start, r.source_low + source_end, common)
                        for start, end, source_start, source_end, common in found]
            yield pd.DataFrame(out, columns=["doc_id", "start_word", "end_word", "source_id", "source_start", "source_end", "common"])

    rows = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    met = rows.mapInPandas(index, "seed long, doc long, place long, end long, more array<long>, source long, source_place long")
    # Each seed now has few rows, however common it is. They meet at the first document that has it.
    order = Window.partitionBy("seed").orderBy(F.col("source").isNotNull(), "doc", "place").rowsBetween(Window.unboundedPreceding, 0)
    first = met.withColumns({"first": F.first("doc").over(order), "first_place": F.first("place").over(order)})
    inside = F.col("source").isNotNull()
    places = F.concat(F.array("place"), F.coalesce("more", F.array().cast("array<long>")))
    # A long seed matches at its first and its last k-mer, so that it makes a chain by itself.
    ends = F.when(F.col("end") > 0, F.array(F.lit(0), "end")).otherwise(F.array(F.lit(0)))
    matches = first.where(inside | (F.col("doc") != F.col("first"))).withColumn("place", F.explode(places)).withColumn("end", F.explode(ends)).select(
        "doc", F.struct(F.when(inside, F.col("source")).otherwise(F.col("first")).alias("source"), (F.col("place") + F.col("end")).alias("place"),
                        (F.when(inside, F.col("source_place")).otherwise(F.col("first_place")) + F.col("end")).alias("source_place")).alias("match"))
    chained = matches.groupBy("doc").agg(F.sort_array(F.collect_set("match")).alias("matches")).mapInArrow(
        chain, "doc long, source long, places array<int>, source_places array<int>")

    def low(c: str):
        return F.greatest(F.lit(0), F.floor((F.element_at(c, 1) - MARGIN) / GRID) * GRID)

    def high(c: str):
        return F.ceil((F.element_at(c, -1) + KMER + MARGIN) / GRID) * GRID

    spans = materialize(chained.select("*", low("places").alias("low"), high("places").alias("high"), low("source_places").alias("source_low"),
                                       high("source_places").alias("source_high")), "chains")
    words = _word_slices(rows, spans.select("doc", "low", "high").union(
        spans.select("source", "source_low", "source_high")))
    sources = words.withColumnsRenamed({"doc": "source", "low": "source_low", "high": "source_high", "words": "source_words"})
    both = spans.join(words, ["doc", "low", "high"]).join(sources, ["source", "source_low", "source_high"])
    return both.mapInPandas(align, "doc_id long, start_word long, end_word long, source_id long, source_start long, source_end long, common double")


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the words of ``passages`` taken out of ``text``.

    All columns are returned, and all rows but those that lose their last word.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            spans = batch.column("__spans").to_pylist()
            texts = [text if s is None else _without_words(text, np.array(s)) for text, s in zip(batch.column(at).to_pylist(), spans)]
            out = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).drop_columns("__spans")
            yield out.filter(pa.array([s is None or bool(text) for text, s in zip(texts, spans)], pa.bool_()))

    ends = F.sort_array(F.collect_set(F.array("start_word", "end_word")))
    by_doc = materialize(passages.groupBy("doc_id").agg(F.flatten(ends).alias("__spans")), "passages")
    joined = join_checked(documents, by_doc, "doc_id", "left", values=1 + F.size("__spans"))
    return joined.select(*documents.columns, "__spans").mapInArrow(cut, documents.schema)


def _without_words(text: str, spans: np.ndarray) -> str:
    """Cut the words of ``spans`` (start, end, start, end, ...) with the white space after them."""
    data = text.encode()
    gone = np.zeros(len(data.split()) + 1, np.int64)
    np.add.at(gone, spans[::2], 1)
    np.add.at(gone, spans[1::2], -1)
    gone = np.cumsum(gone) > 0
    letter = np.isin(np.frombuffer(data, np.uint8), np.frombuffer(b" \t\n\v\f\r", np.uint8), invert=True)
    word = np.cumsum(letter & ~np.concatenate([[False], letter[:-1]])) - 1  # of each byte; white space belongs to the word before
    return np.frombuffer(data, np.uint8)[~gone[word]].tobytes().decode().strip()
