"""Near-duplicate documents: a multi-index join of b-bit MinHash signatures, confirmed on whole shingle sets.

A document's signature holds 16 bits of each of 104 minima. Two signatures
that differ in at most 25 places agree in all places but one of at least one of
13 chunks (pigeonhole), so each chunk is indexed once for every place that may
be wrong, and every such pair meets under some key. For a likeness of 0.85 the
chance to miss a pair is about one in a million.

Meeting under a key only gathers documents into clusters. Links are then found
on the full shingle sets inside a cluster by a search that compares a document
only with those not reached yet, so a large group of copies costs little more
than one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.components import connected_components
from stridelake.llm.corpus import join_checked, materialize

CHUNKS, WIDTH = 13, 8
PLACES = CHUNKS * WIDTH
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Shingles that one task compares at once; larger clusters are dealt over several tasks.
TASK_SHINGLES = 4_000_000
#: Documents that a worker signs or indexes together. Each has over a hundred keys, so a whole batch would take much memory.
PART_ROWS = 1000

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, PLACES, dtype=np.uint64)
KEY_FACTORS = _random.integers(1, 2**63, PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word. A-Z are lower-cased; words are separated by ASCII white space."""
    words = (text or "").encode().translate(ASCII_LOWER).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Hashes of the distinct ``n``-word shingles, ascending; of the whole sequence if it is shorter."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    count = len(hashes) - n + 1
    out = hashes[:count]
    for k in range(1, n):
        out = mixed(out) + hashes[k:k + count]
    return np.unique(mixed(out))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest 16 bits of the least value of each hash function."""
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        values = FACTORS[:, None] * shingles[None, start:start + 2048] + OFFSETS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return (least & np.uint64(0xFFFF)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk and every place in it that may differ."""
    terms = mixed(signatures.astype(np.uint64) + OFFSETS) * KEY_FACTORS
    sums = terms.reshape(-1, CHUNKS, WIDTH).sum(axis=2, dtype=np.uint64)
    return mixed(np.repeat(sums, WIDTH, axis=1) - terms + KEY_FACTORS)


def linked(common: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether 100 * intersection >= percent * union, in whole numbers."""
    return 100 * common >= percent * (size + sizes - common)


def component_labels(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Join ``labels`` wherever two sets are linked; each gets the least label it is connected to.

    Sets with equal labels count as connected beforehand. Every set is compared
    once with all those not reached yet, so nothing is compared twice and what
    has been reached drops out.
    """
    codes, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    own = np.split(flat, np.cumsum(sizes)[:-1])
    out, marked, repeats = labels.copy(), np.zeros(len(codes), bool), len(np.unique(labels)) < len(labels)
    waiting, open_ = np.argsort(labels, kind="stable"), np.zeros(len(labels), bool)
    frontier: list[int] = []
    root, laid, begins = 0, flat[:0], sizes[:0]
    open_[:] = True
    while True:
        if len(laid) == 0 or open_.sum() * 2 < len(open_):  # lay the sets that still wait end to end
            waiting = waiting[open_]
            if not len(waiting):
                return out
            open_ = np.ones(len(waiting), bool)
            laid = np.concatenate([own[i] for i in waiting])
            begins = np.concatenate([[0], np.cumsum(sizes[waiting])[:-1]])
        if frontier:
            i = frontier.pop()
            marked[own[i]] = True
            common = np.add.reduceat(marked[laid], begins, dtype=np.int64)
            marked[own[i]] = False
            new = open_ & linked(common, sizes[i], sizes[waiting], percent)
            if repeats and new.any():
                new = open_ & np.isin(labels[waiting], labels[waiting[new]])
        else:
            root = labels[waiting[np.argmax(open_)]]
            new = open_ & (labels[waiting] == root)
        out[waiting[new]] = root
        frontier += waiting[new].tolist()
        open_ &= ~new


def in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, at most ``PART_ROWS`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), PART_ROWS):
            yield batch.iloc[start:start + PART_ROWS]


def key_meetings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From ``node`` and ``signature``: a row (key, node, null) for the least node that some rows have under each key.

    The other nodes of these rows under the key are linked to it here, as rows
    with both ends, so a key shared by very many documents stays small.
    """
    for batch in in_parts(batches):
        order = np.argsort(batch["node"].to_numpy(np.int64))
        nodes, by_node = batch["node"].to_numpy(np.int64)[order], batch["signature"].to_numpy()[order]
        keys = chunk_keys(np.frombuffer(b"".join(by_node), np.uint16).reshape(-1, PLACES)).ravel()
        owners = np.repeat(nodes, PLACES)
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        least = owners[first]
        yield pd.DataFrame({"key": distinct.view(np.int64), "a": least, "b": pd.array([None] * len(least), "Int64")})
        met = np.unique(np.stack([least[inverse], owners])[:, least[inverse] != owners], axis=1)
        yield pd.DataFrame({"key": met[1], "a": met[0], "b": pd.array(met[1], "Int64")})


def _joined_labels(groups: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """``node`` and ``component`` within each (``cluster``, ``tile``) of rows with ``node``, ``label`` and ``text``."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, shingle_words) for text in rows["text"]]
        labels = rows["label"].to_numpy(np.int64)
        return pd.DataFrame({"node": rows["label"], "component": component_labels(sets, labels, percent)}).drop_duplicates()

    return groups.groupBy("cluster", "tile").applyInPandas(join, "node long, component long")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                    task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked where the distinct ``shingle_words``-word shingles of
    their whole texts have ``100 * intersection >= percent * union``.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and the
    document that has it is ``kept``. Texts that are null or hold no word are
    empty sets, linked with nothing. Repeated rows share one component. A row
    without ``doc_id`` links nothing and is kept, with a null component. Other
    columns are ignored.
    """
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            sets = [shingle_set(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [*map(len, sets)],
                "set_id": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "signature": [signature(s).tobytes() if len(s) else None for s in sets]})

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    signed = materialize(rows.mapInPandas(sign, "doc_id long, n_shingles long, set_id binary, signature binary"), "signatures")

    # Equal sets are one node from here on, named by the smallest doc_id.
    nodes = materialize(signed.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "nodes")
    met = nodes.select("node", "signature").mapInPandas(key_meetings, "key long, a long, b long")
    least = F.min(F.when(F.col("b").isNull(), F.col("a"))).over(Window.partitionBy("key"))
    meetings = met.withColumn("least", least).where("b is not null or a != least").select(
        F.when(F.col("b").isNull(), F.col("least")).otherwise(F.col("b")).alias("b"), "a")
    clusters = materialize(connected_components(meetings), "clusters")

    # A cluster too large for one task is dealt over tiles. A few members are in every tile and connect them.
    members = clusters.join(nodes.select("node", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("shingles"), F.count("node").alias("n"))
    tiles = F.greatest(F.lit(1), F.ceil(F.col("shingles") * 2 / task_shingles))
    sized = materialize(members.join(sizes.select("component", "n", tiles.cast("int").alias("tiles")), "component").select(
        "node", F.col("component").alias("cluster"), "tiles", "n"), "members")
    order = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
    everywhere = order * F.col("n") < F.lit(1 << 30) * F.least(F.lit(64), F.col("n") / F.col("tiles"))
    tile = F.when(everywhere, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array((order % F.col("tiles")).cast("int")))
    texts = join_checked(rows.withColumnRenamed("doc_id", "node"), sized, "node", values=F.lit(4))
    found = materialize(_joined_labels(texts.select("cluster", F.explode(tile).alias("tile"), "node", F.col("node").alias("label"), "text"),
                                       percent, shingle_words), "components")
    if sized.where("tiles > 1").head():
        found = _across_tiles(found, texts, percent, shingle_words, task_shingles)
    component = found.where("node != component").groupBy("node").agg(F.min("component").alias("component"))

    named = nodes.select("set_id", "node").join(component, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id"))
    out = signed.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component_id.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component_id, F.lit(True)).alias("kept"))


def _across_tiles(found: DataFrame, texts: DataFrame, percent: int, shingle_words: int, task_shingles: int) -> DataFrame:
    """Complete the components of clusters that were dealt over several tiles.

    What the members in every tile have connected is settled. All documents
    outside their cluster's largest component are compared with every tile, in
    blocks of bounded size, since any of them may be linked to any document.
    """
    labels = materialize(connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b"))), "labels")
    large = texts.where("tiles > 1").join(labels.withColumnRenamed("component", "label"), "node", "left").select(
        "cluster", "tiles", "node", F.coalesce("label", "node").alias("label"), "text")
    counts = large.groupBy("cluster", "label").count()
    main = counts.groupBy("cluster").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    large = materialize(large.join(main, "cluster"), "large-clusters")
    block = F.pmod(F.xxhash64("node", F.lit(7)), F.col("tiles"))
    rest = large.where("label != main").withColumn("block", block)
    blocks = rest.select("cluster", "tiles", "block").distinct()
    meet = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    sent = rest.withColumn("with", meet).select("cluster", F.struct("block", "with").alias("tile"), "node", "label", "text")
    met = large.withColumn("with", F.pmod(F.xxhash64("node"), F.col("tiles"))).join(blocks.select("cluster", "block"), "cluster").select(
        "cluster", F.struct("block", F.col("with").cast("int").alias("with")).alias("tile"), "node", "label", "text")
    joined = _joined_labels(sent.union(met).dropDuplicates(["cluster", "tile", "node"]), percent, shingle_words)
    links = labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(joined)
    return connected_components(links)
