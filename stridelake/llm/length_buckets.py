"""Packing documents into batches of like length with the least padding.

A batch is padded to the upper boundary of its length bucket. The boundaries
that waste the fewest padding tokens over the whole corpus are found by dynamic
programming over the histogram of lengths, which is all the driver sees. It
stays small: ``n`` distinct lengths take at least ``n * n / 2`` tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_DOCUMENTS = 50_000


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Upper boundaries of at most ``n_buckets`` buckets that minimise total padding.

    ``lengths`` ascends without repeats. With ``C`` the running count and
    ``T`` the running token count, a bucket over cells i..j-1 costs
    ``lengths[j-1] * (C[j]-C[i]) - (T[j]-T[i])`` padding tokens. The best start
    of the last bucket never moves left as its end moves right, so each layer
    is filled by halving the range of ends and of possible starts, all ranges of
    one size at a time.
    """
    n = len(lengths)
    if n == 0:
        return []
    lengths = lengths.astype(np.int64)
    count = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    best = np.concatenate([[0], lengths * count[1:]])  # one bucket; the tokens themselves are a constant
    choices = []
    for _ in range(min(n_buckets, n) - 1):
        layer, choice = best.copy(), np.zeros(n + 1, dtype=np.int64)
        low, high, first, last = (np.array([v]) for v in (1, n, 0, n - 1))
        while len(low):
            end = (low + high) // 2
            size = np.minimum(last, end - 1) - first + 1
            offset = np.cumsum(size) - size
            starts = np.arange(size.sum()) + np.repeat(first - offset, size)
            costs = best[starts] + np.repeat(lengths[end - 1], size) * (np.repeat(count[end], size) - count[starts])
            layer[end] = np.minimum.reduceat(costs, offset)
            least = np.flatnonzero(costs == np.repeat(layer[end], size))
            at = choice[end] = starts[least[np.searchsorted(least, offset)]]
            low, high, first, last = (np.concatenate(v) for v in ((low, end + 1), (end - 1, high), (first, at), (at, last)))
            some = low <= high
            low, high, first, last = low[some], high[some], first[some], last[some]
        best = layer
        choices.append(choice)
    ends, end = [], n
    for choice in reversed(choices):
        ends.append(end)
        end = int(choice[end])
        if end == 0:
            break
    if end:
        ends.append(end)
    return [int(lengths[e - 1]) for e in reversed(ends)]


def pack(lengths: DataFrame, token_budget: int = 65_536, n_buckets: int = 16) -> DataFrame:
    """Assign each document to a batch of its length bucket.

    ``lengths`` has ``doc_id`` and ``n_tokens``. Returned are ``doc_id``,
    ``n_tokens``, ``padded_tokens`` (the bucket's upper boundary), ``slice``,
    ``batch`` and ``place`` (from 0): rows equal in the three columns
    ``padded_tokens``, ``slice`` and ``batch`` form one batch, whose padded size
    stays within ``token_budget``. A document longer than the budget is a batch
    of its own; none is cut or dropped.

    Large buckets are cut into slices of about 50,000 documents by a hash of
    the id, so batches form in parallel however many documents share a length;
    each slice ends with at most one partly filled batch. A null or zero length
    gets bucket 0, whose batches hold as many documents as the budget has
    tokens. Repeated rows take places of their own.
    """
    rows = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"))
    histogram = rows.groupBy(F.col("n_tokens").alias("length")).count().orderBy("length").toPandas()
    sizes, counts = histogram["length"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    empty = int(counts[sizes == 0].sum())
    bounds = best_boundaries(sizes[sizes > 0], counts[sizes > 0], n_buckets)
    ends = np.searchsorted(sizes, bounds, side="right")
    held = np.diff(np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[int(empty > 0)], ends])]) if bounds else []
    buckets = [(0, empty), *zip(bounds, map(int, held))]

    def by_bucket(values: list[int]):
        """The value of the row's bucket: the first whose boundary is not below the length."""
        out = F.lit(values[-1])
        for (bound, _), value in reversed(list(zip(buckets, values))[:-1]):
            out = F.when(F.col("n_tokens") <= bound, F.lit(value)).otherwise(out)
        return out.cast("long")

    slices = [-(-n // SLICE_DOCUMENTS) or 1 for _, n in buckets]
    room = [max(1, token_budget // max(1, bound)) for bound, _ in buckets]
    placed = rows.select("*", by_bucket([b for b, _ in buckets]).alias("padded_tokens"), by_bucket(room).alias("room"),
                         F.pmod(F.xxhash64("doc_id"), by_bucket(slices)).alias("slice"))
    row = F.row_number().over(Window.partitionBy("padded_tokens", "slice").orderBy("n_tokens", "doc_id")) - 1
    return placed.withColumn("row", row).select(
        "doc_id", "n_tokens", "padded_tokens", "slice",
        F.floor(F.col("row") / F.col("room")).alias("batch"), (F.col("row") % F.col("room")).alias("place"))
