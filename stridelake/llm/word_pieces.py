"""Token counts by greedy longest match, in one pass over each word's bytes.

The vocabulary's pieces form a trie. When a word leaves the trie at some node,
greedy matching would cut off one or more pieces and start again on the rest.
Both outcomes are fixed for a node, so each node stores them beforehand: the
number of pieces cut off (``popped``) and the node that stands for the rest
(``fail``). Counting a word then takes time linear in its length and builds no
pieces.
"""

from __future__ import annotations

import functools
import json
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

MAX_CACHED_WORDS = 400_000  # bounds a worker's memory; words beyond it are counted again


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class LongestMatchCounter:
    """Counts the pieces that greedy longest match cuts a byte string into."""

    def __init__(self, pieces: Iterable[bytes]):
        """Every single byte counts as a piece, so any byte string can be cut."""
        self.edges: list[dict[int, int]] = [{}]
        whole = {0}
        for piece in {*pieces, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                node = self.edges[node].setdefault(byte, len(self.edges))
                if node == len(self.edges):
                    self.edges.append({})
            whole.add(node)
        self.fail, self.popped = [0] * len(self.edges), [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.edges[parent].items():
                queue.append(node)
                if node in whole:
                    self.popped[node] = 1
                else:
                    popped, rest = self.popped[parent], self.fail[parent]
                    while byte not in self.edges[rest]:
                        popped, rest = popped + self.popped[rest], self.fail[rest]
                    self.popped[node], self.fail[node] = popped, self.edges[rest][byte]

    def count(self, word: bytes) -> int:
        edges, fail, popped = self.edges, self.fail, self.popped
        node = total = 0
        for byte in word:
            while byte not in edges[node]:
                total += popped[node]
                node = fail[node]
            node = edges[node][byte]
        while node:
            total += popped[node]
            node = fail[node]
        return total


@functools.lru_cache(maxsize=2)
def counter_for(vocabulary_file: str) -> LongestMatchCounter:
    """The counter of a byte-level vocabulary file, built once in each worker."""
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    as_byte = byte_characters()
    return LongestMatchCounter(bytes(as_byte[c] for c in piece) for piece in vocabulary)


def token_counts(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``n_tokens``.

    Words are separated by ASCII white space. Each is matched with one space
    before it, as the vocabulary writes pieces that begin a word. A null or
    empty text, or one of white space only, has 0 words and 0 tokens. Repeated
    rows are counted each on their own; a null ``doc_id`` is passed on; other
    columns are ignored.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, known = counter_for(vocabulary_file), {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch["text"]:
                words = (text or "").encode().split()
                if len(known) > MAX_CACHED_WORDS:
                    known.clear()
                for word in [w for w in {*words} if w not in known]:
                    known[word] = counter.count(b" " + word)
                n_words.append(len(words))
                n_tokens.append(sum(map(known.__getitem__, words)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": n_words, "n_tokens": n_tokens})

    rows = documents.select("doc_id", "text")
    return rows.mapInPandas(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
