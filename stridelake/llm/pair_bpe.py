"""Byte-pair encoding by an index from each pair to all its places, and decoding.

All new words of a batch are laid out in one sequence. The index maps every
mergeable pair to the places where it stands. Merges are applied in ascending
rank, each at all of its places at once; only the lists of the pairs that a
merge creates next to it are updated. Each word is merged once.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from stridelake.llm.text_pieces import regular_pieces, text_groups
from stridelake.llm.word_pieces import byte_characters

MAX_CACHED_PIECES = 400_000  # bounds a worker's memory; pieces beyond it are encoded again
LONGEST_CACHED = 100
GROUP_CHARS = 8_000_000  # texts whose new words are merged in one index
SENTENCE_MARKS = ".,;:!?"
GAP = 0xFF  # a byte that UTF-8 never uses; sets words apart


class PairIndexEncoder:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer file.

    The split into words is the one that the file describes.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        self.as_byte = as_byte = byte_characters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.bytes_of = {i: bytes(as_byte[c] for c in piece) for piece, i in vocabulary.items()}
        self.bytes_of |= {i: content.encode() for content, i in self.special.items()}
        # Two more symbols than ids: the gap between words and a place that was merged away.
        ids = 1 + max([*vocabulary.values(), *self.special.values()])
        self.gap, self.gone, self.width = ids, ids + 1, ids + 2
        self.first = np.zeros(256, np.int64)
        for character, byte in as_byte.items():
            self.first[byte] = vocabulary[character]
        self.first[GAP] = self.gap
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"])
        self.merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])  # by rank
        keys = self.merges[:, 0] * self.width + self.merges[:, 1]
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.split = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
        self.known: dict[str, bytes] = {}

    def _merge(self, symbols: np.ndarray) -> None:
        """Apply all merges to a sequence that begins and ends with a gap."""
        following, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray) -> None:
            """Add to the index those places where a mergeable pair begins."""
            keys = symbols[places] * self.width + symbols[following[places]]
            at = np.searchsorted(self.keys, keys)
            at[at == len(self.keys)] = 0
            held = self.keys[at] == keys
            ranks, places = self.rank[at[held]], places[held]
            order = np.argsort(ranks, kind="stable")
            ranks, places = ranks[order], places[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for begin, end in zip(cuts, [*cuts[1:], len(ranks)]):
                rank = int(ranks[begin])
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[begin:end])

        note(np.arange(len(symbols) - 1))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            lists = index.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            then = following[at]
            held = (symbols[at] == left) & (symbols[then] == right)  # an earlier merge may have taken one of the two
            at, then = at[held], then[held]
            if left == right and len(at) > 1:  # in a run of one symbol, every other place
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(True, at[1:] != then[:-1]), place, 0))
                at, then = at[(place - run) % 2 == 0], then[(place - run) % 2 == 0]
            after = following[then]
            symbols[at], symbols[then] = merged, self.gone
            following[at], before[after] = after, at
            note(np.concatenate([before[at], at]))

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word, all merged in one index."""
        symbols = self.first[np.frombuffer(bytes([GAP]).join([b"", *words, b""]), np.uint8)]
        self._merge(symbols)
        left = symbols[symbols != self.gone]
        ends = (np.flatnonzero(left == self.gap) * 4).tolist()
        ids = left.astype(np.uint32).tobytes()
        return {word: ids[begin + 4:end] for word, begin, end in zip(words, ends, ends[1:])}

    def _words(self, piece: str) -> tuple[bytes, ...]:
        """The words of a piece. Letters with a space before them are one, and sentence marks after them another."""
        word = piece.rstrip(SENTENCE_MARKS)
        if word.removeprefix(" ").isalpha():
            return (word.encode(), piece[len(word):].encode()) if len(word) < len(piece) else (word.encode(),)
        return tuple(bytes(map(self.as_byte.__getitem__, word)) for word, _ in self.split(piece))

    def pieces(self, text: str) -> list[str]:
        if not any(map(text.__contains__, self.special)) and (found := regular_pieces(text)) is not None:
            return found
        out = []
        for part in self.special_split.split(text) if self.special else [text]:
            if part in self.special:
                out.append(part)
            elif part:
                found = regular_pieces(part)
                out += found if found is not None else [part[a:b] for _, (a, b) in self.split(part)]
        return out

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that are not known yet."""
        words = {piece: self._words(piece) for piece in pieces}
        ids = self._encode_words(list({word for found in words.values() for word in found}))
        self.known.update((piece, ids[found[0]] if len(found) == 1 else b"".join(map(ids.__getitem__, found))) for piece, found in words.items())

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        Texts are cut twice, so that no list of all pieces of a group is held.
        """
        for group in text_groups(texts, GROUP_CHARS):
            if len(self.known) > MAX_CACHED_PIECES:
                self.known.clear()
            self.known |= {content: np.uint32(i).tobytes() for content, i in self.special.items()}
            new: set[str] = set()
            for text in group:
                new.update(self.pieces(text))
            new.difference_update(self.known)
            self.learn(new)
            for text in group:
                yield b"".join(map(self.known.__getitem__, self.pieces(text)))
            for piece in new:
                if len(piece) > LONGEST_CACHED:
                    del self.known[piece]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder_for(tokenizer_file: str) -> PairIndexEncoder:
    return PairIndexEncoder(tokenizer_file)


def encode_documents(documents: DataFrame, tokenizer_file: str, decode: bool = False) -> DataFrame:
    """One row per document: ``doc_id`` and its token ``ids`` as a binary of unsigned 32-bit integers.

    With ``decode`` there is also ``text``, decoded from those ids in the same
    pass. A null or empty text has no ids. Special tokens written out in a text
    get their own id. Repeated rows are encoded each on their own, a null
    ``doc_id`` is passed on and other columns are ignored.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(tokenizer_file)
        for batch in batches:
            out = pd.DataFrame({"doc_id": batch["doc_id"], "ids": [*encoder.encode(t or "" for t in batch["text"])]})
            yield out.assign(text=[*map(encoder.decode, out["ids"])]) if decode else out

    rows = documents.select("doc_id", "text")
    return rows.mapInPandas(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary" + ", text string" * decode)


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of rows that ``encode_documents`` made."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(tokenizer_file)
        for batch in batches:
            yield batch.assign(text=[encoder.decode(ids) for ids in batch["ids"]])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInPandas(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
