"""Token ids of a corpus as binary shards, one wavelet matrix and one compressed file each.

A shard holds whole documents in ascending ``doc_id``, each closed by an end
token, and can be asked for any token, for counts of a token and for the places
of its occurrences without unpacking the rest.
"""

from __future__ import annotations

import functools
import itertools
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stridelake.llm.corpus import BROADCAST_VALUES
from stridelake.llm.text_pieces import regular_pieces
from stridelake.llm.wavelet import WaveletMatrix
from stridelake.llm.word_pieces import byte_characters

SHARD_TOKENS = 2_000_000
MAX_CACHED_PIECES = 400_000  # with the next value, bounds a worker's memory
LONGEST_CACHED = 100
SENTENCE_MARKS = (".", ",", ";", ":", "!", "?")
SHARD_COLUMNS = ("part int, number int, first_doc long, n_documents long, n_tokens long, doc_ids binary, lengths binary, "
                 "planes array<binary>, ranks array<binary>")


class PieceIds(dict[str, bytes]):
    """The ids of regular pieces; the tokenizers library is asked for a piece when it is first looked up.

    A word of letters, with the space before it, is one word to the tokenizer
    too, so it goes straight to the model. So does the word before a sentence
    mark. The whole tokenizer splits and encodes all others.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.spelling = {byte: character for character, byte in byte_characters().items()}

    def __missing__(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():
            spelled = piece.encode().decode("latin-1").translate(self.spelling)
            ids = array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()
        elif piece[-1:] in SENTENCE_MARKS and piece[:-1].removeprefix(" ").isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        else:
            ids = self.ask(piece)
        if len(piece) <= LONGEST_CACHED:
            self[piece] = ids
        return ids

    def ask(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


class LibraryEncoder:
    """Encodes with the tokenizers library, asking it once for each distinct piece of text."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = PieceIds(self.tokenizer)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for text in texts:
            # Special tokens take their text out before it is split, so texts that spell one are left whole.
            pieces = None if any(map(text.__contains__, self.special)) else regular_pieces(text)
            ids = self.known.ask(text) if pieces is None else b"".join(map(self.known.__getitem__, pieces))
            yield np.frombuffer(ids, np.uint32)
            if len(self.known) > MAX_CACHED_PIECES:  # frequent pieces mostly are among the first ones met
                for piece in list(itertools.islice(self.known, MAX_CACHED_PIECES // 2, None)):
                    del self.known[piece]


@functools.lru_cache(maxsize=2)
def encoder_for(tokenizer_file: str) -> LibraryEncoder:
    return LibraryEncoder(tokenizer_file)


def _shard(number: int, doc_ids: list[int], tokens: list[np.ndarray]) -> pd.DataFrame:
    """One row. ``part`` and ``number`` give its place among all shards, the parts being ranges of ``doc_id``."""
    matrix = WaveletMatrix.build(np.concatenate(tokens))
    return pd.DataFrame({
        "part": [TaskContext.get().partitionId()], "number": [number],
        "first_doc": [doc_ids[0]], "n_documents": [len(doc_ids)], "n_tokens": [matrix.length],
        "doc_ids": [np.array(doc_ids, np.int64).tobytes()], "lengths": [np.array([*map(len, tokens)], np.int64).tobytes()],
        "planes": [[p.tobytes() for p in matrix.planes]], "ranks": [[r.tobytes() for r in matrix.ranks]]})


def write_shards(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the token ids of all documents to a new folder, one Parquet file a shard.

    A null or empty text is just its end token. A document longer than
    ``shard_tokens`` gets a shard of its own. Rows without ``doc_id`` have no
    place in the order and are left out; repeated rows follow each other.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number, doc_ids, tokens, held = encoder_for(tokenizer_file), 0, [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(text or "" for text in batch["text"])):
                ids = np.append(ids, np.uint32(end_id))
                if doc_ids and held + len(ids) > shard_tokens:
                    yield _shard(number, doc_ids, tokens)
                    number, doc_ids, tokens, held = number + 1, [], [], 0
                doc_ids.append(doc_id)
                tokens.append(ids)
                held += len(ids)
        if doc_ids:
            yield _shard(number, doc_ids, tokens)

    ordered = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The planes are close to random bits, but zstd still gains on frequent tokens.
    ordered.mapInPandas(build, SHARD_COLUMNS).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a folder with ``start``, the number of ids in all shards before each.

    The running sum goes over one small row for each shard, not over documents.
    """
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("part", "number", "n_tokens")
    starts = sizes.select("part", "number", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("start"))
    few = sizes.count() * 4 <= BROADCAST_VALUES
    return shards.join(F.broadcast(starts) if few else starts, ["part", "number"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document from its shard: ``doc_id``, ``start`` and ``ids`` (with the end token, as unsigned 32-bit integers)."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                tokens = WaveletMatrix(shard.n_tokens, shard.planes, shard.ranks).values()
                ends = np.cumsum(np.frombuffer(shard.lengths, np.int64))
                begins = np.concatenate([[0], ends[:-1]])
                doc_ids = np.frombuffer(shard.doc_ids, np.int64)
                for at in range(0, len(ends), 1000):
                    part = slice(at, at + 1000)
                    yield pd.DataFrame({"doc_id": doc_ids[part], "start": shard.start + begins[part],
                                        "ids": [tokens[a:b].tobytes() for a, b in zip(begins[part], ends[part])]})

    return read_shards(spark, path).mapInPandas(unpack, "doc_id long, start long, ids binary")
