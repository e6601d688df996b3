"""Quality rules on word statistics and on how a public tokenizer breaks a text up.

Ordinary prose in a language the vocabulary knows yields tokens of a typical
length, few single-byte tokens and a varied choice of tokens. Keyboard noise,
markup remains, encodings and repeated words fall outside those bands.
"""

from __future__ import annotations

import contextlib
import functools
import itertools
import math
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MAX_CACHED_WORDS = 400_000  # bounds a worker's memory


class Band(NamedTuple):
    """What a text of one language or script must keep to."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_entropy: float  # bits a token, for a text of 64 tokens

    def entropy_floor(self, n_tokens: int) -> float:
        """Varied prose gains about a quarter of a bit with each doubling of its length, up to some 2,000 tokens."""
        doublings = math.log2(min(max(n_tokens, 64), 2048) / 64)
        return self.min_entropy + 0.26 * doublings


#: For other scripts, which the vocabulary may spell in single characters or bytes.
DEFAULT_BAND = Band(0.3, 12.0, 1.0, 3.0)
#: Languages in Latin script that the vocabulary covers. The bands are wide of all texts labelled good in labelled samples.
BANDS = {lang: Band(1.4, 7.0, 0.1, 5.1) for lang in ("de", "en", "es", "fr")}


class WordStatistics(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words stand in a window that occurs twice or more in the text."""
    if len(words) <= window:
        return 0
    number = dict(zip({*words}, itertools.count()))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    n = len(words) - window + 1
    codes = ids[:n]
    for k in range(1, window):
        if k > 1:  # renumbered, so that a code never outgrows 64 bits
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * len(number) + ids[k:k + n]
    _, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
    marks = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[inverse] > 1)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(marks)))


def word_statistics(text: str, words: list[bytes]) -> WordStatistics:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return WordStatistics(len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                          len(lines) - len({*lines}), repeated_words(words))


class FertilityMeter:
    """Measures texts word by word with a sentencepiece vocabulary, asking for each distinct word once."""

    def __init__(self, model_file: str):
        self.model = SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.known: dict[bytes, bytes] = {}

    def measure(self, words: list[bytes]) -> tuple[int, int, float]:
        """Number of tokens, of single-byte tokens, and the entropy of the tokens in bits."""
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        new = list({*words}.difference(self.known))
        found = self.model.encode([w.decode() for w in new], num_threads=1)
        self.known.update(zip(new, (array("I", ids).tobytes() for ids in found)))
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)
        if not len(ids):
            return 0, 0, 0.0
        counts = np.unique(ids, return_counts=True)[1]
        entropy = math.log2(len(ids)) - float((counts * np.log2(counts)).sum()) / len(ids)
        return len(ids), int(self.is_byte[ids].sum()), entropy


@functools.lru_cache(maxsize=2)
def meter_for(model_file: str) -> FertilityMeter:
    return FertilityMeter(model_file)


@contextlib.contextmanager
def meter_for_task(model_file: str) -> Iterator[FertilityMeter]:
    """The worker's meter. Its words are forgotten when the task ends, as later stages share the worker's memory."""
    meter = meter_for(model_file)
    try:
        yield meter
    finally:
        meter.known.clear()


class Verdict(NamedTuple):
    base_failed: bool
    n_tokens: int
    chars_per_token: float
    byte_share: float
    entropy: float
    kept: bool


def judge_text(text: str | None, band: Band, meter: FertilityMeter) -> tuple[WordStatistics, Verdict]:
    text = text or ""
    words = text.encode().split()
    base = word_statistics(text, words)
    n_tokens, n_bytes, entropy = meter.measure(words)
    chars, share = base.word_chars / max(1, n_tokens), n_bytes / max(1, n_tokens)
    failed = base.n_words < 50 or 100 * base.n_repeat_words > 50 * base.n_words
    fits = (band.min_chars_per_token <= chars <= band.max_chars_per_token
            and share <= band.max_byte_share and entropy >= band.entropy_floor(n_tokens))
    return base, Verdict(failed, n_tokens, chars, share, entropy, fits and not failed)


def judge_quality(documents: DataFrame, model_file: str, bands: dict[str, Band] | None = None) -> DataFrame:
    """One row per document with its measures and whether it is kept.

    ``doc_id``, the word statistics, ``base_failed`` (under 50 words, or over
    half of them in repeated three-word windows), ``n_tokens``,
    ``chars_per_token``, ``byte_share``, ``entropy`` and ``kept``: false if
    ``base_failed`` or if a measure leaves the band of the text's ``lang``.
    Languages without a band, and null ones, get ``DEFAULT_BAND``. A null text
    counts as empty and fails. Repeated rows are judged each on their own, a null
    ``doc_id`` is passed on and other columns are ignored; so is a missing
    ``lang`` column.
    """
    bands = BANDS if bands is None else bands

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        meter = meter_for(model_file)
        for batch in batches:
            langs = batch["lang"] if "lang" in batch else [None] * len(batch)
            found = [judge_text(text, bands.get(lang, DEFAULT_BAND), meter) for text, lang in zip(batch["text"], langs)]
            yield pd.DataFrame([base + verdict for base, verdict in found], columns=[*WordStatistics._fields, *Verdict._fields]).assign(
                doc_id=batch["doc_id"].array)

    rows = documents.select("doc_id", "text", *(["lang"] if "lang" in documents.columns else []))
    measured = rows.mapInPandas(
        judge, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "n_tokens long, chars_per_token double, byte_share double, entropy double, kept boolean, "
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}")
    return measured.select("doc_id", *(c for c in measured.columns if c != "doc_id"))


def good_documents(documents: DataFrame, model_file: str, bands: dict[str, Band] | None = None) -> DataFrame:
    """The rows of ``documents``, whole and unchanged, that ``judge_quality`` keeps."""
    bands = BANDS if bands is None else bands

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with meter_for_task(model_file) as meter:
            for batch in batches:
                langs = batch.column("lang").to_pylist() if "lang" in batch.schema.names else [None] * len(batch)
                yield batch.filter(pa.array([judge_text(text.as_py(), bands.get(lang, DEFAULT_BAND), meter)[1].kept
                                             for text, lang in zip(batch.column("text"), langs)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
