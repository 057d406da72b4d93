"""Splitting a batch of texts into words, with each distinct word held once."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, translate

from comptoir.llm.arrays import RaggedArray


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of each text, as numbers into the batch's own vocabulary."""

    vocabulary: pa.Array
    codes: RaggedArray

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every batch."""
        spelled = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled)
        )


@dataclass(frozen=True)
class WordTokenizer:
    """Words are the runs between ``separators``, a class of ASCII characters, with A-Z lower-cased."""

    separators: str

    def fold(self, texts: pa.Array) -> RaggedArray:
        """The bytes of each text, lower-cased, with a space for every separator."""
        table = re.sub(self.separators.encode(), b" ", bytes(range(256)).lower())
        raw = RaggedArray.from_binary(texts)
        return raw.holding(
            np.frombuffer(raw.values.tobytes().translate(table), np.uint8)
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        pieces = pc.ascii_split_whitespace(self.fold(texts).to_arrow(pa.string()))
        encoded = pieces.values.dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(), pieces.offsets.to_numpy().astype(np.int64)
        )
        return TokenizedTexts(
            encoded.dictionary,
            codes.where(pc.binary_length(pieces.values).to_numpy() > 0),
        )

    def column(self, text: Column) -> Column:
        """The same words as an array column."""
        lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
        return array_remove(F.split(lowered, f"{self.separators}+"), "")


WHITESPACE_TOKENIZER = WordTokenizer(r"[\x09-\x0D\x20]")
ALPHANUMERIC_TOKENIZER = WordTokenizer(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


def find_word_indices(
    known: pa.Array | pa.ChunkedArray, wanted: pa.Array
) -> np.ndarray:
    """Where each of some distinct words is among many, or -1. Only the few are put in a hash table."""
    matches = pc.index_in(known, value_set=wanted).fill_null(-1).to_numpy()
    places = np.full(len(wanted), -1)
    places[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return places


def extend_vocabulary(known: pa.Array, wanted: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """A vocabulary with the distinct ``wanted`` words that it lacked at its end, and the places of all of them."""
    places = find_word_indices(known, wanted)
    new = np.flatnonzero(places < 0)
    places[new] = len(known) + np.arange(len(new))
    return pa.concat_arrays([known, wanted.take(new)]), places
