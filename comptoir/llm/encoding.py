"""Encode texts to token ids with the ``tokenizers`` library, tokenizing each distinct word only once.

A BPE tokenizer never merges across pre-tokens, so a text can be split at any guaranteed pre-token
boundary, and concatenating the ids of its fragments gives the ids of the full text. Most fragments in a
corpus are duplicates, which makes this several times cheaper than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from comptoir.llm.arrays import RaggedArray, bounded_slices
from comptoir.llm.words import TokenizedTexts, extend_vocabulary

# Pre-tokenizers of BPE vocabularies with end-of-word suffixes, and normalizers that only act within a word.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_LOWERCASE = {"type": "Lowercase"}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    _LOWERCASE,
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPLIT_PUNCTUATION = b".,"
# Latin letters that are unchanged by normalization and lowercase to a single character.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ž"
# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextSplitter:
    """Splits texts for a tokenizer: before the last whitespace preceding a word, and between a letter and ``.,``.

    If splitting is not known to be safe for the tokenizer, each text is kept as a single fragment.
    """

    def __init__(self, config: dict) -> None:
        normalizer = config["normalizer"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
        self._lowers_case = _LOWERCASE in normalizers
        self._keeps_spaces = pre_tokenizer.get("type") == "ByteLevel"
        if self._keeps_spaces:
            is_supported = (
                not normalizers
                and pre_tokenizer.get("use_regex", True)
                and not pre_tokenizer["add_prefix_space"]
            )
        else:
            is_supported = pre_tokenizer.get(
                "pretokenizers"
            ) == _WORD_SPLITTERS and all(map(_LOCAL_NORMALIZERS.count, normalizers))
        self.at_words = is_supported and not any(
            map(_may_cross_fragment_boundary, config["added_tokens"])
        )

        # Whitespace before an added token is not split, just like whitespace at the end of a text.
        non_word_bytes = _UNICODE_SPACE_LEAD_BYTES + b"".join(
            added["content"].encode()[:1] for added in config["added_tokens"]
        )
        predicates = (
            bytes.isspace,
            lambda byte: byte > b" " and byte not in non_word_bytes,
            bytes.isalpha,
            _SPLIT_PUNCTUATION.count,
        )
        self._tables = [
            bytes(predicate(bytes([byte])) for byte in range(256))
            for predicate in predicates
        ]

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split each text into fragments that concatenate back to the original."""
        raw = RaggedArray.from_binary(texts)
        is_boundary = np.zeros(len(raw.values) + 1, bool)
        if self.at_words:
            data = raw.values.tobytes()
            is_space, is_word_start, is_letter, is_punct = (
                np.frombuffer(data.translate(table), bool) for table in self._tables
            )
            is_boundary[:-2] = is_space[:-1] & is_word_start[1:]
            # The word that follows a text's last byte belongs to the next text.
            is_boundary[raw.offsets[1:] - 1] = False
            is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
        is_boundary[raw.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = (
            RaggedArray(raw.values, boundaries)
            .to_arrow(pa.string())
            .dictionary_encode()
        )
        return TokenizedTexts(
            encoded.dictionary,
            RaggedArray(
                encoded.indices.to_numpy(), np.searchsorted(boundaries, raw.offsets)
            ),
        )

    def plain_words(self, fragments: pa.Array) -> tuple[np.ndarray, list[str]]:
        """Return a mask of the fragments known to be a single pre-token, and those pre-tokens in byte-level form."""
        prefix = " " if self._keeps_spaces else r"\s"
        pattern = rf"\A{prefix}?[{_PLAIN_LETTERS}]+\z"
        is_plain = (
            pc.match_substring_regex(fragments, pattern).to_numpy(zero_copy_only=False)
            & self.at_words
        )
        words = ",".join(fragments.filter(is_plain).to_numpy(zero_copy_only=False))
        words = words.lower() if self._lowers_case else words
        words = words if self._keeps_spaces else "".join(words.split())
        byte_level_words = (
            _BYTE_TO_UNICODE[np.frombuffer(words.encode(), np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        return is_plain, byte_level_words.split(",") if words else []


def _may_cross_fragment_boundary(added: dict) -> bool:
    """Return whether an added token could span two fragments or occur inside a plain word."""
    content = added["content"]
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        content.isalpha()
        or any(map(added.get, options))
        or bool(re.search(r"[\s.,]", content))
    )


class Encoder:
    """Encodes batches of texts, matching ``tokenizers`` output without special tokens, truncation or padding.

    Broadcast the encoder so that each Python worker loads the vocabulary once and caches up to
    ``cache_bytes`` of fragments and their ids across tasks. The cache never affects results.
    """

    def __init__(self, tokenizer_path: str, cache_bytes: int = 48 << 20) -> None:
        self._definition = Path(tokenizer_path).read_text("utf-8")
        self._fragmenter = TextSplitter(json.loads(self._definition))
        self._memory_bytes = cache_bytes
        self._tokenizer: Tokenizer | None = None
        self._known = pa.array([], pa.string())
        self._known_ids = RaggedArray.from_lengths(np.empty(0, "<u4"), [])

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as little-endian unsigned 32-bit integers."""
        split_texts = self._fragmenter.split(texts)
        fragment_ids = self._ids_of(split_texts.vocabulary)
        codes = split_texts.codes.values
        chunk_size = 1 << 16
        ids = [
            fragment_ids.take(codes[start : start + chunk_size]).values
            for start in range(0, len(codes) + 1, chunk_size)
        ]
        return RaggedArray.from_lengths(
            np.concatenate(ids),
            split_texts.codes.holding(fragment_ids.lengths[codes]).sums(),
        )

    def _ids_of(self, fragments: pa.Array) -> RaggedArray:
        self._known, cache_indices = extend_vocabulary(self._known, fragments)
        uncached = self._known[len(self._known_ids) :]
        chunks = bounded_slices(pc.binary_length(uncached).to_numpy(), 1 << 15)
        self._known_ids = RaggedArray.concatenate(
            [self._known_ids, *(self._ask(uncached[chunk]) for chunk in chunks)]
        )
        ids = self._known_ids.take(cache_indices)
        self._forget_newest()
        return ids

    def _ask(self, fragments: pa.Array) -> RaggedArray:
        """Tokenize fragments. Plain words go directly to the tokenizer's model, which saves two thirds of the work."""
        if self._tokenizer is None:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        is_plain, words = self._fragmenter.plain_words(fragments)
        other_encodings = self._tokenizer.encode_batch_fast(
            fragments.filter(~is_plain).to_pylist(), add_special_tokens=False
        )
        id_lists = [
            [token.id for token in tokens]
            for tokens in map(self._tokenizer.model.tokenize, words)
        ]
        id_lists += [encoding.ids for encoding in other_encodings]
        ids = RaggedArray.from_lengths(
            np.fromiter(chain.from_iterable(id_lists), "<u4"), list(map(len, id_lists))
        )
        return ids.take(
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )

    def _forget_newest(self) -> None:
        """Evict the newest entries if the cache is over its limit, since frequent fragments tend to be seen first."""
        ids = self._known_ids
        if (
            self._known.nbytes + ids.values.nbytes + ids.offsets.nbytes
            > self._memory_bytes
        ):
            entry_bytes = (
                pc.binary_length(self._known).to_numpy() + 4 * ids.lengths + 12
            )
            keep_count = int(
                np.searchsorted(np.cumsum(entry_bytes), 0.8 * self._memory_bytes)
            )
            self._known = self._known[:keep_count]
            self._known_ids = RaggedArray(
                ids.values[: ids.offsets[keep_count]], ids.offsets[: keep_count + 1]
            )
