"""Vectorized BPE token counting: merges all pre-tokens in a batch at once, without materializing output token ids."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from comptoir.llm.arrays import RaggedArray, bounded_slices, drop_overlapping_matches
from comptoir.llm.corpus import Batches, broadcast, rebatch_by_text_size, select_texts
from comptoir.llm.encoding import TextSplitter

_BATCH_BYTES = 16 << 20
# Merge distinct fragments in chunks of this many bytes so the arrays fit in the CPU cache.
_MERGE_BYTES = 1 << 17
_NO_MERGE = np.iinfo(np.uint32).max


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 1024
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, over_limit)`` for each document, in one pass without a shuffle.

    ``tokenizer_path`` is a byte-level BPE file from the ``tokenizers`` library, and the counts match that
    library's. No tokens are prepended or appended, and a special token appearing in the text counts as one token.
    Null or empty text has zero bytes and zero tokens.
    """
    counter = broadcast(documents.sparkSession, TokenCounter(tokenizer_path))

    def count_partition_tokens(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": counter.value.count(batch["text"]),
                }
            )

    counts = select_texts(documents).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


class TokenCounter:
    """Counts BPE tokens using array-based merge tables. Only pre-tokenization is delegated to ``tokenizers``."""

    def __init__(self, tokenizer_path: str) -> None:
        config_json = Path(tokenizer_path).read_text("utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or not is_byte_level
        ):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        self._fragmenter = TextSplitter(config)
        if not self._fragmenter.at_words:
            raise ValueError(
                f"{tokenizer_path} has a pre-tokenizer or added tokens that are not supported"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        self._inner_ids, self._final_ids = np.zeros(
            (2, max(map(ord, alphabet)) + 1), np.int64
        )
        for char in alphabet:
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = (
                vocab[char],
                vocab[char + suffix],
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranked_pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        self._joinable = np.zeros((len(self._inner_ids),) * 2, bool)
        for left, right in merges:
            self._joinable[ord(left[-1]), ord(right[0])] = True

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Each distinct fragment in the batch is merged only once."""
        fragments = self._fragmenter.split(texts)
        counts = np.zeros(len(fragments.vocabulary), np.int64)
        for chunk in bounded_slices(
            pc.binary_length(fragments.vocabulary).to_numpy(), _MERGE_BYTES
        ):
            counts[chunk] = self._count_fragments(
                fragments.vocabulary[chunk].to_numpy(zero_copy_only=False)
            )
        return fragments.codes.holding(counts[fragments.codes.values]).sums()

    def _count_fragments(self, fragments: np.ndarray) -> np.ndarray:
        pre_tokens = []
        fragment_offsets = [0]
        added_counts = []
        for fragment in fragments:
            segments = self._added.split(fragment)
            for segment in segments:
                segment = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._splitter.pre_tokenize_str(segment)
                ]
            fragment_offsets.append(len(pre_tokens))
            added_counts.append(len(segments) - 1)

        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = RaggedArray.from_lengths(
            self._inner_ids[code_points], list(map(len, pre_tokens))
        )
        last_indices = symbols.offsets[1:] - 1
        symbols.values[last_indices] = self._final_ids[code_points[last_indices]]

        # A token cannot span characters that no merge joins. Split there so long words don't need one pass per rank.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[code_points[:-1], code_points[1:]]
        is_boundary[symbols.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        counts = self._surviving_symbols(RaggedArray(symbols.values, boundaries))
        return (
            RaggedArray(
                counts, np.searchsorted(boundaries, symbols.offsets[fragment_offsets])
            ).sums()
            + added_counts
        )

    def _surviving_symbols(self, sequences: RaggedArray) -> np.ndarray:
        """Merge each sequence's lowest-ranked pair until no merge applies, and return the final sequence lengths."""
        symbols = sequences.values
        lengths = sequences.lengths
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            ends = np.cumsum(lengths)
            ranks = np.empty(len(symbols), np.uint32)
            # get_indexer returns -1 for an unknown pair, which wraps around to _NO_MERGE.
            ranks[:-1] = self._ranked_pairs.get_indexer(
                symbols[:-1] << 32 | symbols[1:]
            )
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            can_merge = min_ranks != _NO_MERGE

            keep_mask = np.repeat(can_merge, lengths)
            merge_indices = drop_overlapping_matches(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_indices] = self._merged_ids[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False
            lengths = lengths - np.diff(np.searchsorted(merge_indices, ends), prepend=0)
            token_counts[active] = lengths
            symbols = symbols[keep_mask]
            lengths = lengths[can_merge]
            active = active[can_merge]
        return token_counts
