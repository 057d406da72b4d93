"""A smoothed unigram model of the whole corpus, used as the baseline for context-tree scores.

The vocabulary grows with the corpus, so it is never broadcast. Each shard's distinct words are joined to the
corpus-wide counts instead, so a frequent word contributes one row per shard rather than one per occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from comptoir.llm.corpus import iter_single_rows, write_scratch
from comptoir.llm.shards import score_shards, build_score_table, unpack_shard
from comptoir.llm.words import (
    WHITESPACE_TOKENIZER,
    TokenizedTexts,
    extend_vocabulary,
    find_word_indices,
)
from comptoir.operators.lookup import lookup

# Words never contain whitespace, so this token cannot collide with one.
_END_TOKEN = "\n"


def score_with_unigrams(shards: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Compute the unigram log probability of each document from :func:`~comptoir.llm.shards.build_training_shards`.

    The columns are ``shard``, ``slot``, ``doc_id``, ``n_tokens``, ``n_known``, ``log10_probability`` and
    ``train_tokens``. Tokens are whitespace-separated words with A-Z lowercased, followed by an end token; null or
    blank text has only the end token. Given ``N`` training tokens and vocabulary size ``V``, a token seen ``c``
    times has probability ``(c + smoothing) / (N + smoothing * (V + 1))`` and counts as known if ``c > 0``.
    """
    shard_counts = shards.mapInArrow(
        lambda batches: map(_count_words, iter_single_rows(batches)),
        "shard long, word string, count long",
    )
    shard_counts = write_scratch(shard_counts, "shard-words")
    corpus_counts = write_scratch(
        shard_counts.where("count > 0")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        "words",
    )
    total_tokens, vocab_size = corpus_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()

    def score_shard(shard: pa.Table, known_words: pa.Table) -> pa.Table:
        results = []
        known_counts = known_words["count"].to_numpy()
        for batch in unpack_shard(shard):
            tokens = _tokenize(batch["text"])
            indices, codes = (
                find_word_indices(known_words["word"], tokens.vocabulary),
                tokens.codes,
            )
            counts = np.zeros(len(indices), np.int64)
            counts[indices >= 0] = known_counts[indices[indices >= 0]]
            log_probs = np.log10(
                (counts + smoothing) / (total_tokens + smoothing * (vocab_size + 1))
            )
            n_known, doc_log_probs = (
                codes.holding(values[codes.values]).sums()
                for values in (counts > 0, log_probs)
            )
            results.append(
                build_score_table(
                    batch,
                    n_tokens=codes.lengths,
                    n_known=n_known,
                    log10_probability=doc_log_probs,
                )
            )
        return pa.concat_tables(results)

    known_words_by_shard = lookup(
        shard_counts.select("shard", "word"), corpus_counts, ["word"], how="inner"
    )
    scores = score_shards(
        shards,
        known_words_by_shard,
        score_shard,
        "n_tokens long, n_known long, log10_probability double",
    )
    return scores.withColumn("train_tokens", lit(total_tokens).cast("long"))


def _count_words(shard: pa.RecordBatch) -> pa.RecordBatch:
    words = pa.array([], pa.string())
    counts = np.empty(0, np.int64)
    for batch in unpack_shard(shard):
        tokens = _tokenize(batch["text"])
        words, indices = extend_vocabulary(words, tokens.vocabulary)
        is_training = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), tokens.codes.lengths
        )
        counts = np.pad(counts, (0, len(words) - len(counts)))
        counts[indices] += np.bincount(
            tokens.codes.values[is_training], minlength=len(indices)
        )
    return pa.record_batch(
        {
            "shard": pa.repeat(shard["shard"][0], len(words)),
            "word": words,
            "count": counts,
        }
    )


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = WHITESPACE_TOKENIZER.split(texts)
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])]),
        words.codes.ended_by(len(words.vocabulary)),
    )
