"""A toxicity filter trained on confirmed toxic documents and unlabelled text, with no negative labels required.

The terms of a text are its words and their prefixes (stems). Each term has two binary features: one for presence
and one for high frequency in the text. Spark counts features in bounded samples of positive and unlabelled
documents and selects those significantly more common in the positives. Only these sparse features are passed to
:mod:`comptoir.llm.pu_learning`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, when, xxhash64

from comptoir.llm.arrays import RaggedArray, find_runs
from comptoir.llm.corpus import (
    Batches,
    broadcast,
    write_scratch,
    rebatch_by_text_size,
    select_texts,
    filter_by_ids,
)
from comptoir.llm.pu_learning import LinearModel, fit_positive_unlabelled
from comptoir.llm.words import ALPHANUMERIC_TOKENIZER

# Feature name suffixes. These characters never occur in a word.
_STEM, _FREQUENT = "*", "+"
_STEM_LENGTHS = (4, 5, 6)
# A term is frequent in a text if it occurs at least twice, and at least once per this many words.
_FREQUENT_ONE_IN = 250
# Feature selection thresholds: minimum significance (in standard errors) and minimum estimated precision.
_SIGNIFICANCE_THRESHOLD = 4.0
_PRECISION = 0.55


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier and its feature names, such as ``word``, ``stem*`` and ``word+``."""

    features: list[str]
    classifier: LinearModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, toxic)`` for each document, in one pass without a shuffle.

        Each document is scored independently on its full text. Null or empty text has no features and gets the
        lowest score.
        """
        broadcast_model = broadcast(
            documents.sparkSession,
            (pa.array(self.features, pa.string()), self.classifier),
        )

        def score_batches(batches: Batches) -> Batches:
            feature_names, classifier = broadcast_model.value
            for batch in rebatch_by_text_size(batches):
                scores = classifier.scores(
                    _encode_features(batch["text"], feature_names)
                )
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        scored = select_texts(documents).mapInArrow(
            score_batches, "doc_id long, score double"
        )
        return scored.withColumn("toxic", col("score") >= 0.5)

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Filter out documents classified as toxic, leaving the remaining rows unchanged."""
        return filter_by_ids(
            documents,
            write_scratch(
                self.score(documents).where("toxic").select("doc_id"), "toxic"
            ),
            "left_anti",
        )


def train_toxicity(
    documents: DataFrame,
    positive_ids: DataFrame,
    prior: float,
    *,
    most_positives: int = 10_000,
    most_unlabelled: int = 50_000,
    most_features: int = 5_000,
) -> ToxicityModel:
    """Train a model with the ``documents`` listed in ``positive_ids`` as positives and all of them as unlabelled.

    ``prior`` is the fraction of toxic documents in the corpus. Training uses at most ``most_positives`` positive and
    ``most_unlabelled`` unlabelled documents, sampled by a hash of ``doc_id``, and at most ``most_features`` features.
    Duplicate rows count once. With no positives, the model classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share between 0 and 1")
    texts = select_texts(documents)
    ids = texts.select("doc_id").distinct()
    sampled_ids = _sample_ids(
        filter_by_ids(ids, positive_ids), most_positives, "positive"
    ).join(_sample_ids(ids, most_unlabelled, "unlabelled"), "doc_id", "full")
    sample = write_scratch(
        texts.join(F.broadcast(sampled_ids.fillna(False)), "doc_id").distinct(),
        "sample",
    )
    toxic_per_positive = (
        prior
        * sample.selectExpr(
            "count_if(unlabelled) / greatest(count_if(positive), 1)"
        ).first()[0]
    )
    feature_names = _select_features(sample, toxic_per_positive, most_features)
    # Words from less common languages only reach significance among texts that match no first-pass feature.
    unmatched = write_scratch(
        _with_features(sample, feature_names).where("length(features) = 0"),
        "unexplained",
    )
    feature_names = pa.concat_arrays(
        [
            feature_names,
            _select_features(
                unmatched, toxic_per_positive, most_features - len(feature_names)
            ),
        ]
    )

    examples = write_scratch(
        _with_features(sample, feature_names).drop("text"), "examples"
    ).toArrow()
    examples = examples.sort_by([("doc_id", "ascending"), ("features", "ascending")])
    positives, unlabelled = (
        RaggedArray.from_binary(
            examples["features"].filter(examples[label]).combine_chunks(), np.int32
        )
        for label in ("positive", "unlabelled")
    )
    return ToxicityModel(
        feature_names.to_pylist(),
        fit_positive_unlabelled(positives, unlabelled, len(feature_names), prior),
    )


def _sample_ids(ids: DataFrame, sample_size: int, flag_col: str) -> DataFrame:
    return (
        ids.orderBy(xxhash64("doc_id"))
        .limit(sample_size)
        .withColumn(flag_col, lit(True))
    )


def _with_features(sample: DataFrame, feature_names: pa.Array) -> DataFrame:
    def featurize(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            yield batch.append_column(
                "features", _encode_features(batch["text"], feature_names).to_arrow()
            )

    return sample.mapInArrow(featurize, f"{sample.schema.toDDL()}, features binary")


def _select_features(
    sample: DataFrame, toxic_per_positive: float, max_features: int
) -> pa.Array:
    """Select the features most strongly associated with the positives, using a likelihood-ratio test (G-test)."""
    n_docs, n_positives = sample.agg(count("*"), count_if("positive")).first()
    if not 0 < n_positives < n_docs:
        return pa.array([], pa.string())

    def count_features(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches, 4 << 20):
            feature_names, row_indices, feature_indices = _extract_features(
                batch["text"]
            )
            counts = {
                "texts": np.bincount(feature_indices, minlength=len(feature_names))
            }
            for label in ("positive", "unlabelled"):
                label_mask = batch[label].to_numpy(zero_copy_only=False)[row_indices]
                counts[label] = np.bincount(
                    feature_indices[label_mask], minlength=len(feature_names)
                )
            yield pa.record_batch({"feature": feature_names, **counts}).filter(
                counts["texts"] > 0
            )

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("texts") * expected_rate))
        ).otherwise(0.0)

    partial_counts = sample.mapInArrow(
        count_features, "feature string, texts long, positive long, unlabelled long"
    )
    totals = partial_counts.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    positive_count = col("positive")
    g_statistic = 2 * (
        g_test_term(positive_count, n_positives / n_docs)
        + g_test_term(col("texts") - positive_count, 1 - n_positives / n_docs)
    )
    meets_precision = toxic_per_positive * positive_count >= _PRECISION * col(
        "unlabelled"
    )
    candidates = totals.where(
        meets_precision
        & (positive_count >= 2)
        & (g_statistic >= _SIGNIFICANCE_THRESHOLD**2)
    )
    return (
        candidates.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .combine_chunks()
    )


def _encode_features(texts: pa.Array, selected_features: pa.Array) -> RaggedArray:
    """Encode each text as the indices of its features in ``selected_features``."""
    feature_names, row_indices, feature_indices = _extract_features(
        texts, only=pc.utf8_rtrim(selected_features, _FREQUENT)
    )
    selected_indices = (
        pc.index_in(feature_names, value_set=selected_features)
        .fill_null(-1)
        .to_numpy()[feature_indices]
    )
    keys = np.sort((row_indices << 32 | selected_indices)[selected_indices >= 0])
    return RaggedArray.from_lengths(
        keys.astype(np.int32), np.bincount(keys >> 32, minlength=len(texts))
    )


def _extract_features(
    texts: pa.Array, only: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return feature names and distinct ``(row, feature)`` index pairs, optionally limited to the terms in ``only``."""
    words = ALPHANUMERIC_TOKENIZER.split(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    stems = (
        pc.if_else(
            word_lengths >= length,
            _add_suffix(pc.utf8_slice_codeunits(words.vocabulary, 0, length), _STEM),
            None,
        )
        for length in _STEM_LENGTHS
    )
    all_terms = pa.concat_arrays([words.vocabulary, *stems])
    terms = (all_terms.drop_null() if only is None else only).unique()
    term_ids_by_word = (
        pc.index_in(all_terms, value_set=terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(words.vocabulary))
    )

    row_bits = words.codes.owners() << 32
    keys = np.concatenate(
        [(row_bits | ids)[ids >= 0] for ids in term_ids_by_word[:, words.codes.values]]
    )
    keys.sort()
    starts, counts = find_runs(keys)
    rows = keys[starts] >> 32
    term_ids = keys[starts] & 0xFFFFFFFF
    is_frequent = (counts >= 2) & (
        counts * _FREQUENT_ONE_IN >= words.codes.lengths[rows]
    )
    feature_names = pa.concat_arrays([terms, _add_suffix(terms, _FREQUENT)])
    return (
        feature_names,
        np.concatenate([rows, rows[is_frequent]]),
        np.concatenate([term_ids, term_ids[is_frequent] + len(terms)]),
    )


def _add_suffix(names: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(names, suffix, "")
