import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from comptoir.llm import context_tree, queries
from comptoir.llm.context_tree import score_with_context_tree
from comptoir.llm.shards import build_training_shards
from comptoir.llm.unigram import score_with_unigrams
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    generate_text,
    read_sample_rows,
)


class SequentialContextTreeWeighting:
    """Textbook CTW reference that updates estimated and weighted probabilities along the context path, bit by bit."""

    def __init__(self, depth):
        self.depth = depth
        self.nodes = defaultdict(
            lambda: {
                "counts": (0, 0),
                "estimated": 0.0,
                "children": 0.0,
                "weighted": 0.0,
            }
        )

    def log10_probability(self, text, learn=False):
        symbols = (
            b"\xff" * self.depth + b" ".join(text.encode().lower().split()) + b"\xff"
        )
        log_prob = 0.0
        for position in range(self.depth, len(symbols)):
            context, bits = (
                symbols[position - self.depth : position],
                f"{symbols[position]:08b}",
            )
            log_prob += sum(
                self._bit(context, bits[:n], int(bits[n]), learn) for n in range(8)
            )
        return log_prob / math.log(10)

    def _bit(self, context, bit_prefix, bit, learn):
        log_prob_delta = 0.0
        for suffix_start in range(self.depth + 1):
            node = self.nodes[context[suffix_start:], bit_prefix]
            zeros, ones = node["counts"]
            estimated = node["estimated"] + math.log(
                (node["counts"][bit] + 0.5) / (zeros + ones + 1)
            )
            children = node["children"] + log_prob_delta if suffix_start else estimated
            weighted = max(estimated, children) + math.log(
                (1 + math.exp(-abs(estimated - children))) / 2
            )
            log_prob_delta = weighted - node["weighted"]
            if learn:
                node["counts"] = zeros + 1 - bit, ones + bit
                node.update(estimated=estimated, children=children, weighted=weighted)
        return log_prob_delta


def compute_unigram_scores(rows, is_training):
    tokenized_docs = [
        (doc_id, [*text.encode().lower().split(), None])
        for doc_id, text in normalize_rows(rows)
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in tokens),
            total,
        )
        for doc_id, tokens in tokenized_docs
    ]


@pytest.mark.parametrize("depth", [3, 5])
def test_context_tree_scores_match_sequential_algorithm(spark, monkeypatch, depth):
    # Lower the in-task batch size so that longer texts are scored across several batches.
    monkeypatch.setattr(context_tree, "_GRAMS_PER_STEP", 97)
    rows = [(doc_id, text and text[:600]) for doc_id, text in EDGE_CASE_ROWS] + [
        (n, generate_text(n, 30, 20)) for n in range(10, 40)
    ]
    model = SequentialContextTreeWeighting(depth)
    for doc_id, text in normalize_rows(rows):
        model.log10_probability(text, learn=doc_id % 4 != 0)

    shards = build_training_shards(
        documents(spark, rows), col("doc_id") % 4 != 0, shard_bytes=900
    )
    scores = score_with_context_tree(shards, depth).collect()

    expected = sorted(
        (doc_id, model.log10_probability(text)) for doc_id, text in normalize_rows(rows)
    )
    assert sorted((row.doc_id, row.log10_probability) for row in scores) == list(
        map(pytest.approx, expected)
    )
    for row in scores:
        assert row.bits_per_byte * row.n_symbols == pytest.approx(
            -row.log10_probability / math.log10(2)
        )


def test_untrained_context_tree_scores_eight_bits_per_symbol(spark):
    scores_df = score_with_context_tree(
        build_training_shards(
            documents(spark, EDGE_CASE_ROWS), col("training").cast("boolean")
        )
    )
    expected = [
        (doc_id, len(b" ".join(text.encode().split())) + 1, 8.0)
        for doc_id, text in normalize_rows(EDGE_CASE_ROWS)
    ]
    assert_same_rows(
        scores_df.select("doc_id", "n_symbols", "bits_per_byte").collect(), expected
    )


@pytest.mark.parametrize("below", [6, -99], ids=["some training", "no training"])
def test_unigram_scores_match_reference_on_edge_cases(spark, below):
    scores_df = score_with_unigrams(
        build_training_shards(
            documents(spark, EDGE_CASE_ROWS), col("doc_id") < below, shard_bytes=100
        )
    )
    assert_same_rows(
        scores_df.drop("shard", "slot").collect(),
        compute_unigram_scores(EDGE_CASE_ROWS, lambda doc_id: doc_id < below),
    )


@pytest.mark.parametrize("scorer", [score_with_context_tree, score_with_unigrams])
def test_handles_empty_input(spark, scorer):
    assert (
        scorer(build_training_shards(documents(spark, []), lit(True))).collect() == []
    )


def test_sample_matches_unigram_reference_and_has_low_held_out_bits_per_byte(
    spark, extracts
):
    def is_training(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    scores = queries.language_model_scores(spark, extracts).collect()

    unigram_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.train_tokens)
        for row in scores
    ]
    assert_same_rows(
        unigram_scores, compute_unigram_scores(read_sample_rows(extracts), is_training)
    )
    assert all(row.held_out != is_training(row.doc_id) for row in scores)
    held_out_scores = sorted(row.bits_per_byte for row in scores if row.held_out)
    assert held_out_scores[len(held_out_scores) // 2] < 2.5
