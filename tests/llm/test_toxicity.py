import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from comptoir.llm import queries
from comptoir.llm.arrays import RaggedArray
from comptoir.llm.pu_learning import fit_positive_unlabelled
from comptoir.llm.toxicity import train_toxicity
from tests.helpers import collect_multiset, collect_by_key
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows, generate_text

# Made-up words used as placeholders for insults.
INSULTS = ["grumph", "zorkle", "blatherskite", "snerd"]


def text(doc_id):
    """Generate document text, adding insults when doc_id is a multiple of 10."""
    insults = random.Random(doc_id).sample(INSULTS, 2) if doc_id % 10 == 0 else []
    return " ".join([generate_text(doc_id, 60), *insults])


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark,
        [*((doc_id, text(doc_id)) for doc_id in range(10, 1500)), *EDGE_CASE_ROWS],
    )
    return train_toxicity(
        corpus_df, corpus_df.where("doc_id % 30 = 10"), prior=0.1, most_unlabelled=1000
    )


def test_unlabelled_positives_are_not_learned_as_negatives():
    rng = np.random.default_rng(0)
    y_true = rng.random(3000) < 0.3
    feature_mask = rng.random((3000, 20)) < np.where(
        y_true[:, None] & (np.arange(20) < 6), 0.7, np.arange(20) // 6 * 0.1
    )
    examples = RaggedArray.from_lengths(
        np.nonzero(feature_mask)[1], feature_mask.sum(axis=1)
    )

    classifier = fit_positive_unlabelled(
        examples.take(np.flatnonzero(y_true)[:100]), examples, 20, prior=0.3
    )

    assert np.mean((classifier.scores(examples) >= 0.5) == y_true) > 0.97


def test_classifies_unseen_documents_correctly(spark, model):
    unseen_df = documents(
        spark, [(doc_id, text(doc_id)) for doc_id in range(2000, 2300)]
    )
    assert collect_by_key(model.score(unseen_df), "doc_id", "toxic") == {
        n: n % 10 == 0 for n in range(2000, 2300)
    }


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    input_df = documents(
        spark, [*EDGE_CASE_ROWS, (50, f"{generate_text(1, 80_000)} Grumph, ZORKLE!")]
    )
    scores = model.score(input_df).collect()

    assert len(scores) == len(normalize_rows(EDGE_CASE_ROWS)) + 1
    assert all(
        0 <= row.score <= 1 and row.toxic == (row.doc_id == 50) for row in scores
    )
    assert collect_multiset(model.drop_toxic(input_df)) == collect_multiset(
        input_df.where("doc_id != 50")
    )


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS], ids=["no documents", "none confirmed"]
)
def test_model_trained_without_positives_flags_no_documents(spark, rows):
    input_df = documents(spark, rows)
    assert train_toxicity(input_df, input_df.limit(0), prior=0.1).drop_toxic(
        input_df
    ).count() == len(normalize_rows(rows))


def test_held_out_precision_and_recall_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    confusion_matrix = collect_multiset(
        predictions_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, extracts):
    corpus_df, labels_df = (
        queries.read_table(spark, extracts, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", when(queries.in_fold(0), 1 - col("toxic")).otherwise(col("toxic"))
    )
    baseline_model, flipped_model = (
        queries.train_toxicity_model(corpus_df, df) for df in (labels_df, flipped_df)
    )
    assert baseline_model.features and baseline_model.features == flipped_model.features
    assert (
        baseline_model.classifier.weights.tolist()
        == flipped_model.classifier.weights.tolist()
    )
