import random
from collections import Counter

import pytest

import corpus_pipeline
from comptoir.llm.corpus import write_scratch
from tests.helpers import collect_multiset, create_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_toxicity import INSULTS

QUESTION = " ".join(f"q{i}" for i in range(30))


def write_tables(spark, sf_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{sf_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{sf_dir}/labels.parquet"
    )
    create_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{sf_dir}/benchmark.parquet"
    )
    return str(sf_dir)


def test_each_stage_removes_exactly_the_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(100, 700)}
    toxic_texts = {
        n: " ".join([generate_text(n, 120), *random.Random(n).sample(INSULTS, 3)])
        for n in range(700, 780)
    }
    injected_texts = {
        800: clean_texts[100].replace(" ", "\n"),
        801: f"{clean_texts[101]} more",
        802: f"{generate_text(802, 120)} {QUESTION}",
    }
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(100, 780, 2)] + [
        (1, None)
    ]
    sf_dir = write_tables(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *(clean_texts | toxic_texts | injected_texts).items()],
        labels,
    )
    expected_removed_ids = {
        "toxicity": [*toxic_texts, None],
        "exact_dedup": [800, 0, 3],
        "near_dedup": [801, 1],
        "decontamination": [802],
    }

    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = write_scratch(stage(spark, docs_df, sf_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes and collect_multiset(
            filtered_df
        ) <= collect_multiset(docs_df)
        assert collect_multiset(docs_df, "doc_id") - collect_multiset(
            filtered_df, "doc_id"
        ) == Counter((doc_id,) for doc_id in expected_removed_ids[name])
        docs_df = filtered_df
    assert set(collect_multiset(pack(spark, docs_df, sf_dir), "doc_id")) == set(
        collect_multiset(docs_df, "doc_id")
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no document", "a null text"])
def test_handles_empty_corpus_or_null_text(spark, tmp_path, rows):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, []))
    assert [(piece.doc_id, piece.length) for piece in pieces_df.collect()] == [
        (1, 1)
    ] * len(rows)
