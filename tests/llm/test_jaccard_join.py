import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest
from pyspark.sql.functions import explode

from comptoir.llm import jaccard_join, queries
from comptoir.llm.chosen_path import runs_for_recall
from comptoir.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from tests.helpers import collect_multiset, collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    read_sample_rows,
)


def brute_force_clusters(rows):
    rows = sorted(normalize_rows(rows))
    tokenized_docs = [text.encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    labels, link_counts = list(range(len(rows))), Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return Counter(
        (
            doc_id,
            rows[label][0],
            link_counts[i],
            labels.count(label),
            doc_id == rows[label][0],
        )
        for i, ((doc_id, _), label) in enumerate(zip(rows, labels))
    )


def make_numbered_text(prefix, start, stop):
    return " ".join(f"{prefix}.{i}" for i in range(start, stop))


def test_sample_matches_brute_force(spark, extracts):
    assert collect_multiset(
        queries.near_duplicate_classes(spark, extracts)
    ) == brute_force_clusters(read_sample_rows(extracts))


def test_clusters_match_brute_force_when_buckets_and_stripes_overflow(spark):
    dense_cluster = [
        f"{make_numbered_text('crowd', 0, 80)} {make_numbered_text(i, 0, i % 16)}"
        for i in range(120)
    ]
    chain = [
        make_numbered_text("chain", 6 * step, 6 * step + 100) for step in range(60)
    ]
    boilerplate = [
        f"{make_numbered_text('footer', 0, 40)} {make_numbered_text(f'own{i}', 0, 20)}"
        for i in range(150)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *dense_cluster,
                *chain,
                *boilerplate,
                *["SAME  few words"] * 40,
                "same few\nwords",
            ],
            100,
        ),
    ]
    expected = brute_force_clusters(rows)
    assert (
        collect_multiset(
            cluster_near_duplicates(
                documents(spark, rows), bucket_limit=8, stripe_size=16
            )
        )
        == expected
    )
    without_link_counts_df = cluster_near_duplicates(
        documents(spark, rows), bucket_limit=8, stripe_size=16, count_links=False
    )
    assert collect_multiset(without_link_counts_df) == Counter(
        row[:2] + row[3:] for row in expected.elements()
    )


def test_counts_links_in_dense_cluster_without_pairwise_comparisons(spark):
    rows = [
        (doc_id, f"{make_numbered_text('crowd', 0, 60)} own{doc_id}")
        for doc_id in range(3000)
    ]
    with mock.patch.object(
        jaccard_join, "_verified", wraps=jaccard_join._verified
    ) as verify_spy:
        clusters_df = cluster_near_duplicates(documents(spark, rows))
    assert collect_multiset(clusters_df, "class_id", "n_links") == {(0, 2999): 3000}
    assert verify_spy.call_args.args[0].isEmpty()


def test_dedup_of_sparse_cluster_does_linear_work_and_finds_single_link(spark):
    def replace_random_word(seed, words):
        position = random.Random(seed).randrange(5, len(words) - 5)
        return [*words[:position], f"own{seed}", *words[position + 1 :]]

    # Copies are linked only if they were edited at nearby positions. The last text is linked only to the first.
    texts = [
        replace_random_word(seed, make_numbered_text("crowd", 0, 80).split())
        for seed in range(1200)
    ]
    rows = list(
        enumerate(
            map(
                " ".join, [*texts, texts[0] + make_numbered_text("tail", 0, 18).split()]
            )
        )
    )
    with mock.patch.object(
        jaccard_join, "_verified", wraps=jaccard_join._verified
    ) as verify_spy:
        deduplicated_df = drop_near_duplicates(documents(spark, rows), stripe_size=64)

    assert (
        collect_multiset(deduplicated_df, "doc_id")
        == Counter(row[:1] for row in brute_force_clusters(rows) if row[-1])
        == {(0,): 1}
    )
    candidate_count = sum(
        call.args[0].select(explode("facing")).count()
        for call in verify_spy.call_args_list
    )
    assert candidate_count < 4 * len(rows)


def test_meets_target_recall_at_threshold_and_never_links_pairs_below_it(spark):
    lengths = [(44, 54)] * 500 + [(44, 55)] * 200
    rows = [
        (2 * pair_id + side, make_numbered_text(pair_id, 0, pair_lengths[side]))
        for pair_id, pair_lengths in enumerate(lengths)
        for side in (0, 1)
    ]
    link_counts = collect_by_key(
        cluster_near_duplicates(documents(spark, rows)), "doc_id", "n_links"
    )
    assert sum(link_counts[doc_id] for doc_id in range(1000)) >= 0.99 * 1000
    assert not any(link_counts[doc_id] for doc_id in range(1000, 1400))


def test_run_count_increases_with_higher_recall_or_lower_threshold():
    assert (
        1
        == runs_for_recall(1, 0.99)
        < runs_for_recall(0.8, 0.9)
        < runs_for_recall(0.8, 0.99)
    )
    assert runs_for_recall(0.8, 0.99) < runs_for_recall(0.6, 0.99)
    with pytest.raises(ValueError, match="recall"):
        runs_for_recall(0.8, 1)


def test_dedup_keeps_smallest_id_per_cluster(spark):
    docs_df = documents(
        spark,
        [
            (3, make_numbered_text("a", 0, 60)),
            (2, make_numbered_text("a", 0, 59)),
            (9, make_numbered_text("b", 0, 60)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == Counter([(2,), (9,)])


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
