import random
from collections import Counter

import pytest

from comptoir.llm import queries
from comptoir.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    index_documents,
)
from comptoir.llm.positional_index import PositionalIndex
from tests.helpers import assert_matches_sql, collect_multiset, create_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows

BENCHMARK_ITEM_WORDS = [f"q{i}" for i in range(20)]


def create_benchmark_df(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def find_occurrences(words, terms, slop):
    for start in (position for position, word in enumerate(words) if word == terms[0]):
        remaining_terms = list(terms)
        for stop, word in enumerate(
            words[start : start + len(terms) + slop], start + 1
        ):
            if word == remaining_terms[0] and not (
                remaining_terms := remaining_terms[1:]
            ):
                yield start, stop
                break


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_search_matches_brute_force_across_segments_and_phrase_blocks(
    spark, tmp_path, slop
):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(40)) for _ in range(80)
    ]
    phrases = [
        rng.choices("abcdef", [5, 4, 3, 2, 2, 1], k=rng.randint(1, 6))
        for _ in range(60)
    ]
    docs_df = documents(
        spark,
        [(doc_id, ", ".join(words).upper()) for doc_id, words in enumerate(texts)],
    )
    index = PositionalIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=400)
    phrases_df = create_df(
        spark,
        list(enumerate([*phrases, [], None, [None], [""]])),
        "phrase_id long, terms array<string>",
    )

    matches_df = index.search(phrases_df, slop=slop, block_bytes=600)

    assert collect_multiset(
        matches_df, "doc_id", "phrase_id", "start", "stop"
    ) == Counter(
        (doc_id, phrase_id, *span)
        for doc_id, words in enumerate(texts)
        for phrase_id, terms in enumerate(phrases)
        for span in find_occurrences(words, terms, slop)
    )


def test_reports_hits_and_spans_and_applies_contamination_threshold(spark):
    texts = {
        10: BENCHMARK_ITEM_WORDS[:13] + ["x"] * 247,
        11: BENCHMARK_ITEM_WORDS[:13] + ["x"] * 248,
        12: BENCHMARK_ITEM_WORDS[:12],
        13: BENCHMARK_ITEM_WORDS[12:],
        14: ["x", *BENCHMARK_ITEM_WORDS[2:17], "x", "Short-ITEM!"],
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, " ".join(words)) for doc_id, words in texts.items()),
    ]
    benchmark_rows = [
        (10, " ".join(BENCHMARK_ITEM_WORDS)),
        (10, " ".join(BENCHMARK_ITEM_WORDS)),
        (9, "short item"),
        (8, None),
        (7, "?!"),
        (None, "very same"),
    ]

    results = detect_contamination(
        index_documents(docs_df := documents(spark, rows)),
        create_benchmark_df(spark, benchmark_rows),
    ).collect()

    assert sorted(row.doc_id for row in results) == sorted(
        doc_id for doc_id, _ in normalize_rows(rows)
    )
    assert sorted(
        (*row[:4], list(map(tuple, row.spans)), row.contaminated)
        for row in results
        if row.n_hit
    ) == [
        (3, 5, 2, [], [(2, 4)], True),
        (3, 5, 2, [], [(2, 4)], True),
        (10, 260, 13, [10], [(0, 13)], True),
        (11, 261, 13, [10], [(0, 13)], False),
        (14, 19, 17, [9, 10], [(1, 16), (17, 19)], True),
    ]
    assert collect_multiset(
        drop_contaminated(docs_df, create_benchmark_df(spark, benchmark_rows))
    ) == collect_multiset(docs_df.where("doc_id not in (3, 10, 14)"))


def test_slop_matches_phrase_with_inserted_words(spark):
    index = index_documents(
        documents(
            spark,
            [
                (
                    1,
                    " ".join(
                        [
                            *BENCHMARK_ITEM_WORDS[:7],
                            "inserted",
                            *BENCHMARK_ITEM_WORDS[7:13],
                        ]
                    ),
                )
            ],
        )
    )
    benchmark_df = create_benchmark_df(spark, [(1, " ".join(BENCHMARK_ITEM_WORDS))])
    assert [
        detect_contamination(index, benchmark_df, slop=slop).first().n_hit
        for slop in (0, 1)
    ] == [0, 14]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        drop_contaminated(
            documents(spark, []), create_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "a"), (2, None)]), create_benchmark_df(spark, [])
        ).count()
        == 2
    )


def test_sample_matches_reference_sql(spark, extracts):
    assert_matches_sql(
        queries.benchmark_contamination(spark, extracts),
        extracts,
        queries.BENCHMARK_CONTAMINATION_SQL,
    )
