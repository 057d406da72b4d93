import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from comptoir.llm import queries
from comptoir.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tests.helpers import assert_matches_sql, collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, documents, normalize_rows

TEXT_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n\x0b\x0cb",
    " a b",
    "a b ",
    "A b",
    "a\u00a0b",
    "a\x1cb",
    "b a",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(TEXT_VARIANTS, 100),
    *((doc_id, "the hot text") for doc_id in range(1000, 4000)),
]


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in normalize_rows(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return Counter(
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    "digest", [sha256, length], ids=["sha256", "a digest that collides"]
)
def test_groups_by_content_despite_hash_collisions(spark, digest):
    result_df = find_exact_duplicates(
        documents(spark, ROWS).repartition(7), salts=3, digest=digest
    )
    assert collect_multiset(result_df.drop("digest")) == brute_force_dedup(ROWS)


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    deduplicated_df = drop_exact_duplicates(docs_df := documents(spark, ROWS))
    canonical_ids = {
        doc_id for doc_id, _, _, is_canonical in brute_force_dedup(ROWS) if is_canonical
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        {row for row in ROWS if row[0] in canonical_ids}
    )


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []


def test_sample_matches_reference_sql(spark, extracts):
    assert_matches_sql(
        queries.exact_duplicates(spark, extracts),
        extracts,
        queries.EXACT_DUPLICATES_SQL,
    )
