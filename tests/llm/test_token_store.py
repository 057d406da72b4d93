import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from comptoir.llm import queries, re_pair, token_store
from comptoir.llm.encoding import resolve_tokenizer_path
from tests.helpers import collect_multiset, create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_bytes,
    documents,
    normalize_rows,
    encode_with_reference_tokenizer,
    read_sample_rows,
)


def expand_symbol(grammar, symbol):
    rule = int(symbol) - grammar.first_rule
    return (
        [symbol]
        if rule < 0
        else expand_symbol(grammar, grammar.left[rule])
        + expand_symbol(grammar, grammar.right[rule])
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=300), st.integers(2, 4), st.data())
def test_compression_round_trips_any_token_range(ids, min_count, data):
    grammar = re_pair.compress(np.array(ids, np.uint32), min_count)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))

    assert [
        token_id
        for symbol in grammar.sequence.tolist()
        for token_id in expand_symbol(grammar, symbol)
    ] == ids
    assert grammar.length.tolist() == [
        len(expand_symbol(grammar, grammar.first_rule + n))
        for n in range(len(grammar.left))
    ]
    assert re_pair.Expander(grammar).ids(start, stop).tolist() == ids[start:stop]


def test_more_frequent_overlapping_pair_becomes_rule():
    grammar = re_pair.compress(np.array([0, 1, 2, 3, 0, 1, 2, 4, 1, 2]), min_count=2)
    assert list(zip(grammar.left, grammar.right)) == [(1, 2), (0, 5)]
    assert grammar.sequence.tolist() == [6, 3, 6, 4, 5]


def test_repeated_sequences_compress_to_few_symbols():
    passage = np.random.default_rng(0).integers(0, 50_000, 500)
    assert len(re_pair.compress(np.tile(passage, 64)).sequence) < 40
    assert len(re_pair.compress(np.zeros(100_000, np.uint32)).sequence) < 40


def test_sample_is_stored_in_doc_id_order(spark, extracts):
    rows = sorted(read_sample_rows(extracts))
    ids = [
        [*encoded, 1]
        for encoded in encode_with_reference_tokenizer(
            resolve_tokenizer_path(queries.WORD_VOCABULARY), (text for _, text in rows)
        )
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(tokens), zlib.crc32(as_bytes(tokens)))
        for row, tokens, start in zip(rows, ids, offsets)
    ]
    assert collect_multiset(queries.stored_token_ids(spark, extracts)) == Counter(
        expected
    )


def test_edge_case_rows_round_trip_as_documents_and_spans(
    spark, byte_vocabulary, tmp_path
):
    path = str(tmp_path / "store")
    rows = sorted(normalize_rows(EDGE_CASE_ROWS))
    ids = [
        [*encoded, 1]
        for encoded in encode_with_reference_tokenizer(
            byte_vocabulary, (text for _, text in rows)
        )
    ]
    token_store.write_token_store(
        documents(spark, EDGE_CASE_ROWS[::-1]),
        path,
        byte_vocabulary,
        end_id=1,
        shard_bytes=100,
    )

    stored = collect_multiset(
        token_store.read_documents(spark, path), "doc_id", "token_ids"
    )
    assert stored == Counter(
        (doc_id, as_bytes(tokens)) for (doc_id, _), tokens in zip(rows, ids)
    )
    offsets = zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0))
    assert collect_multiset(
        token_store.read_document_index(spark, path), "doc_id", "start"
    ) == Counter(offsets)

    tokens_by_doc_id = {doc_id: tokens for (doc_id, _), tokens in zip(rows, ids)}
    spans = [
        (5, 40_001, 17),
        (6, 1001, 3),
        (2, 0, 99),
        (0, 0, 1),
        (4, 3, 0),
        (2, 50, 5),
    ]
    spans_df = create_df(
        spark,
        [*spans, (99, 0, 1), (5, None, 1)],
        "doc_id long, start long, length long",
    )
    expected = Counter(
        (i, start, length, as_bytes(tokens_by_doc_id[i][start : start + length]))
        for i, start, length in spans
    )
    assert collect_multiset(token_store.read_spans(spark, path, spans_df)) == expected


def test_empty_input_writes_empty_store(spark, byte_vocabulary, tmp_path):
    token_store.write_token_store(
        documents(spark, []), path := str(tmp_path / "store"), byte_vocabulary, end_id=1
    )
    assert (
        token_store.read_documents(spark, path).collect()
        == token_store.read_document_index(spark, path).collect()
        == []
    )
