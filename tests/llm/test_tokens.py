"""Compare encoding and token counts with the tokenizers library run on whole texts."""

import json
import random
import string
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from comptoir.llm import queries
from comptoir.llm.encoding import Encoder
from comptoir.llm.token_counts import TokenCounter, count_tokens
from tests.helpers import collect_multiset, get_final_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_lists,
    generate_edge_case_texts,
    documents,
    normalize_rows,
    encode_with_reference_tokenizer,
    read_sample_rows,
)


def expected_counts(vocabulary, rows, limit):
    ids = encode_with_reference_tokenizer(vocabulary, (text for _, text in rows))
    return Counter(
        (i, len(text.encode()), len(tokens), len(tokens) > limit)
        for (i, text), tokens in zip(rows, ids)
    )


@pytest.mark.parametrize("memory_bytes", [0, 3000, 1 << 24])
def test_fragment_encoding_matches_reference_for_any_cache_size(
    vocabulary, memory_bytes
):
    encoder = Encoder(vocabulary, memory_bytes)
    texts = generate_edge_case_texts(6000)
    plain_texts = [text for text in texts if "endoftext" not in text]
    for batch in (plain_texts[:900], [""], texts, [" "], plain_texts):
        assert as_lists(
            encoder.encode(pa.array(batch))
        ) == encode_with_reference_tokenizer(vocabulary, batch)


def test_encoding_matches_reference_for_latin_code_points(vocabulary):
    texts = [f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(0x250)]
    assert as_lists(
        Encoder(vocabulary).encode(pa.array(texts))
    ) == encode_with_reference_tokenizer(vocabulary, texts)


def test_unsplittable_tokenizer_falls_back_to_whole_text_encoding(
    byte_vocabulary, tmp_path
):
    tokenizer_config = json.loads(Path(byte_vocabulary).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    texts = generate_edge_case_texts(500)

    assert as_lists(
        Encoder(str(path)).encode(pa.array(texts))
    ) == encode_with_reference_tokenizer(str(path), texts)
    with pytest.raises(ValueError, match="not supported"):
        TokenCounter(str(path))


def test_vectorized_merge_token_counts_match_reference(vocabulary):
    texts = generate_edge_case_texts(6000) + [
        unit * repeats
        for unit in ("a", "ab", "=", " ", "0")
        for repeats in range(1, 70)
    ]
    assert TokenCounter(vocabulary).count(pa.array(texts)).tolist() == list(
        map(len, encode_with_reference_tokenizer(vocabulary, texts))
    )


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_lowercase, "中文的一是不了人我在有他这"],
    ids=["latin", "chinese"],
)
def test_very_long_word_is_merged_in_small_chunks(vocabulary, alphabet):
    counter = TokenCounter(vocabulary)
    word = "".join(random.Random(0).choices(alphabet, k=200_000))
    with mock.patch.object(
        counter, "_surviving_symbols", wraps=counter._surviving_symbols
    ) as merge_spy:
        assert counter.count(pa.array([word])).tolist() == list(
            map(len, encode_with_reference_tokenizer(vocabulary, [word]))
        )
    assert merge_spy.call_args.args[0].lengths.max() < 1000


def test_counts_tokens_in_edge_case_rows(spark, vocabulary):
    counts_df = count_tokens(documents(spark, EDGE_CASE_ROWS), vocabulary, limit=2)
    assert collect_multiset(counts_df) == expected_counts(
        vocabulary, normalize_rows(EDGE_CASE_ROWS), 2
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, byte_vocabulary):
    invalid_df = spark.sql("select 1L as doc_id, cast(x'61ff62' as string) as text")
    assert collect_multiset(
        count_tokens(invalid_df, byte_vocabulary)
    ) == expected_counts(byte_vocabulary, [(1, "a\ufffdb")], 1024)


def test_counts_sample_tokens_without_shuffle(spark, extracts, byte_vocabulary):
    counts_df = queries.token_counts(spark, extracts)
    assert collect_multiset(counts_df) == expected_counts(
        byte_vocabulary, read_sample_rows(extracts), 1024
    )
    assert "Exchange" not in get_final_plan(counts_df)
