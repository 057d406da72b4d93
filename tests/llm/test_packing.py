import zlib
from collections import Counter, defaultdict
from itertools import accumulate

from comptoir.llm import queries
from comptoir.llm.packing import (
    Piece,
    Window,
    assemble_sequences,
    group_into_balanced_steps,
    pack_windows,
    pack_documents,
)
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_bytes,
    documents,
    normalize_rows,
    encode_with_reference_tokenizer,
    generate_text,
    read_sample_rows,
)


def group_rows(rows, key_column, sort_column):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_column]):
        groups[row[key_column]].append(row)
    return groups


def assert_contiguous(pieces, offset_column):
    assert [piece[offset_column] for piece in pieces] == [
        0,
        *accumulate(piece.length for piece in pieces),
    ][:-1]


def test_fills_long_windows_from_shorter_tiers():
    assert list(pack_windows([19, 6, 2, 4, 1], tiers=[4, 8], close_gaps=False)) == [
        Window(8, [Piece(0, 0, 8)]),
        Window(8, [Piece(0, 8, 8)]),
        Window(8, [Piece(1, 0, 6), Piece(2, 0, 2)]),
        Window(4, [Piece(3, 0, 4)]),
        Window(4, [Piece(0, 16, 3), Piece(4, 0, 1)]),
    ]


def test_splits_document_to_fill_gap_only_when_close_gaps_is_enabled():
    assert list(pack_windows([7, 3], [4, 8], False)) == [
        Window(8, [Piece(0, 0, 7)]),
        Window(4, [Piece(1, 0, 3)]),
    ]
    assert list(pack_windows([7, 3], [4, 8], True)) == [
        Window(8, [Piece(0, 0, 7), Piece(1, 0, 1)]),
        Window(4, [Piece(1, 1, 2)]),
    ]


def test_steps_group_windows_by_tier_and_similar_cost():
    single_piece = Window(8, [Piece(0, 0, 8)])
    two_piece = Window(8, [Piece(0, 0, 4)] * 2)
    short = Window(4, [Piece(0, 0, 4)])
    steps = group_into_balanced_steps(
        [single_piece, short, two_piece, short, single_piece, short, two_piece, short],
        step_tokens=16,
    )
    assert list(steps) == [
        (single_piece, single_piece),
        (two_piece, two_piece),
        (short,) * 4,
    ]


def test_packs_each_sample_token_once_and_pads_at_most_one_sequence(
    spark, extracts, byte_vocabulary
):
    pieces = queries.packed_sequences(spark, extracts).collect()
    rows = read_sample_rows(extracts)

    pieces_by_doc = group_rows(pieces, "doc_id", "start")
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(byte_vocabulary, (text for _, text in rows)),
    ):
        ids = [*ids, queries.END_ID]
        assert_contiguous(pieces_by_doc[doc_id], "start")
        assert {sum(piece.length for piece in pieces_by_doc[doc_id])} == {
            p.doc_tokens for p in pieces_by_doc[doc_id]
        }
        for piece in pieces_by_doc[doc_id]:
            checksum = zlib.crc32(
                as_bytes(ids[piece.start : piece.start + piece.length])
            )
            assert (piece.ids_crc32, piece.doc_tokens) == (checksum, len(ids))

    sequences = group_rows(pieces, "sequence_id", "offset").values()
    for sequence in sequences:
        assert_contiguous(sequence, "offset")
    padding_lengths = sorted(
        sequence[0].tier - sum(piece.length for piece in sequence)
        for sequence in sequences
    )
    assert set(padding_lengths[:-1]) == {0}
    assert {piece.tier for piece in pieces} == {512, 1024, 2048}
    assert all(
        len({piece.tier for piece in step}) == 1
        for step in group_rows(pieces, "step_id", "offset").values()
    )


def test_packs_and_assembles_edge_case_rows(spark, byte_vocabulary):
    pieces_df = pack_documents(
        documents(spark, EDGE_CASE_ROWS),
        byte_vocabulary,
        end_id=1,
        tiers=[16, 64],
        shard_bytes=50_000,
    )
    rows = normalize_rows(EDGE_CASE_ROWS)
    expected_counts = Counter()
    packed_counts = Counter()
    for (doc_id, _), ids in zip(
        rows,
        encode_with_reference_tokenizer(byte_vocabulary, (text for _, text in rows)),
    ):
        expected_counts[doc_id] += len(ids) + 1
    for piece in (pieces := pieces_df.collect()):
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts

    pieces_by_sequence = group_rows(pieces, "sequence_id", "offset")
    for sequence in assemble_sequences(pieces_df, pad_id=9).collect():
        parts = pieces_by_sequence.pop(sequence.sequence_id)
        padding = as_bytes([9] * (sequence.tier - sum(sequence.lengths)))
        assert (
            sequence.token_ids == b"".join(part.token_ids for part in parts) + padding
        )
        assert sequence.doc_ids == [part.doc_id for part in parts]
    assert not pieces_by_sequence
    assert (
        pack_documents(documents(spark, []), byte_vocabulary, end_id=1).collect() == []
    )


def test_packing_is_independent_of_input_order_and_partitioning(spark, byte_vocabulary):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(200)]
    baseline_result, repartitioned_result = (
        collect_multiset(
            pack_documents(
                docs_df, byte_vocabulary, end_id=1, tiers=[64, 128], shard_bytes=9000
            )
        )
        for docs_df in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(5),
        )
    )
    assert baseline_result == repartitioned_result
