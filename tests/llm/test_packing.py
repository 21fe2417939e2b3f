"""Tests that sequence packing keeps each token exactly once, limits padding and balances steps."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm.packing import (
    TOKEN_DTYPE,
    PackingPlan,
    Piece,
    assemble_sequences,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from reelmart.llm.queries import packed_documents
from tests.llm import corpus
from tests.support import assert_rows_equal, collect_tuples

SMALL_PACKING_PLAN = PackingPlan(tiers=(16, 64), devices=2, pool_bytes=4_000)
REFERENCE_TOKENIZER = corpus.load_reference_tokenizer()


def encode_with_eos(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


def get_validated_sequence_lengths(pieces):
    """Return each sequence's length, asserting that its pieces are contiguous from offset 0."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
        assert 0 < piece.length <= lengths[piece.sequence_id] <= piece.tier
    return lengths


@given(st.lists(st.integers(1, 200)), st.booleans())
@settings(deadline=None)
def test_assigns_each_token_to_exactly_one_window(lengths, close_gaps):
    packed = pack_tiers(lengths, PackingPlan(tiers=(8, 16, 64), close_gaps=close_gaps))
    windows = [(size, window) for size, windows in packed.items() for window in windows]
    pieces = [piece for _, window in windows for piece in window]
    tokens = [
        (piece.document, piece.start + n)
        for piece in pieces
        for n in range(piece.length)
    ]
    assert sorted(tokens) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]
    gaps = [size - sum(piece.length for piece in window) for size, window in windows]
    assert min(gaps, default=0) >= 0 and all(piece.length for piece in pieces)
    if close_gaps:
        assert np.count_nonzero(gaps) <= 1
    else:
        assert len(pieces) == sum(-(-length // 64) for length in lengths)


def test_fills_gaps_in_long_windows_from_shorter_tier():
    packed = pack_tiers(
        [50, 14, 9, 7, 3], PackingPlan(tiers=(16, 64), close_gaps=False)
    )
    lengths = {
        size: [[piece.length for piece in window] for window in packed[size]]
        for size in packed
    }
    assert lengths == {64: [[50, 14]], 16: [[9, 7], [3]]}


def test_balances_attention_cost_across_devices_in_each_step():
    split_points = [Random(n).randint(1, 511) for n in range(640)]
    windows = [[Piece(split, 0, 0), Piece(512 - split, 1, 0)] for split in split_points]
    steps = balance_steps(windows, per_device=4, devices=8)
    assert len(steps) == 20
    for step in steps:
        costs = [
            sum(piece.length**2 for window in batch for piece in window)
            for batch in step
        ]
        assert {len(batch) for batch in step} == {4}
        assert max(costs) < 1.02 * min(costs)


def test_packs_sample_documents_losslessly_with_minimal_padding(spark, data_dir):
    pieces = packed_documents(spark, data_dir).collect()
    rows = corpus.read_sample_rows(data_dir, "documents", "doc_id", "text")
    expected = {doc_id: encode_with_eos(text) for doc_id, text in rows}
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = expected[piece.doc_id]
        piece_token_ids = np.array(
            token_ids[piece.start : piece.start + piece.length], TOKEN_DTYPE
        )
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(piece_token_ids.tobytes())
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    length_counts = Counter(get_validated_sequence_lengths(pieces).values())
    assert (
        length_counts.total()
        - length_counts[512]
        - length_counts[1024]
        - length_counts[2048]
        <= 1
    )
    assert min(length_counts[512], length_counts[1024], length_counts[2048]) > 10


def test_packs_null_empty_long_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(corpus.generate_words(0, 20_000))),
        (None, "no id"),
    ]
    rows += [(4, "é🙂"), *[(5, "the same row again and again")] * 400]
    pieces = pack_documents(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows)),
        SMALL_PACKING_PLAN,
    )
    pieces = pieces.collect()
    actual = Counter(
        (piece.doc_id, piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.ids, TOKEN_DTYPE).tolist())
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate(encode_with_eos(text))
    )
    get_validated_sequence_lengths(pieces)
    tiers_by_step = defaultdict(set)
    for piece in pieces:
        tiers_by_step[piece.step_id].add(piece.tier)
    assert all(len(tiers) == 1 for tiers in tiers_by_step.values())


def test_result_is_independent_of_partitioning(spark, request):
    docs_df = corpus.create_documents_df(
        spark, [(n, " ".join(corpus.generate_words(n, n % 9))) for n in range(500)]
    )
    expected = collect_tuples(pack_documents(docs_df.coalesce(1), SMALL_PACKING_PLAN))
    request.getfixturevalue("scattered")
    assert_rows_equal(
        pack_documents(docs_df.repartition(5), SMALL_PACKING_PLAN), expected
    )


def test_sequences_are_assembled_in_order_and_padded(spark):
    pieces_df = pack_documents(
        corpus.create_documents_df(spark, [(1, "one two three"), (2, "four")]),
        SMALL_PACKING_PLAN,
    )
    [sequence] = assemble_sequences(pieces_df, pad_id=7).collect()
    expected = encode_with_eos("one two three") + encode_with_eos("four") + [7] * 10
    assert (sequence.lengths, np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()) == (
        [4, 2],
        expected,
    )


def test_empty_input_returns_no_pieces(spark):
    assert_rows_equal(pack_documents(corpus.create_documents_df(spark, [])), [])


def test_rejects_non_ascending_tiers():
    with pytest.raises(ValueError, match="ascending"):
        PackingPlan(tiers=(64, 16))
