"""Tests that sequence packing preserves tokens, respects all three limits and keeps padding low."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from riskmill.llm import jobs
from riskmill.llm.packing import (
    SequenceLimits,
    Piece,
    fill_sequences,
    build_instruction_pairs,
    pack_documents,
    pack_instructions,
)
from riskmill.operators import skew
from riskmill.operators.columns import create_small_dataframe
from tests.llm.corpus import (
    create_documents_df,
    library_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, physical_plan


def pack_example_sizes(sizes, limits, max_padding=None):
    """Pack examples given as (tokens, loss tokens); return each sequence's example indices."""
    examples = (
        Piece(n, 0, size, loss, np.zeros(size)) for n, (size, loss) in enumerate(sizes)
    )
    sequences = fill_sequences(examples, limits, max_padding)
    return [[piece.doc_id for piece in sequence] for sequence in sequences]


def validate_and_extract_tokens(sequences, limits, pad_id):
    """Validate the sequence layout; return sorted (doc ID, position, token ID, loss mask) tuples."""
    tokens = []
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        offset = 0
        for segment in row.segments:
            assert segment.offset == offset and segment.length > 0
            for i in range(segment.length):
                is_loss_token = i >= segment.length - segment.loss_tokens
                tokens.append(
                    (
                        str(segment.doc_id),
                        segment.start + i,
                        ids[offset + i],
                        is_loss_token,
                    )
                )
            offset += segment.length
        assert ids[offset:] == [pad_id] * (limits.tokens - row.n_tokens)
        assert row.loss_tokens == sum(segment.loss_tokens for segment in row.segments)
        assert (
            len(row.segments) <= limits.segments
            and row.loss_tokens <= limits.loss_tokens
        )
    return sorted(tokens)


def test_dot_product_heuristic_pairs_long_prompts_with_long_responses():
    limits = SequenceLimits(tokens=100, segments=8, loss_tokens=50)
    # Packing by token count alone would pair the two 50s, and the 45s would need a sequence each.
    assert pack_example_sizes([(50, 5), (50, 5), (45, 40), (45, 40)], limits) == [
        [2, 0],
        [3, 1],
    ]


def test_packing_heuristic_matches_reference():
    rng = random.Random(1)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=64)
    sizes = [
        (size := rng.randint(1, 90), rng.randint(1, min(size, 64))) for _ in range(300)
    ]
    pending = {n: (size, 1, loss) for n, (size, loss) in enumerate(sizes)}
    expected = []
    while pending:
        capacity, sequence = [128, 4, 64], []
        while candidates := [
            n for n in pending if all(map(int.__le__, pending[n], capacity))
        ]:
            weights = np.divide(capacity, [128**2, 4**2, 64**2])
            best = max(candidates, key=lambda i: np.dot(pending[i], weights))
            capacity = [
                free - required for free, required in zip(capacity, pending.pop(best))
            ]
            sequence.append(best)
        expected.append(sequence)
    assert pack_example_sizes(sizes, limits) == expected


def test_splitting_reduces_padding_for_equal_length_documents():
    sizes = [(1100, 1100)] * 2048
    assert len(pack_example_sizes(sizes, SequenceLimits())) == 2048
    assert len(pack_example_sizes(sizes, SequenceLimits(), max_padding=16)) < 1110


def test_instructions_preserve_loss_mask_and_split_only_when_too_long(spark):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=256, segments=5, loss_tokens=100)
    texts = [
        [generate_text(rng, words=rng.randrange(25)) for _ in "ab"] for _ in range(150)
    ]
    texts += [[None, None], ["", "yes"]]
    texts += [
        [generate_text(rng, words=300), None],
        ["q", generate_text(rng, words=300)],
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(texts)]
    examples = create_small_dataframe(
        spark, rows, "doc_id long, prompt string, response string"
    )
    sequences = pack_instructions(examples.repartition(2), 9, limits).collect()

    expected = []
    split_doc_ids = {
        seg.doc_id for row in sequences for seg in row.segments if seg.start
    }
    for doc_id, prompt, response in rows:
        prompt_ids, response_ids = library_ids(prompt), [*library_ids(response), 9]
        expected += [
            (str(doc_id), i, token, i >= len(prompt_ids))
            for i, token in enumerate(prompt_ids + response_ids)
        ]
        assert (doc_id in split_doc_ids) == (
            len(prompt_ids + response_ids) > 256 or len(response_ids) > 100
        )
    assert validate_and_extract_tokens(sequences, limits, 9) == sorted(expected)


def test_packing_preserves_all_tokens_of_edge_case_documents(spark):
    rows = make_edge_case_rows()
    sequences = pack_documents(
        create_documents_df(spark, rows, "ids", "prompt", "response"), 1
    ).collect()
    assert validate_and_extract_tokens(sequences, SequenceLimits(), 1) == sorted(
        (str(doc_id), position, token, True)
        for doc_id, text, *_ in rows
        for position, token in enumerate([*library_ids(text), 1])
    )
    assert pack_documents(create_documents_df(spark, []), 1).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)


def test_job_packs_every_document_with_minimal_padding(spark, sample_dir):
    result = jobs.packed_pieces(spark, sample_dir)
    assert "Exchange" not in physical_plan(result)
    ids_by_doc = {
        doc["doc_id"]: [*library_ids(doc["text"]), 1]
        for doc in read_table_rows(sample_dir, "documents")
    }
    pieces = result.collect()
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces):
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece[1:4] == (
            doc_offsets[piece.doc_id],
            len(piece_ids),
            zlib.crc32(piece_ids),
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.995 * 2048 * len(seq_lengths)


def test_pairs_each_assistant_turn_with_previous_turn(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    # Synthetic chat turns.
    rows = [
        (1, 0, "system", "s"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (2, 0, None, "c"),
    ]
    rows += [(None, 0, "user", "d"), (3, None, "user", "e")]
    pairs = [(1, 2, "a", "x")] * 30 + [(2, 1, "c", None), (2, 5, None, "")]
    pairs += [(None, 1, None, "y"), (3, None, None, "z")]
    rows += [
        (conv_id, turn, "assistant", response) for conv_id, turn, _, response in pairs
    ]
    turns = create_small_dataframe(
        spark, rows, "conv_id long, turn int, role string, text string"
    )
    turns = turns.selectExpr("*", "1 AS place", "2 AS prompt", "3 AS response")
    assert_same_rows(build_instruction_pairs(turns).collect(), pairs)
    assert build_instruction_pairs(turns.filter("false")).collect() == []


def test_conversation_packing_is_near_optimal(spark, sample_dir):
    turns = {
        (row["conv_id"], row["turn"]): row
        for row in read_table_rows(sample_dir, "conversations")
    }
    token_counts = {
        turn_key: len(library_ids(row["text"])) for turn_key, row in turns.items()
    }
    response_keys = [
        turn_key for turn_key, row in turns.items() if row["role"] == "assistant"
    ]
    loss_tokens = sum(token_counts[turn_key] + 1 for turn_key in response_keys)
    total_tokens = loss_tokens + sum(
        token_counts.get((conv_id, turn - 1), 0) for conv_id, turn in response_keys
    )
    usage = np.array(
        [row[1:4] for row in jobs.packed_instructions(spark, sample_dir).collect()]
    )
    assert usage[:, :2].sum(axis=0).tolist() == [total_tokens, loss_tokens]
    assert (usage <= [2048, 1792, 8]).all()
    assert len(usage) < 1.15 * (usage.sum(axis=0) / [2048, 1792, 8]).max()
