"""Tests that sequence packing round-trips token IDs exactly and follows the Sum-of-Squares bin packing rule."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dosegrid.llm.packing import (
    Piece,
    assemble_sequences,
    pack_documents,
    pack_by_sum_of_squares,
    compact_sequences,
)
from dosegrid.llm.queries import load_production_vocabulary
from dosegrid.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

LENGTHS_STRATEGY = st.lists(st.integers(1, 12), max_size=60)


def fill(sequence: list[Piece]) -> int:
    return sum(piece.length for piece in sequence)


def pack_lengths(lengths: list[int]) -> list[list[Piece]]:
    return pack_by_sum_of_squares(
        (Piece(doc_index, 0, length) for doc_index, length in enumerate(lengths)), 12
    )


def generate_varied_documents() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    tokenizer_edge_cases = [
        "It's <|endoftext|> x<|startoftext|>y",
        "e \u0301 é ΟΔΟΣ İ",
        "12 345,6 don't\u3000stop",
    ]
    short_texts = [generate_text(rng, rng.randint(1, 90)) for _ in range(200)]
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *tokenizer_edge_cases,
                generate_text(rng, 9000),
                *short_texts,
            ]
        )
    )


@given(LENGTHS_STRATEGY)
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_cost(candidate: list[int]) -> tuple[int, int]:
        return (
            sum(n * n for level, n in Counter(candidate).items() if level < 12),
            -candidate[-1],
        )

    fill_levels = []
    for length in lengths:
        candidates = [
            [*fill_levels[:n], *fill_levels[n + 1 :], level + length]
            for n, level in enumerate([*fill_levels, 0])
        ]
        fill_levels = min(
            (candidate for candidate in candidates if candidate[-1] <= 12),
            key=compute_cost,
        )
    assert sorted(map(fill, pack_lengths(lengths))) == sorted(fill_levels)


@given(LENGTHS_STRATEGY, st.sampled_from([0, 0.1, 1]))
def test_compaction_preserves_tokens_and_respects_max_padding(lengths, max_padding):
    sequences = compact_sequences(pack_lengths(lengths), 12, max_padding)
    tokens = [
        (doc_index, start + n)
        for sequence in sequences
        for doc_index, start, size in sequence
        for n in range(size)
    ]
    assert sorted(tokens) == [
        (doc_index, n)
        for doc_index, length in enumerate(lengths)
        for n in range(length)
    ]
    assert all(0 < fill(sequence) <= 12 for sequence in sequences)
    assert 12 * len(sequences) - len(tokens) <= max(
        11, max_padding * 12 * len(sequences)
    )
    assert max_padding < 1 or sequences == pack_lengths(lengths)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load_production_vocabulary()


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.characters(codec="utf-8")
        | st.sampled_from(" \t\n\x0b\x0c\r's\u0301\u0323\u0130\u1100\u1161\u00a0")
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, text):
    words = text.encode().split()
    encoded_words = vocabulary.encode_words(words).to_pylist()
    assert encoded_words == list(vocabulary.encode(words))
    assert [b"".join(encoded_words)] == list(vocabulary.encode([text.encode()]))


@pytest.mark.parametrize(
    ("file", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_round_trip_token_ids_and_are_contiguous(
    corpus, either_size, file, by_word
):
    vocabulary = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / file, by_word)
    docs = generate_varied_documents()
    pieces = pack_documents(corpus(docs), vocabulary, end_id=1, capacity=256).collect()

    tokenizer = Tokenizer.from_str(vocabulary.definition)
    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in docs
    }
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            len(reconstructed[piece.doc_id]),
            len(expected[piece.doc_id]),
        )
        reconstructed[piece.doc_id] += np.frombuffer(
            piece.ids, TOKEN_ID_DTYPE, piece.length
        ).tolist()
    assert reconstructed == expected
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 256


def test_packing_has_low_padding_and_ignores_input_order_and_partitioning(corpus):
    docs = generate_varied_documents()
    pieces_df = pack_documents(
        corpus(docs), load_production_vocabulary(), 1, capacity=256
    )
    reordered_df = corpus(docs[::-1]).repartition(5)
    assert_same_rows(
        pack_documents(reordered_df, load_production_vocabulary(), 1, capacity=256),
        collect_rows(pieces_df),
    )
    n_tokens, n_sequences = pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert n_tokens >= 0.995 * 256 * n_sequences


def test_packs_and_assembles_rows_with_null_and_duplicate_ids(corpus):
    pieces_df = pack_documents(
        corpus([(None, None), (4, "a"), (4, "a")]),
        load_production_vocabulary(),
        1,
        capacity=8,
    )
    assert collect_rows(pieces_df.select("doc_id", "offset")) == [
        (4, 0),
        (4, 2),
        (None, 4),
    ]
    ((_, n_tokens, boundaries, ids),) = collect_rows(
        assemble_sequences(pieces_df, capacity=8, pad_id=7)
    )
    assert (n_tokens, boundaries, np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()) == (
        5,
        [0, 2, 4],
        [320, 1, 320, 1, 1, 7, 7, 7],
    )
