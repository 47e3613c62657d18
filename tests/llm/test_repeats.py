"""Check word-level and byte-level substring deduplication against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dosegrid.llm.substring_dedup import remove_repeated_passages
from dosegrid.llm.suffix_dedup import remove_repeated_bytes, find_tied_suffixes
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    flag_repeated_items,
    generate_overlapping_corpus,
    flags_to_spans,
    generate_words,
)


def assert_passages_removed(corpus, docs, window):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in docs
    ]
    expected = [
        (
            doc_id,
            [word for word, removed in zip(words, flags) if not removed],
            len(words),
            sum(flags),
            flags_to_spans(flags),
        )
        for (doc_id, words), flags in zip(
            tokenized, flag_repeated_items(tokenized, window)
        )
    ]
    actual = collect_rows(remove_repeated_passages(corpus(docs), window))
    assert_same_rows(
        [
            (doc_id, (text or "").encode().split(), *rest)
            for doc_id, text, *rest in actual
        ],
        expected,
    )


def assert_bytes_removed(corpus, docs, depth):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = []
    for (doc_id, text), (_, data), flags in zip(
        docs, encoded, flag_repeated_items(encoded, depth)
    ):
        deduped = (
            None
            if text is None
            else bytes(byte for byte, removed in zip(data, flags) if not removed)
        )
        expected.append((doc_id, deduped, len(data), sum(flags), flags_to_spans(flags)))
    assert_same_rows(remove_repeated_bytes(corpus(docs), depth), expected)


def test_passage_dedup_matches_brute_force(corpus, either_size):
    assert_passages_removed(corpus, generate_overlapping_corpus(), 13)


@pytest.mark.parametrize("window", [1, 6])
def test_passage_dedup_matches_brute_force_for_other_window_sizes(corpus, window):
    assert_passages_removed(corpus, generate_overlapping_corpus(window), window)


def test_single_window_passage_is_detected_at_every_offset(corpus):
    rng, docs = random.Random(0), []
    for offset in range(7):
        for length in (12, 13):
            passage = generate_words(rng, length)
            docs.append((len(docs), " ".join([f"a{len(docs)}"] * offset + passage)))
            docs.append(
                (len(docs), " ".join([f"b{len(docs)}"] * 3 + passage + ["end"]))
            )
    removed_counts = dict(
        collect_rows(
            remove_repeated_passages(corpus(docs)).select("doc_id", "n_removed")
        )
    )
    assert [removed_counts[doc_id] for doc_id in range(len(docs))] == [0, 0, 0, 13] * 7


def test_passage_dedup_preserves_whitespace_in_remaining_text(corpus):
    docs = [(1, "a b c"), (2, " x\t\ty\na  b\nc  z\n"), (3, None)]
    deduped_df = remove_repeated_passages(corpus(docs), window_words=3)
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, "a b c"), (2, " x\t\ty\nz\n"), (3, None)],
    )


def test_byte_dedup_matches_brute_force(corpus, either_size):
    assert_bytes_removed(corpus, generate_overlapping_corpus(), 50)


@pytest.mark.parametrize("depth", [1, 11])
def test_byte_dedup_matches_brute_force_for_other_depths(corpus, depth):
    assert_bytes_removed(corpus, generate_overlapping_corpus(depth), depth)


def test_byte_matches_do_not_cross_document_boundaries(corpus):
    halves = [(doc_id, chr(65 + doc_id) * 25) for doc_id in range(26)]
    concatenated = [
        (100 + doc_id, left + right)
        for (doc_id, left), (_, right) in zip(halves, halves[1:])
    ]
    assert {
        row.n_removed
        for row in remove_repeated_bytes(corpus(halves + concatenated)).collect()
    } == {0}


@given(
    st.lists(st.sampled_from([0, 1, 255]), max_size=400).map(bytes), st.integers(1, 20)
)
def test_radix_sort_returns_repeated_windows_sorted_and_grouped(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    tied_offsets, is_group_start = find_tied_suffixes(
        data, np.arange(len(windows)), depth
    )
    counts = Counter(windows)
    actual = [windows[offset] for offset in tied_offsets]
    assert actual == sorted(window for window in windows if counts[window] > 1)
    assert is_group_start.tolist() == [
        current != previous for previous, current in zip([None, *actual], actual)
    ]
