"""Tests the spaced-seed search against a brute-force comparison of every alignment."""

import random
import re
from itertools import combinations

import pytest

from dosegrid.llm.decontamination import OverlapRule, mark_contamination
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, generate_words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def find_overlapping_tokens(doc_text: str | None, item_text: str | None) -> set[int]:
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    window_size, max_mismatches = (
        (13, 2) if len(item_tokens) >= 13 else (len(item_tokens), 0)
    )
    vocabulary = set(item_tokens)
    return {
        position
        for doc_start in range(len(doc_tokens) - window_size + 1)
        if window_size >= 8
        and sum(
            token in vocabulary
            for token in doc_tokens[doc_start : doc_start + window_size]
        )
        >= window_size - max_mismatches
        for item_start in range(len(item_tokens) - window_size + 1)
        if sum(
            a != b
            for a, b in zip(
                doc_tokens[doc_start : doc_start + window_size],
                item_tokens[item_start:],
            )
        )
        <= max_mismatches
        for position in range(doc_start, doc_start + window_size)
    }


def test_overlaps_match_brute_force(table, corpus, either_plan):
    rng = random.Random(2)
    items = [generate_words(rng, length) for length in (7, 8, 12, 13, 14, 30, 80)] + [
        ["la"] * 20
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(
            generate_words(rng, 3000)
            + items[6]
            + generate_words(rng, 50)
            + items[6][20:45]
        ),
    ]
    for _ in range(150):
        passage = rng.choice(items)[rng.choice([0, 0, 1, 5]) :]
        for _ in range(rng.choice([0, 0, 1, 2, 3, len(passage) // 4])):
            passage[rng.randrange(len(passage))] = "other"
        context = generate_words(rng, rng.randint(0, 2)), generate_words(
            rng, rng.randint(0, 2)
        )
        texts.append(
            rng.choice([" ", ", ", "\n"])
            .join([*context[0], *passage, *context[1]])
            .replace("k", "K")
        )
    docs = [
        *enumerate(texts),
        (None, texts[9]),
        (None, "clean"),
        (9, texts[9]),
        (9, "clean"),
    ]
    benchmark = [
        *enumerate(map(" ".join, items)),
        (5, " ".join(items[5])),
        (20, None),
        (21, ""),
    ]

    expected = []
    for doc_id, text in docs:
        overlaps = {
            item_id: positions
            for item_id, item in benchmark
            if (positions := find_overlapping_tokens(text, item))
        }
        expected.append(
            (
                doc_id,
                text,
                bool(overlaps),
                sorted(overlaps),
                len(set().union(*overlaps.values())),
            )
        )
    assert 40 < sum(row[2] for row in expected) < 120
    assert_same_rows(
        mark_contamination(corpus(docs), table(BENCHMARK_SCHEMA, benchmark)).drop(
            "overlaps"
        ),
        expected,
    )


def test_tolerates_two_substitutions_but_not_three(table, corpus):
    item = [f"w{position}" for position in range(13)]
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            len(positions),
            " ".join("x" if n in positions else word for n, word in enumerate(item)),
        )
        for positions in substitutions
    ]
    marked_df = mark_contamination(
        corpus(docs), table(BENCHMARK_SCHEMA, [(None, " ".join(item))])
    )
    assert set(collect_rows(marked_df.select("doc_id", "contaminated"))) == {
        (2, True),
        (3, False),
    }


def test_reports_token_positions_without_python_udfs_or_cross_joins(table, corpus):
    item = generate_text(random.Random(1), 20)
    marked_df = mark_contamination(
        corpus([(1, f"one two three four five: {item}")]),
        table(BENCHMARK_SCHEMA, [(4, item)]),
    )
    assert collect_rows(marked_df.select("overlaps")) == [
        ([{"item_id": 4, "start": 5, "end": 25}],)
    ]
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", get_physical_plan(marked_df)
    )


def test_empty_benchmark_flags_no_documents(table, corpus):
    marked_df = mark_contamination(
        corpus([(1, generate_text(random.Random(1), 30))]), table(BENCHMARK_SCHEMA, [])
    )
    assert collect_rows(marked_df.drop("text")) == [(1, False, [], 0, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
