"""Tests for line deduplication with a perfect hash, and for per-host boilerplate removal."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dosegrid.llm.line_dedup import LineIndex, drop_common_lines
from dosegrid.llm.perfect_hash import PerfectHash
from dosegrid.llm.quality import strip_host_boilerplate, with_text_statistics
from dosegrid.plans.scratch import stage_as_parquet
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text


@given(st.sets(st.integers(0, 2**64 - 1), max_size=300))
def test_perfect_hash_maps_keys_to_contiguous_indices(keys):
    key_array = np.array(list(keys), np.uint64)
    assert sorted(
        PerfectHash.build(np.tile(key_array, 2)).numbers_of(key_array)
    ) == list(range(len(keys)))


def test_perfect_hash_uses_under_four_bits_per_key():
    keys = np.arange(200_000, dtype=np.uint64)
    perfect_hash = PerfectHash.build(keys)
    assert 8 * len(perfect_hash.bits) < 4 * len(keys)
    assert len(set(perfect_hash.numbers_of(keys).tolist())) == len(keys)


@pytest.mark.parametrize("min_chars", [1, 3])
def test_common_lines_match_brute_force(corpus, either_size, min_chars):
    rng = random.Random(min_chars)
    line_pool = [
        "Read more",
        "READ MORE\r",
        " read more\t",
        "Éa",
        "éa",
        "éab",
        "",
        "  ",
    ]
    line_pool += [generate_text(rng, 3) for _ in range(25)]
    texts = [
        "\n".join(
            rng.choices(line_pool, k=4) + [generate_text(rng, 5)] * rng.randint(0, 2)
        )
        for _ in range(80)
    ]
    docs = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "\n".join(
                    [generate_text(rng, 4) for _ in range(5000)] + ["only here"] * 50
                ),
            ]
        )
    )
    docs += [docs[0]] * 12 + [(None, texts[1]), (None, texts[2]), (3, "Read more")]

    def normalize(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_frequency = Counter(
        key
        for _, text in set(docs)
        for key in {normalize(line) for line in (text or "").split("\n")}
    )
    expected = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_frequency[normalize(line)] < 10
            or len(normalize(line).decode()) < min_chars
        ]
        expected.append(
            (
                doc_id,
                None if text is None else "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    assert {9, 10} <= set(doc_frequency.values())
    assert_same_rows(drop_common_lines(corpus(docs), 10, min_chars), expected)


def test_saved_index_applies_to_new_documents_and_keeps_unseen_lines(corpus):
    indexed_lines = [f"known line {i}" for i in range(300)]
    index = LineIndex.load(
        stage_as_parquet(
            LineIndex.build(
                corpus([(n, "\n".join(indexed_lines)) for n in range(3)])
            ).shards
        )
    )
    unseen_text = "\n".join(f"new line {i}" for i in range(300))
    cleaned_df = drop_common_lines(
        corpus([(7, f"KNOWN line 5\n{unseen_text}")]), min_documents=3, index=index
    )
    assert_same_rows(cleaned_df, [(7, unseen_text, 301, 1)])
    assert "Join" not in get_physical_plan(
        cleaned_df
    ) and "Broadcast" not in get_physical_plan(cleaned_df)


def test_empty_index_drops_no_lines(corpus):
    index = LineIndex.load(stage_as_parquet(LineIndex.build(corpus([])).shards))
    assert_same_rows(
        drop_common_lines(corpus([(1, "a\nb")]), 1, index=index), [(1, "a\nb", 2, 0)]
    )


def test_text_statistics_match_hand_computed_values(corpus):
    eight_words = "a b c d e f g h"
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "né 😀\x0b#<b>$": (3, 8, 4, 0, 0),
        "x\nx\nx \nX\n\n\nx": (5, 5, 0, 2, 0),
        f"{eight_words} i {eight_words}": (17, 17, 0, 0, 16),
        f"{eight_words[:-2]} i {eight_words[:-2]}": (15, 15, 0, 0, 0),
        "la " * 8: (8, 16, 0, 0, 0),
        "la " * 9 + "end": (10, 21, 0, 0, 9),
    }
    actual_df = with_text_statistics(corpus(list(enumerate(cases)))).drop("doc_id")
    assert_same_rows(actual_df, [(text, *counts) for text, counts in cases.items()])


def test_strips_boilerplate_per_host_and_flags_mostly_boilerplate_documents(
    table, either_size
):
    rng = random.Random(3)
    bodies = [generate_text(rng, 30) for _ in range(30)]
    format_footer = "Page {} of our  long and very often repeated footer".format
    cases = [
        (n, f"{bodies[n]}\n\n{format_footer(n)}", "six", f"{bodies[n]}\n", 1, 30, False)
        for n in range(4)
    ]
    cases.append(
        (
            4,
            f"just four own words\n{format_footer(4).upper()}",
            "six",
            "just four own words",
            1,
            4,
            True,
        )
    )
    cases.append(
        (
            5,
            "\n".join([bodies[5], *[format_footer(5)] * 4]),
            "six",
            bodies[5],
            4,
            30,
            True,
        )
    )
    cases += [
        (n, format_footer(1), "five", format_footer(1), 0, 10, False)
        for n in (10, 11, 12, 13, 14, 14)
    ]
    cases += [
        (None, f"{bodies[n]}\nmenu", [None, ""][n % 2], bodies[n], 1, 30, False)
        for n in range(20, 26)
    ]
    cases += [
        (30, None, "six", None, 0, 0, False),
        (31, "tiny", "six", "tiny", 0, 1, False),
    ]
    actual_df = strip_host_boilerplate(
        table("doc_id bigint, text string, source string", [case[:3] for case in cases])
    )
    assert_same_rows(
        actual_df,
        [(doc_id, text, host, *metrics) for doc_id, _, host, text, *metrics in cases],
    )


def test_boilerplate_line_must_exceed_max_share_of_host_documents(table):
    docs = [
        (n, "often" if n < 21 else "seldom" if n < 41 else "", "host")
        for n in range(100)
    ]
    actual_df = strip_host_boilerplate(
        table("doc_id bigint, text string, source string", docs), max_share=0.2
    )
    assert {
        row.doc_id for row in actual_df.collect() if row.n_boilerplate_lines
    } == set(range(21))
