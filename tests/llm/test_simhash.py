"""Tests for SimHash fingerprints, tiled Hamming-distance comparison and connected components."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from dosegrid.llm.components import find_connected_components
from dosegrid.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)
from dosegrid.plans import limits
from dosegrid.plans.settings import default_settings
from dosegrid.plans.sized import materialize
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, rank, generate_words


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def components(edges) -> dict[int, frozenset[int]]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def test_near_duplicate_groups_match_brute_force(corpus):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two   WORDS", "a b c d", "Ä b", "ä b"]
    for _ in range(4):
        mutated_words = generate_words(rng, 600)
        for _ in range(12):
            mutated_words[rng.randrange(600)] = "changed"
            texts.append(" ".join(mutated_words))
    docs = [
        *zip(rng.sample(range(-9, 999), len(texts)), texts),
        (None, texts[20]),
        (None, generate_text(rng, 20_000)),
    ]
    docs.append(docs[30])

    fingerprints = [compute_reference_simhash(text) for _, text in docs]
    groups = components(
        (a, b) for a in fingerprints for b in fingerprints if distance(a, b) <= 2
    )
    assert any(
        distance(a, b) > 2
        for members in groups.values()
        for a, b in combinations(members, 2)
    )
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for (other_id, _), other_fp in zip(docs, fingerprints)
                    if other_fp in groups[fp]
                ),
                key=rank,
            ),
        )
        for (doc_id, _), fp in zip(docs, fingerprints)
    ]
    assert_same_rows(near_duplicate_groups(corpus(docs)), expected)


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 1024), (2, 2), (3, 16)])
def test_tiled_comparison_yields_same_components_as_brute_force(
    table, radius, tile_size
):
    rng = random.Random(tile_size)
    fingerprints = set()
    for bits in [0, 2**64 - 1, 2**32 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(8):
            fingerprints.add(to_signed_int64(bits))
            bits ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
    edges = collect_rows(
        find_hamming_edges(
            materialize(
                table("fingerprint bigint", [(bits,) for bits in fingerprints])
            ),
            radius,
            tile_size,
        )
    )
    assert components(edges) == components(
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    )


def test_dense_cluster_is_not_expanded_into_all_pairs(table):
    fingerprints = [(to_signed_int64(1 << bit),) for bit in range(64)]
    assert (
        find_hamming_edges(
            materialize(table("fingerprint bigint", fingerprints)), 2
        ).count()
        == 63
    )


def test_connected_components_of_chains_and_stars_spanning_many_groups(spark, table):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(-1, -n) for n in range(2, 90)]
        + [(900, 901), (901, 900), (7, 7)]
    )
    with default_settings(spark, {limits.TASK_ROWS: "40"}):
        labels = collect_rows(
            find_connected_components(table("a bigint, b bigint", edges))
        )
    actual = {
        node: frozenset(other for other, other_label in labels if other_label == label)
        for node, label in labels
    }
    assert len(labels) == len(actual) and actual == components(edges)


def test_drop_near_duplicates_keeps_one_row_per_group(table, either_plan):
    rng = random.Random(8)
    first, second, third = (generate_text(rng, 50) for _ in range(3))
    expected = [(2, first.replace("a", "A"), "x"), (5, second, "x"), (None, third, "x")]
    expected += [(8, None, "x"), (9, "own", None)]
    duplicates = [
        (3, first, "y"),
        (None, first, "y"),
        (5, second, "x"),
        (None, third, "x"),
        (9, " ", "y"),
    ]
    assert_same_rows(
        drop_near_duplicates(
            table("doc_id bigint, text string, leads string", duplicates + expected)
        ),
        expected,
    )
