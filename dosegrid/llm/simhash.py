"""Near-duplicate detection using SimHash (Charikar, 2002) and an exact, tiled Hamming distance search.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, and the
same holds for each bit segment. Distinct fingerprints are therefore grouped into *tiles* with equal
per-segment popcounts, and only pairs of tiles whose popcounts differ by at most the search radius in
total are compared, using XOR and popcount. This produces no false negatives. Larger corpora use more
segments, which keeps tiles small and the cost close to linear.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from dosegrid.functions.sql import aggregate, with_columns, project
from dosegrid.llm.components import find_connected_components, find_local_components
from dosegrid.llm.rows import (
    DOCUMENT_KEY,
    NULL_ID,
    fold,
    apply_text_udf,
    restore_columns,
)
from dosegrid.plans.joins import lookup_join
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.sized import Sized, materialize

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_SEGMENTS = 16


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`. Other columns
    are ignored. Null and blank texts have fingerprint 0 and are matched like any other. Rows with a null
    id are included, but `component_id` is null only if every id in the component is null.
    """
    grouped_df = _assign_representatives(
        fold(docs, id_column, text_column), shingle_words, max_distance
    )
    id_exprs = {id_column: f"nullif(id, {NULL_ID}L)"}
    return project(
        grouped_df,
        **id_exprs,
        fingerprint="fingerprint",
        component_id=f"nullif(leader.id, {NULL_ID}L)",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping only the row with the smallest id in each `near_duplicate_groups` group, unchanged.

    Null ids sort last and ties are broken by text hash. Among rows with the same id and text, one is kept.
    """
    normalized_df = fold(docs, id_column, text_column)
    grouped_df = _assign_representatives(normalized_df, shingle_words, max_distance)
    key_stats_df = aggregate(
        grouped_df,
        DOCUMENT_KEY,
        leads="any(struct(id, digest) = leader)",
        copies="count(*)",
    )
    duplicates = materialize(
        key_stats_df.filter("NOT leads OR copies > 1").drop("copies"),
        repeated_leaders="count_if(leads)",
    )
    flagged_df = lookup_join(normalized_df, duplicates, DOCUMENT_KEY)
    deduped_df = flagged_df.filter("leads IS NULL")
    if duplicates.observed["repeated_leaders"]:
        deduped_df = deduped_df.unionByName(
            flagged_df.filter("leads").dropDuplicates(list(DOCUMENT_KEY))
        )
    return restore_columns(deduped_df, docs.columns, {text_column: "text"})


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed 64-bit integer. A bit is set if over half of the shingle hashes have it set.

    Shingles, including duplicates, are ASCII-lowercased and hashed with XXH64. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def find_hamming_edges(
    fingerprints: Sized, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same components as joining all distinct fingerprints within `max_distance`.

    Fingerprints with equal per-segment popcounts form a *cell*. Cells larger than `tile_size` are
    hash-partitioned into several tiles to spread their comparisons across tasks.
    """
    widths = _choose_segment_widths(fingerprints.max_rows / tile_size)
    strides = [
        math.prod(width + 1 for width in widths[:segment])
        for segment in range(len(widths))
    ]
    masks = [
        (2**width - 1) << sum(widths[:segment]) for segment, width in enumerate(widths)
    ]
    cell_terms = (
        f"{stride}L * bit_count(fingerprint & {_to_signed_int64(mask)}L)"
        for stride, mask in zip(strides, masks)
    )
    bucketed_df = project(
        fingerprints.frame, "fingerprint", cell=" + ".join(cell_terms)
    )

    tile_counts = materialize(
        aggregate(bucketed_df, ["cell"], tiles=f"ceil(count(*) / {tile_size})")
    )
    salted_df = with_columns(
        lookup_join(bucketed_df, tile_counts, ["cell"], "inner"),
        tile="pmod(xxhash64(fingerprint), tiles)",
    )
    tiles_df = checkpoint(
        aggregate(
            salted_df, ["cell", "tile"], members="sort_array(collect_list(fingerprint))"
        )
    )

    offsets_sql = ", ".join(
        f"{offset}L"
        for offset in sorted(set(_steps(strides, max_distance)))
        if offset >= 0
    )
    probes_df = project(
        tiles_df,
        "cell",
        home="tile",
        visitors="members",
        step=f"explode(array({offsets_sql}))",
    )
    probes_df = lookup_join(
        with_columns(probes_df, cell="cell + step"), tile_counts, ["cell"], "inner"
    )
    probes_df = project(
        probes_df,
        "cell",
        "visitors",
        tile="explode(sequence(IF(step = 0, home, 0), tiles - 1))",
    )
    tile_pairs_df = probes_df.join(tiles_df.hint("merge"), ["cell", "tile"]).select(
        "visitors", "members"
    )
    return tile_pairs_df.mapInArrow(
        lambda batches: _compare_tiles(batches, max_distance), "a bigint, b bigint"
    )


def _assign_representatives(
    normalized_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with the smallest key in its component as `leader`.

    Fingerprints are deduplicated before comparison. Both sides of each join are materialized so that
    adaptive query execution can split the skewed partitions caused by large groups of duplicates.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")
    simhash_col = apply_text_udf(
        lambda text: compute_simhash(text, shingle_words), "bigint", "text"
    )
    hashed_df = checkpoint(
        normalized_df.select(*DOCUMENT_KEY, simhash_col.alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        aggregate(hashed_df, ["fingerprint"], first="min(struct(id, digest))")
    )

    components_df = find_connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "label")
    labelled_df = distinct_fingerprints.frame.join(
        components_df.hint("merge"), "fingerprint", "left"
    )
    labelled_df = with_columns(labelled_df, label="coalesce(label, fingerprint)")
    representatives_df = checkpoint(
        aggregate(labelled_df, ["label"], leader="min(first)")
    )
    members_df = with_columns(
        hashed_df.join(components_df.hint("merge"), "fingerprint", "left"),
        label="coalesce(label, fingerprint)",
    )
    return members_df.join(representatives_df.hint("merge"), "label").drop("label")


def _choose_segment_widths(target_cells: float) -> list[int]:
    """Return the widths of the fewest near-equal segments that yield `target_cells` well-populated cells.

    The popcount of w bits has about sqrt(pi * w) likely values.
    """
    candidates = range(1, _MAX_SEGMENTS)
    n_segments = next(
        (
            n
            for n in candidates
            if (math.pi * _FINGERPRINT_BITS / n) ** (n / 2) >= target_cells
        ),
        _MAX_SEGMENTS,
    )
    return [
        end - start
        for start, end in pairwise(
            _FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)
        )
    ]


def _steps(strides: list[int], radius: int) -> Iterator[int]:
    """Yield the cell id offsets of neighboring cells, whose popcounts differ by at most `radius` in total."""
    if not strides:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        yield from (
            delta * strides[0] + offset
            for offset in _steps(strides[1:], radius - abs(delta))
        )


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each pair of tiles and yield at most one edge per fingerprint, regardless of the number of matches."""
    for batch in batches:
        for left_tile, right_tile in zip(batch["visitors"], batch["members"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distances <= max_distance), len(right)
            )
            nodes, roots, _ = find_local_components(left[left_idx], right[right_idx])
            if (is_non_root := nodes != roots).any():
                yield pa.record_batch(
                    [nodes[is_non_root], roots[is_non_root]], names=["a", "b"]
                )
