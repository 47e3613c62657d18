"""Deterministic, size-limited sampling of labelled texts for training the small classifiers."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, with_columns, literal, project, map_lookup
from dosegrid.plans.scratch import checkpoint


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a training sample: about `per_label` texts per label, and at most `max_rows` texts
    and `max_bytes` in total. More than `max_labels` distinct labels is an error.
    """

    per_label: int
    max_rows: int = 100_000
    max_bytes: int = 64 * 1024 * 1024
    max_labels: int = 256


def downsample_by_label(
    df: DataFrame, key_expr: str, limits: SampleLimits
) -> tuple[DataFrame, Mapping[Any, float]]:
    """Sample about `limits.per_label` rows for each non-null `label`, selected by hashing `key_expr`.

    Returns the sampled rows, with an added `draw` column in [0, 1), and the sampling fraction for each label.
    """
    label_counts = (
        aggregate(df.filter("label IS NOT NULL"), ["label"], n="count(*)")
        .limit(limits.max_labels + 1)
        .collect()
    )
    if len(label_counts) > limits.max_labels:
        raise ValueError(f"there are more than {limits.max_labels} different labels")
    fractions = {row.label: min(1.0, limits.per_label / row.n) for row in label_counts}
    hashed_df = with_columns(
        df,
        draw=f"pmod(xxhash64({key_expr}), {2**52}L) / {2**52}D / {map_lookup('label', fractions)}",
    )
    return hashed_df.filter("draw < 1"), fractions


def collect_sample(
    sampled_df: DataFrame, limits: SampleLimits
) -> tuple[list[bytes], list[Any]]:
    """Collect distinct (`text`, `label`) pairs to the driver in `draw` order, up to the row and byte limits.

    Null texts and texts larger than a sixteenth of `max_bytes` are skipped.
    """
    eligible_df = sampled_df.filter(f"octet_length(text) <= {limits.max_bytes // 16}")
    distinct_df = aggregate(eligible_df, ["text", "label"], draw="min(draw)")
    candidates_df = checkpoint(
        project(
            distinct_df,
            "label",
            "draw",
            text="binary(text)",
            tie="xxhash64(text, label)",
        )
    )
    sizes = (
        project(candidates_df, "draw", "tie", size="octet_length(text)")
        .orderBy("draw", "tie")
        .take(limits.max_rows)
    )
    rows_within_limit = [
        row
        for row, total in zip(sizes, accumulate(row.size for row in sizes))
        if total <= limits.max_bytes
    ]
    if not rows_within_limit:
        return [], []
    last_draw = literal(rows_within_limit[-1].draw)
    last_tie = rows_within_limit[-1].tie
    table = candidates_df.filter(
        f"draw < {last_draw} OR draw = {last_draw} AND tie <= {last_tie}L"
    ).toArrow()
    sorted_table = table.sort_by([("draw", "ascending"), ("tie", "ascending")])
    return sorted_table["text"].to_pylist(), sorted_table["label"].to_pylist()
