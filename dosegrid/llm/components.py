"""Connected components for graphs of any size, using iterative graph contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dosegrid.functions.sql import aggregate, with_columns, project
from dosegrid.llm.arrays import mix64
from dosegrid.plans import limits
from dosegrid.plans.scratch import checkpoint
from dosegrid.plans.sized import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to its component's representative `label`, ignoring self-loops.

    Each iteration hash-partitions the edges into groups of bounded size and contracts the components within
    each group. Edges between contracted nodes carry over to the next iteration. Nodes get new random ranks
    each time, so even a long chain converges in logarithmically many iterations. A high-degree node is spread
    across all groups, and the joins are kept plain so that adaptive query execution can split skewed partitions.
    """
    rows_per_task = limits.task_rows(edges.sparkSession)
    remaining_edges = materialize(edges.filter("a != b"))
    label_maps = []
    while remaining_edges.max_rows:
        n_groups = math.ceil(remaining_edges.max_rows / rows_per_task)
        local_labels = checkpoint(
            _label_local_components(
                remaining_edges.frame, n_groups, seed=len(label_maps)
            )
        )
        label_maps.append(
            checkpoint(aggregate(local_labels, ["node"], label="min_by(label, rank)"))
        )
        contracted_edges = _relabel(
            _relabel(project(local_labels, a="node", b="label"), "a", label_maps[-1]),
            "b",
            label_maps[-1],
        )
        remaining_edges = materialize(
            project(
                contracted_edges.filter("a != b"), a="least(a, b)", b="greatest(a, b)"
            ).distinct()
        )

    labels = (
        label_maps.pop()
        if label_maps
        else project(remaining_edges.frame, node="a", label="b")
    )
    while label_maps:
        labels = checkpoint(_relabel(label_maps.pop(), "label", labels))
    return labels


def find_local_components(
    a: np.ndarray, b: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct nodes, each one's component root (the node with the lowest random rank), and that rank."""
    endpoints = np.concatenate([a, b])
    hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed)).view(np.int64)
    ranks, first_indices, dense_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    left, right = dense_ids.reshape(2, -1)
    root = np.arange(len(ranks))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (grandparent := root[root])).any():
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return endpoints[first_indices], endpoints[first_indices][root], ranks[root]


def _label_local_components(edges: DataFrame, n_groups: int, seed: int) -> DataFrame:
    def label_group(group: pa.Table) -> pa.Table:
        components = find_local_components(
            group["a"].to_numpy(), group["b"].to_numpy(), seed
        )
        return pa.table(list(components), names=["node", "label", "rank"])

    bucketed_df = with_columns(edges, group=f"pmod(xxhash64(a, b), {n_groups})")
    return bucketed_df.groupBy("group").applyInArrow(
        label_group, "node bigint, label bigint, rank bigint"
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = df.join(labels.toDF(column, "new_label").hint("merge"), column, "left")
    return with_columns(joined_df, **{column: f"coalesce(new_label, {column})"}).select(
        *df.columns
    )
