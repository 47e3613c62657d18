"""K-means clustering of entities by their profiles (vectors of mean values)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from dosegrid.functions.sql import (
    aggregate,
    with_columns,
    with_columns_once,
    join_literals,
    project,
    quote,
)
from dosegrid.models.additive import ConvergenceError
from dosegrid.operators.encoding import Codebook
from dosegrid.operators.filters import drop_missing
from dosegrid.plans.sized import Sized, materialize

Centroids = Mapping[int, Sequence[float]]

_MAX_LLOYD_ITERATIONS = 200
# Distances below this tolerance are floating-point error in the means.
_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Clustering:
    """Cluster assignments and summary statistics.

    `members` holds each entity's `n_axes`, `cluster_no` and `distance`. `groups` holds each cluster's
    size and its mean per axis.
    """

    members: DataFrame
    groups: DataFrame


def cluster_profiles(
    df: DataFrame,
    entity_col: str,
    axis_col: str,
    value_col: str,
    k: int = 5,
    max_unconverged_fraction: float = 0.01,
    seed: int = 42,
) -> Clustering:
    """Cluster entities by their mean `value_col` per `axis_col`, imputing 0 for missing means.

    MLlib provides the initial centroids. It may stop early or leave a cluster empty, so the result is
    refined until at most `max_unconverged_fraction` of the entities are closer to another cluster's
    mean and all `k` clusters are non-empty, provided there are enough distinct profiles.
    """
    valid_df = drop_missing(df, [entity_col, axis_col, value_col])
    codebook = Codebook.fit(valid_df, [axis_col])
    profiles = materialize(
        _build_profiles(valid_df, entity_col, axis_col, value_col, codebook)
    )
    centroids: Centroids = {0: []}
    if profiles.max_rows:
        vectors_df = profiles.frame.select(array_to_vector("profile").alias("features"))
        initial_centroids = (
            KMeans(k=k, seed=seed, maxIter=20).fit(vectors_df).clusterCenters()
        )
        centroids = dict(enumerate(centroid.tolist() for centroid in initial_centroids))
    members_df = _refine_centroids(
        profiles, centroids, k, math.ceil(max_unconverged_fraction * profiles.max_rows)
    )

    labels_df = project(codebook.codes, "code", **{axis_col: "category"})
    clusters_df = project(
        _compute_cluster_means(members_df).join(labels_df, "code"),
        "cluster_no",
        "size",
        axis_col,
        "mean",
    )
    return Clustering(
        project(members_df, entity_col, "n_axes", "cluster_no", "distance"), clusters_df
    )


def _build_profiles(
    df: DataFrame, entity_col: str, axis_col: str, value_col: str, codebook: Codebook
) -> DataFrame:
    means_df = codebook.encode(
        aggregate(df, [entity_col, axis_col], _mean=f"avg({quote(value_col)})"),
        {axis_col: "_code"},
    )
    means_map_expr = "map_from_entries(collect_list(struct(_code, _mean)))"
    entity_means_df = aggregate(
        means_df, [entity_col], n_axes="count(*)", _means=means_map_expr
    )
    codes_expr = f"sequence(0, {codebook.vocabularies[axis_col].n_categories} - 1)"
    return project(
        entity_means_df,
        entity_col,
        "n_axes",
        profile=f"transform({codes_expr}, code -> coalesce(_means[code], 0))",
    )


def _refine_centroids(
    profiles: Sized, centroids: Centroids, k: int, max_unconverged: int
) -> DataFrame:
    """Run Lloyd's algorithm, reseeding an empty cluster with the profile furthest from its own cluster's mean."""
    for _ in range(_MAX_LLOYD_ITERATIONS):
        assigned_df = with_columns_once(
            profiles.frame,
            cluster_no=f"array_min({_centroid_distances(centroids)}).cluster_no",
        )
        cluster_means: dict[int, list[float]] = {}
        for row in sorted(_compute_cluster_means(assigned_df).collect()):
            cluster_means.setdefault(row.cluster_no, []).append(row.mean)
        distances_df = with_columns(
            with_columns_once(
                assigned_df, _distances=_centroid_distances(cluster_means or centroids)
            ),
            distance="filter(_distances, other -> other.cluster_no = cluster_no)[0].distance",
            _nearest="array_min(_distances).distance",
        )
        members = materialize(
            distances_df.drop("_distances"),
            unsettled="count_if(_nearest < distance)",
            furthest="max(distance)",
        )
        next_centroids = list(cluster_means.values())
        if (
            len(next_centroids) < k
            and (members.observed["furthest"] or 0) > _DISTANCE_TOLERANCE
        ):
            next_centroids.append(
                aggregate(members.frame, [], profile="max_by(profile, distance)")
                .first()
                .profile
            )
        elif members.observed["unsettled"] <= max_unconverged:
            return members.frame
        centroids = dict(enumerate(next_centroids))
    raise ConvergenceError(
        f"the clusters did not settle in {_MAX_LLOYD_ITERATIONS} iterations"
    )


def _compute_cluster_means(members_df: DataFrame) -> DataFrame:
    coordinates_df = members_df.selectExpr(
        "cluster_no", "posexplode(profile) AS (code, value)"
    )
    return aggregate(
        coordinates_df, ["cluster_no", "code"], size="count(*)", mean="avg(value)"
    )


def _centroid_distances(centroids: Centroids) -> str:
    """Return a SQL array of structs with the profile's Euclidean `distance` to each centroid and its `cluster_no`."""
    struct_exprs = []
    for cluster_no, centroid in centroids.items():
        centroid_expr = f"CAST(array({join_literals(centroid)}) AS array<double>)"
        squared_diffs_expr = f"zip_with(profile, {centroid_expr}, (own, other) -> (own - other) * (own - other))"
        distance_expr = f"sqrt(aggregate({squared_diffs_expr}, 0d, (total, square) -> total + square))"
        struct_exprs.append(
            f"named_struct('distance', {distance_expr}, 'cluster_no', {cluster_no})"
        )
    return f"array({', '.join(struct_exprs)})"
