"""The building blocks for scale give the same answers on their small-table and large-table plans."""

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, expr, spark_partition_id

from dosegrid.plans import limits
from dosegrid.plans.joins import lookup_join, salted_join
from dosegrid.plans.parallel import run_concurrently
from dosegrid.plans.quantiles import describe_groups, describe_small_groups
from dosegrid.plans.scratch import new_scratch_path, ensure_checkpoint_dir
from dosegrid.plans.settings import default_settings
from dosegrid.plans.sized import materialize
from dosegrid.plans.windows import (
    number_rows,
    rank_within_groups,
    with_running_aggregates,
    top_per_group,
    with_group_aggregates,
)
from dosegrid.queries.catalog import all_queries, sql_definition
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)

QUANTILES = {"low": 0.0, "p10": 0.1, "median": 0.5, "p99": 0.99, "high": 1.0}
ONE_QUERY_PER_FAMILY = (
    "job_biomarker_screen",
    "within_group_signal",
    "box_stats",
    "standard_scale",
    "target_encode",
    "value_counts",
    "ordinal_encode",
    "missingness_correlation",
    "join_with_suffixes",
    "upsert_refits",
    "sensitivity_ranking",
    "density_curve",
    "stratified_evaluation",
)


def expected_quantiles(groups: dict[str, list]) -> list[tuple]:
    expected = []
    for key, values in groups.items():
        valid_values = [
            value for value in values if value is not None and not math.isnan(value)
        ]
        quantiles = (
            np.quantile(valid_values, list(QUANTILES.values())).tolist()
            if valid_values
            else [None] * len(QUANTILES)
        )
        expected.append((key, len(valid_values), *quantiles))
    return expected


@pytest.mark.parametrize("describe", [describe_groups, describe_small_groups])
def test_quantiles_are_exact_across_distributions(table, either_plan, describe):
    rng = np.random.default_rng(1)
    groups = {
        "normal": rng.normal(size=900).tolist(),
        "far from zero": (1e12 + rng.integers(0, 50, 300)).tolist(),
        "many magnitudes": (
            10.0 ** rng.uniform(-12, 12, 200) * rng.choice([-1, 1], 200)
        ).tolist(),
        "one hot value": [2.5] * 400 + rng.normal(2.5, 0.001, 50).tolist(),
        "neighbouring doubles": [1.0, math.nextafter(1.0, 2)] * 20,
        "zeros": [0.0, -0.0, 5e-324] * 10,
        "single": [4.0, None, math.nan],
        "no values": [None, math.nan],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (None, 1.0)
    ]
    stats = describe(table("key string, y double", rows), ["key"], "y", QUANTILES).frame
    assert_same_rows(stats.select("key", "n", *QUANTILES), expected_quantiles(groups))


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.floats(-1e6, 1e6) | st.none(), min_size=1, max_size=30),
        min_size=10,
        max_size=25,
    )
)
def test_quantiles_match_numpy(table, samples):
    groups = {f"group {number}": values for number, values in enumerate(samples)}
    df = table(
        "key string, y double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    stats = describe_groups(df.repartition(5), ["key"], "y", QUANTILES).frame
    assert_same_rows(stats.select("key", "n", *QUANTILES), expected_quantiles(groups))


@pytest.mark.parametrize(
    ("keys", "quantiles"), [([], QUANTILES), (["key"], {}), (["key"], {"beyond": 1.5})]
)
def test_rejects_invalid_quantile_arguments(table, keys, quantiles):
    with pytest.raises(ValueError, match="quantile"):
        describe_groups(table("key int, y double", []), keys, "y", quantiles)


def test_quantile_search_terminates_with_infinite_values(table, tight_limits):
    df = table(
        "key int, y double",
        [(1, value) for value in [-math.inf, *map(float, range(31)), math.inf]],
    )
    assert collect_rows(
        describe_small_groups(df, ["key"], "y", {"median": 0.5}).frame
    ) == [(1, 33, 33, 15.0)]


def test_moments_are_numerically_stable_for_large_values(table):
    df = table(
        "key int, y double",
        [(1, 1e9 + value) for value in (1, 2, 3, 4, 10)] + [(1, None)],
    )
    stats = describe_groups(df, ["key"], "y", QUANTILES, moments=True).frame
    assert_same_rows(
        stats.select("n_rows", "n", "mean", "sum_squares"), [(6, 5, 1e9 + 4, 50.0)]
    )


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("inner", True), ("inner", False), ("left", False), ("left_semi", True)],
)
def test_salted_join_matches_plain_join(table, tight_limits, how, nulls_match):
    hot_key_rows = [("hot", n % 7) for n in range(60)]
    left = table(
        "k string, a int",
        hot_key_rows + [(None, n) for n in range(20)] + [("l", 1)] * 12,
    )
    right = table(
        "k string, b int",
        [("hot", n) for n in range(25)]
        + [(None, 0)] * 3
        + [("r", n) for n in range(12)],
    )
    renamed_right = right.withColumnRenamed("k", "other")
    expected = left.join(
        renamed_right, expr("k <=> other" if nulls_match else "k = other"), how
    ).drop("other")
    assert_same_rows(
        salted_join(left, right, ["k"], how, nulls_match), collect_rows(expected)
    )


@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct rows", "equal rows"])
def test_salted_join_balances_high_fanout_key_across_partitions(spark, value):
    left, right = (
        spark.range(0, 3000, 1, 1).selectExpr("id DIV 9000 AS k", f"{value} AS {name}")
        for name in "ab"
    )
    joined = salted_join(left, right, ["k"], nulls_match=True)
    partition_sizes = [
        count for _, count in collect_rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9_000_000
    assert len(partition_sizes) >= 18 and max(partition_sizes) <= limits.task_rows(
        spark
    )


def test_salted_join_without_hot_keys_defers_to_optimizer(spark):
    joined = salted_join(
        spark.range(1000), spark.range(5).selectExpr("id", "id AS v"), ["id"]
    )
    assert len(joined.collect()) == 5
    assert "BroadcastHashJoin" in get_physical_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_lookup_join_matches_plain_join(table, tight_limits, how):
    df = table(
        "k string, a int",
        [("hot", n % 7) for n in range(60)]
        + [(None, 1)] * 20
        + [("cold", 1), ("l", 1)],
    )
    lookup_df = table(
        "k string, b int", [("hot", 0)] * 25 + [(None, 0), ("cold", 2), ("r", 3)]
    )
    assert_same_rows(
        lookup_join(df, materialize(lookup_df), ["k"], how),
        collect_rows(df.join(lookup_df, "k", how)),
    )


def test_lookup_join_broadcasts_only_within_size_limit(spark):
    df = spark.range(50).selectExpr("string(id % 10) AS k")
    wide_lookup = materialize(
        spark.range(5).selectExpr("string(id) AS k", "repeat('x', 10000) AS text")
    )
    assert 50_000 < wide_lookup.max_bytes < 51_000
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(df, wide_lookup, ["k"]))
    with default_settings(spark, {limits.BROADCAST_BYTES: "40000"}):
        joined = lookup_join(df, wide_lookup, ["k"])
    assert "Broadcast" not in get_physical_plan(joined)
    assert joined.filter("text IS NULL").count() == 25


def test_join_keys_with_hash_collision_do_not_match(table, tight_limits):
    # Spark's hash skips nulls, so these two keys collide.
    left = table("a int, b int", [(None, 5)] * 20)
    right = table("a int, b int", [(5, None)] * 20)
    assert salted_join(left, right, ["a", "b"], nulls_match=True).count() == 0


def test_join_keys_of_different_integer_types_match(table):
    joined = lookup_join(
        table("k int", [(1,), (2,)]),
        materialize(table("k bigint, v string", [(1, "one")])),
        ["k"],
    )
    assert_same_rows(joined, [(1, "one"), (2, None)])


def test_ranks_and_totals_per_group(table, either_plan):
    rows = [("big", n) for n in range(100)] + [("small", 5), ("small", 3)]
    with_totals = with_group_aggregates(
        materialize(table("g string, x int", rows)), ["g"], total="sum(x)"
    )
    expected = [("big", n, 4950, 100 - n) for n in range(100)] + [
        ("small", 5, 8, 1),
        ("small", 3, 8, 2),
    ]
    assert_same_rows(
        rank_within_groups(with_totals, ["g"], [desc("x")]).frame, expected
    )


def test_number_rows_spreads_duplicates_across_partitions(spark, either_plan):
    numbered = number_rows(
        spark.range(0, 9000, 1, 12).selectExpr("IF(id % 3 = 0, id, 4500) AS x"),
        [],
        ["x"],
    )
    rows = collect_rows(numbered.select("rank_no", "x", spark_partition_id()))
    assert [rank for rank, _, _ in rows] == list(range(1, 9001))
    assert [x for _, x, _ in rows] == sorted(x for _, x, _ in rows)
    assert len({partition_id for _, x, partition_id in rows if x == 4500}) > 1
    assert "Window" not in get_physical_plan(numbered)


@pytest.mark.parametrize(
    ("function", "step"), [("sum", None), ("min", min), ("max", max)]
)
def test_running_aggregates_accumulate_across_slices(table, function, step):
    values = np.random.default_rng(2).integers(-99, 99, 50).tolist()
    df = table(
        "slice int, place int, x int",
        [(position // 7, position, x) for position, x in enumerate(values)],
    )
    actual = with_running_aggregates(
        df, ["slice"], "place", function, so_far="x"
    ).select("place", "so_far")
    assert_same_rows(actual, enumerate(accumulate(values, step)))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS g", "id"), ["g"], [desc("id")], 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])


def test_large_table_plans_match_sql_for_each_operator_family(
    spark, awkward_dir, tight_limits
):
    def check_query(name: str) -> None:
        query = all_queries()[name]
        assert_matches_sql(
            query(spark, awkward_dir), sql_definition(query), awkward_dir
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(check_query, name) for name in ONE_QUERY_PER_FAMILY
        }
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}


def test_ranks_are_stable_after_losing_shuffle_files_and_cached_blocks(spark):
    numbered = number_rows(
        spark.range(5000).selectExpr("id", "id % 3 AS tie").repartition(5), [], ["tie"]
    )
    expected = collect_rows(numbered)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert collect_rows(numbered.select("*")) == expected


def test_default_settings_respect_session_config_and_support_nesting(spark):
    key = "spark.dosegrid.example"
    partitions = spark.conf.get(limits.SHUFFLE_PARTITIONS)
    with default_settings(spark, {key: "on", limits.SHUFFLE_PARTITIONS: "999"}):
        with default_settings(spark, {key: "on"}):
            assert spark.conf.get(limits.SHUFFLE_PARTITIONS) == partitions
        assert spark.conf.get(key) == "on"
    assert spark.conf.get(key, None) is None


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith(ensure_checkpoint_dir(spark))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
