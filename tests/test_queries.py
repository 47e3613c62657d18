"""Tests that validate catalog queries against their SQL definitions and check physical plan invariants."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from dosegrid.queries.catalog import all_queries, sql_definition
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows, run_sql

QUERIES = all_queries()
DEFINED_IN_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


@dataclass
class Answer:
    rows: pa.Table
    plan: str


def answer(spark: SparkSession, name: str, data_dir: str) -> Answer:
    result = QUERIES[name](spark, data_dir)
    return Answer(result.toArrow(), get_physical_plan(result))


@pytest.fixture(scope="module")
def answers(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected tests' queries concurrently, since each spends most of its time waiting on such small data."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (name, screen): pool.submit(
                answer, spark, name, request.getfixturevalue(screen)
            )
            for name, screen in (
                (params["name"], params["screen"]) for params in selected_params
            )
        }


@pytest.mark.parametrize("screen", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", DEFINED_IN_SQL)
def test_query_matches_sql_definition(request, answers, name, screen):
    actual = answers[name, screen].result()
    expected = run_sql(sql_definition(QUERIES[name]), request.getfixturevalue(screen))
    assert expected.num_rows > 0
    assert actual.rows.column_names == expected.column_names
    assert_same_rows(collect_rows(actual.rows), collect_rows(expected))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|MapInArrow", actual.plan
    )


@pytest.mark.parametrize("screen", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(answers, name, screen):
    expected_row_counts = {
        "approx_percentiles": 28,
        "cardinality": 39,
        "cleaning_audit": 3,
        "describe_numeric": 5,
        "describe_percentiles": 1,
        "eta_squared": 10,
        "feature_ablation": 7,
        "job_eda_report": 15,
        "job_missingness": 900,
        "missingness_correlation": 900,
        "null_counts": 20,
        "categorical_overview": 8,
        "require_not_null": 2,
        "skew_kurtosis": 6,
        "table_info": 58,
        "table_shape": 4,
        "target_distribution": 1,
    }
    assert answers[name, screen].result().rows.num_rows == expected_row_counts.get(
        name, 0
    )


def test_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(QUERIES["keep_top_categories"](spark, sample_dir))
    assert "In(tcga_desc" in plan and "In(pathway_name" in plan
    assert "drug_name" not in plan
