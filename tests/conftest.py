"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dosegrid.plans import limits
from dosegrid.plans.settings import default_settings
from dosegrid.session import build_session
from tests import screens

TableFactory = Callable[[str, Sequence[Sequence]], DataFrame]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "dosegrid-tests", local_cores=min(8, os.cpu_count()), local_memory="6g"
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a realistic drug screen dataset of 30,000 measurements."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return screens.write_screen(
        tmp_path_factory.mktemp("awkward"), screens.generate_edge_case_screen()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return screens.write_screen(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def table(spark) -> TableFactory:
    """Return a factory that builds a DataFrame from a DDL schema and rows, keeping NaN distinct from null."""

    def create_df(ddl: str, rows: Sequence[Sequence]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    """Lower the size thresholds so that small inputs use the large-table query plans."""
    with default_settings(spark, {limits.TASK_ROWS: "8", limits.BROADCAST_BYTES: "0"}):
        yield


@pytest.fixture(params=["small-table plan", "large-table plan"])
def either_plan(request) -> None:
    if request.param == "large-table plan":
        request.getfixturevalue("tight_limits")
