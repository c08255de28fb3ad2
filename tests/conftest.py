"""Shared pytest fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from recordlens import build_session
from recordlens.session import session_settings
from recordlens.sources import tables
from tests.awkward import make_edge_case_tables
from tests.support import make_inputs


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables in the sizes sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def small_sample(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_inputs(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and partition coalescing to mimic plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def count_shuffles(
    spark: SparkSession, capsys: pytest.CaptureFixture
) -> Callable[[DataFrame], int]:
    """Return a function that counts the distinct shuffles in a DataFrame's physical plan."""

    def count_exchanges(df: DataFrame) -> int:
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain("formatted")
        return capsys.readouterr().out.count(") Exchange\n")

    return count_exchanges


@pytest.fixture
def count_reads(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[str], Accumulator]:
    """Return a function that starts counting the rows read from an input table."""

    def track_reads(table: str) -> Accumulator:
        rows_read = spark.sparkContext.accumulator(0)
        original_read = tables.read_as_typed

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        def instrumented_read(session, input_dir, name, *args):
            df = original_read(session, input_dir, name, *args)
            return df.mapInArrow(count_rows, df.schema) if name == table else df

        monkeypatch.setattr(tables, "read_as_typed", instrumented_read)
        return rows_read

    return track_reads
