import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from metricmill import cli
from metricmill.operators.reshape import create_literal_df
from metricmill.session import create_local_session
from metricmill.sources.schemas import TABLES
from metricmill.sources.sinks import OutputFolder
from tests.awkward_data import generate_edge_case_tables
from tests.support import make_arrow_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(
        cores=4, scratch_dir=str(tmp_path_factory.mktemp("scratch"))
    )
    session.sparkContext.setLogLevel("ERROR")
    # The test data spans this zone's DST transition, which exposes any time zone dependence.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def run(
    spark: SparkSession, output: OutputFolder, monkeypatch: pytest.MonkeyPatch
) -> Callable:
    """Return a CLI runner that writes to ``output`` and asserts no intermediate tables leak."""
    monkeypatch.setattr(cli, "job_session", lambda name: spark)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def run_command(*args: object) -> None:
        paths_before = set(scratch_dir.glob("*/intermediate-*"))
        cli.main([*map(str, args), "--output", output.root])
        assert set(scratch_dir.glob("*/intermediate-*")) == paths_before

    return run_command


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, Iterable[dict | tuple]], DataFrame]:
    """Return a factory that builds a named input table from rows."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), TABLES[name]
    )


@pytest.fixture
def frame(spark: SparkSession) -> Callable[[Sequence[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_literal_df(spark, list(rows), schema)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles span multiple tasks, like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)
