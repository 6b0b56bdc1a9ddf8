import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from eventshare.sources.files import HadoopFileSystem
from tests.awkward import write_edge_case_tables
from tests.support import RecordedWrite, get_physical_plan


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="folder in TEST_DATA_DIR to check jobs on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with DST, since results must be time zone independent."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(data_root: Path, request: pytest.FixtureRequest) -> str:
    """Return the data folder for job tests, selected with ``--tables``."""
    return str(data_root / request.config.getoption("--tables", "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data folder of small edge-case tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def any_tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that injects one pre-commit failure after ``commits_allowed`` commits."""
    original_publish = HadoopFileSystem.publish

    def inject_failure(commits_allowed: int = 0) -> None:
        call_counter = count()

        def fail_once(fs: HadoopFileSystem, path: str, content: bytes) -> None:
            if next(call_counter) == commits_allowed:
                raise InterruptedError("stopped by the test")
            original_publish(fs, path, content)

        monkeypatch.setattr(HadoopFileSystem, "publish", fail_once)

    return inject_failure


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list[RecordedWrite]:
    """Record the Parquet and CSV writes made during a test."""
    recorded_writes = []

    def make_spy(original_write: Callable) -> Callable:
        def record_write(writer: DataFrameWriter, path: str, **options: object) -> None:
            max_writers = writer._df.sparkSession.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
            recorded_writes.append(
                RecordedWrite(path, get_physical_plan(writer._df), int(max_writers))
            )
            original_write(writer, path, **options)

        return record_write

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return recorded_writes
