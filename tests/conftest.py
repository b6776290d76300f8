from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from saldoverk import Books, build_session, read_books
from tests.support.awkward_books import generate_edge_case_books
from tests.support.books import Tables, write_tables, load_tables, merged
from tests.support.comparing import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Simulate a large dataset by disabling auto-broadcast and partition coalescing, so that groups span tasks."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def landed(tmp_path_factory: pytest.TempPathFactory) -> Callable[[Tables], str]:
    """Return a function that writes tables to a new landing folder."""
    return lambda tables: write_tables(tables, tmp_path_factory.mktemp("landed"))


@pytest.fixture
def books_of(
    spark: SparkSession, landed: Callable[[Tables], str]
) -> Callable[[Tables], Books]:
    return lambda tables: read_books(spark, landed(tables))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def sample() -> Tables:
    """Return the smallest shared dataset combined with generated, schema-valid edge-case books."""
    return merged(load_tables(data_folder("sf0.001")), generate_edge_case_books(seed=1))


@pytest.fixture(scope="session")
def sample_folder(sample: Tables, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(sample, tmp_path_factory.mktemp("sample"))
