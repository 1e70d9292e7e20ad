import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from downfield.runtime.literals import create_small_df
from downfield.runtime.session import get_session
from downfield.runtime.sizing import MIN_SLICE_ROWS_SETTING
from downfield.runtime.workspace import SHARED_DIR_SETTING
from tests.support.league import write_league


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        SparkSession.builder.appName("downfield-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample tables, which are large enough to train meaningful models."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def league_dir(spark, tmp_path_factory) -> str:
    """Write a small league dataset with many data quality issues and return its path."""
    data_dir = tmp_path_factory.mktemp("league")
    write_league(data_dir)
    return str(data_dir)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_df(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Force the large-table code paths on small inputs: sliced careers and shuffle joins."""
    configure(MIN_SLICE_ROWS_SETTING, 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
