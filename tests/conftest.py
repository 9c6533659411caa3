import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from offercast import build_session
from tests import messy
from tests.support import LARGE_DATA_CONF, configured, write_data_dir


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of a campaign with a few thousand customers, enough to train a model."""
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("messy"), **messy.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_DATA_CONF):
        yield


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
