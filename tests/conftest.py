import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from storescan.session import build_session
from storescan.sources.layout import Layout
from storescan.sources.warehouse import Warehouse
from tests import awkward
from tests.building import make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with a half-hour offset exposes any date or hour not computed in UTC.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session(8, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from partially specified rows."""

    def build(layout: Layout, *rows: dict) -> DataFrame:
        return spark.createDataFrame(make_arrow_table(layout, rows))

    return build


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
