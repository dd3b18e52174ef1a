import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ordermill import schemas
from ordermill.session import build_session
from tests import golden
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, create_df, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "2g",
        # Use a time zone with daylight saving time to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "Europe/London",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def orders(spark) -> DataFrame:
    return create_df(spark, schemas.ORDER_SCHEMA, golden.ORDERS)


@pytest.fixture(scope="session")
def postcodes(spark) -> DataFrame:
    return create_df(spark, schemas.POSTCODE_SCHEMA, golden.POSTCODES)
