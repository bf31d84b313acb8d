"""Shared Spark session and dataset fixtures."""

import os
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests import damage
from tickloom.operators.skew import MIN_HOT_ROWS_SETTING
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with task retries and a time zone that has a half-hour UTC offset and daylight saving.

    Results must not depend on retries or on the session time zone.
    """
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tickloom tests",
        {
            "spark.master": "local[*,2]",
            "spark.default.parallelism": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
            "spark.checkpoint.dir": f"{tmp_dir}/shared",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def session_settings(spark, request):
    """Set Spark configs for one test. Teardown unsets them, so only use keys that the session does not set itself."""

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            request.addfinalizer(partial(spark.conf.unset, key))

    return apply_settings


@pytest.fixture
def small_series_are_hot(session_settings):
    """Lower the hot-key threshold so that small test inputs are split into blocks, as hot keys are at scale."""
    session_settings({MIN_HOT_ROWS_SETTING: "16"})


@pytest.fixture(scope="session")
def small_dataset() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def dataset() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def damaged_dataset(dataset, tmp_path_factory) -> str:
    return damage.write_corrupted_copy(dataset, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session")
def lopsided_dataset(dataset, tmp_path_factory) -> str:
    return damage.write_skewed_copy(dataset, tmp_path_factory.mktemp("lopsided"))


@pytest.fixture(scope="session")
def empty_dataset(small_dataset, tmp_path_factory) -> str:
    return damage.write_empty_copy(small_dataset, tmp_path_factory.mktemp("empty"))
