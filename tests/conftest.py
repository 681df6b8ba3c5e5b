"""Shared fixtures. ``TEST_DATA_DIR`` points to the sample feeds, with one subdirectory per scale factor."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from formbook.operators.slices import MIN_SLICE_ROWS_SETTING
from formbook.session import build_session
from formbook.sources.literal import literal_table
from tests.feeds import generate_dirty_feeds, write_feeds

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Test tables are too small to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            # Slice even small tables so that every test exercises slice boundaries.
            MIN_SLICE_ROWS_SETTING: "1",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that creates a DataFrame from a DDL schema and rows."""
    return lambda ddl, rows: literal_table(spark, rows, StructType.fromDDL(ddl))


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_data():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_dirty_feeds())
