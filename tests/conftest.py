import os
from pathlib import Path

import pytest

from tastemesh import settings
from tastemesh.session import build_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.support")

# Disable the optimizing (C2) JIT compiler: test inputs are too small to justify its overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tastemesh tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A session with low thresholds, so small tables hit the large-data and skew code paths."""
    session = spark.newSession()
    thresholds = {
        settings.SMALL_INPUT_BYTES: 0,
        settings.HOT_KEY_ROWS: 20,
        settings.PAIRS_PER_TASK: 400,
        settings.CROWDED_BUCKET: 3,
        settings.CLASSES_PER_BITMAP: 5,
        settings.RATINGS_PER_TASK: 60,
        settings.VECTORS_PER_CELL: 8,
        settings.BYTES_PER_BUCKET: 1000,
    }
    for setting, value in thresholds.items():
        session.conf.set(setting.key, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    empty_tables = {name: [] for name in odd_tables.TABLES}
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)
