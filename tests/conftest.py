"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_corrupted_tables
from touchline.session import build_session
from touchline.sources.outputs import OutputFolder
from touchline.sources.scratch import CHECKPOINT_DIR_KEY

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
            "spark.sql.shuffle.partitions": "8",
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    if session.conf.get(CHECKPOINT_DIR_KEY, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def hostile_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    corrupted_dir = tmp_path_factory.mktemp("hostile")
    write_corrupted_tables(small_dir, corrupted_dir)
    return str(corrupted_dir)


@pytest.fixture
def outputs(spark: SparkSession, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "outputs"))
