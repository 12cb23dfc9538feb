from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelftally.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.settings import disable_broadcast


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "3",
            # Use a time zone with DST to catch expressions that shift timezone-naive timestamps.
            "spark.sql.session.timeZone": "Europe/Rome",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Test inputs are small, so favor fast JVM startup over full JIT optimization.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                f" -Duser.timezone=Europe/Rome -Dderby.stream.error.file={temp_dir / 'derby.log'}"
            ),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    return session


@pytest.fixture
def at_scale(spark):
    with disable_broadcast(spark):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
