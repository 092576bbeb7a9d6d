from __future__ import annotations

import os
from pathlib import Path

import pytest

from swipeguard.session import build_session
from swipeguard.sources.data_folder import DataFolder
from swipeguard.streaming.runtime import Progress
from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a time zone with DST and a half-hour offset, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            # Otherwise each state store preallocates tens of megabytes of disk.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            # Tests run many short queries, which the optimizing JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> DataFolder:
    return DataFolder(spark, str(tmp_path / "data"))


@pytest.fixture
def progress(tmp_path) -> Progress:
    return Progress(str(tmp_path / "progress"), state_partitions=2)
