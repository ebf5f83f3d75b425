import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from staffweave.session import build_session
from staffweave.sources.tables import SCHEMAS
from staffweave.storage import OutputFolder
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tiny_dir, tmp_path_factory) -> str:
    """Return a directory containing the tiny tables with the edge-case rows appended to the end of each file."""
    rows = {
        name: pq.read_table(f"{tiny_dir}/{name}.parquet").to_pylist()
        + EDGE_CASE_ROWS.get(name, [])
        for name in SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path))
