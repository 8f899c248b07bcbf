"""Shared fixtures. ``TEST_DATA_DIR`` points to the folder with the sample tables at several scale factors."""

import os
from pathlib import Path

import pytest

from featuretable.session import create_session
from tests.odd_tables import generate_blank_rows, generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # DST skips midnight once a year in this zone, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(data_root, tmp_path_factory) -> dict[str, Path]:
    """Return input folders by dataset name: sample data, edge-case rows, key-only rows and empty tables."""
    return {
        "sample": data_root / "sf0.01",
        "odd": write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows()),
        "blank": write_tables(tmp_path_factory.mktemp("blank"), generate_blank_rows()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def small_tasks(spark):
    """Disable AQE partition coalescing so that small test inputs are not merged into a single task."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
