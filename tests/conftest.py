from __future__ import annotations

import os
from pathlib import Path

import pytest

from queuemill import Folder, build_session
from queuemill.sources.formats import BATCH_BYTES_SETTING
from tests.odd_tables import ARROW_SCHEMAS, make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # A time zone with daylight saving and a half-hour offset exposes any reliance on UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Process each file in a separate batch.
        BATCH_BYTES_SETTING: "1",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "work"))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return input directories for three sample data sizes, edge-case tables and empty tables."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(sample_dir / "sf0.001"),
        "medium": str(sample_dir / "sf0.01"),
        "large": str(sample_dir / "sf0.1"),
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=3
        ),
        "empty": write_tables(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(ARROW_SCHEMAS, [])
        ),
    }
