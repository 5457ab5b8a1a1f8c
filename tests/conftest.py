"""Shared fixtures for the Spark session and study datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from oncoweave.session import build_session
from tests.awkward_rows import write_edge_case_study
from tests.studies import StudyFolder

# The tests run many short queries, so the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to verify results are time zone independent.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample studies ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_study(samples, tmp_path_factory) -> str:
    """Create a copy of the smallest sample study with edge-case rows added."""
    return write_edge_case_study(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture
def study(tmp_path) -> StudyFolder:
    """Create a study with lookup lists and no data rows."""
    return StudyFolder(tmp_path / "study").with_lookups()


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterward."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
