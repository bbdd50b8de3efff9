from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from clicksieve.models import propagation
from clicksieve.operators import first_wins, graphs, similarity, skew, tuning
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour offset and DST help catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # These settings only speed up tests on tiny local files.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 "
        "-XX:ReservedCodeCacheSize=512m",
    }
    session = SparkSession.builder.master("local[*]").config(map=conf).getOrCreate()
    session.sparkContext.setLogLevel("FATAL")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def small_sample_dir() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> made_up.FileStreamSource:
    return made_up.FileStreamSource(spark, tmp_path, "topic_records")


@pytest.fixture
def log_folder(tmp_path: Path) -> Path:
    """Create two synthetic logs modified 1,000 seconds apart, each with one malformed line."""
    folder = tmp_path / "logs"
    folder.mkdir()
    for offset_seconds, ip in [(0, "A"), (1000, "Z")]:
        log_file = folder / f"{ip}.json"
        log_file.write_text(
            f"{made_up.make_event_json(offset_seconds, ip)}\nnot an event\n"
        )
        os.utime(log_file, (made_up.at(offset_seconds).timestamp(),) * 2)
    return folder


@pytest.fixture
def everything_is_hot(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so tiny tables exercise the code paths for large or skewed data."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 4)
    monkeypatch.setattr(skew, "MAX_SPREAD", 7)
    monkeypatch.setattr(similarity, "TILE_ROWS", 3)
    monkeypatch.setattr(similarity, "LIST_SLOTS", 10)
    monkeypatch.setattr(graphs, "PEEL_CHUNK_ROWS", 50)
    monkeypatch.setattr(first_wins, "SLICE_MICROS", 25_000_000)
    monkeypatch.setattr(tuning, "PROFILES_PER_PASS", 2)
    monkeypatch.setattr(propagation, "BROADCAST_CATEGORIES", 0)
