from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from doorplate.jobs.publishing import build_flatfile
from doorplate.session import build_session
from doorplate.sources import storage
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

pytest.register_assert_rewrite("tests.expected")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        # Retry a failed task once, to mimic a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Prevent workers from importing the package from the working directory, as on a cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.driver.memory": "4g",
            # Hundreds of tiny queries run faster without the optimising (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def with_flatfile(spark, tmp_path_factory):
    """Return a factory for a folder with a dataset's tables and their flatfile, built once per dataset."""
    prepared_dirs: dict[str, str] = {}

    def prepare(data_dir: str | Path) -> str:
        if str(data_dir) in prepared_dirs.values():
            return str(data_dir)
        if str(data_dir) not in prepared_dirs:
            folder = tmp_path_factory.mktemp("published")
            for table_path in Path(data_dir).glob("*.parquet"):
                (folder / table_path.name).symlink_to(table_path)
            build_flatfile(spark, str(folder), str(folder / "flatfile"))
            prepared_dirs[str(data_dir)] = str(folder)
        return prepared_dirs[str(data_dir)]

    return prepare


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def new_run(monkeypatch):
    """Return a function that resets the library's write tracking to simulate a process restart."""

    def reset_run_state() -> None:
        monkeypatch.setattr(storage, "_made_in_this_run", set())
        monkeypatch.setattr(storage, "_published_in_this_run", {})

    return reset_run_state


@pytest.fixture
def session_settings(spark):
    """Yield a function that overrides Spark SQL settings for one test."""
    previous_settings = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            previous_settings.append((key, spark.conf.get(key, None)))
            spark.conf.set(key, value)

    yield apply_settings
    for key, previous_value in reversed(previous_settings):
        (
            spark.conf.unset(key)
            if previous_value is None
            else spark.conf.set(key, previous_value)
        )


@pytest.fixture
def broadcast_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame passed to ``F.broadcast`` during one test."""
    counts, broadcast = [], F.broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: counts.append(df.count()) or broadcast(df)
    )
    return counts
