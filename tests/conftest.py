"""Shared fixtures for the Spark session, input directories and warehouses."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from coverlake.session import build_session
from coverlake.storage import Warehouse
from coverlake.storage.files import FileSystem
from tests import odd_rows
from tests.rows import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        # Use a non-UTC zone to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def input_dir(spark, data_dir, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables, each extended with edge-case rows."""
    target_dir = tmp_path_factory.mktemp("inputs")
    return write_inputs(target_dir, odd_rows.tables(), added_to=data_dir / "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every input table exists but is empty."""
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Return a context manager that injects and expects a failure just before a table commit."""
    original_publish = FileSystem.publish

    @contextmanager
    def fail_before_commit(table_name: str) -> Iterator[None]:
        def publish_or_fail(fs: FileSystem, staged_path: str, path: str) -> None:
            if f"/{table_name}/" in path:
                raise OSError("simulated stop")
            original_publish(fs, staged_path, path)

        with monkeypatch.context() as patch:
            patch.setattr(FileSystem, "publish", publish_or_fail)
            with pytest.raises(
                (OSError, StreamingQueryException), match="simulated stop"
            ):
                yield

    return fail_before_commit
