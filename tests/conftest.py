"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from itemflow.operators import joins, ordered, pairs
from itemflow.session import build_session
from itemflow.sources.tables import Table
from tests import odd_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset so tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    """Directory of realistic sample tables for a small shop."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples: Path) -> str:
    """Directory of realistic sample tables with enough users and products to measure model accuracy."""
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small edge-case tables with nulls, ties, extreme values and malformed payloads."""
    return odd_shop.write_tables(
        tmp_path_factory.mktemp("odd_shop"), **odd_shop.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_shop.write_tables(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def staged_plans(
    monkeypatch: pytest.MonkeyPatch, capsys: pytest.CaptureFixture
) -> list[str]:
    """Capture the physical plan of each table write as it is staged."""
    original_stage, plans = Table.stage, []

    def stage_spy(table, rows, *args):
        rows.explain()
        plans.append(capsys.readouterr().out)
        return original_stage(table, rows, *args)

    monkeypatch.setattr(Table, "stage", stage_spy)
    return plans


@pytest.fixture
def as_if_large(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower all size thresholds so small tables use the query plans intended for large ones."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 20_000)
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 1)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SLICE", 4)
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 2)


@pytest.fixture
def odd_as_if_large_dir(odd_dir: str, as_if_large: None) -> str:
    """Alias the edge-case directory so cached results from the default plans are not reused."""
    return f"{odd_dir}/."
