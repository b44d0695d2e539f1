"""Test that publishing, file cleanup and erasure modify only job-written files and tolerate interruptions."""

from pathlib import Path

import pyarrow.dataset as ds
import pytest

from itemflow.jobs.erasure import erase_users
from itemflow.jobs.maintenance import ReclaimReport, reclaim
from itemflow.schemas import BIGINT, build_struct
from itemflow.sources.files import Draft
from itemflow.sources.tables import Table
from tests.building import append_parquet


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "table")


def read_sorted_ids(directory: Path) -> list[int]:
    return sorted(ds.dataset(directory).to_table()["id"].to_pylist())


def test_reclaim_preserves_input_files_and_clone_source(spark, table, tmp_path):
    adopted = Table(
        spark, append_parquet(tmp_path / "input", [{"id": 9}], build_struct(id=BIGINT))
    )
    adopted.adopt()
    table.replace(spark.range(2))
    clone = table.clone(tmp_path / "clone")
    for target in (adopted, clone):
        target.replace(spark.range(10, 12))
        target.stage(spark.range(20, 22), target.version())
        target.replace(spark.range(30, 32))
    assert reclaim(spark, [adopted.path, clone.path]).removed
    assert reclaim(spark, [adopted.path, clone.path]) == ReclaimReport(
        [], sorted(adopted.version(0).files)
    )
    assert [
        read_sorted_ids(tmp_path / name) for name in ("input", "table", "clone")
    ] == [[9, 30, 31], [0, 1], [30, 31]]


def test_reclaim_reports_but_does_not_delete_files_from_other_runs(
    spark, table, tmp_path, monkeypatch
):
    table.replace(spark.range(2))
    previous_run_files = table.version().files
    monkeypatch.setattr(Draft, "_made", {})
    table.replace(spark.range(5, 7))
    assert reclaim(spark, [table.path]) == ReclaimReport([], sorted(previous_run_files))
    assert read_sorted_ids(tmp_path / "table") == [0, 1, 5, 6]
