"""Test that versioned tables commit atomically and never lose or delete stored data."""

from pathlib import Path

import pytest

from itemflow.jobs.maintenance import compact, unused_files
from itemflow.schemas import BIGINT, build_struct
from itemflow.sources.tables import Table
from tests.building import append_parquet


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "shop [eu] {1} 100% é")


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_missing_table_raises_unless_using_read_or_empty(table):
    assert table.version() is None
    assert ids(table.read_or_empty(build_struct(id=BIGINT))) == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_staged_rows_are_invisible_until_committed(spark, table):
    staged = table.stage(spark.range(2), None)
    assert table.version() is None
    table.commit(staged)
    table.stage(spark.range(5, 7), table.version())
    assert ids(table.read()) == [0, 1]


def test_replace_preserves_earlier_versions_and_reader_snapshots(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(spark.range(5, 7))
    assert ids(table.read()) == [5, 6]
    assert ids(snapshot_df) == ids(table.read(1)) == [0, 1]


def test_commit_with_stale_base_version_fails(spark, table):
    table.append(spark.range(1))
    stale_write = table.stage(spark.range(8, 9), table.version())
    table.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.commit(stale_write)
    assert ids(table.read()) == [0, 1]


def test_plain_parquet_is_version_zero_and_read_only_until_adopted(spark, tmp_path):
    table = Table(spark, append_parquet(tmp_path, [{"id": 7}], build_struct(id=BIGINT)))
    with pytest.raises(ValueError, match="adopt"):
        table.append(spark.range(1))
    table.adopt()
    table.stage(spark.range(3), table.version())
    table.append(spark.range(1))
    assert ids(table.read()) == [0, 7] and ids(table.read(0)) == [7]


def test_partitioned_plain_parquet_is_rejected(spark, tmp_path):
    append_parquet(tmp_path / "day=1", [{"id": 7}], build_struct(id=BIGINT))
    with pytest.raises(ValueError, match="partitioned"):
        Table(spark, tmp_path).read()


def test_writing_to_clone_leaves_source_unchanged(spark, table, tmp_path):
    table.append(spark.range(2))
    clone = table.clone(tmp_path / "clone")
    clone.append(spark.range(2, 3))
    assert ids(clone.read()) == [0, 1, 2] and ids(table.read()) == [0, 1]


def test_compaction_preserves_rows_and_replaced_files_are_listed_not_deleted(
    spark, table
):
    table.append(spark.range(0, 40, numPartitions=4))
    small_files = table.version().files
    assert compact(spark, table.path) == 4 and compact(spark, table.path) == 0
    assert len(table.version().files) == 1 and ids(table.read()) == list(range(40))

    assert unused_files(spark, table.path) == []
    assert unused_files(spark, table.path, versions_kept=1) == sorted(small_files)
    assert all(Path(uri.removeprefix("file:")).exists() for uri in small_files)
