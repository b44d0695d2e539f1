"""Compaction and cleanup for tables that accumulate small and obsolete files through frequent merges."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from itemflow.sources.files import Draft, Location
from itemflow.sources.tables import Table, file_name, without_globbing

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class ReclaimReport:
    """Unused paths that were ``removed``, or ``left`` in place because they belong to another run."""

    removed: list[str]
    left: list[str]


def compact(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact files under half the target size, commit a new version and return the number of files compacted.

    Output is range-partitioned by ``received_at``. Redeliveries are recent, so later merges rewrite few files.
    """
    table = Table(spark, table_path)
    base_version = table.existing_version()
    small_files_df = _read_file_metadata(spark, *base_version.files).filter(
        col("length") < target_bytes / 2
    )
    small_files = {file_name(uri): size for uri, size in small_files_df.collect()}
    target_file_count = math.ceil(sum(small_files.values()) / target_bytes)
    if len(small_files) <= target_file_count:
        return 0
    df = table.scan(base_version, small_files)
    # The first column is the table key, which spreads rows with the same timestamp across partitions.
    partition_cols = [
        name for name in ("received_at", df.columns[0]) if name in df.columns
    ]
    staged_version = table.stage(
        df.repartitionByRange(target_file_count, *partition_cols),
        base_version,
        small_files,
    )
    table.commit(
        replace(
            staged_version,
            same_rows_as=base_version.last_change,
            unique_by=base_version.unique_by,
        )
    )
    log.info(
        "%s: %d files joined into %d", table.path, len(small_files), target_file_count
    )
    return len(small_files)


def unused_files(
    spark: SparkSession, table_path: str, versions_kept: int = 2
) -> list[str]:
    """List data files not referenced by the table's latest ``versions_kept`` versions.

    These include superseded files and orphan files from interrupted runs. They are safe to delete only if no reader
    or clone still uses them and no concurrent job is about to commit them.
    """
    if versions_kept < 1:
        raise ValueError("the current version must be kept")
    table = Table(spark, table_path)
    retained_versions = [
        table.existing_version(number)
        for number in table.version_numbers()[-versions_kept:]
    ]
    return sorted(
        table.stored_files().difference(
            *(version.files for version in retained_versions)
        )
    )


def reclaim(
    spark: SparkSession, table_paths: Sequence[str], export_paths: Sequence[str] = ()
) -> ReclaimReport:
    """Delete superseded data and uncommitted output that this run wrote for the given tables and exports.

    Current versions and exports stay readable throughout; earlier versions and their clones do not. Only files
    staged by this run can be deleted, so inputs, adopted files and clone sources are never touched. Files left by
    other runs and previously published directories are reported instead.
    """
    exports = [Location(spark, path) for path in export_paths]

    def find_unused_paths() -> set[str]:
        files = {
            name
            for path in table_paths
            for name in unused_files(spark, path, versions_kept=1)
        }
        return files | {
            draft.uri for export in exports for draft in export.drafts_beside()
        }

    candidates = find_unused_paths()
    for table in (Table(spark, path) for path in table_paths):
        current_version = table.version()
        for draft in table.own_drafts():
            draft.discard(but=current_version.files if current_version else ())
    for export in exports:
        for draft in Draft.made_in(export.uri.rpartition("/")[0]):
            if draft.uri in candidates:
                draft.discard()
    remaining = find_unused_paths()
    log.info(
        "%d unused paths removed, %d left", len(candidates - remaining), len(remaining)
    )
    return ReclaimReport(sorted(candidates - remaining), sorted(remaining))


def _read_file_metadata(spark: SparkSession, *paths: str) -> DataFrame:
    """Return each file's URI and ``length`` without reading its contents."""
    return (
        spark.read.format("binaryFile")
        .load([*map(without_globbing, paths)])
        .select("_metadata.file_path", "length")
    )
