"""Versioned Parquet tables with atomic commits and time travel.

Data files are immutable. The manifest ``_versions/<n>.json`` records the schema and files of version n,
and creating it commits that version. A crash therefore leaves the latest version intact, uncommitted
output is never read, and a change rewrites only the affected files. A table supports one writer at a
time; a commit fails if its version number already exists.
"""

import hashlib
import json
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from itemflow.sources.files import Draft, Location


@dataclass(frozen=True)
class Version:
    """A table snapshot.

    ``notes`` holds writer metadata committed together with the data. If a version only moved rows between
    files, ``same_rows_as`` is the last version that changed the data. ``unique_by`` lists the columns of a
    unique key, if one is known.
    """

    number: int
    schema: StructType
    files: frozenset[str]
    notes: Mapping[str, object] = field(default_factory=dict)
    same_rows_as: int | None = None
    unique_by: tuple[str, ...] = ()

    @property
    def last_change(self) -> int:
        """The number of the last version that changed the data."""
        return self.number if self.same_rows_as is None else self.same_rows_as

    @property
    def fingerprint(self) -> str:
        """A hash of the file list that distinguishes same-numbered versions of different or recreated tables."""
        return hashlib.sha256("\n".join(sorted(self.files)).encode()).hexdigest()


class Table:
    """A versioned table. Existing plain Parquet data at the path is read as version 0; see ``adopt``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._root = Location(spark, path)
        self._versions = self._root / "_versions"
        self._data = self._root / "data"
        self.path = self._root.uri

    def version_numbers(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return [int(name.removesuffix(".json")) for name in self._versions.names()]

    def version(self, number: int | None = None) -> Version | None:
        """Return the given version (the latest by default), or None if it does not exist."""
        if number is None:
            number = max(self.version_numbers(), default=0)
        if number == 0:
            return self._plain_data()
        manifest_file = self._version_file(number)
        if not manifest_file.exists():
            return None
        manifest = json.loads(manifest_file.read_text())
        files = frozenset(
            name if ":/" in name else f"{self.path}/{name}"
            for name in manifest["files"]
        )
        schema = StructType.fromJson(manifest["schema"])
        unique_by = tuple(manifest.get("unique_by", ()))
        return Version(
            number,
            schema,
            files,
            manifest["notes"],
            manifest["same_rows_as"],
            unique_by,
        )

    def existing_version(self, number: int | None = None) -> Version:
        """Like ``version``, but raise ``FileNotFoundError`` if the version does not exist."""
        version = self.version(number)
        if version is None:
            raise FileNotFoundError(
                f"no {'table' if number is None else f'version {number}'} at {self.path}"
            )
        return version

    def read(self, number: int | None = None) -> DataFrame:
        """Read the given version (the latest by default). Later commits do not affect the result."""
        return self.scan(self.existing_version(number))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with ``schema`` if the table does not exist."""
        return self.scan(self.version() or Version(0, schema, frozenset()))

    def scan(self, version: Version, files: Collection[str] | None = None) -> DataFrame:
        """Read the given files of a version (all by default). Columns missing from older files are null."""
        paths = map(without_globbing, sorted(version.files if files is None else files))
        return self.spark.read.schema(version.schema).parquet(*paths)

    def differing_files(
        self, old: Version, new: Version
    ) -> tuple[DataFrame, DataFrame]:
        """Return two DataFrames: the rows of files removed and of files added between ``old`` and ``new``."""
        return self.scan(old, old.files - new.files), self.scan(
            new, new.files - old.files
        )

    def stage(
        self, df: DataFrame, base: Version | None, replaced_files: Collection[str] = ()
    ) -> Version:
        """Write ``df`` and return an uncommitted version in which it supersedes the ``replaced_files`` of ``base``."""
        base = base or Version(0, df.schema, frozenset())
        if base.number == 0 and base.files:
            raise ValueError(
                f"{self.path} is plain Parquet data, whose readers would miss the change; adopt it first"
            )
        if not base.files.issuperset(replaced_files):
            raise ValueError(
                f"some replaced files are not in version {base.number} of {self.path}"
            )
        staging_dir = Draft(self.spark, self._data.uri, "rows").uri
        # Much of the data is hexadecimal keys, which Spark's default codec does not compress.
        df.write.parquet(staging_dir, compression="zstd")
        staged_df = self.spark.read.schema(df.schema).parquet(
            without_globbing(staging_dir)
        )
        return Version(
            base.number + 1,
            staged_df.schema,
            base.files.difference(replaced_files) | _input_file_names(staged_df),
            base.notes,
        )

    def commit(
        self, version: Version, notes: Mapping[str, object] | None = None
    ) -> None:
        """Commit a staged version. Raises ``FileExistsError`` if the table has changed since its base version."""
        manifest = {
            "schema": version.schema.jsonValue(),
            "files": sorted(
                name.removeprefix(f"{self.path}/") for name in version.files
            ),
            "notes": {**version.notes, **(notes or {})},
            "same_rows_as": version.same_rows_as,
            "unique_by": version.unique_by,
        }
        self._version_file(version.number).publish_text(json.dumps(manifest))

    def append(self, df: DataFrame) -> None:
        self.commit(self.stage(df, self.version()))

    def replace(self, df: DataFrame, notes: Mapping[str, object] | None = None) -> None:
        base = self.version()
        self.commit(self.stage(df, base, base.files if base else ()), notes)

    def adopt(self) -> None:
        """Convert plain Parquet data to a writable versioned table in place.

        The original files are untouched, so plain Parquet readers will not see later changes.
        """
        if not self.version_numbers():
            self.clone(self.path)

    def clone(self, path: str, unique_by: tuple[str, ...] = ()) -> "Table":
        """Create a shallow clone at ``path`` that references this table's data files without copying them.

        Pass a known unique key as ``unique_by`` to skip the uniqueness check on the first merge.
        """
        cloned_table = Table(self.spark, path)
        version = self.existing_version()
        cloned_table.commit(
            Version(
                1,
                version.schema,
                version.files,
                unique_by=unique_by or version.unique_by,
            )
        )
        return cloned_table

    def own_drafts(self) -> list[Draft]:
        """Return the data directories the current run has staged for this table, committed or not."""
        return Draft.made_in(self._data.uri)

    def stored_files(self) -> frozenset[str]:
        """Return all data files under the table path: committed, uncommitted and adopted."""
        adopted_version = self.version_numbers() and self._plain_data()
        files = adopted_version.files if adopted_version else frozenset()
        if self._data.exists():
            staged_df = self.spark.read.load(
                without_globbing(self._data.uri), "binaryFile", recursiveFileLookup=True
            )
            files |= _input_file_names(staged_df)
        return files

    def _plain_data(self) -> Version | None:
        names = set(self._root.names()) - {"data"}
        if any("=" in name for name in names):
            raise ValueError(
                f"{self.path} is partitioned; load it into a new table with Table.replace"
            )
        if not names:
            return None
        df = self.spark.read.parquet(without_globbing(self.path))
        return Version(0, df.schema, _input_file_names(df))

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:010d}.json"


def file_name(uri: str) -> str:
    """Normalize a file URI reported by Spark to the form used in ``Version.files``."""
    return unquote(uri).replace(":///", ":/", 1)


def without_globbing(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _input_file_names(df: DataFrame) -> frozenset[str]:
    return frozenset(map(file_name, df.inputFiles()))
