"""Plain output directories that any reader can open by path and that are fully replaced on publish."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from itemflow.sources.files import Location

# Marker file that distinguishes directories published by this library from externally owned ones.
_MARKER = "_PUBLISHED"


class StagedFolder:
    """A hidden staging directory next to the target path, fully populated by ``write_fn``."""

    def __init__(self, spark: SparkSession, path: str, write_fn: Callable[[str], None]):
        self._spark = spark
        self._target = Location(spark, path)
        if self._target.names(hidden=True) and not (self._target / _MARKER).exists():
            raise FileExistsError(
                f"{self._target.uri} holds files that were not published there by this library"
            )
        self._folder = self._target.draft()
        try:
            write_fn(self._folder.uri)
        except Exception:
            self._folder.discard()
            raise
        (self._folder / _MARKER).publish_text("")

    def publish(self) -> None:
        """Move the staging directory to the target path, replacing any existing directory.

        The previous directory is kept as a hidden sibling for its owner to restore or delete. Readers never see a
        mix of old and new files, but the target path is briefly missing between the two renames.
        """
        if self._target.exists():
            parent, _, name = self._target.uri.rpartition("/")
            self._target.move_to(
                Location(self._spark, f"{parent}/_{name}-{uuid.uuid4().hex}-replaced")
            )
        self._folder.move_to(self._target)
