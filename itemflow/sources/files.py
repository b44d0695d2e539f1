"""Path operations for any file system Spark supports: local, HDFS or an object store."""

import gzip
import logging
import math
import re
import shutil
import uuid
from collections.abc import Container, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import accumulate
from typing import BinaryIO, ClassVar
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_COPY_BUFFER_BYTES = 1 << 20
_MAX_FILES_TO_STAT = 64


class Location:
    """A file or directory path, with file system operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._context = spark.sparkContext
        self._fs = _file_system(self._context, *urlsplit(str(path))[:2])
        self._path = self._fs.makeQualified(
            _hadoop_class(self._context, "fs.Path")(str(path))
        )
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def is_mounted(self) -> bool:
        """Return whether tasks can open the path as a local file."""
        return urlsplit(self.uri).scheme == "file"

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def total_size(self) -> int:
        """Return the recursive size of this directory in bytes. Suitable for any number of files."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist.

        Names that Spark treats as hidden are excluded unless ``hidden`` is true.
        """
        entries = self._fs.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if hidden or not name.startswith(("_", "."))
        )

    def all_files(self) -> list[str]:
        """List file URIs recursively, including hidden files. Stats each file, so avoid on large directories."""
        if not self.is_folder():
            return [self.uri] if self.exists() else []
        return [
            file
            for name in self.names(hidden=True)
            for file in (self / name).all_files()
        ]

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def publish_text(self, text: str) -> None:
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Create this file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_file = self.draft()
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(content)
        try:
            temp_file.move_to(self)
        except FileExistsError:
            temp_file.discard()
            raise

    def draft(self) -> "Draft":
        """Return a new hidden temporary path in the same parent directory, and thus on the same file system."""
        parent, _, name = self.uri.rpartition("/")
        return Draft(self._spark, parent, f"_{name}")

    def drafts_beside(self) -> list["Location"]:
        """List this path's hidden temporary and backup siblings from the current or any earlier run."""
        parent, _, name = self.uri.rpartition("/")
        parent_dir = Location(self._spark, parent)
        pattern = re.compile(rf"_{re.escape(name)}-[0-9a-f]{{32}}(-replaced)?")
        return [
            parent_dir / sibling
            for sibling in parent_dir.names(hidden=True)
            if pattern.fullmatch(sibling)
        ]

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def move_over(self, target: "Location") -> None:
        """Rename this file to ``target``, overwriting it. Atomic if the file system supports atomic renames."""
        if target.is_folder():
            raise IsADirectoryError(target.uri)
        if not self._fs.rename(self._path, target._path):
            rename_enum = _hadoop_class(self._context, "fs.Options$Rename")
            file_context = _hadoop_class(
                self._context, "fs.FileContext"
            ).getFileContext(target._path.toUri(), self._fs.getConf())
            file_context.rename(
                self._path,
                target._path,
                self._java_array(rename_enum, [rename_enum.OVERWRITE]),
            )

    def join_files(self, parts: Sequence["Location"]) -> None:
        """Create this file by concatenating ``parts``, which may be moved or deleted in the process.

        HDFS uses native block concatenation. On a mounted file system, tasks copy the parts in parallel and
        decompress ``.gz`` files. Object stores support neither, so the parts are streamed sequentially.
        """
        scheme, (first, *rest) = urlsplit(self.uri).scheme, parts
        if not rest and not first.uri.endswith(".gz"):
            first.move_to(self)
        elif scheme == "hdfs":
            paths = self._java_array(
                _hadoop_class(self._context, "fs.Path"), [part._path for part in rest]
            )
            self._fs.concat(first._path, paths)
            first.move_to(self)
        elif self.is_mounted():
            self._copy_in_tasks(parts)
        else:
            log.warning(
                "%s can only be put together as one stream; export a large table by day instead",
                self.uri,
            )
            self._copy_in_order(parts)

    def _copy_in_order(self, parts: Sequence["Location"]) -> None:
        with closing(self._fs.create(self._path, False)) as target:
            for part in parts:
                with closing(self._fs.open(part._path)) as source:
                    _hadoop_class(self._context, "io.IOUtils").copyBytes(
                        source, target, _COPY_BUFFER_BYTES
                    )

    def _copy_in_tasks(self, parts: Sequence["Location"]) -> None:
        """Copy parts in parallel. Tasks are idempotent: a retry writes the same bytes at the same offset."""
        target_path = self._path.toUri().getPath()
        paths = [part._path.toUri().getPath() for part in parts]

        def open_part(path: str) -> BinaryIO:
            return gzip.open(path) if path.endswith(".gz") else open(path, "rb")

        def get_uncompressed_size(path: str) -> int:
            with open_part(path) as source:
                return sum(map(len, iter(lambda: source.read(_COPY_BUFFER_BYTES), b"")))

        def copy_part(path_and_offset: tuple[str, int]) -> None:
            source_path, offset = path_and_offset
            with open_part(source_path) as source, open(target_path, "r+b") as target:
                target.seek(offset)
                shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)

        offsets = accumulate(
            self._context.parallelize(paths, len(paths))
            .map(get_uncompressed_size)
            .collect(),
            initial=0,
        )
        self._fs.create(self._path, False).close()
        self._context.parallelize(list(zip(paths, offsets)), len(paths)).foreach(
            copy_part
        )

    def _java_array(
        self, element_class: JavaClass, elements: Sequence[JavaObject]
    ) -> JavaObject:
        array = self._context._gateway.new_array(element_class, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array


class Draft(Location):
    """A uniquely named temporary path. Only these paths can be deleted, because the current run owns them."""

    _made: ClassVar[dict[str, "Draft"]] = {}

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._made[self.uri] = self

    @classmethod
    def made_in(cls, parent_uri: str) -> list["Draft"]:
        """Return the current run's drafts that are direct children of ``parent_uri``."""
        return [
            draft
            for uri, draft in list(cls._made.items())
            if uri.rpartition("/")[0] == parent_uri
        ]

    def move_to(self, target: Location) -> None:
        super().move_to(target)
        del self._made[self.uri]

    def discard(self, but: Container[str] = ()) -> None:
        """Delete this path. If it is a directory containing files listed in ``but``, delete only its other files."""
        names = self.names() if but else []
        names_to_delete = [name for name in names if f"{self.uri}/{name}" not in but]
        if len(names_to_delete) < len(names):
            for name in names_to_delete:
                self._fs.delete((self / name)._path, False)
        else:
            self._fs.delete(self._path, True)
            self._made.pop(self.uri, None)

    def keep_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._path.getFileSystem(self._context._jsc.hadoopConfiguration()).deleteOnExit(
            self._path
        )


def input_bytes(df: DataFrame) -> float:
    """Return the total size of the input files in bytes, or infinity if there are too many to stat individually."""
    # Use the JVM array to get the file count without transferring every path to Python.
    files = df._jdf.inputFiles()
    if len(files) > _MAX_FILES_TO_STAT:
        return math.inf
    return sum(Location(df.sparkSession, unquote(uri)).size() for uri in files)


@lru_cache
def _hadoop_class(sc: SparkContext, class_name: str) -> JavaClass:
    return getattr(sc._jvm, f"org.apache.hadoop.{class_name}")


@lru_cache
def _file_system(sc: SparkContext, scheme: str, authority: str) -> JavaObject:
    root = _hadoop_class(sc, "fs.Path")(scheme or None, authority or None, "/")
    fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
    # A checksum sidecar file would turn one atomic rename into two.
    has_checksums = is_instance_of(
        sc._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    )
    return fs.getRawFileSystem() if has_checksums else fs
