"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

import itemflow
from itemflow.sources.files import Location
from itemflow.sources.scratch import new_workspace

# Bytes of text per slice. Keeps the working set in the CPU cache and bounds task memory.
SLICE_BYTES = 1 << 19
_SHIPPING_LOCK = threading.Lock()


def text_or_empty(text: Column | str) -> Column:
    """Normalise text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    column = col(text) if isinstance(text, str) else text
    return make_valid_utf8(coalesce(column.cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty("text").alias("text")
    )


def document_key(documents: DataFrame) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Duplicate rows share a key."""
    text_hash = xxhash64(text_or_empty(documents["text"]))
    return struct(
        documents["doc_id"].cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def size_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size is at most ``max_size``. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    ends, ends[start] - sizes[start] + max_size, side="right"
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``max_bytes`` of ``text``, or a single oversized row."""
    for batch in batches:
        for row_slice in size_bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package to the executors, so that ``func`` can call into it."""
    ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_texts(
    func: Callable[[list[str]], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a size-bounded list of texts and returns one value per text."""
    ship_library(SparkSession.active().sparkContext)

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = size_bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
        return pa.concat_arrays(
            [func(texts[row_slice].to_pylist()) for row_slice in slices]
        )

    return arrow_udf(process_batch, return_type)(text_or_empty(text))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the sizes of consecutive segments."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def distinct_values_per_row(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> pa.ListArray:
    """Return each row's distinct 64-bit values as a sorted list of longs."""
    values = values.view(np.int64)
    order = np.lexsort((values, row_indices))
    row_indices = row_indices[order]
    values = values[order]
    is_first = np.ones(len(row_indices), bool)
    is_first[1:] = (row_indices[1:] != row_indices[:-1]) | (values[1:] != values[:-1])
    offsets = sizes_to_offsets(np.bincount(row_indices[is_first], minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values[is_first])


def ship_library(sc: SparkContext) -> None:
    """Ship the library to the executors once, so that they only need its dependencies installed."""
    with _SHIPPING_LOCK:
        _ship_once(sc)


@cache
def _ship_once(sc: SparkContext) -> None:
    """Zip and distribute the package, unless it was imported from an archive and so already shipped with the job."""
    package_dir = Path(itemflow.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    target = Location(spark, new_workspace(spark)) / "itemflow-library.zip"
    target.publish_bytes(buffer.getvalue())
    sc.addPyFile(target.uri)
