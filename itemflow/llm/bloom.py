"""A size-bounded Bloom filter over 64-bit hashes, with vectorized NumPy lookups."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from itemflow.llm.tasks import map_batches
from itemflow.llm.words import GOLDEN_RATIO_64, mix64

# Cap the filter at 2^22 64-bit cells (32 MB). Beyond a million keys, the false positive rate rises.
MAX_ADDRESS_BITS = 22
_MIN_ADDRESS_BITS = 14
_BITS_PER_KEY = 6


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A blocked Bloom filter: all of a key's bits are in one 64-bit cell, so a lookup takes one memory access."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "BloomFilter":
        bits = _address_bits(len(keys))
        cells = np.zeros(1 << bits, np.uint64)
        np.bitwise_or.at(cells, _addresses(keys, bits), _bitmasks(keys))
        return cls(cells)

    @classmethod
    def of_rows(cls, keys: DataFrame, key_count: int) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of roughly ``key_count`` longs.

        Bitmasks are aggregated on the executors, and only the populated cells are collected to the driver.
        """
        bits = _address_bits(key_count)
        bitmasks = map_batches(
            keys, partial(_iter_bitmask_batches, bits), "address long, pattern long"
        )
        populated_cells = (
            bitmasks.groupBy("address")
            .agg(bit_or("pattern").alias("pattern"))
            .toArrow()
        )
        cells = np.zeros(1 << bits, np.uint64)
        cells[populated_cells["address"].to_numpy()] = (
            populated_cells["pattern"].to_numpy().view(np.uint64)
        )
        return cls(cells)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that match the filter, with possible false positives but no false negatives."""
        cells = self.cells[_addresses(keys, len(self.cells).bit_length() - 1)]
        indices = np.flatnonzero(cells != 0)
        bitmasks = _bitmasks(keys[indices])
        return indices[cells[indices] & bitmasks == bitmasks]


def _address_bits(key_count: int) -> int:
    return min(max((4 * key_count).bit_length(), _MIN_ADDRESS_BITS), MAX_ADDRESS_BITS)


def _addresses(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * GOLDEN_RATIO_64 >> np.uint64(64 - bits)).view(np.int64)


def _bitmasks(keys: np.ndarray) -> np.ndarray:
    hashes = mix64(keys)
    bitmasks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_KEY):
        bitmasks |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return bitmasks


def _iter_bitmask_batches(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy().view(np.uint64)
        yield pa.record_batch(
            {
                "address": _addresses(keys, bits),
                "pattern": _bitmasks(keys).view(np.int64),
            }
        )
