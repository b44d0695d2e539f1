"""Join helpers that choose between a broadcast and a shuffle based on measured size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from itemflow.sources.scratch import checkpoint

BROADCAST_LIMIT_BYTES = 128 << 20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64
# Bloom filter page layout. At 32 bits per key, the false positive rate is about 0.1%.
_CELLS_PER_PAGE = 16
_KEYS_PER_PAGE = 32
_PAGE_BYTES = 8 * _CELLS_PER_PAGE + 2 * _ROW_OVERHEAD_BYTES
_BITS_PER_KEY = 4


def total_bytes(*columns: str) -> Column:
    """Return an aggregate expression that conservatively estimates the memory needed to broadcast these columns."""
    row_size = " + ".join(
        f"16L + coalesce(octet_length(string({name})), 0)" for name in columns
    )
    return expr(f"coalesce(sum(2 * ({row_size}) + {_ROW_OVERHEAD_BYTES}), 0)")


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the broadcast limit.

    Otherwise hint a sort-merge join, even if Spark's estimate from compressed file sizes would trigger a broadcast.
    """
    return df.hint("broadcast" if fits_broadcast(size_bytes) else "merge")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a per-key result for joining back to a DataFrame with hot keys.

    The result is checkpointed, measured, and broadcast if small. Otherwise it enters the join through a plain
    shuffle, so AQE can split skewed partitions, which it cannot do directly after an aggregation.
    """
    checkpointed = checkpoint(df)
    return broadcast_if_small(
        checkpointed, checkpointed.agg(total_bytes(*df.columns)).first()[0]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the left side's key columns."""
    aliases = {name: f"_itemflow_right_{name}" for name in keys}
    condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the target rows whose key is in the batch, to avoid shuffling the whole table.

    The batch keys are broadcast as a blocked Bloom filter with one row per page. The page count grows with the
    batch up to the broadcast limit, reached at 16 million keys. Beyond that, only the false positive rate grows.
    """
    return split_by_keys(target, batch, keys)[0]


def split_by_keys(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the target into ``prefilter_by_keys`` matches and the rest, with no shuffle. Equal keys stay together."""
    num_pages = max(
        1, min(batch.count() // _KEYS_PER_PAGE, BROADCAST_LIMIT_BYTES // _PAGE_BYTES)
    )
    hash_col = "_itemflow_digest"
    target, batch = (df.withColumn(hash_col, xxhash64(*keys)) for df in (target, batch))
    page = f"({hash_col} >>> 32) % {num_pages}"
    cell = f"int(({hash_col} >>> 24) % {_CELLS_PER_PAGE})"
    bitmask = " | ".join(
        f"shiftleft(1L, int({hash_col} >>> {6 * i} & 63))" for i in range(_BITS_PER_KEY)
    )
    cell_exprs = ", ".join(
        f"bit_or(IF(cell = {i}, bits, 0L))" for i in range(_CELLS_PER_PAGE)
    )
    key_masks = batch.selectExpr(
        f"{page} AS _itemflow_page", f"{cell} AS cell", f"{bitmask} AS bits"
    )
    bloom = key_masks.groupBy("_itemflow_page").agg(
        expr(f"array({cell_exprs}) AS _itemflow_cells")
    )
    may_match = expr(
        f"{page} = _itemflow_page AND ({bitmask}) & ~_itemflow_cells[{cell}] = 0"
    )
    return tuple(
        target.join(broadcast(bloom), may_match, how).drop(hash_col)
        for how in ("left_semi", "left_anti")
    )
