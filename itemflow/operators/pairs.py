"""Generate all pairs within each group, for cases where the pairs themselves are the output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from itemflow.operators.joins import prepare_lookup

BLOCK_SIZE = 512


def pairs_within_groups(
    df: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Return the keys, ``lesser`` and ``greater`` for each pair of distinct members in the same group.

    Large groups are hashed into blocks, and each pair of blocks gets its own join key, so a task
    processes at most about two blocks of a group at a time. ``df`` is scanned three times.
    """
    block_counts = df.groupBy(*keys).agg(ceil(count("*") / BLOCK_SIZE).alias("blocks"))
    large_groups = prepare_lookup(block_counts.filter(col("blocks") > 1))
    num_blocks = coalesce("blocks", lit(1))
    salted = df.join(large_groups, list(keys), "left").select(
        *keys,
        member_col,
        pmod(xxhash64(member_col), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("partner"),
    )
    left = salted.toDF(*keys, "lesser", "row", "column")
    right = salted.toDF(*keys, "greater", "column", "row")
    pairs = left.join(right, [*keys, "row", "column"]).filter(
        col("lesser") < col("greater")
    )
    return pairs.select(*keys, "lesser", "greater")
