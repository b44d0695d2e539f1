"""Helpers for balancing load across tasks, including when keys are heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from itemflow.operators.joins import join_null_safe
from itemflow.sources.files import input_bytes

# Compressed payloads of this size take longer to process on one core than to shuffle.
_BYTES_PER_TASK = 512 << 10
_SMALL_INPUT_BYTES = 16 << 20
_RANK = "_itemflow_rank"


def task_count(df: DataFrame) -> int:
    """Return the session's shuffle partition count or its default parallelism, whichever is larger."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input of a few small files before expensive per-row work. Spark splits larger inputs itself."""
    size_bytes = input_bytes(df)
    if size_bytes > _SMALL_INPUT_BYTES:
        return df
    num_partitions = min(
        size_bytes // _BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 2 * len(df.inputFiles())
        else df
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    **aggs: tuple[Callable[[Column], Column], Column]
) -> DataFrame:
    """Add group aggregates to each row, like a window function, but salted so no task holds a whole group.

    Each aggregate is ``(F.min | F.max | F.sum, value)``. Groups are split into salt buckets by the hash of
    ``salt_by``. Only one partial aggregate per bucket is merged, and each bucket then joins its own copy
    of the result. Null keys form a group like any other.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(task_count(df))))
    partial_df = salted_df.groupBy(*keys, "_salt").agg(
        *(fn(value).alias(name) for name, (fn, value) in aggs.items())
    )
    window = Window.partitionBy(*keys)
    totals_df = partial_df.withColumns(
        {name: fn(col(name)).over(window) for name, (fn, _) in aggs.items()}
    )
    return join_null_safe(salted_df, totals_df, [*keys, "_salt"]).drop("_salt")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's top row by ``order_by`` descending, nulls last. Each map task shuffles one row per key."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, order_by)))
    return df.withColumn(_RANK, rank).filter(col(_RANK) == 1).drop(_RANK)
