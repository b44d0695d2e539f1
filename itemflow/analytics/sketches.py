"""Approximate queries backed by bounded-size sketches, for when an exact result is not worth the shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from itemflow.analytics.events import select_user_days
from itemflow.functions.names import all_not_null
from itemflow.functions.numbers import is_finite
from itemflow.functions.times import week_start
from itemflow.sources.tables import Table

# 2^14 HyperLogLog registers: at most 16 kB per day, and a standard error of 0.8%.
USER_SKETCH_BITS = 14
# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the error of an estimate is below 0.04% of the total row count.
ITEM_COUNTERS = 10_000
FREQUENT_ITEM_THRESHOLD = 0.0045
_MERGE_FAN_IN = 256
# Five ids per 64-bit word, at five bits each, give a false positive rate of about 1%.
IDS_PER_WORD = 5
BITS_PER_ID = 5
MIN_WORDS = 2048


def build_daily_user_sketches(flat_df: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HyperLogLog sketch of user ids for each day."""
    # Hash first so that the empty user id is counted; the sketch would otherwise skip it.
    sketch = hll_sketch_agg(xxhash64("user_id"), USER_SKETCH_BITS)
    return (
        select_user_days(flat_df)
        .groupBy("event_day")
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_users_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, per week and overall by merging the daily sketches."""
    day = col("event_day")
    period_starts = create_map(
        lit("day"), day, lit("week"), week_start(day), lit("all"), lit(None)
    )
    return (
        sketches.select(
            "row_count",
            "sketch",
            explode(period_starts).alias("period", "period_start"),
        )
        .groupBy("period", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
        )
    )


def estimate_price_quantiles(flat_df: DataFrame) -> DataFrame:
    """Estimate USD price quantiles per event name and category."""
    quantiles = percentile_approx(
        "price_in_usd", [*PRICE_QUANTILES.values()], QUANTILE_ACCURACY
    )
    return (
        flat_df.filter(is_finite(col("price_in_usd")))
        .groupBy("event_name", "item_category")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)),
        )
    )


def find_frequent_items(flat_df: DataFrame) -> DataFrame:
    """Find all products with at least 0.5% of item rows, and none below 0.4%, using a two-stage top-k sketch merge."""
    sketch = expr(f"approx_top_k_accumulate(item_id, {ITEM_COUNTERS})")
    partial_sketches = (
        flat_df.filter(all_not_null("item_id"))
        .select("item_id", floor(spark_partition_id() / _MERGE_FAN_IN).alias("part"))
        .groupBy("part")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
    )
    max_items = int(2 / FREQUENT_ITEM_THRESHOLD)
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {ITEM_COUNTERS}), {max_items})"
    )
    return (
        partial_sketches.groupBy((col("rows") > 0).alias("any_rows"))
        .agg(top_items.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(inline("leaders").alias("item_id", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= FREQUENT_ITEM_THRESHOLD * col("total_rows"))
    )


class MessageIdBloomFilter:
    """A blocked Bloom filter of message ids, stored as a table of 64-bit words at under 4 bytes per id.

    All bits of an id fall in the same word, so building the filter takes one aggregation and probing it one join.
    The whole filter is never held on a single machine.
    """

    def __init__(self, table: Table):
        self._table = table

    def rebuild(self, messages: DataFrame) -> None:
        word_count = MIN_WORDS + messages.count() // IDS_PER_WORD
        words = messages.groupBy(_word_index(word_count)).agg(
            bit_or(_id_bitmask()).alias("bits")
        )
        self._table.replace(
            words.sortWithinPartitions("word_no"), {"word_count": word_count}
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a ``maybe_stored`` column that is false only for message ids that are definitely not in the filter."""
        version = self._table.version()
        indexed = df.select("*", _word_index(version.notes["word_count"]))
        maybe_stored = col("bits").bitwiseOR(_id_bitmask()) == col("bits")
        joined = indexed.join(self._table.scan(version), "word_no", "left")
        return joined.select(
            *df.columns, coalesce(maybe_stored, lit(False)).alias("maybe_stored")
        )


def _word_index(word_count: int) -> Column:
    return pmod(xxhash64("message_id"), lit(word_count)).alias("word_no")


def _id_bitmask() -> Column:
    id_hash = xxhash64(lit("bits"), "message_id")
    bit_positions = (
        shiftright(id_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_ID)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
