"""Streaming feeds and counters that count each message once, despite duplicate or late deliveries.

Late data is never dropped, so there is no watermark and streaming state grows unbounded. State is stored on disk.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
)

from itemflow.analytics.events import (
    ADD_TO_CART,
    PURCHASE,
    USER_AND_ITEM,
    is_event,
    filter_product_events,
)
from itemflow.functions.numbers import floor_divide
from itemflow.functions.times import HOUR, is_in_date_range, hour_start
from itemflow.operators.decode import decode_events
from itemflow.operators.joins import prefilter_by_keys
from itemflow.operators.merge import MergeRule
from itemflow.operators.skew import latest_per_key
from itemflow.operators.table_merge import Batch, stage_upsert
from itemflow.schemas import BIGINT, DELIVERY, PRODUCT_EVENT, STRING, build_struct
from itemflow.sources.scratch import stored_beside
from itemflow.sources.tables import Table
from itemflow.streaming.runner import Inbox

ANNOUNCEMENT = build_struct(
    message_id=STRING, receipt_handle=STRING, received_at=STRING
)
CART_MATCH = build_struct(
    add_id=STRING, purchase_id=STRING, user_id=STRING, item_id=STRING, lag_micros=BIGINT
)

# Counts increase monotonically, so the row with more deliveries is the more recent one.
_LATEST_COUNT = MergeRule(
    ("hour_start", "event_name"), order="deliveries", period="left(hour_start, 10)"
)
# Must not change after a checkpoint's first run, because rows in the state store include their salt.
CART_SALTS = 8


def announce_new_messages(
    spark: SparkSession, inbox: Inbox, raw_path: str, feed_path: str
) -> None:
    """Append messages missing from the raw table to a feed, deduplicating against the feed itself."""

    def append_batch(deliveries_df: DataFrame) -> None:
        raw_table, feed_table = (
            Table(deliveries_df.sparkSession, path) for path in (raw_path, feed_path)
        )
        seen_df = (
            raw_table.read()
            .select("message_id")
            .union(feed_table.read_or_empty(ANNOUNCEMENT).select("message_id"))
        )
        latest_df = latest_per_key(
            deliveries_df, ["message_id"], ["received_at", "receipt_handle"]
        )
        feed_table.append(
            latest_df.join(
                prefilter_by_keys(seen_df, deliveries_df, ["message_id"]),
                "message_id",
                "left_anti",
            )
        )

    inbox.drain_batches(inbox.read(spark, ANNOUNCEMENT), append_batch)


def count_events_per_hour(spark: SparkSession, inbox: Inbox, counts_path: str) -> None:
    """Maintain a table of distinct message and delivery counts per event hour and event name."""
    ids_by_kind = create_map(
        lit("messages"), "message_id", lit("deliveries"), "receipt_handle"
    )
    event_ids_df = decode_events(inbox.read_for_state(spark, DELIVERY)).select(
        hour_start(col("event_timestamp")).alias("hour_start"),
        "event_name",
        explode(ids_by_kind).alias("kind", "identity"),
    )
    counts_df = (
        _deduplicate_stream(event_ids_df)
        .groupBy(*_LATEST_COUNT.keys)
        .agg(
            *(
                count_if(col("kind") == kind).alias(kind)
                for kind in ("messages", "deliveries")
            )
        )
    )

    def upsert_batch(updates_df: DataFrame) -> None:
        table = Table(updates_df.sparkSession, counts_path)
        if base := table.version():
            # Materialize the batch: every task that reads it, even from cache, sends the driver
            # one metric per state partition.
            with stored_beside(updates_df, f"{table.path}/changes") as materialized_df:
                stage_upsert(
                    table, base, Batch(materialized_df, _LATEST_COUNT)
                ).commit()
        else:
            table.replace(_LATEST_COUNT.laid_out(updates_df))

    inbox.drain_batches(counts_df, upsert_batch, mode="update")


def match_carts_to_purchases(
    spark: SparkSession,
    inbox: Inbox,
    matches_path: str,
    max_lag: int = HOUR,
    salts: int = CART_SALTS,
) -> None:
    """Join add-to-cart events to purchases of the same user and item within ``max_lag``, appending to Parquet.

    The join key includes a time bucket, which spreads a hot user across state partitions and limits each row
    to candidates in its own and one adjacent bucket. Within a bucket, add-to-cart events are salted and each
    purchase is replicated across all salts.
    """
    event_time = col("event_timestamp")
    events_df = filter_product_events(
        inbox.read_for_state(spark, PRODUCT_EVENT), ADD_TO_CART, PURCHASE
    ).filter(is_in_date_range(event_time))
    time_bucket = floor_divide(event_time, max_lag)
    cart_adds_df = events_df.filter(is_event(ADD_TO_CART)).select(
        *USER_AND_ITEM,
        time_bucket.alias("period"),
        pmod(F.hash("id"), lit(salts)).alias("salt"),
        col("id").alias("add_id"),
        event_time.alias("added_at"),
    )
    purchases_df = events_df.filter(is_event(PURCHASE)).select(
        *USER_AND_ITEM,
        explode(array(time_bucket, time_bucket - 1)).alias("period"),
        col("id").alias("purchase_id"),
        event_time.alias("bought_at"),
    )
    salted_purchases_df = purchases_df.withColumn(
        "salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    matches_df = (
        cart_adds_df.join(salted_purchases_df, [*USER_AND_ITEM, "period", "salt"])
        .withColumn("lag_micros", col("bought_at") - col("added_at"))
        .filter(col("lag_micros").between(0, max_lag))
    )
    inbox.drain(
        matches_df.select(*CART_MATCH.names)
        .writeStream.format("parquet")
        .option("path", matches_path)
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit the first occurrence of each distinct row.

    Spark's stateful deduplication shuffles every row, which would send all duplicates of a hot key to a single
    task. To reduce that skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
