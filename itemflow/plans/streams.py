"""Queries that replay a stored table through a streaming job in micro-batches, restarting the job partway."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from itemflow.operators.decode import open_body
from itemflow.operators.flatten import fold_params
from itemflow.operators.skew import spread
from itemflow.plans.flattening import FLATTEN_UPSERT_SQL
from itemflow.plans.inputs import (
    ITEM_TABLE,
    RAW,
    deliveries,
    item_rows,
    messages,
    new_table,
    table_path,
    working_copy,
)
from itemflow.plans.sql_terms import HAS_DAY_SQL
from itemflow.schemas import FLAT, PRODUCT_EVENT
from itemflow.sources.scratch import new_workspace
from itemflow.streaming import feeds, shoppers, tables
from itemflow.streaming.replay import replay


def _replay_into_job(
    df: DataFrame, split_key: str, job: Callable[..., None], *paths: str
) -> None:
    spark = df.sparkSession
    replay(
        df, split_key, new_workspace(spark), lambda source: job(spark, source, *paths)
    )


def stream_ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue into the existing raw table, upserting by message ID."""
    raw_table = working_copy(spark, data_dir, RAW)
    _replay_into_job(
        deliveries(spark, data_dir),
        "receipt_handle",
        tables.queue_to_raw,
        raw_table.path,
    )
    return open_body(raw_table.read())


def stream_flatten_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw messages into the stored item table, whose columns grow as new parameter keys appear."""
    item_table = working_copy(spark, data_dir, ITEM_TABLE)
    _replay_into_job(
        spread(messages(spark, data_dir), "message_id"),
        "message_id",
        tables.raw_to_flat,
        item_table.path,
    )
    return fold_params(item_table.read())


STREAM_FLATTEN_UPSERT_SQL = FLATTEN_UPSERT_SQL


def stream_queue_to_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the queue directly into a new item table."""
    item_table = new_table(spark, ITEM_TABLE)
    _replay_into_job(
        spread(deliveries(spark, data_dir), "receipt_handle"),
        "receipt_handle",
        tables.queue_to_flat,
        item_table.path,
    )
    return fold_params(item_table.read_or_empty(FLAT))


def stream_new_message_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one notification for each queued message that is not in the raw table."""
    feed_table = new_table(spark, "feed")
    metadata_df = deliveries(spark, data_dir).select(*feeds.ANNOUNCEMENT.names)
    _replay_into_job(
        metadata_df,
        "receipt_handle",
        feeds.announce_new_messages,
        table_path(data_dir, RAW),
        feed_table.path,
    )
    return feed_table.read()


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour and event name directly from the queue, deduplicating redeliveries."""
    counts_table = new_table(spark, "hourly_counts")
    _replay_into_job(
        deliveries(spark, data_dir),
        "receipt_handle",
        feeds.count_events_per_hour,
        counts_table.path,
    )
    return counts_table.read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the raw message stream by user, merging sessions when late events bridge a gap."""
    sessions_table = new_table(spark, "sessions")
    events_df = messages(spark, data_dir).withColumn(
        "body", col("body").dropFields("items")
    )
    _replay_into_job(
        events_df, "message_id", shoppers.track_sessions, sessions_table.path
    )
    return sessions_table.read()


STREAM_USER_SESSIONS_SQL = f"""
WITH events AS (
    SELECT body.user_id, body.event_name, body.event_timestamp AS instant FROM raw_messages
    WHERE body.user_id IS NOT NULL AND body.event_timestamp {HAS_DAY_SQL}
), gaps AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY user_id ORDER BY instant) AS gap FROM events
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY instant) AS session_no FROM gaps
)
SELECT user_id, min(instant) AS started, max(instant) AS ended, count(*) AS messages,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session_no
"""


def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join add-to-cart events to purchases made within the following hour, regardless of arrival order."""
    output_dir = f"{new_workspace(spark)}/matches"
    _replay_into_job(
        item_rows(spark, data_dir).select(*PRODUCT_EVENT.names),
        "id",
        feeds.match_carts_to_purchases,
        output_dir,
    )
    return spark.read.schema(feeds.CART_MATCH).parquet(output_dir)


STREAM_CART_TO_PURCHASE_SQL = f"""
WITH dated AS (FROM items_flat WHERE event_timestamp {HAS_DAY_SQL})
SELECT a.id AS add_id, p.id AS purchase_id, user_id, item_id, p.event_timestamp - a.event_timestamp AS lag_micros
FROM dated a JOIN dated p USING (user_id, item_id)
WHERE a.event_name = 'add_to_cart' AND p.event_name = 'purchase' AND lag_micros BETWEEN 0 AND 3600000000
"""


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's cart state from out-of-order add, remove and purchase events."""
    carts_table = new_table(spark, "carts")
    _replay_into_job(
        item_rows(spark, data_dir).select(*PRODUCT_EVENT.names),
        "id",
        shoppers.track_carts,
        carts_table.path,
    )
    return shoppers.open_carts(spark, carts_table.path)


STREAM_OPEN_CARTS_SQL = """
WITH dated AS (
    SELECT *, max(event_timestamp) FILTER (event_name = 'purchase') OVER (PARTITION BY user_id, item_id) AS bought_at,
           coalesce(quantity, 1)::HUGEINT * if(event_name = 'add_to_cart', 1, -1) AS change
    FROM items_flat WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT user_id, item_id, TRY_CAST(sum(change) AS BIGINT) AS units, max(event_timestamp) AS last_change
FROM dated
WHERE event_name IN ('add_to_cart', 'remove_from_cart') AND (bought_at IS NULL OR event_timestamp > bought_at)
GROUP BY 1, 2 HAVING sum(change) > 0
"""
