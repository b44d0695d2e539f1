"""Incrementally maintain session and cart tables from out-of-order events.

A late event can merge two sessions or reopen a cart, so results are updated rather than appended. Each batch is
pre-aggregated, merged with the existing rows of the affected users, and committed atomically.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from itemflow.analytics.events import (
    ADD_TO_CART,
    PURCHASE,
    REMOVE_FROM_CART,
    USER_AND_ITEM,
    is_event,
    filter_product_events,
)
from itemflow.analytics.journeys import SESSION_GAP
from itemflow.functions.names import all_not_null
from itemflow.functions.numbers import floor_divide
from itemflow.functions.times import is_in_date_range
from itemflow.operators.skew import with_group_totals
from itemflow.operators.table_merge import stage_regroup
from itemflow.schemas import EVENT_FIELDS, PRODUCT_EVENT, build_struct
from itemflow.sources.tables import Table, Version
from itemflow.streaming.runner import Inbox

_UNITS = "decimal(38,0)"


def track_sessions(
    spark: SparkSession, inbox: Inbox, sessions_path: str, gap: int = SESSION_GAP
) -> None:
    """Maintain a table of user sessions from a stream of raw messages."""
    event_time = col("event_timestamp")
    events_df = inbox.read(
        spark, build_struct(body=build_struct(**EVENT_FIELDS))
    ).select("body.*")

    def build_overlap_filter(intervals_df: DataFrame) -> Column:
        lower_bound, upper_bound = intervals_df.agg(
            F.min("started") - gap, F.max("ended") + gap
        ).first()
        return (col("ended") >= lower_bound) & (col("started") <= upper_bound)

    def stage_batch(table: Table, base: Version | None, batch_df: DataFrame) -> Version:
        # A user's events in the same gap-sized time bucket always belong to one session.
        intervals_df = batch_df.groupBy(
            "user_id", floor_divide(event_time, gap).alias("period")
        ).agg(
            F.min(event_time).alias("started"),
            F.max(event_time).alias("ended"),
            count("*").alias("messages"),
            count_if(is_event(PURCHASE)).alias("purchases"),
        )
        return stage_regroup(
            table,
            base,
            intervals_df.drop("period"),
            ["user_id"],
            partial(_merge_intervals, gap=gap),
            build_overlap_filter,
        )

    inbox.drain_once_into(
        events_df.filter(all_not_null("user_id") & is_in_date_range(event_time)),
        sessions_path,
        stage_batch,
    )


def track_carts(spark: SparkSession, inbox: Inbox, carts_path: str) -> None:
    """Maintain each user's cart from a stream of item rows. Read the result with ``open_carts``."""
    events_df = filter_product_events(
        inbox.read(spark, PRODUCT_EVENT), ADD_TO_CART, REMOVE_FROM_CART, PURCHASE
    )
    quantity = coalesce("quantity", lit(1)).cast(_UNITS)
    entries_df = events_df.select(
        *USER_AND_ITEM,
        when(is_event(PURCHASE), "purchase").otherwise("change").alias("kind"),
        col("event_timestamp").alias("at"),
        when(is_event(ADD_TO_CART), quantity)
        .when(is_event(REMOVE_FROM_CART), -quantity)
        .alias("units"),
    )

    def stage_batch(table: Table, base: Version | None, batch_df: DataFrame) -> Version:
        return stage_regroup(
            table, base, batch_df, USER_AND_ITEM, _compact_cart_entries
        )

    inbox.drain_once_into(entries_df, carts_path, stage_batch)


def open_carts(spark: SparkSession, carts_path: str) -> DataFrame:
    """Return cart units per user and item as of the latest ``track_carts`` batch."""
    carts_df = Table(spark, carts_path).read().filter(col("kind") == "cart")
    return carts_df.selectExpr(
        *USER_AND_ITEM, "try_cast(units AS BIGINT) AS units", "at AS last_change"
    )


def _merge_intervals(intervals_df: DataFrame, gap: int) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``gap`` apart.

    Even a hot user has at most two intervals per ``gap`` of elapsed time, so window partitions stay small.
    """
    user_window = Window.partitionBy("user_id").orderBy("started", "ended")
    prev_max_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", coalesce(col("started") - prev_max_end > gap, lit(True))
        )
        .withColumn("session", count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("messages").alias("messages"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session")
    )


def _compact_cart_entries(entries: DataFrame) -> DataFrame:
    """Return the latest ``purchase``, each later ``change`` and their ``cart`` total, per user and item.

    Earlier entries are safe to drop because the latest purchase timestamp never decreases.
    """
    kind = col("kind")
    event_time = col("at")
    bought_at = col("bought_at")
    net_df = (
        entries.filter(kind != "cart")
        .groupBy(*USER_AND_ITEM, kind, event_time)
        .agg(F.sum("units").alias("units"))
    )
    with_last_purchase_df = with_group_totals(
        net_df,
        USER_AND_ITEM,
        "at",
        bought_at=(F.max, when(kind == "purchase", event_time)),
    )
    active_df = with_last_purchase_df.filter(
        bought_at.isNull()
        | (event_time > bought_at)
        | ((event_time == bought_at) & (kind == "purchase"))
    )
    # Emit each change twice: once as its own row and once for the cart total.
    output_kinds = when(kind == "change", array(kind, lit("cart"))).otherwise(
        array(kind)
    )
    return (
        active_df.withColumn("kind", explode(output_kinds))
        .groupBy(
            *USER_AND_ITEM, kind, when(kind == "change", event_time).alias("instant")
        )
        .agg(F.max(event_time).alias("at"), F.sum("units").alias("units"))
        .filter((kind != "cart") | (col("units") > 0))
        .drop("instant")
    )
