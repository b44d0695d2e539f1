"""User journey analyses: sessions, funnels, cart abandonment, promotion attribution and refund matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
    xxhash64,
)

from itemflow.analytics import events
from itemflow.analytics.events import USER_AND_ITEM, is_event, filter_product_events
from itemflow.functions.names import all_not_null
from itemflow.functions.numbers import WIDE_INTEGER, finite_sum
from itemflow.functions.times import DAY, MINUTE, is_within_interval
from itemflow.operators.graph import page_rank
from itemflow.operators.ordered import OrderedGroups, as_of_join
from itemflow.operators.skew import with_group_totals
from itemflow.sources.scratch import checkpoint

SESSION_GAP = 30 * MINUTE
CART_LIFETIME = DAY
ATTRIBUTION_WINDOW = 7 * DAY

_TIME = "event_timestamp"


def sessions(flat_df: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize events into one row per user session. A session ends after inactivity longer than ``gap``."""
    revenue = when(is_event(events.PURCHASE), col("item_revenue_in_usd")).alias(
        "revenue"
    )
    user_events = flat_df.filter(all_not_null("user_id", _TIME)).select(
        "user_id", _TIME, "id", "message_id", "event_name", revenue
    )
    is_session_start = ~is_within_interval(col("previous_time"), col(_TIME), gap)
    return (
        OrderedGroups.of(user_events, ["user_id"], [_TIME, "id"])
        .with_previous(previous_time=col(_TIME))
        .with_running_sum(session_no=is_session_start.cast("int"))
        .rows.groupBy("user_id", col("session_no").cast("int").alias("session_no"))
        .agg(
            F.min(_TIME).alias("started"),
            F.max(_TIME).alias("ended"),
            min_by("event_name", struct(_TIME, "id")).alias("first_event"),
            max_by("event_name", struct(_TIME, "id")).alias("last_event"),
            count_distinct("message_id").alias("messages"),
            finite_sum(col("revenue")).alias("revenue_usd"),
        )
    )


def compute_funnel(flat_df: DataFrame) -> DataFrame:
    """Count the users who reach each funnel step in order (view, cart add, checkout, purchase) per product.

    A user's most complete path starts at their first view and ends at their last purchase, so the
    earliest cart add and the latest checkout within those bounds determine every step.
    """
    timestamp = col(_TIME)

    def timestamp_of(event_name: str, condition: Column | bool = True) -> Column:
        return when(is_event(event_name) & condition, timestamp)

    steps = (
        events.VIEW_ITEM,
        events.ADD_TO_CART,
        events.BEGIN_CHECKOUT,
        events.PURCHASE,
    )
    funnel_events = filter_product_events(flat_df, *steps).select(
        *USER_AND_ITEM, "event_name", _TIME, xxhash64("id").alias("spread")
    )
    events_with_bounds = OrderedGroups.of(
        funnel_events, USER_AND_ITEM, ["spread"]
    ).with_totals(
        first_view=F.min(timestamp_of(events.VIEW_ITEM)),
        last_purchase=F.max(timestamp_of(events.PURCHASE)),
    )
    step_times = (
        events_with_bounds.rows.filter(timestamp >= col("first_view"))
        .groupBy(*USER_AND_ITEM)
        .agg(
            F.min(timestamp_of(events.ADD_TO_CART)).alias("add"),
            F.max(timestamp_of(events.BEGIN_CHECKOUT)).alias("checkout"),
            F.max(
                timestamp_of(events.BEGIN_CHECKOUT, timestamp <= col("last_purchase"))
            ).alias("paid_checkout"),
        )
    )
    return step_times.groupBy("item_id").agg(
        count("*").alias("viewed"),
        count("add").alias("added"),
        count_if(col("checkout") >= col("add")).alias("checked_out"),
        count_if(col("paid_checkout") >= col("add")).alias("purchased"),
    )


def get_cart_outcomes(flat_df: DataFrame, *columns: str) -> DataFrame:
    """Return each cart add with ``columns`` and the times of the user's next removal and purchase of the product."""
    cart_adds = filter_product_events(flat_df, events.ADD_TO_CART).select(
        "id", *USER_AND_ITEM, _TIME, *columns
    )
    outcome_events = filter_product_events(
        flat_df, events.PURCHASE, events.REMOVE_FROM_CART
    ).select(
        "id",
        *USER_AND_ITEM,
        _TIME,
        when(is_event(events.REMOVE_FROM_CART), col(_TIME)).alias("removed_at"),
        when(is_event(events.PURCHASE), col(_TIME)).alias("bought_at"),
    )
    return as_of_join(
        cart_adds, outcome_events, USER_AND_ITEM, _TIME, "id", forward=True
    )


def find_abandoned_cart_adds(
    flat_df: DataFrame, lifetime: int = CART_LIFETIME
) -> DataFrame:
    """Return cart adds neither purchased nor removed within ``lifetime``, with the time of any later purchase."""
    outcomes = get_cart_outcomes(flat_df, "quantity", "price_in_usd")
    abandoned = outcomes.filter(
        ~is_within_interval(col(_TIME), least("removed_at", "bought_at"), lifetime)
    )
    return abandoned.drop("removed_at").withColumnRenamed(
        "bought_at", "bought_later_at"
    )


def attribute_promotions(
    flat_df: DataFrame, lookback: int = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each purchased item to the last promotion its buyer selected within ``lookback`` (last touch)."""
    purchase_cols = ["id", "user_id", "item_id", "item_revenue_in_usd"]
    purchases = flat_df.filter(is_event(events.PURCHASE)).select(*purchase_cols, _TIME)
    touches = flat_df.filter(
        is_event(events.SELECT_PROMOTION) & all_not_null("promotion_id")
    ).select(
        "id",
        "user_id",
        _TIME,
        struct("id", "promotion_id", "creative_name", _TIME).alias("touch"),
    )
    last_touch = when(
        is_within_interval(col("touch")[_TIME], col(_TIME), lookback), col("touch")
    )
    return as_of_join(purchases, touches, ["user_id"], _TIME, "id").select(
        *purchase_cols,
        last_touch["id"].alias("touch_id"),
        last_touch["promotion_id"].alias("promotion_id"),
        last_touch["creative_name"].alias("creative_name"),
        (col(_TIME) - last_touch[_TIME]).alias("lag_micros"),
    )


def match_refunds(flat_df: DataFrame) -> DataFrame:
    """Match each refund to the user's latest preceding purchase of the product and flag over-refunded purchases."""
    refunds = flat_df.filter(is_event(events.REFUND)).select(
        "id", *USER_AND_ITEM, _TIME, "quantity"
    )
    purchases = filter_product_events(flat_df, events.PURCHASE).select(
        "id", *USER_AND_ITEM, _TIME, struct("id", "quantity", _TIME).alias("purchase")
    )
    matched = as_of_join(refunds, purchases, USER_AND_ITEM, _TIME, "id").select(
        "id",
        col("purchase.id").alias("purchase_id"),
        try_subtract(_TIME, col("purchase")[_TIME]).alias("lag_micros"),
        col("purchase.quantity").alias("bought"),
        when(all_not_null("purchase"), coalesce("quantity", lit(0)))
        .cast(WIDE_INTEGER)
        .alias("units"),
    )
    return with_group_totals(
        checkpoint(matched), ["purchase_id"], "id", refunded=(F.sum, col("units"))
    ).select(
        "id",
        "purchase_id",
        "lag_micros",
        col("refunded").try_cast("bigint").alias("refunded_units"),
        (col("refunded") > col("bought")).alias("over_refunded"),
    )


def compute_product_pagerank(flat_df: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Compute PageRank for viewed products over the graph of user transitions between product pages."""
    views = filter_product_events(flat_df, events.VIEW_ITEM).select(
        "id", *USER_AND_ITEM, _TIME
    )
    lagged_views = (
        OrderedGroups.of(views, ["user_id"], [_TIME, "id"])
        .with_previous(before=struct("item_id", _TIME))
        .rows
    )
    is_transition = is_within_interval(col("before")[_TIME], col(_TIME), gap) & (
        col("before.item_id") != col("item_id")
    )
    edges = checkpoint(
        lagged_views.groupBy(
            when(is_transition, col("before.item_id")).alias("source"),
            col("item_id").alias("target"),
        ).agg(count("*").alias("weight"))
    )
    weighted_in_degree = F.sum(
        when(all_not_null("source"), col("weight")).otherwise(0)
    ).alias("moves_in")
    products = edges.groupBy(col("target").alias("node")).agg(weighted_in_degree)
    scores = page_rank(products.select("node"), edges.filter(all_not_null("source")))
    return products.join(scores, "node").withColumnRenamed("node", "item_id")
