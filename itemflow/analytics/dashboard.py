"""Tables for the shop dashboard. All use map-side partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    try_divide,
    when,
)

from itemflow.analytics.events import PURCHASE, REFUND, SELECT_ITEM, VIEW_LIST, is_event
from itemflow.functions.names import all_not_null
from itemflow.functions.numbers import finite_sum, is_finite, most_frequent, integer_sum
from itemflow.functions.times import event_day
from itemflow.operators.skew import first_per_group

CATEGORY_TREE = [
    "item_category",
    "item_category2",
    "item_category3",
    "item_category4",
    "item_category5",
]


def aggregate_daily_events(flat_df: DataFrame) -> DataFrame:
    """Count rows, messages and users per day, platform and event name."""
    return flat_df.groupBy(event_day(), "platform", "event_name").agg(
        count("*").alias("row_count"),
        count("item_id").alias("item_rows"),
        count_distinct("message_id").alias("messages"),
        count_distinct("user_id").alias("users"),
    )


def aggregate_daily_revenue(flat_df: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue, refunds and coupon usage per day and platform."""
    is_purchase = is_event(PURCHASE)
    order_id = when(is_purchase, col("message_id"))
    return (
        flat_df.filter(is_event(PURCHASE, REFUND))
        .groupBy(event_day(), "platform")
        .agg(
            count_distinct(order_id).alias("order_count"),
            count_distinct(when(all_not_null("coupon"), order_id)).alias(
                "coupon_orders"
            ),
            integer_sum(when(is_purchase, col("quantity"))).alias("units"),
            finite_sum(when(is_purchase, col("item_revenue_in_usd"))).alias(
                "revenue_usd"
            ),
            finite_sum(when(~is_purchase, col("item_refund_in_usd"))).alias(
                "refund_usd"
            ),
        )
        .withColumn("average_order_usd", try_divide("revenue_usd", "order_count"))
    )


def roll_up_category_sales(flat_df: DataFrame) -> DataFrame:
    """Roll up sales at every ``depth`` of the category tree, from the grand total (0) to the leaves (5)."""
    depth = (len(CATEGORY_TREE) - bit_count(grouping_id())).alias("depth")
    totals = (
        flat_df.filter(is_event(PURCHASE))
        .rollup(*CATEGORY_TREE)
        .agg(depth, *_sales_aggregates())
    )
    return totals.select("depth", *CATEGORY_TREE, "order_count", "units", "revenue_usd")


def get_best_sellers(flat_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by units sold in each category."""
    sales = (
        flat_df.filter(is_event(PURCHASE) & all_not_null("item_id"))
        .groupBy("item_category", "item_id")
        .agg(*_sales_aggregates())
    )
    best_sellers = first_per_group(
        sales, ["item_category"], [desc("units"), asc("item_id")], top_n
    )
    return best_sellers.select(
        "item_category", "place", "item_id", "units", "revenue_usd", "order_count"
    )


def compute_click_through_rate(flat_df: DataFrame) -> DataFrame:
    """Compute impressions, selections and click-through rate per item list and position."""
    position = _cast_if_matches(col("item_list_index"), r"[0-9]{1,9}", "int")
    return (
        flat_df.filter(
            is_event(VIEW_LIST, SELECT_ITEM) & all_not_null("item_list_name")
        )
        .groupBy("item_list_name", position.alias("list_position"))
        .agg(
            count_if(is_event(VIEW_LIST)).alias("impressions"),
            count_if(is_event(SELECT_ITEM)).alias("selections"),
        )
        .withColumn("click_rate", try_divide("selections", "impressions"))
    )


def compute_installment_costs(flat_df: DataFrame) -> DataFrame:
    """Compare the cost of installment plans with the cash price, per category and number of installments."""
    installment_count = _cast_if_matches(
        col("number_of_installments"), r"(?!0+\z)[0-9]{1,4}", "int"
    )
    installment_price = _cast_if_matches(
        col("installment_price"), r"[0-9]++(?:\.[0-9]++)?", "double"
    )
    return (
        flat_df.filter(
            is_event(PURCHASE) & (col("price") > 0) & is_finite(col("price"))
        )
        .groupBy(
            "item_category",
            when(installment_price.isNotNull(), installment_count).alias(
                "installments"
            ),
        )
        .agg(
            count("*").alias("row_count"),
            F.sum("price").alias("cash_total"),
            F.sum(installment_count * installment_price).alias("plan_total"),
        )
        .withColumn("cost_ratio", col("plan_total") / col("cash_total"))
    )


def compute_stockout_and_error_rates(flat_df: DataFrame) -> DataFrame:
    """Compute the stockout rate, tracking error rate and most frequent error per day and platform."""
    in_stock = col("in_stock")
    counts_by_error = (
        flat_df.filter(all_not_null("item_id"))
        .groupBy(event_day(), "platform", "error_value")
        .agg(
            count("*").alias("rows"),
            count_if(in_stock.isin("1", "true", "0", "false")).alias("known"),
            count_if(in_stock.isin("0", "false")).alias("sold_out"),
            count(coalesce("firebase_error", "error_value")).alias("errors"),
        )
    )
    return counts_by_error.groupBy("event_day", "platform").agg(
        F.sum("rows").alias("row_count"),
        F.sum("known").alias("stock_known"),
        try_divide(F.sum("sold_out"), F.sum("known")).alias("sold_out_rate"),
        (F.sum("errors") / F.sum("rows")).alias("error_rate"),
        most_frequent(col("error_value"), col("rows")).alias("top_error"),
    )


def _sales_aggregates() -> list[Column]:
    return [
        count_distinct("message_id").alias("order_count"),
        integer_sum(col("quantity")).alias("units"),
        finite_sum(col("item_revenue_in_usd")).alias("revenue_usd"),
    ]


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
