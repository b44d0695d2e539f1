"""Product data derived from events, for shops that send no product feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, struct, when

from itemflow.functions.names import all_not_null
from itemflow.functions.numbers import is_finite
from itemflow.operators.ordered import OrderedGroups
from itemflow.schemas import ITEM_FIELDS, PLACEHOLDERS, STRING

ATTRIBUTES = ("item_name", "item_brand", "item_category", "item_category2", "price")


def get_latest_attributes(flat_df: DataFrame) -> DataFrame:
    """Return each product's latest valid attribute values, first and last seen timestamps, and row count."""

    def latest_valid_value(name: str) -> Column:
        value = col(name)
        is_valid = (
            ~value.isin(*PLACEHOLDERS)
            if ITEM_FIELDS[name] == STRING
            else is_finite(value)
        )
        return max_by(value, when(is_valid, struct("event_timestamp", "id"))).alias(
            name
        )

    return (
        flat_df.filter(all_not_null("item_id"))
        .groupBy("item_id")
        .agg(
            *map(latest_valid_value, ATTRIBUTES),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
            count("*").alias("row_count"),
        )
    )


def build_price_history(flat_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, in which each period ends where the next begins."""
    price = col("price")
    period_no = col("period_no")
    observations = flat_df.filter(
        all_not_null("item_id", "event_timestamp") & (price > 0) & is_finite(price)
    )
    order_cols = ["event_timestamp", "id"]
    periods = (
        OrderedGroups.of(
            observations.select("item_id", *order_cols, price), ["item_id"], order_cols
        )
        .with_previous(previous_price=price)
        .with_running_sum(
            period_no=(~price.eqNullSafe(col("previous_price"))).cast("int")
        )
        .rows.groupBy("item_id", period_no, price)
        .agg(
            F.min("event_timestamp").alias("valid_from"), count("*").alias("row_count")
        )
    )
    # Emit each period under its own number and the previous one to derive valid_to without a per-product window.
    is_same_period = col("ahead") == 0
    return (
        periods.withColumn("ahead", explode(lit([0, 1])))
        .filter(period_no > col("ahead"))
        .groupBy("item_id", (period_no - col("ahead")).cast("int").alias("period_no"))
        .agg(
            F.max(when(is_same_period, price)).alias("price"),
            F.min("valid_from").alias("valid_from"),
            F.max(when(~is_same_period, col("valid_from"))).alias("valid_to"),
            F.max(when(is_same_period, col("row_count"))).alias("row_count"),
        )
    )
