"""Event name constants and row filters shared by the analytics modules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from itemflow.functions.names import all_not_null
from itemflow.functions.times import event_day, is_in_date_range

VIEW_LIST = "view_item_list"
SELECT_ITEM = "select_item"
VIEW_ITEM = "view_item"
SELECT_PROMOTION = "select_promotion"
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
BEGIN_CHECKOUT = "begin_checkout"
PURCHASE = "purchase"
REFUND = "refund"

USER_AND_ITEM = ["user_id", "item_id"]


def is_event(*event_names: str) -> Column:
    return col("event_name").isin(*event_names)


def filter_product_events(flat_df: DataFrame, *event_names: str) -> DataFrame:
    """Return the rows of the given events that have a non-null user id, item id and timestamp."""
    return flat_df.filter(
        is_event(*event_names) & all_not_null(*USER_AND_ITEM, "event_timestamp")
    )


def select_user_days(flat_df: DataFrame) -> DataFrame:
    """Select ``user_id`` and ``event_day`` from rows with a non-null user id and an in-range timestamp."""
    return flat_df.filter(
        col("user_id").isNotNull() & is_in_date_range(col("event_timestamp"))
    ).select("user_id", event_day())
