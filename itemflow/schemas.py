"""Schemas for queue deliveries, the nested raw table and the flat item table."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Field names and types of the analytics event format, in the order producers write them.
EVENT_FIELDS = {
    "event_timestamp": BIGINT,
    "user_id": STRING,
    "event_name": STRING,
    "platform": STRING,
    "replay_timestamp": STRING,
}
ITEM_FIELDS = {
    "item_id": STRING,
    "item_name": STRING,
    "item_brand": STRING,
    "item_variant": STRING,
    "item_category": STRING,
    "item_category2": STRING,
    "item_category3": STRING,
    "item_category4": STRING,
    "item_category5": STRING,
    "price_in_usd": DOUBLE,
    "price": DOUBLE,
    "quantity": BIGINT,
    "item_revenue_in_usd": DOUBLE,
    "item_revenue": DOUBLE,
    "item_refund_in_usd": DOUBLE,
    "item_refund": DOUBLE,
    "coupon": STRING,
    "affiliation": STRING,
    "location_id": STRING,
    "item_list_id": STRING,
    "item_list_name": STRING,
    "item_list_index": STRING,
    "promotion_id": STRING,
    "promotion_name": STRING,
    "creative_name": STRING,
    "creative_slot": STRING,
}
VALUE_VARIANTS = {
    "string_value": STRING,
    "int_value": BIGINT,
    "float_value": DOUBLE,
    "double_value": DOUBLE,
}

PARAM = build_struct(key=STRING, value=build_struct(**VALUE_VARIANTS))
ITEM = build_struct(**ITEM_FIELDS, item_params=ArrayType(PARAM))
ITEMS = ArrayType(ITEM)
BODY = build_struct(**EVENT_FIELDS, items=ITEMS)

DELIVERY = build_struct(
    message_id=STRING,
    received_at=STRING,
    raw_body=STRING,
    receipt_handle=STRING,
    poll_id=BIGINT,
)
RECORD = build_struct(message_id=STRING, received_at=STRING, body=BODY)
RECORD_LINE = build_struct(line_id=BIGINT, line_text=STRING)

# The item table starts with these columns, followed by one string column per parameter key.
FLAT = build_struct(
    id=STRING, message_id=STRING, received_at=STRING, **EVENT_FIELDS, **ITEM_FIELDS
)
FIXED_COLUMNS = tuple(FLAT.fieldNames())

# Subset of item columns read by the cart streaming jobs.
PRODUCT_EVENT = build_struct(
    id=STRING,
    user_id=STRING,
    item_id=STRING,
    event_name=STRING,
    event_timestamp=BIGINT,
    quantity=BIGINT,
)

# Candidate category columns for profiling, in priority order.
CATEGORY_COLUMNS = ("item_category", "item_category2", "item_list_name")

# Placeholders that producers send for missing values.
NOT_SET = "(not set)"
PLACEHOLDERS = ("", NOT_SET)
