"""Explode the item arrays in messages, derive item keys, and detect duplicate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    posexplode_outer,
    struct,
    when,
)

from itemflow.functions.keys import NO_ITEM, item_key, item_row_id, occurrence_id
from itemflow.functions.numbers import integer_sum
from itemflow.schemas import EVENT_FIELDS, ITEM_FIELDS

ITEM_COLUMNS = [f"item.{name}" for name in ITEM_FIELDS]
ITEM_KEYS = f"transform(body.items.item_id, item_id -> coalesce(item_id, '{NO_ITEM}'))"

_HAS_DUPLICATE_KEY = (
    f"size(body.items) > 1 AND size(array_distinct({ITEM_KEYS})) < size(body.items)"
)


def prune_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Prune message bodies to the item ids and the given event and item fields.

    This lets the scan skip all other fields. Spark's nested schema pruning cannot see through lambdas or an explode.
    """
    event_cols = [f"body.{name}" for name in fields if name in EVENT_FIELDS]
    item_cols = [
        col(f"body.items.{name}").alias(name)
        for name in ("item_id", *fields)
        if name not in EVENT_FIELDS
    ]
    return messages.withColumn(
        "body", struct(*event_cols, arrays_zip(*item_cols).alias("items"))
    )


def explode_elements(messages: DataFrame) -> DataFrame:
    """Return one row per array element, with the event fields, the ``item``, its ``item_position`` and its ``id``.

    A message with no items produces one row with a null item and position.
    """
    exploded = messages.select(
        "*", "body.*", posexplode_outer("body.items").alias("item_position", "item")
    )
    return exploded.drop("body", "items").withColumn(
        "id", item_row_id(col("message_id"), col("item.item_id"))
    )


def with_positions_by_key(messages: DataFrame) -> DataFrame:
    """Add ``places_by_key``: the ascending positions of each item key, or null if the message has no duplicate keys.

    For example, the keys ``[b, a, b]`` give ``[[1], [0, 2]]``. Positions are sorted by key and split at
    key boundaries, which stays cheap even for very long arrays.
    """
    sorted_keys = f"sort_array(transform({ITEM_KEYS}, (key, place) -> named_struct('key', key, 'place', place)))"
    boundaries = "filter(sequence(0, array_size(_sorted)), n -> NOT get(_sorted, n - 1).key <=> get(_sorted, n).key)"
    runs = "transform(slice(_edges, 2, size(_edges)), (edge, n) -> sequence(_edges[n], edge - 1))"
    return (
        messages.selectExpr(
            "*", f"IF({_HAS_DUPLICATE_KEY}, {sorted_keys}, NULL) AS _sorted"
        )
        .selectExpr("*", f"{boundaries} AS _edges")
        .selectExpr(
            "*",
            f"transform({runs}, run -> transform(run, n -> _sorted[n].place)) AS places_by_key",
        )
        .drop("_sorted", "_edges")
    )


def explode_items(messages: DataFrame) -> DataFrame:
    """Return one row per item, including duplicates. ``item_position`` is -1 for a message with no items.

    ``occurrence`` numbers the rows that share an ``id``, starting at 1, and ``row_id`` identifies each uniquely.
    """
    numbered = "transform(places_by_key, places -> arrays_zip(places, sequence(1, size(places))))"
    occurrences_expr = f"sort_array(CAST(flatten({numbered}) AS ARRAY<STRUCT<place INT, nth INT>>)).nth AS _occurrences"
    exploded = explode_elements(
        with_positions_by_key(messages).selectExpr("*", occurrences_expr)
    )
    occurrence = expr("coalesce(_occurrences[item_position], 1)")
    return exploded.select(
        "message_id",
        coalesce("item_position", lit(-1)).alias("item_position"),
        "id",
        occurrence.alias("occurrence"),
        occurrence_id(col("id"), occurrence).alias("row_id"),
        "received_at",
        *EVENT_FIELDS,
        *ITEM_COLUMNS,
    )


def key_collisions(messages: DataFrame) -> DataFrame:
    """Report duplicate item keys within each message and the quantity lost by keeping only the first occurrence."""
    items = explode_items(messages.filter(_HAS_DUPLICATE_KEY))
    key_stats = items.groupBy(
        "message_id", item_key(col("item_id")).alias("item_key")
    ).agg(
        count("*").alias("copies"),
        F.min("item_position").alias("first_position"),
        count_distinct(struct(*ITEM_FIELDS)).alias("versions"),
        integer_sum(when(col("occurrence") > 1, col("quantity"))).alias(
            "lost_quantity"
        ),
    )
    return key_stats.filter(col("copies") > 1)
