"""Audit the contents of queued payloads and the data lost when parsing them against the schema.

Every function deduplicates its input, so each delivery is counted once.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    explode_outer,
    expr,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    posexplode_outer,
    regexp_extract,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType

from itemflow.functions import irregular, items_text, json_objects
from itemflow.operators.decode import decode_text_items, inspect_bodies
from itemflow.operators.deliveries import distinct_payloads
from itemflow.schemas import BODY, EVENT_FIELDS, ITEM_FIELDS, STRING, build_struct

# Nesting levels at which producers can add fields to a body, keyed by parent field name.
_LEVELS = {"": "body", "items": "item", "item_params": "param", "value": "value"}
_LOSSES = build_struct(
    **dict.fromkeys(
        ("dropped_pieces", "overwritten_values", "bracket_balance"), IntegerType()
    )
)
_RAW_ITEMS = "_sent_items"


def decoded_events(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's event fields, the format of its items, and the number of parseable items."""
    inspected = inspect_bodies(distinct_payloads(deliveries, "message_id"))
    return inspected.select(
        "receipt_handle", "message_id", *EVENT_FIELDS, "items_form", "item_count"
    )


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose body or item list cannot be parsed, with the ``reason`` and the raw payload."""
    inspected = inspect_bodies(
        distinct_payloads(deliveries, "message_id", "received_at")
    )
    # Use explode to drop the valid rows. A filter would be pushed down and parse each body twice.
    reason = explode(array_compact(array("problem"))).alias("reason")
    return inspected.select(
        "receipt_handle", "message_id", "received_at", reason, "raw_body"
    )


def items_from_text(deliveries: DataFrame) -> DataFrame:
    """Parse text-encoded item lists into one typed row per item."""
    decoded = decode_text_items(distinct_payloads(deliveries))
    exploded = decoded.select(
        "receipt_handle", posexplode_outer("items").alias("item_position", "item")
    )
    return exploded.filter(isnotnull("item_position")).select(
        "receipt_handle",
        "item_position",
        *(f"item.{name}" for name in ITEM_FIELDS),
        array_size("item.item_params").alias("param_count"),
    )


def text_scalars(deliveries: DataFrame) -> DataFrame:
    """Extract the ``path``, ``kind`` and ``value`` of each non-null scalar in text-encoded items, without a schema."""
    native_expr = items_text.extract_scalars(_RAW_ITEMS)
    schema = ArrayType(build_struct(path=STRING, value=STRING))
    audited = _with_audit_result(
        distinct_payloads(deliveries), native_expr, irregular.read_scalars, schema
    )
    scalars = audited.select("receipt_handle", inline_outer("finding")).filter(
        isnotnull("path")
    )
    return scalars.select(
        "receipt_handle",
        "path",
        items_text.infer_scalar_type(col("value")).alias("kind"),
        "value",
    )


def find_reformatted_numbers(deliveries: DataFrame) -> DataFrame:
    """Find string field values that the parser treats as numbers and reformats, such as ``007`` to ``7``.

    This affects only text-encoded items, so one product can end up with two ids depending on the payload format.
    """
    string_fields = "|".join(
        name for name, data_type in ITEM_FIELDS.items() if data_type == STRING
    )
    numbers = text_scalars(deliveries).filter("kind IN ('whole', 'decimal')")
    formatted = numbers.select(
        "receipt_handle",
        regexp_extract("path", rf"\A\$\[\d+\]\.({string_fields})\z", 1).alias("field"),
        col("value").alias("sent_as"),
        expr(items_text.scalar_text_sql("value")).alias("stored_as"),
    )
    return (
        formatted.filter("field != '' AND sent_as != stored_as")
        .groupBy("field", "sent_as", "stored_as")
        .agg(
            count("*").alias("items"),
            count_distinct("receipt_handle").alias("deliveries"),
        )
    )


def text_losses(deliveries: DataFrame) -> DataFrame:
    """Find deliveries whose text-encoded items have fragments without ``=``, duplicate keys or unbalanced brackets."""
    # Text that matches the expected layout has balanced brackets and no duplicate keys.
    native_expr = struct(
        items_text.count_orphan_fragments(col(_RAW_ITEMS)), lit(0), lit(0)
    ).cast(_LOSSES)
    audited = _with_audit_result(
        distinct_payloads(deliveries, "message_id"),
        native_expr,
        irregular.read_losses,
        _LOSSES,
    )
    no_losses = expr("struct(0, 0, 0)").cast(_LOSSES)
    return audited.select(
        "receipt_handle",
        "message_id",
        inline(array_remove(array("finding"), no_losses)),
    )


def schema_drift(deliveries: DataFrame) -> DataFrame:
    """Report fields that are not in the schema, by nesting level, with their delivery count and first-seen time."""
    unknown_body_fields = array_except(json_object_keys("raw_body"), lit(BODY.names))
    audited = _with_audit_result(
        distinct_payloads(deliveries, "received_at"),
        transform(
            unknown_body_fields,
            lambda name: struct(lit("").alias("parent"), name.alias("field")),
        ),
        partial(irregular.read_unknown_fields, BODY),
        ArrayType(build_struct(parent=STRING, field=STRING)),
        skip_arrays=False,
    )
    level = create_map(*(lit(text) for entry in _LEVELS.items() for text in entry))[
        col("parent")
    ]
    return (
        audited.select("received_at", inline_outer("finding"))
        .filter(isnotnull("field"))
        .groupBy(level.alias("level"), "field")
        .agg(
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def type_mismatches(deliveries: DataFrame) -> DataFrame:
    """For each schema field, count the values nulled by a type mismatch and the deliveries affected."""
    return (
        inspect_bodies(distinct_payloads(deliveries))
        .select("receipt_handle", explode_outer("mismatches").alias("field"))
        .filter(isnotnull("field"))
        .groupBy("field")
        .agg(
            count("*").alias("bad_values"),
            count_distinct("receipt_handle").alias("deliveries"),
        )
    )


def _with_audit_result(
    df: DataFrame,
    native_expr: Column,
    parser: Callable[[str], object],
    return_type: DataType,
    skip_arrays: bool = True,
) -> DataFrame:
    """Add a ``finding`` column using ``native_expr`` where possible, falling back to the Python ``parser``.

    ``native_expr`` handles valid bodies that have no items or whose items text matches the expected layout.
    With ``skip_arrays``, items sent as a JSON array are treated as absent, since they have no text to audit.
    """
    parsed = df.withColumn(
        "_object",
        json_objects.parse_strict_object("raw_body", build_struct(items=STRING)),
    )
    items = col("_object.items")
    # Check for a quote first so that nearly all text-encoded items skip the second parse.
    is_array = (
        lit(skip_arrays)
        & items.contains('"')
        & json_objects.is_array_field("raw_body", "items")
    )
    has_regular_items = isnull(_RAW_ITEMS) | items_text.follows_layout(col(_RAW_ITEMS))
    use_native = json_objects.is_valid_object("_object", "raw_body") & has_regular_items
    fallback = irregular.in_python(
        parser, when(~use_native, col("raw_body")), return_type
    )
    return parsed.withColumn(_RAW_ITEMS, when(~is_array, items)).withColumn(
        "finding", coalesce(fallback, native_expr)
    )
