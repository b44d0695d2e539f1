"""Recover items that the strict parser truncates or drops from malformed payloads.

The strict parser splits on commas and brackets, which unquoted values may contain. This lenient parser uses
field names instead: an item starts at a brace followed by an item field, and a value extends to the next
``, name=``. Truncated values are discarded, because a partial price is worse than a null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    expr,
    format_string,
    from_json,
    get,
    get_json_object,
    isnull,
    regexp_extract,
    split,
    when,
)

from itemflow.functions import items_text, json_objects
from itemflow.functions.items_grammar import (
    NULL_LITERALS,
    NUMBER_PATTERN,
    INTEGER_PATTERN,
)
from itemflow.operators.decode import decode_bodies
from itemflow.operators.deliveries import distinct_payloads
from itemflow.schemas import BIGINT, ITEM, ITEM_FIELDS, STRING, build_struct

_FIELD_NAME = f"(?:{'|'.join(ITEM.names)})"
# An opening brace followed by an item field, in either the items text format or JSON.
_ITEM_START = rf'\{{\s*+(?={_FIELD_NAME}\s*+=|"{_FIELD_NAME}"\s*+:)'
# The item_params value, complete or truncated. Its nested keys would be mistaken for item fields.
_PARAM_LIST = r"(?s)(?<=item_params)\s*+=\s*+\[(?:[^\]]*+\]|.*)"
# A comma before the next key, or the item's closing brace.
_PAIR_END = r",\s*+(?=\w++\s*+=)|\}(?:[\s,\]]|null)*+\z"
_JSON_CHARACTERS = r'(?:[^"\\]++|\\[^u]|\\u\p{XDigit}{4})*+'
# The leading scalar members of a JSON object that are guaranteed to be complete.
_COMPLETE_JSON_PAIRS = (
    rf'\A(?:\s*+,?\s*+"\w++"\s*+:\s*+(?:"{_JSON_CHARACTERS}"|[\w.+-]++(?=\s*+[,}}])))*+'
)
_GROUPED_DIGITS = r"[+-]?\d{1,3}(?:,\d{3})++(?:\.\d++)?"


def repaired_items(deliveries: DataFrame) -> DataFrame:
    """Return one row, with all item fields, for each item where repair recovers more than the strict parser.

    ``damage`` is ``cut_off``, ``json_in_text``, ``unbalanced_brackets``, ``not_a_list`` or ``stray_comma``.
    ``item_recovered`` is true if the strict parser dropped the item entirely, and ``restored_fields`` lists the
    fields it missed or truncated. ``item_no`` is the zero-based index among the delivery's non-empty items.
    """
    item_lists_df = decode_bodies(_repair_candidates(deliveries)).select(
        "receipt_handle",
        "message_id",
        "follows_layout",
        _classify_damage().alias("damage"),
        F.filter(split("source", _ITEM_START), lambda _, index: index > 0).alias(
            "pieces"
        ),
        expr(
            f"filter(body.items, item -> item != from_json('{{}}', '{ITEM.simpleString()}')) AS exact_items"
        ),
    )
    segments_df = item_lists_df.selectExpr(
        "*", "posexplode_outer(pieces) AS (item_no, piece)"
    )
    segments_df = segments_df.filter(
        ~col("follows_layout") | items_text.may_have_orphan_fragments(col("piece"))
    )
    items_df = _with_fields(
        segments_df.withColumn("exact", get("exact_items", "item_no"))
    )

    restored_sql = ", ".join(
        f"IF({name} IS NULL OR {name} <=> exact.{name}, NULL, '{name}')"
        for name in ITEM_FIELDS
    )
    # Use explode to drop items with no restored fields. A filter would be pushed down and parse them twice.
    return items_df.selectExpr(
        "receipt_handle",
        "message_id",
        "item_no",
        "damage",
        "exact IS NULL AS item_recovered",
        f"explode(filter(array(concat_ws(',', {restored_sql})), names -> names != '')) AS restored_fields",
        *ITEM_FIELDS,
    )


def _repair_candidates(deliveries: DataFrame) -> DataFrame:
    """Select deliveries that may lose data in parsing, with their possibly truncated item list as ``source``."""
    raw_items = col("_object.items")
    is_lossy = ~col("follows_layout") | items_text.may_have_orphan_fragments(raw_items)
    lossy_text = when(
        is_lossy & ~json_objects.is_array_field("raw_body", "items"), raw_items
    )

    escaped_text = regexp_extract(
        "raw_body", rf'"items"\s*+:\s*+"({_JSON_CHARACTERS})', 1
    )
    partial_text = get_json_object(format_string('["%s"]', escaped_text), "$[0]")
    partial_array = regexp_extract("raw_body", r'(?s)"items"\s*+:\s*+(\[.*)', 1)
    source = when(col("body_is_cut"), concat(partial_text, partial_array)).otherwise(
        lossy_text
    )
    return (
        distinct_payloads(deliveries, "message_id")
        .withColumn(
            "_object", json_objects.read(col("raw_body"), build_struct(items=STRING))
        )
        .withColumn("body_is_cut", ~json_objects.has_no_error("_object"))
        .withColumn(
            "follows_layout", ~col("body_is_cut") & items_text.follows_layout(raw_items)
        )
        .withColumn("source", explode(array_compact(array(source))))
        .drop("_object")
    )


def _classify_damage() -> Column:
    source = col("source")
    is_truncated = source.rlike(r"\A\s*+\[") & ~source.rlike(r"\]\s*+\z")
    return (
        when(col("body_is_cut"), "cut_off")
        .when(col("follows_layout"), "stray_comma")
        .when(is_truncated, "cut_off")
        .when(source.rlike(r'\A[\s\[]*+\{\s*+"'), "json_in_text")
        .when(items_text.bracket_balance(source) != 0, "unbalanced_brackets")
        .when(isnull("body.items"), "not_a_list")
        .otherwise("stray_comma")
    )


def _with_fields(items_df: DataFrame) -> DataFrame:
    """Add the item fields parsed from ``piece``, which holds one item's text or JSON after its opening brace."""
    complete_json = format_string(
        "{%s}", regexp_extract("piece", _COMPLETE_JSON_PAIRS, 0)
    )
    parsed_json = from_json(
        when(col("piece").startswith('"'), complete_json), build_struct(**ITEM_FIELDS)
    )

    # The last split element is empty or a truncated pair, so drop it. Reverse so lookups find a key's last occurrence.
    split_sql = f"split(regexp_replace(piece, r'{_PARAM_LIST}', '='), r'{_PAIR_END}')"
    pairs_sql = f"filter(reverse({split_sql}), (pair, n) -> n > 0)"
    pair_lookup_sql = "get(_pairs, int(array_position(_names, name)) - 1)"
    raw_value_sql = (
        rf"regexp_replace({pair_lookup_sql}, r'\A[^=]*+=\s*+|(?<![\s,])[\s,]++\z', '')"
    )
    raw_values_sql = f"transform(IF(size(_names) > 0, array{tuple(ITEM_FIELDS)}, NULL), name -> {raw_value_sql})"
    normalized_value_sql = (
        f"IF(word IN {NULL_LITERALS}, NULL, {items_text.scalar_text_sql('word')})"
    )
    field_exprs = (
        f"IF(_json IS NULL, {_cast_field_sql(f'_words[{index}]', name)}, _json.{name}) AS {name}"
        for index, name in enumerate(ITEM_FIELDS)
    )
    return (
        items_df.withColumns({"_json": parsed_json, "_pairs": expr(pairs_sql)})
        .selectExpr(
            "*",
            "transform(_pairs, pair -> rtrim(substring_index(pair, '=', 1))) AS _names",
        )
        .selectExpr(
            "*",
            f"transform({raw_values_sql}, word -> {normalized_value_sql}) AS _words",
        )
        .selectExpr("*", *field_exprs)
    )


def _cast_field_sql(value_sql: str, field: str) -> str:
    """Build SQL that casts a value as the typed parser does, but also accepts commas as thousands separators."""
    data_type = ITEM_FIELDS[field]
    if data_type == STRING:
        return value_sql
    pattern = INTEGER_PATTERN if data_type == BIGINT else NUMBER_PATTERN
    is_number_sql = rf"{value_sql} RLIKE r'\A(?:{pattern}|{_GROUPED_DIGITS})\z'"
    return f"IF({is_number_sql}, try_cast(replace({value_sql}, ',') AS {data_type.simpleString()}), NULL)"
