"""Naive pure-Python reference implementations used to verify the library's results."""

import hashlib
import json
import math
import re
from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType, DataType, StructType

from itemflow.plans.inputs import table_path
from itemflow.schemas import (
    BIGINT,
    BODY,
    DOUBLE,
    EVENT_FIELDS,
    FIXED_COLUMNS,
    ITEM_FIELDS,
    STRING,
)

NOT_JSON = object()


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def pieces(container: str) -> list[str]:
    """Split a list or object literal on top-level commas and trim each element."""
    content = container[1:-1]
    depths = accumulate((char in "([{") - (char in ")]}") for char in content)
    comma_positions = [
        index
        for index, depth in enumerate(depths)
        if depth == 0 and content[index] == ","
    ]
    elements = [
        content[left + 1 : right].strip()
        for left, right in pairwise([-1, *comma_positions, len(content)])
    ]
    return elements if elements[-1] else elements[:-1]


def classify_text(text: str) -> str:
    """Infer the value type of a trimmed items string."""
    patterns = {
        "list": r"\[.*\]",
        "object": r"\{.*\}",
        "null": r"|null|\(not set\)",
        "boolean": "true|false",
        "whole": r"[+-]?\d+",
        "decimal": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity",
    }
    return next(
        (
            kind
            for kind, regex in patterns.items()
            if re.fullmatch(regex, text, re.DOTALL | re.ASCII)
        ),
        "text",
    )


def parse_pairs(container: str) -> list[tuple[str, ...]]:
    return [
        tuple(part.strip() for part in entry.split("=", 1))
        for entry in pieces(container)
        if "=" in entry
    ]


def parse_value(text: str) -> object:
    """Parse a trimmed items string into Python values."""
    parsers = {
        "list": lambda _: [parse_value(element) for element in pieces(text)],
        "object": lambda _: {
            key: parse_value(value) for key, value in parse_pairs(text)
        },
        "null": lambda _: None,
        "boolean": json.loads,
        "whole": int,
        "decimal": float,
        "text": str,
    }
    return parsers[classify_text(text)](text)


def iter_scalars(text: str, path: str = "$") -> Iterator[tuple[str, str, str]]:
    """Yield the path, type and raw text of each non-null scalar."""
    kind = classify_text(text)
    if kind == "list":
        for index, element in enumerate(pieces(text)):
            yield from iter_scalars(element, f"{path}[{index}]")
    elif kind == "object":
        for key, value in dict(parse_pairs(text)).items():
            yield from iter_scalars(value, f"{path}.{key}")
    elif kind != "null":
        yield path, kind, text


def iter_objects(text: str) -> Iterator[str]:
    """Yield every object in a trimmed items string, including those in values overwritten by duplicate keys."""
    if classify_text(text) == "list":
        for element in pieces(text):
            yield from iter_objects(element)
    elif classify_text(text) == "object":
        yield text
        for _, value in parse_pairs(text):
            yield from iter_objects(value)


def count_parse_losses(text: str) -> tuple[int, int, int]:
    """Return the dropped entry count, overwritten value count and bracket balance."""
    objects = list(iter_objects(text.strip()))
    return (
        sum(
            entry != "" and "=" not in entry for obj in objects for entry in pieces(obj)
        ),
        sum(len(parse_pairs(obj)) - len(dict(parse_pairs(obj))) for obj in objects),
        sum(map(text.count, "([{")) - sum(map(text.count, ")]}")),
    )


def read_json(text: str) -> object:
    """Parse JSON or return ``NOT_JSON``. Unpaired surrogates, which UTF-8 cannot encode, become question marks."""
    try:
        return json.loads(
            json.dumps(json.loads(text), ensure_ascii=False).encode(errors="replace")
        )
    except ValueError:
        return NOT_JSON


def extract_raw_items(raw_body: str) -> object:
    document = read_json(raw_body)
    return document.get("items") if isinstance(document, dict) else None


def parse_untyped_body(raw_body: str) -> dict:
    """Parse the body and its items string. Return an empty dict if the body is not a JSON object."""
    document = read_json(raw_body)
    items = extract_raw_items(raw_body)
    if not isinstance(document, dict):
        return {}
    return (
        document | {"items": parse_value(items.strip())}
        if isinstance(items, str)
        else document
    )


def double_text(value: float) -> str:
    if value == 0 or 1e-3 <= abs(value) < 1e7 or not math.isfinite(value):
        return json.dumps(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def compact_json(value: object, skip_nulls: bool = False) -> str:
    if isinstance(value, dict):
        members = (
            (key, child)
            for key, child in value.items()
            if child is not None or not skip_nulls
        )
        return (
            "{"
            + ",".join(
                f"{compact_json(key)}:{compact_json(child, skip_nulls)}"
                for key, child in members
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(compact_json(child, skip_nulls) for child in value) + "]"
    if isinstance(value, float):
        return double_text(value) if math.isfinite(value) else f'"{double_text(value)}"'
    text = json.dumps(value, ensure_ascii=False)
    return re.sub(
        r"\\(?:u(\w{4})|.)",
        lambda match: rf"\u{match[1].upper()}" if match[1] else match[0],
        text,
    )


def cast_value(value: object, data_type: DataType) -> object:
    """Cast the value to ``data_type``, returning None if it is incompatible."""
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: cast_value(value.get(field.name), field.dataType)
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        is_valid = all(isinstance(element, dict | None) for element in value)
        return (
            [cast_value(element, data_type.elementType) for element in value]
            if is_valid
            else None
        )
    if data_type == STRING and value is not None:
        return {str: str, float: double_text}.get(type(value), compact_json)(value)
    if data_type == DOUBLE and type(value) in (int, float):
        return float(value)
    return (
        value
        if data_type == BIGINT and type(value) is int and -(2**63) <= value < 2**63
        else None
    )


def mismatches(value: object, data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the dotted path of each non-null value that becomes null when cast to its schema type."""
    if value is not None and cast_value(value, data_type) is None:
        yield path.removeprefix(".")
    elif value and isinstance(data_type, StructType):
        for field in data_type:
            yield from mismatches(
                value.get(field.name), field.dataType, f"{path}.{field.name}"
            )
    elif value and isinstance(data_type, ArrayType):
        for element in value:
            yield from mismatches(element, data_type.elementType, path)


def unknown_fields(
    value: object, data_type: DataType, level: str = "body"
) -> Iterator[tuple[str, str]]:
    """Yield the nesting level and name of each field that is not in the schema."""
    if isinstance(data_type, StructType) and isinstance(value, dict):
        for name, child in value.items():
            if name in data_type.names:
                child_level = {"items": "item", "item_params": "param"}.get(name, name)
                yield from unknown_fields(child, data_type[name].dataType, child_level)
            else:
                yield level, name
    elif isinstance(data_type, ArrayType) and isinstance(value, list):
        for element in value:
            yield from unknown_fields(element, data_type.elementType, level)


def decode_delivery_rows(deliveries: Iterable[dict]) -> list[dict]:
    """Add a typed ``body`` to each delivery and sort by the tie-breaker, ``receipt_handle``."""
    sorted_rows = sorted(deliveries, key=lambda row: row["receipt_handle"])
    return [
        row | {"body": cast_value(parse_untyped_body(row["raw_body"]), BODY)}
        for row in sorted_rows
    ]


def latest(rows: Iterable[dict], key: str) -> list[dict]:
    """Return the latest row per key by ``received_at``, keeping the last input row on ties."""
    sorted_rows = sorted(
        rows, key=lambda row: (row["received_at"] is not None, row["received_at"] or "")
    )
    return list({row[key]: row for row in sorted_rows}.values())


def record_to_tuple(record: dict) -> tuple:
    """Convert a raw table row to a tuple, with event fields flattened and items serialised as JSON."""
    body = record["body"] or {}
    items = (
        None
        if body.get("items") is None
        else compact_json(body["items"], skip_nulls=True)
    )
    return (
        record["message_id"],
        record["received_at"],
        *map(body.get, EVENT_FIELDS),
        items,
    )


def row_id(message_id: str, item_id: str | None) -> str:
    return hashlib.sha256(
        f"{message_id}::{'__no_item__' if item_id is None else item_id}".encode()
    ).hexdigest()


def flatten_records(records: Iterable[dict]) -> Iterator[dict]:
    """Flatten each record into item rows, with their parameter values in ``params``."""
    for record in records:
        body, rows_by_id = record["body"] or {}, {}
        for item in (element or {} for element in body.get("items") or [None]):
            key = row_id(record["message_id"], item.get("item_id"))
            fields = {name: item.get(name) for name in ITEM_FIELDS} | {
                name: body.get(name) for name in EVENT_FIELDS
            }
            row = rows_by_id.setdefault(
                key, record | fields | {"id": key, "params": {}}
            )
            for param in filter(None, item.get("item_params") or []):
                variants = [
                    variant
                    for variant in (param["value"] or {}).values()
                    if variant is not None
                ]
                if param["key"] is not None and variants:
                    row["params"].setdefault(
                        param["key"], cast_value(variants[0], STRING)
                    )
        yield from rows_by_id.values()


def stored_item_rows(data_dir: str, table: str) -> list[dict]:
    """Read an item table into the row format produced by ``flatten_records``."""
    return [
        row
        | {
            "params": {
                name: cell
                for name, cell in row.items()
                if name not in FIXED_COLUMNS and cell is not None
            }
        }
        for row in read_rows(data_dir, table)
    ]


def item_row_to_tuple(row: dict) -> tuple:
    return *(row[name] for name in FIXED_COLUMNS), sorted(
        f"{key}={cell}" for key, cell in row["params"].items()
    )
