"""Test the payload queries against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

import pytest

from itemflow.plans import inputs, payloads
from itemflow.schemas import BODY, EVENT_FIELDS, ITEM_FIELDS, STRING
from tests import by_hand, odd_shop
from tests.comparing import assert_same_rows, run_concurrently


@pytest.fixture(scope="module")
def mangled_dir(tmp_path_factory) -> str:
    return odd_shop.write_tables(
        tmp_path_factory.mktemp("mangled"),
        queue_messages=odd_shop.fuzz_deliveries(10_000),
    )


@pytest.fixture(params=["sample", "odd", "empty", "mangled"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def rows_of(spark, data_dir):
    queries = [
        payloads.decode_message_bodies,
        payloads.quarantine_bad_bodies,
        payloads.parse_items_text,
        payloads.decode_items_text,
        payloads.items_text_respelt_numbers,
        payloads.items_text_loss_audit,
        payloads.body_schema_drift,
        payloads.body_type_mismatches,
    ]
    return lambda query: run_concurrently(spark, data_dir, queries)(query).rows


@pytest.fixture
def deliveries(data_dir) -> list[dict]:
    """Return the decoded deliveries, deduplicated by receipt handle."""
    rows = {
        row["receipt_handle"]: row for row in by_hand.read_rows(data_dir, inputs.QUEUE)
    }
    return [
        row | {"sent": by_hand.extract_raw_items(row["raw_body"])}
        for row in by_hand.decode_delivery_rows(rows.values())
    ]


@pytest.fixture
def with_text(deliveries) -> list[dict]:
    return [row for row in deliveries if isinstance(row["sent"], str)]


def size(elements: list | None) -> int | None:
    return None if elements is None else len(elements)


def test_decodes_message_bodies(rows_of, deliveries):
    format_by_type = {str: "text", list: "array", type(None): "none"}
    expected = [
        (
            row["receipt_handle"],
            row["message_id"],
            *(row["body"][name] for name in EVENT_FIELDS),
            format_by_type.get(type(row["sent"]), "other"),
            size(row["body"]["items"]),
        )
        for row in deliveries
    ]
    assert_same_rows(rows_of(payloads.decode_message_bodies), expected)


def test_quarantines_malformed_bodies(rows_of, deliveries):
    def get_quarantine_reason(raw_body: str) -> str | None:
        document = by_hand.read_json(raw_body)
        if not isinstance(document, dict):
            return "not_json" if document is by_hand.NOT_JSON else "not_object"
        return (
            "bad_items"
            if "items" in by_hand.mismatches(by_hand.parse_untyped_body(raw_body), BODY)
            else None
        )

    expected = [
        (
            row["receipt_handle"],
            row["message_id"],
            row["received_at"],
            reason,
            row["raw_body"],
        )
        for row in deliveries
        if (reason := get_quarantine_reason(row["raw_body"]))
    ]
    assert_same_rows(rows_of(payloads.quarantine_bad_bodies), expected)


def test_extracts_all_scalars_from_items_text(rows_of, with_text):
    expected = [
        (row["receipt_handle"], *scalar)
        for row in with_text
        for scalar in by_hand.iter_scalars(row["sent"].strip())
    ]
    assert_same_rows(rows_of(payloads.parse_items_text), expected)


def test_decodes_items_text_to_typed_rows(rows_of, with_text):
    expected = [
        (
            row["receipt_handle"],
            position,
            *map(item.get, ITEM_FIELDS),
            size(item.get("item_params")),
        )
        for row in with_text
        for position, item in enumerate(
            element or {} for element in row["body"]["items"] or []
        )
    ]
    assert_same_rows(rows_of(payloads.decode_items_text), expected)


def test_reports_reformatted_numbers(rows_of, with_text):
    handles_by_change = defaultdict(list)
    for row in with_text:
        for path, _, raw_value in by_hand.iter_scalars(row["sent"].strip()):
            field = re.sub(r"^\$\[\d+\]\.", "", path)
            stored_value = by_hand.cast_value(by_hand.parse_value(raw_value), STRING)
            if ITEM_FIELDS.get(field) == STRING and stored_value != raw_value:
                handles_by_change[field, raw_value, stored_value].append(
                    row["receipt_handle"]
                )
    expected = [
        (*change, len(handles), len(set(handles)))
        for change, handles in handles_by_change.items()
    ]
    assert_same_rows(rows_of(payloads.items_text_respelt_numbers), expected)


def test_counts_parse_losses(rows_of, with_text):
    loss_counts = [
        (
            row["receipt_handle"],
            row["message_id"],
            *by_hand.count_parse_losses(row["sent"]),
        )
        for row in with_text
    ]
    assert_same_rows(
        rows_of(payloads.items_text_loss_audit),
        [row for row in loss_counts if any(row[2:])],
    )


def test_schema_drift_reports_unknown_fields(rows_of, deliveries):
    times_by_field = defaultdict(list)
    for row in deliveries:
        for field in set(
            by_hand.unknown_fields(by_hand.parse_untyped_body(row["raw_body"]), BODY)
        ):
            times_by_field[field].append(row["received_at"])
    expected = [
        (*field, len(times), min(times)) for field, times in times_by_field.items()
    ]
    assert_same_rows(rows_of(payloads.body_schema_drift), expected)


def test_counts_type_mismatches(rows_of, deliveries):
    mismatches = [
        Counter(by_hand.mismatches(by_hand.parse_untyped_body(row["raw_body"]), BODY))
        for row in deliveries
    ]
    expected = [
        (field, total, sum(field in counts for counts in mismatches))
        for field, total in sum(mismatches, Counter()).items()
    ]
    assert_same_rows(rows_of(payloads.body_type_mismatches), expected)
