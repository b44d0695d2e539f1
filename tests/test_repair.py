"""Test that deliberately corrupted items are restored to their original values. All payloads here are synthetic."""

import json

import pytest

from itemflow.operators.repair import repaired_items
from itemflow.plans import payloads
from itemflow.schemas import DELIVERY, ITEM_FIELDS
from tests.comparing import sql_rows
from tests.odd_shop import as_items_text

ITEM_PARAMS = {
    "item_params": [{"key": "price", "value": {"string_value": None, "int_value": 1}}]
}
SHIRT_ITEM = {"item_id": "A1", "item_name": "Shirt", "price": 19.5, "quantity": 2}
LAMP_ITEM = {
    "item_id": "B2",
    "item_name": "Lamp (tall, red)",
    "price": 1250.0,
    "coupon": "SAVE5",
}


def body(items: object) -> str:
    return json.dumps({"user_id": "u1", "items": items})


def run_repair(spark, *bodies: str) -> list[list]:
    """Return the repaired rows for each body, in item order. Every delivery is duplicated in the input."""
    deliveries = [
        ("m", "t", raw_body, str(index), 0) for index, raw_body in enumerate(bodies)
    ]
    rows_by_body = [[] for _ in bodies]
    for row in (
        repaired_items(spark.createDataFrame(deliveries * 2, DELIVERY))
        .orderBy("item_no")
        .collect()
    ):
        rows_by_body[int(row.receipt_handle)].append(row)
    return rows_by_body


def fields(row) -> dict:
    return {name: row[name] for name in ITEM_FIELDS if row[name] is not None}


def test_restores_values_truncated_at_comma(spark):
    original_item = SHIRT_ITEM | {"item_name": "Shirt, 2 pack", "price": "1,299.99"}
    ((row,),) = run_repair(
        spark,
        body(
            as_items_text(
                [LAMP_ITEM | ITEM_PARAMS, None, {}, original_item | ITEM_PARAMS]
            )
        ),
    )
    assert fields(row) == original_item | {"price": 1299.99}
    assert row[2:6] == (1, "stray_comma", False, "item_name,price")


@pytest.mark.parametrize(
    ("damage", "items", "render"),
    [
        (
            "unbalanced_brackets",
            [SHIRT_ITEM | {"coupon": "THANKS :)"}, LAMP_ITEM],
            as_items_text,
        ),
        (
            "unbalanced_brackets",
            [SHIRT_ITEM | {"item_name": "Shirt (open"}, LAMP_ITEM],
            as_items_text,
        ),
        ("json_in_text", [SHIRT_ITEM, LAMP_ITEM], json.dumps),
        ("not_a_list", [SHIRT_ITEM], lambda items: as_items_text(items[0])),
        ("cut_off", [SHIRT_ITEM, LAMP_ITEM], lambda items: as_items_text(items)[:-20]),
    ],
)
def test_recovers_dropped_items(spark, damage, items, render):
    (rows,) = run_repair(spark, body(render([item | ITEM_PARAMS for item in items])))
    assert [fields(row) for row in rows] == items
    assert {row.damage for row in rows} == {damage}
    assert rows[-1].item_recovered


@pytest.mark.parametrize("render", [as_items_text, list])
def test_truncated_body_recovery_is_correct_and_monotonic(spark, render):
    full_body = body(render([SHIRT_ITEM | ITEM_PARAMS, LAMP_ITEM | ITEM_PARAMS]))
    field_counts = []
    for rows in run_repair(
        spark, *(full_body[:length] for length in range(len(full_body)))
    ):
        assert all(
            fields(row).items() <= [SHIRT_ITEM, LAMP_ITEM][row.item_no].items()
            for row in rows
        )
        field_counts.append(sum(len(fields(row)) for row in rows))
    assert field_counts == sorted(field_counts) and field_counts[-1] == len(
        SHIRT_ITEM
    ) + len(LAMP_ITEM)


def test_valid_and_unrecoverable_payloads_return_no_rows(spark):
    padded = "[ {item_id = 007 ,colour=red, item_name=1.50, quantity=2.0, } ]"
    valid_bodies = [
        body(as_items_text([SHIRT_ITEM | ITEM_PARAMS, LAMP_ITEM])),
        body([SHIRT_ITEM]),
        body(padded),
        body("[]"),
        body(None),
    ]
    assert not any(run_repair(spark, *valid_bodies, body("unavailable"), "timeout", ""))


def test_recovered_names_match_item_table(spark, sample_dir):
    names_sql = "SELECT item_id, list(DISTINCT lower(trim(item_name))) FROM items_flat GROUP BY 1 HAVING count(*) > 5"
    known_names = dict(sql_rows(names_sql, sample_dir))
    restored = (
        payloads.repair_items_text(spark, sample_dir)
        .filter("restored_fields LIKE '%item_name%'")
        .collect()
    )
    matches = [
        row.item_name.lower() in known_names[row.item_id]
        for row in restored
        if row.item_id and row.item_id in known_names
    ]
    assert len(matches) > 50 and sum(matches) >= 0.95 * len(matches)


def test_each_item_is_reported_once(spark, data_dir):
    keys = (
        payloads.repair_items_text(spark, data_dir)
        .select("receipt_handle", "item_no")
        .collect()
    )
    assert len(keys) == len(set(keys))
