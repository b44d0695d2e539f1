"""Test report queries on small edge-case datasets against hand-calculated expected results."""

import math
from datetime import date

import pytest
from itemflow.functions.times import DAY, HOUR, MINUTE
from itemflow.plans import behaviour, dashboard, quality, streams
from tests import odd_shop
from tests.building import item, make_message
from tests.by_hand import row_id
from tests.comparing import assert_same_rows

EPOCH_DATE = date(1970, 1, 1)
NOON = "2026-01-01T12:00:00+00:00"


def row(
    event: str | None,
    ts: int | None = 0,
    user: str | None = "u",
    product: str | None = "p",
    **columns
) -> dict:
    return {
        "event_name": event,
        "event_timestamp": ts,
        "user_id": user,
        "item_id": product,
        **columns,
    }


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that checks a query's output on item rows. ``id`` and ``message_id`` default to the row index."""

    def assert_query_result(
        query, rows: list[dict], expected: list[tuple], **tables: list[dict]
    ) -> None:
        flat_rows = [
            {"id": str(i), "message_id": str(i), "received_at": NOON} | record
            for i, record in enumerate(rows)
        ]
        assert_same_rows(
            query(
                spark, odd_shop.write_tables(tmp_path, items_flat=flat_rows, **tables)
            ),
            expected,
        )

    return assert_query_result


def test_daily_summary_deduplicates_events_and_splits_days_at_midnight(check):
    rows = [
        row("view", DAY - 1, message_id="m"),
        row("view", 0, product=None, message_id="m"),
        row("view", DAY, None),
    ]
    expected = [
        (EPOCH_DATE, None, "view", 2, 1, 1, 1),
        (date(1970, 1, 2), None, "view", 1, 1, 1, 0),
    ]
    check(dashboard.daily_event_summary, rows, expected)


def test_daily_revenue_includes_negative_amounts_and_ignores_nan(check):
    rows = [
        row(
            "purchase", message_id="m", quantity=2, item_revenue_in_usd=10.0, coupon=""
        ),
        row("purchase", message_id="m", quantity=-1, item_revenue_in_usd=-4.0),
        row("purchase", item_revenue_in_usd=math.nan),
        row("refund", None, item_refund_in_usd=3.0),
        row("Purchase", item_revenue_in_usd=99.0),
    ]
    expected = [
        (EPOCH_DATE, None, 2, 1, 1, 6.0, 0.0, 3.0),
        (None, None, 0, 0, 0, 0.0, 3.0, None),
    ]
    check(dashboard.daily_revenue, rows, expected)


def test_rollup_depth_distinguishes_null_category_from_subtotal(check):
    rows = [
        row("purchase", message_id="m", quantity=1, item_category="A"),
        row("purchase", message_id="m", quantity=2),
    ]
    groups = [
        (0, None, 3),
        *(
            (depth, name, units)
            for depth in range(1, 6)
            for name, units in [("A", 1), (None, 2)]
        ),
    ]
    expected = [
        (depth, name, None, None, None, None, 1, units, 0.0)
        for depth, name, units in groups
    ]
    check(dashboard.category_revenue_rollup, rows, expected)


def test_top_ten_items_break_ties_by_item_id(check):
    rows = [
        row("purchase", product=item_id, quantity=1 + (item_id == "z"))
        for item_id in "abcdefghijz"
    ]
    expected = [
        (None, rank, item_id, 1 + (item_id == "z"), 0.0, 1)
        for rank, item_id in enumerate("zabcdefghi", 1)
    ]
    check(dashboard.top_items_per_category, rows, expected)


def test_list_positions_must_contain_only_digits(check):
    events = [
        ("view_item_list", "01"),
        ("select_item", "1"),
        ("select_item", "1"),
        ("select_item", "1 "),
    ]
    rows = [
        row(event, item_list_name="L", item_list_index=index) for event, index in events
    ] + [row("select_item")]
    check(
        dashboard.list_position_click_through,
        rows,
        [("L", 1, 1, 2, 2.0), ("L", None, 0, 1, None)],
    )


def test_installment_plan_requires_valid_numeric_count_and_amount(check):
    plans = [("3", "4.0", 10.0), ("0", "4", 5.0), ("3", "4.", 2.0), ("3", "4", 0.0)]
    rows = [
        row("purchase", number_of_installments=n, installment_price=amt, price=price)
        for n, amt, price in plans
    ]
    check(
        dashboard.installment_plan_summary,
        rows,
        [(None, 3, 1, 10.0, 12.0, 1.2), (None, None, 2, 7.0, None, None)],
    )


def test_unknown_stock_flags_are_ignored_and_error_ties_break_alphabetically(check):
    flags_and_errors = [("0", "b"), ("true", "a"), ("TRUE", None), (None, None)]
    rows = [
        row("view", in_stock=flag, error_value=err) for flag, err in flags_and_errors
    ] + [row("view", product=None)]
    check(
        dashboard.stock_and_error_rates, rows, [(EPOCH_DATE, None, 4, 2, 0.5, 0.5, "a")]
    )


def test_catalog_uses_latest_valid_value_per_attribute(check):
    rows = [
        row("view", 5, item_name="earlier id", price=2.0),
        row("view", 5, item_name="later id", item_brand="(not set)", price=math.inf),
        row("view", None, item_name="no time", item_brand="B"),
    ]
    check(
        dashboard.item_catalog_latest,
        rows,
        [("p", "later id", "B", None, None, 2.0, 5, 5, 3)],
    )


def test_reverting_to_previous_price_starts_new_period(check):
    rows = [
        row("view", ts, price=price)
        for ts, price in [(1, 5.0), (2, 0.0), (3, 5.0), (4, 6.0), (4, 5.0)]
    ]
    expected = [
        ("p", 1, 5.0, 1, 4, 2),
        ("p", 2, 6.0, 4, 4, 1),
        ("p", 3, 5.0, 4, None, 1),
    ]
    check(dashboard.item_price_history, rows, expected)


def test_gap_of_exactly_thirty_minutes_does_not_split_session(check):
    gap = 30 * MINUTE
    rows = [
        row(None),
        row("view"),
        row("purchase", gap, item_revenue_in_usd=2.0),
        row("view", 2 * gap + 1),
    ]
    expected = [
        ("u", 1, 0, gap, None, "purchase", 3, 2.0),
        ("u", 2, 2 * gap + 1, 2 * gap + 1, "view", "view", 1, 0.0),
    ]
    check(behaviour.user_sessions, [*rows, row("view", user=None)], expected)


def test_funnel_steps_require_non_decreasing_timestamps(check):
    simultaneous = [
        row(step, 7)
        for step in ("purchase", "begin_checkout", "add_to_cart", "view_item")
    ]
    misordered = [
        row("add_to_cart", 1, "v"),
        row("view_item", 2, "v"),
        row("purchase", 3, "v"),
    ]
    check(
        behaviour.purchase_funnel,
        [*simultaneous, *misordered, row("purchase", product="q")],
        [("p", 2, 1, 1, 1)],
    )


def test_refund_matches_latest_purchase_at_or_before_refund_time(check):
    purchases = [
        row("purchase", 5, quantity=9),
        row("purchase", 5, quantity=1),
        row("purchase", 5, None),
    ]
    refunds = [
        row("refund", 4),
        row("refund", 5, quantity=1),
        row("refund", 8, quantity=1),
        row("refund", 8, None),
    ]
    expected = [
        ("3", *[None] * 4),
        ("4", "1", 0, 2, True),
        ("5", "1", 3, 2, True),
        ("6", *[None] * 4),
    ]
    check(behaviour.refund_matching, purchases + refunds, expected)


def test_retention_weeks_start_on_monday(check):
    sunday, monday = 3 * DAY, 4 * DAY
    rows = [
        row("view", sunday),
        row("view", monday),
        row("view", monday),
        row("view", sunday, "v"),
    ]
    check(
        behaviour.weekly_retention,
        rows,
        [(date(1969, 12, 29), 0, 2, 2, 1.0), (date(1969, 12, 29), 1, 1, 2, 0.5)],
    )


def test_active_user_windows_span_exactly_7_and_28_days(check):
    rows = [row("view"), *(row("view", day * DAY, "v") for day in (6, 7, 27, 28))]
    by_day = {
        1: (1, 1, 1, 1),
        7: (1, 1, 2, 2),
        8: (0, 1, 1, 2),
        28: (0, 1, 1, 2),
        29: (0, 1, 1, 1),
    }
    check(
        behaviour.rolling_active_users,
        rows,
        [(date(1970, 1, day), *counts) for day, counts in by_day.items()],
    )


def test_reconciliation_detects_missing_and_orphaned_rows(check):
    raw = [
        make_message("m", "3", item("a"), item("a"), item("b")),
        make_message("new", "1"),
    ]
    rows = [
        row("view", id=row_id("m", item_id), message_id="m") for item_id in "ac"
    ] + [row("view", message_id="old")]
    expected = [
        ("m", "flat_behind", 2, 2, 1, 1),
        ("new", "raw_only", 1, 0, 1, 0),
        ("old", "flat_only", 0, 1, 0, 1),
    ]
    check(quality.raw_flat_reconcile, rows, expected, raw_messages=raw)


def test_validation_reports_multiple_violations_per_row(check):
    valid_row_id = row_id("ok", "p")
    negative_row_id = row_id("m", "p")
    rows = [
        row("view", id=valid_row_id, message_id="ok", price=math.nan),
        row("view", id=negative_row_id, message_id="m", quantity=-1),
        row(
            None,
            None,
            None,
            id="bad",
            message_id="m",
            received_at="2025-02-30T00:00:00Z",
        ),
    ]
    errors = [
        ("bad", rule, "m")
        for rule in (
            "wrong_id",
            "mixed_copies",
            "event_conflict",
            "empty_event",
            "bad_time",
        )
    ]
    expected = [
        (negative_row_id, "event_conflict", "m"),
        (negative_row_id, "negative_amount", "m"),
        *errors,
    ]
    check(quality.flat_table_validation, rows, expected)


def test_purchase_matches_cart_add_within_one_hour_inclusive(check):
    purchases = [row("purchase", ts) for ts in (9, 10, HOUR + 10, HOUR + 11)]
    rows = [
        row("add_to_cart", 10),
        *purchases,
        row("add_to_cart", 10, None),
        row("purchase", 10, None),
    ]
    check(
        streams.stream_cart_to_purchase,
        rows,
        [("0", "2", "u", "p", 0), ("0", "3", "u", "p", HOUR)],
    )
