"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from itemflow.analytics import sketches
from itemflow.plans import estimates
from itemflow.plans.sql_terms import day_sql
from itemflow.sources.tables import Table
from tests.comparing import sql_rows


@pytest.fixture(params=["large_sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_user_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH visits AS (SELECT user_id, {day_sql()} AS day FROM items_flat WHERE user_id || day IS NOT NULL)
        SELECT period, CASE period WHEN 'day' THEN day WHEN 'week' THEN date_trunc('week', day)::DATE END,
               count(*), count(DISTINCT user_id)
        FROM visits, unnest(['day', 'week', 'all']) AS periods(period) GROUP BY 1, 2"""
    exact_counts = {row[:3]: row[3] for row in sql_rows(exact_sql, data_dir)}
    estimated = estimates.approx_active_users(spark, data_dir).collect()
    assert Counter(row[:3] for row in estimated) == Counter(exact_counts.keys())
    assert all(
        row.users == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)
        for row in estimated
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    prices_by_group = defaultdict(list)
    exact_sql = "SELECT event_name, item_category, price_in_usd FROM items_flat WHERE isfinite(price_in_usd) ORDER BY 3"
    for event_name, category, price in sql_rows(exact_sql, data_dir):
        prices_by_group[event_name, category].append(price)
    for row in estimates.approx_price_quantiles(spark, data_dir).collect():
        prices = prices_by_group.pop((row.event_name, row.item_category))
        assert row.row_count == len(prices) and row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.PRICE_QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * len(prices))
            max_rank = math.ceil((quantile + 0.005) * len(prices))
            assert row[name] in prices[max(min_rank, 1) - 1 : max_rank]
    assert not prices_by_group


def assert_frequent_items_found(actual: list, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {item for item, count in exact_counts.items() if count >= 0.005 * total} <= {
        row.item_id for row in actual
    }
    for item, estimated_rows, total_rows in actual:
        assert (
            exact_counts[item] >= 0.004 * total
            and abs(estimated_rows - exact_counts[item]) <= 0.001 * total
        )
        assert total_rows == total


def test_finds_frequent_items(spark, data_dir):
    exact_counts = dict(
        sql_rows(
            "SELECT item_id, count(*) FROM items_flat WHERE item_id IS NOT NULL GROUP BY 1",
            data_dir,
        )
    )
    assert_frequent_items_found(
        estimates.approx_frequent_items(spark, data_dir).collect(), exact_counts
    )


def test_finds_frequent_items_when_cardinality_far_exceeds_sketch_size(spark):
    items_df = spark.range(400_000).selectExpr(
        "IF(id < 2000, '', IF(id % 3 = 0, 'best', string(id))) AS item_id"
    )
    exact_counts = Counter(items_df.toArrow()["item_id"].to_pylist())
    assert_frequent_items_found(
        sketches.find_frequent_items(items_df).collect(), exact_counts
    )


def test_seen_messages_have_no_false_negatives(spark, data_dir):
    delivery_counts_sql = "SELECT message_id, count(DISTINCT receipt_handle) FROM queue_messages GROUP BY 1"
    stored_ids = {
        message_id
        for (message_id,) in sql_rows("SELECT message_id FROM raw_messages", data_dir)
    }
    actual = estimates.approx_seen_messages(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        sql_rows(delivery_counts_sql, data_dir)
    )
    assert all(row.maybe_stored for row in actual if row.message_id in stored_ids)
    false_positive_flags = [
        row.maybe_stored for row in actual if row.message_id not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_stored_bloom_filter_uses_under_four_bytes_per_id(spark, tmp_path):
    ids_df = spark.range(600_000).selectExpr(
        "string(id) AS message_id", "id < 300000 AS is_stored"
    )
    sketches.MessageIdBloomFilter(Table(spark, tmp_path)).rebuild(
        ids_df.filter("is_stored")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 4 * 300_000
    )

    matched_df = (
        sketches.MessageIdBloomFilter(Table(spark, tmp_path))
        .mark(ids_df)
        .filter("maybe_stored")
    )
    hits = dict(matched_df.groupBy("is_stored").count().collect())
    assert hits[True] == 300_000 and hits[False] < 0.02 * 300_000
