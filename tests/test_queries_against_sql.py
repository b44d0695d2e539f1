"""Test that each built-in query with an SQL definition returns the same rows as that SQL does in DuckDB."""

import inspect

import pytest

from itemflow.plans import ready_made_queries
from tests.comparing import assert_matches_sql, run_concurrently

QUERIES = ready_made_queries()
SQL_DEFINITIONS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
# Queries that switch to a different plan for large tables or groups.
SIZE_DEPENDENT_QUERIES = """
    abandoned_carts delivery_ack_status export_flat_csv flat_snapshot_diff flat_table_validation
    flatten_changed_messages flatten_first_load flatten_sync_deletes flatten_upsert frequent_item_sets
    ingest_lag_by_day ingest_run_report item_price_history items_bought_together latest_delivery_per_message
    poll_run_reports promotion_attribution purchase_funnel refund_matching replayed_event_dedup similar_param_keys
    stream_flatten_upsert stream_open_carts stream_user_sessions upsert_change_feed upsert_flat_backfill
    user_purchase_summary user_sessions
""".split()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_reference_sql(spark, data_dir, name):
    get_result = run_concurrently(spark, data_dir, map(QUERIES.get, SQL_DEFINITIONS))
    assert_matches_sql(get_result(QUERIES[name]), SQL_DEFINITIONS[name], data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, odd_as_if_large_dir, name):
    get_result = run_concurrently(
        spark, odd_as_if_large_dir, map(QUERIES.get, SIZE_DEPENDENT_QUERIES)
    )
    assert_matches_sql(
        get_result(QUERIES[name]), SQL_DEFINITIONS[name], odd_as_if_large_dir
    )
