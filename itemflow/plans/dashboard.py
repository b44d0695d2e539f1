"""Dashboard and product catalog queries over the item table."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.analytics import catalog, dashboard
from itemflow.plans.inputs import item_rows
from itemflow.plans.sql_terms import day_sql, finite_sum_sql

_UNITS_SQL = "TRY_CAST(coalesce(sum(quantity) FILTER (event_name = 'purchase'), 0) AS BIGINT) AS units"
_REVENUE_SQL = (
    finite_sum_sql("item_revenue_in_usd", "event_name = 'purchase'") + " AS revenue_usd"
)


def daily_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users and item rows per day, platform and event name."""
    return dashboard.aggregate_daily_events(item_rows(spark, data_dir))


DAILY_EVENT_SUMMARY_SQL = f"""
SELECT {day_sql()} AS event_day, platform, event_name, count(*) AS row_count, count(item_id) AS item_rows,
       count(DISTINCT message_id) AS messages, count(DISTINCT user_id) AS users
FROM items_flat GROUP BY 1, 2, 3
"""


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue, refunds and coupon usage per day and platform."""
    return dashboard.aggregate_daily_revenue(item_rows(spark, data_dir))


DAILY_REVENUE_SQL = f"""
SELECT {day_sql()} AS event_day, platform,
       count(DISTINCT message_id) FILTER (event_name = 'purchase') AS order_count,
       count(DISTINCT message_id) FILTER (event_name = 'purchase' AND coupon IS NOT NULL) AS coupon_orders,
       {_UNITS_SQL}, {_REVENUE_SQL}, {finite_sum_sql("item_refund_in_usd", "event_name = 'refund'")} AS refund_usd,
       revenue_usd / nullif(order_count, 0) AS average_order_usd
FROM items_flat WHERE event_name IN ('purchase', 'refund') GROUP BY 1, 2
"""


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases over the five-level category hierarchy."""
    return dashboard.roll_up_category_sales(item_rows(spark, data_dir))


_TREE_SQL = ", ".join(dashboard.CATEGORY_TREE)
CATEGORY_REVENUE_ROLLUP_SQL = f"""
SELECT (5 - bit_count(grouping({_TREE_SQL})))::INTEGER AS depth, {_TREE_SQL},
       count(DISTINCT message_id) AS order_count, {_UNITS_SQL}, {_REVENUE_SQL}
FROM items_flat WHERE event_name = 'purchase' GROUP BY ROLLUP ({_TREE_SQL}) HAVING count(*) > 0
"""


def top_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products in each category."""
    return dashboard.get_best_sellers(item_rows(spark, data_dir))


TOP_ITEMS_PER_CATEGORY_SQL = f"""
WITH sales AS (
    SELECT item_category, item_id, {_UNITS_SQL}, {_REVENUE_SQL}, count(DISTINCT message_id) AS order_count
    FROM items_flat WHERE event_name = 'purchase' AND item_id IS NOT NULL GROUP BY 1, 2
)
SELECT item_category, row_number() OVER (PARTITION BY item_category ORDER BY units DESC, item_id)::INTEGER AS place,
       item_id, units, revenue_usd, order_count
FROM sales QUALIFY place <= 10
"""


def list_position_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate per item list and list position."""
    return dashboard.compute_click_through_rate(item_rows(spark, data_dir))


LIST_POSITION_CLICK_THROUGH_SQL = """
SELECT item_list_name,
       CASE WHEN regexp_full_match(item_list_index, '[0-9]{1,9}') THEN item_list_index::INTEGER END AS list_position,
       count(*) FILTER (event_name = 'view_item_list') AS impressions,
       count(*) FILTER (event_name = 'select_item') AS selections, selections / nullif(impressions, 0) AS click_rate
FROM items_flat WHERE event_name IN ('view_item_list', 'select_item') AND item_list_name IS NOT NULL GROUP BY 1, 2
"""


def installment_plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of installment plans with the cash price, per category."""
    return dashboard.compute_installment_costs(
        item_rows(spark, data_dir, "number_of_installments", "installment_price")
    )


INSTALLMENT_PLAN_SUMMARY_SQL = r"""
WITH plans AS (
    SELECT *, CASE WHEN regexp_full_match(number_of_installments, '[0-9]{1,4}')
                    AND regexp_full_match(installment_price, '[0-9]+(\.[0-9]+)?')
                   THEN nullif(number_of_installments::INTEGER, 0) END AS installments
    FROM items_flat WHERE event_name = 'purchase' AND isfinite(price) AND price > 0
)
SELECT item_category, installments, count(*) AS row_count, sum(price) AS cash_total,
       sum(installments * TRY_CAST(installment_price AS DOUBLE)) AS plan_total, plan_total / cash_total AS cost_ratio
FROM plans GROUP BY 1, 2
"""


def stock_and_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stockout and tracking error rates per day and platform."""
    return dashboard.compute_stockout_and_error_rates(
        item_rows(spark, data_dir, "in_stock", "error_value", "firebase_error")
    )


STOCK_AND_ERROR_RATES_SQL = f"""
WITH days AS (
    SELECT *, {day_sql()} AS event_day FROM items_flat WHERE item_id IS NOT NULL
), counted AS (
    SELECT *, count(error_value) OVER (PARTITION BY event_day, platform, error_value) AS error_rows FROM days
)
SELECT event_day, platform, count(*) AS row_count,
       count(*) FILTER (in_stock IN ('1', 'true', '0', 'false')) AS stock_known,
       count(*) FILTER (in_stock IN ('0', 'false')) / nullif(stock_known, 0) AS sold_out_rate,
       count(*) FILTER (firebase_error IS NOT NULL OR error_value IS NOT NULL) / count(*) AS error_rate,
       first(error_value ORDER BY error_rows DESC, error_value) AS top_error
FROM counted GROUP BY 1, 2
"""


def item_catalog_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a product table with the latest known value of each attribute."""
    return catalog.get_latest_attributes(item_rows(spark, data_dir))


ITEM_CATALOG_LATEST_SQL = """
SELECT item_id,
       last(item_name ORDER BY place) FILTER (item_name NOT IN ('', '(not set)')) AS item_name,
       last(item_brand ORDER BY place) FILTER (item_brand NOT IN ('', '(not set)')) AS item_brand,
       last(item_category ORDER BY place) FILTER (item_category NOT IN ('', '(not set)')) AS item_category,
       last(item_category2 ORDER BY place) FILTER (item_category2 NOT IN ('', '(not set)')) AS item_category2,
       last(price ORDER BY place) FILTER (isfinite(price)) AS price,
       min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen, count(*) AS row_count
FROM (SELECT *, row_number() OVER (ORDER BY event_timestamp NULLS FIRST, id) AS place FROM items_flat)
WHERE item_id IS NOT NULL GROUP BY 1
"""


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's observed price history, with one row per period of constant price (SCD Type 2)."""
    return catalog.build_price_history(item_rows(spark, data_dir))


ITEM_PRICE_HISTORY_SQL = """
WITH changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY item_id ORDER BY event_timestamp, id) AS opens
    FROM items_flat WHERE item_id IS NOT NULL AND event_timestamp IS NOT NULL AND isfinite(price) AND price > 0
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY item_id ORDER BY event_timestamp, id)::INTEGER AS period_no
    FROM changes
)
SELECT item_id, period_no, price, min(event_timestamp) AS valid_from,
       lead(min(event_timestamp)) OVER (PARTITION BY item_id ORDER BY period_no) AS valid_to, count(*) AS row_count
FROM numbered GROUP BY 1, 2, 3
"""
