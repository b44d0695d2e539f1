"""User journey and audience queries over the item table."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.analytics import audience, journeys, traffic
from itemflow.plans.inputs import item_rows
from itemflow.plans.sql_terms import HAS_DAY_SQL, day_sql, finite_sum_sql

_VISITS_SQL = f"""
visits AS (
    SELECT DISTINCT user_id, {day_sql()} AS day FROM items_flat
    WHERE user_id IS NOT NULL AND event_timestamp {HAS_DAY_SQL}
), dated AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day FROM visits
)"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    return journeys.sessions(item_rows(spark, data_dir))


USER_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, event_timestamp::HUGEINT
              - lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp, id) AS gap
    FROM items_flat WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800000000)
              OVER (PARTITION BY user_id ORDER BY event_timestamp, id)::INTEGER AS session_no
    FROM gaps
)
SELECT user_id, session_no, min(event_timestamp) AS started, max(event_timestamp) AS ended,
       first(event_name ORDER BY event_timestamp, id) AS first_event,
       last(event_name ORDER BY event_timestamp, id) AS last_event, count(DISTINCT message_id) AS messages,
       {finite_sum_sql("item_revenue_in_usd", "event_name = 'purchase'")} AS revenue_usd
FROM numbered GROUP BY 1, 2
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per product at each step of the ordered funnel: view, add to cart, checkout, purchase."""
    return journeys.compute_funnel(item_rows(spark, data_dir))


def _next_step_sql(prev_cte: str, event_name: str) -> str:
    return f"""
    SELECT user_id, item_id, min(event_timestamp) AS reached FROM {prev_cte} JOIN items_flat USING (user_id, item_id)
    WHERE event_name = '{event_name}' AND event_timestamp >= {prev_cte}.reached GROUP BY 1, 2"""


PURCHASE_FUNNEL_SQL = f"""
WITH v AS (
    SELECT user_id, item_id, min(event_timestamp) AS reached FROM items_flat
    WHERE event_name = 'view_item' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY 1, 2
), a AS ({_next_step_sql("v", "add_to_cart")}
), c AS ({_next_step_sql("a", "begin_checkout")}
), p AS ({_next_step_sql("c", "purchase")}
)
SELECT item_id, count(*) AS viewed, count(a.reached) AS added, count(c.reached) AS checked_out,
       count(p.reached) AS purchased
FROM v LEFT JOIN a USING (user_id, item_id) LEFT JOIN c USING (user_id, item_id) LEFT JOIN p USING (user_id, item_id)
GROUP BY 1
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products added to a cart and neither purchased nor removed within 24 hours."""
    return journeys.find_abandoned_cart_adds(item_rows(spark, data_dir))


ABANDONED_CARTS_SQL = """
SELECT id, user_id, item_id, event_timestamp, quantity, price_in_usd,
       (SELECT min(p.event_timestamp) FROM items_flat p
        WHERE p.event_name = 'purchase' AND p.user_id = a.user_id AND p.item_id = a.item_id
          AND p.event_timestamp::HUGEINT - a.event_timestamp > 86400000000) AS bought_later_at
FROM items_flat a
WHERE event_name = 'add_to_cart' AND user_id IS NOT NULL AND item_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND NOT EXISTS (
    FROM items_flat e
    WHERE e.event_name IN ('purchase', 'remove_from_cart') AND e.user_id = a.user_id AND e.item_id = a.item_id
      AND e.event_timestamp::HUGEINT - a.event_timestamp BETWEEN 0 AND 86400000000)
"""


def promotion_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchased item to the buyer's last selected promotion (last touch, 7-day lookback)."""
    return journeys.attribute_promotions(item_rows(spark, data_dir))


PROMOTION_ATTRIBUTION_SQL = """
SELECT p.id, p.user_id, p.item_id, p.item_revenue_in_usd, t.id AS touch_id, t.promotion_id, t.creative_name,
       p.event_timestamp - t.event_timestamp AS lag_micros
FROM (FROM items_flat WHERE event_name = 'purchase') p
LEFT JOIN (FROM items_flat WHERE event_name = 'select_promotion' AND promotion_id IS NOT NULL) t
  ON t.user_id = p.user_id AND p.event_timestamp::HUGEINT - t.event_timestamp BETWEEN 0 AND 7 * 86400000000
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY t.event_timestamp DESC, t.id DESC) = 1
"""


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its purchase and flag cases where refunded units exceed purchased units."""
    return journeys.match_refunds(item_rows(spark, data_dir))


REFUND_MATCHING_SQL = """
WITH tied AS (
    SELECT r.id, p.id AS purchase_id, r.quantity, p.quantity AS bought,
           TRY_CAST(r.event_timestamp::HUGEINT - p.event_timestamp AS BIGINT) AS lag_micros
    FROM (FROM items_flat WHERE event_name = 'refund') r
    LEFT JOIN (FROM items_flat WHERE event_name = 'purchase') p
      ON p.user_id = r.user_id AND p.item_id = r.item_id AND p.event_timestamp <= r.event_timestamp
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY p.event_timestamp DESC, p.id DESC) = 1
), summed AS (
    SELECT *, if(purchase_id IS NULL, NULL, coalesce(sum(quantity) OVER (PARTITION BY purchase_id), 0)) AS units
    FROM tied
)
SELECT id, purchase_id, lag_micros, TRY_CAST(units AS BIGINT) AS refunded_units, units > bought AS over_refunded
FROM summed
"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week user retention for each weekly cohort."""
    return audience.compute_weekly_retention(item_rows(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""
WITH {_VISITS_SQL}, active AS (
    SELECT date_trunc('week', first_day)::DATE AS cohort_week,
           ((day - date_trunc('week', first_day)::DATE) // 7)::INTEGER AS week_no,
           count(DISTINCT user_id) AS active_users
    FROM dated GROUP BY 1, 2
)
SELECT a.*, c.active_users AS cohort_users, a.active_users / c.active_users AS retention
FROM active a JOIN active c ON c.cohort_week = a.cohort_week AND c.week_no = 0
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts per day and over trailing 7-day and 28-day windows."""
    return audience.active_users(item_rows(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {_VISITS_SQL}
SELECT event_day, count(DISTINCT user_id) FILTER (first_day = event_day) AS new_users,
       count(DISTINCT user_id) FILTER (day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (event_day - day < 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS event_day FROM visits) JOIN dated ON event_day - day BETWEEN 0 AND 27
GROUP BY 1
"""


def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each buyer's recency, frequency and monetary value (RFM)."""
    return audience.summarize_buyers(item_rows(spark, data_dir))


USER_PURCHASE_SUMMARY_SQL = f"""
WITH purchases AS (
    SELECT *, count(item_category) OVER (PARTITION BY user_id, item_category) AS category_rows
    FROM items_flat WHERE event_name = 'purchase' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT user_id, count(DISTINCT message_id) AS order_count, min(event_timestamp) AS first_purchase,
       max(event_timestamp) AS last_purchase, {finite_sum_sql("item_revenue_in_usd")} AS revenue_usd,
       rank() OVER (ORDER BY max(event_timestamp) DESC) AS recency_rank,
       first(item_category ORDER BY category_rows DESC, item_category) AS top_category
FROM purchases GROUP BY 1
"""


def item_view_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over users' transitions between product pages."""
    return journeys.compute_product_pagerank(item_rows(spark, data_dir))


def unusual_user_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic metrics per user and flag likely bots, test devices and shared accounts."""
    return traffic.detect_anomalous_users(item_rows(spark, data_dir))
