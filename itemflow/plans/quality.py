"""Data profiling and data quality checks for the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.operators import profile, quality
from itemflow.plans.inputs import ITEM_TABLE, read_stored_table, item_rows, messages
from itemflow.plans.items import ELEMENTS_SQL
from itemflow.plans.sql_terms import HAS_DAY_SQL, day_sql, iso_micros_sql
from itemflow.schemas import FIXED_COLUMNS


def event_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent event names in the item table."""
    return profile.event_name_counts(item_rows(spark, data_dir))


EVENT_NAME_COUNTS_SQL = """
SELECT event_name, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, event_name NULLS FIRST)::INTEGER AS place
FROM items_flat GROUP BY 1 QUALIFY place <= 100
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent values of the first category column that has any non-null values."""
    return profile.category_counts(item_rows(spark, data_dir))


CATEGORY_COUNTS_SQL = """
WITH cells AS (
    FROM items_flat
    UNPIVOT INCLUDE NULLS (category FOR category_field IN (item_category, item_category2, item_list_name))
)
SELECT category_field, category, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST)::INTEGER AS place
FROM cells WHERE category_field = (SELECT min(category_field) FROM cells WHERE category IS NOT NULL)
GROUP BY 1, 2 QUALIFY place <= 100
"""


def flat_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each item table column, grouped by event name."""
    return profile.column_profile(
        read_stored_table(spark, data_dir, ITEM_TABLE), "event_name"
    )


FLAT_COLUMN_PROFILE_SQL = """
SELECT grouped_by AS event_name, column_name, count(*) AS row_count, count(cell) AS filled,
       count(*) FILTER (cell IN ('', '(not set)')) AS placeholders, count(DISTINCT cell) AS distinct_values
FROM (SELECT event_name AS grouped_by, COLUMNS(*)::VARCHAR FROM items_flat)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (grouped_by))))
GROUP BY 1, 2
"""


def param_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each string parameter column and count the values that would fail the cast."""
    return profile.param_types(read_stored_table(spark, data_dir, ITEM_TABLE))


PARAM_COLUMN_TYPES_SQL = rf"""
WITH cells AS (
    UNPIVOT items_flat ON COLUMNS(* EXCLUDE ({", ".join(FIXED_COLUMNS)})) INTO NAME column_name VALUE cell
), counted AS (
    SELECT column_name, count(*) AS filled, [
        count(*) FILTER (cell IN ('true', 'false', '0', '1')),
        count(TRY_CAST(cell AS BIGINT)) FILTER (cell SIMILAR TO '[+-]?\d+'),
        count(*) FILTER (cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity'),
        count(*)
    ] AS fitting FROM cells GROUP BY 1
), chosen AS (
    SELECT *, list_position([100 * n >= 98 * filled FOR n IN fitting], true) AS nth FROM counted
)
SELECT column_name, filled, ['boolean', 'bigint', 'double', 'string'][nth] AS suggested_type,
       filled - fitting[nth] AS misfits
FROM chosen
"""


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize event, received and replay timestamps to a UTC string format that sorts chronologically."""
    return quality.normalized_times(messages(spark, data_dir))


def _utc_text_sql(micros: str) -> str:
    timestamp = f"make_timestamp(CASE WHEN {micros} {HAS_DAY_SQL} THEN {micros} END)"
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f+00:00')"


NORMALIZE_EVENT_TIMES_SQL = f"""
SELECT message_id, {_utc_text_sql("body.event_timestamp")} AS event_utc,
       {_utc_text_sql(iso_micros_sql("received_at"))} AS received_utc,
       {_utc_text_sql(iso_micros_sql("body.replay_timestamp"))} AS replay_utc,
       {day_sql("body.event_timestamp")} AS event_day
FROM raw_messages
"""


def ingest_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw table's ingestion lag by received date and platform."""
    return quality.ingest_lag(messages(spark, data_dir))


INGEST_LAG_BY_DAY_SQL = f"""
WITH lags AS (
    SELECT {iso_micros_sql("received_at")} AS received, body.platform, received - body.event_timestamp AS lag
    FROM raw_messages WHERE body.event_timestamp {HAS_DAY_SQL}
)
SELECT {day_sql("received")} AS received_day, platform, count(*) AS messages,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS p50_micros,
       list(lag ORDER BY lag)[(19 * count(*) + 19) // 20] AS p95_micros, max(lag) AS max_micros,
       count(*) FILTER (lag > 3600000000) AS late_messages, count(*) FILTER (lag < 0) AS early_messages
FROM lags WHERE received IS NOT NULL GROUP BY 1, 2
"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily message counts per platform with the prior 7-day median to detect silent drops and spikes."""
    return quality.volume_by_day(item_rows(spark, data_dir))


DAILY_VOLUME_ALERTS_SQL = f"""
WITH days AS (
    SELECT {day_sql(iso_micros_sql("received_at"))} AS day, platform, count(DISTINCT message_id) AS n
    FROM items_flat GROUP BY 1, 2
), calendar AS (
    SELECT DISTINCT day + unnest(range(8))::INTEGER AS received_day, platform FROM days
), weeks AS (
    SELECT received_day, c.platform, back, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(8))::INTEGER AS back FROM calendar) c
    LEFT JOIN days d ON d.day = received_day - back AND d.platform IS NOT DISTINCT FROM c.platform
    WHERE received_day <= (SELECT max(day) FROM days)
)
SELECT received_day, platform, max(n) FILTER (back = 0) AS messages,
       (median(n) FILTER (back > 0))::BIGINT AS usual_messages,
       CASE WHEN usual_messages < 20 THEN NULL WHEN 2 * messages < usual_messages THEN 'drop'
            WHEN messages > 2 * usual_messages THEN 'spike' END AS alert
FROM weeks GROUP BY 1, 2 HAVING messages > 0 OR usual_messages > 0
"""


def raw_flat_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the item table with the raw table, reporting missing, orphaned and stale rows per message."""
    return quality.reconcile(messages(spark, data_dir), item_rows(spark, data_dir))


RAW_FLAT_RECONCILE_SQL = f"""
WITH {ELEMENTS_SQL}
SELECT coalesce(e.message_id, s.message_id) AS message_id,
       CASE WHEN count(s.id) = 0 THEN 'raw_only' WHEN count(e.id) = 0 THEN 'flat_only'
            WHEN max(s.received_at) < max(e.received_at) THEN 'flat_behind'
            WHEN max(s.received_at) > max(e.received_at) THEN 'flat_ahead' ELSE 'same_receipt' END AS status,
       count(e.id) AS expected_rows, count(s.id) AS stored_rows,
       count(*) FILTER (s.id IS NULL) AS missing_rows, count(*) FILTER (e.id IS NULL) AS orphan_rows
FROM (SELECT DISTINCT message_id, id, received_at FROM elements) e
FULL JOIN items_flat s ON s.message_id = e.message_id AND s.id = e.id
GROUP BY 1
"""


def flat_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the item table and return one row per rule violation."""
    return quality.find_rule_violations(item_rows(spark, data_dir))


FLAT_TABLE_VALIDATION_SQL = f"""
WITH verdicts AS (
    SELECT id, message_id,
           id <> sha256(message_id || '::' || coalesce(item_id, '__no_item__')) AS wrong_id,
           received_at < max(received_at) OVER message AS mixed_copies,
           count(DISTINCT row(event_timestamp, user_id, event_name, platform, replay_timestamp)) OVER message > 1
               AS event_conflict,
           coalesce(event_timestamp::VARCHAR, user_id, event_name, platform, replay_timestamp) IS NULL AS empty_event,
           {iso_micros_sql("received_at")} IS NULL
               OR (replay_timestamp IS NOT NULL AND {iso_micros_sql("replay_timestamp")} IS NULL) AS bad_time,
           least(quantity, price_in_usd, price, item_revenue_in_usd, item_revenue, item_refund_in_usd, item_refund) < 0
               AS negative_amount
    FROM items_flat WINDOW message AS (PARTITION BY message_id)
)
SELECT id, rule, message_id
FROM verdicts UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (id, message_id)))) WHERE broken
"""


def replayed_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate events replayed under a new message ID, which an upsert on message ID cannot deduplicate."""
    return quality.mark_replays(messages(spark, data_dir))


REPLAYED_EVENT_DEDUP_SQL = """
SELECT message_id, first_value(message_id) OVER event AS original_id, count(*) OVER event AS copies,
       message_id <> original_id AS is_duplicate
FROM raw_messages
WINDOW event AS (
    PARTITION BY body.user_id, body.event_name, body.event_timestamp,
                 coalesce([item.item_id FOR item IN body.items], []),
                 if(body.user_id IS NULL OR body.event_name IS NULL OR body.event_timestamp IS NULL, message_id, NULL)
    ORDER BY body.replay_timestamp IS NOT NULL, received_at, message_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""
