"""Queries that upsert a backfill of flattened rows into the item table and report the resulting changes."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs.transform import LATEST_BACKFILL_ROW, backfill
from itemflow.operators.changes import change_feed, column_changes
from itemflow.plans.inputs import (
    BACKFILL,
    ITEM_TABLE,
    read_stored_table,
    table_path,
    working_copy,
)

_MERGED_SQL = """
copies AS (
    FROM items_flat UNION ALL BY NAME FROM items_backfill
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, row_seq DESC NULLS LAST) AS nth
    FROM copies
), merged AS (
    SELECT * EXCLUDE (row_seq, nth) FROM ranked WHERE nth = 1
), stored AS (
    SELECT * EXCLUDE (row_seq) FROM copies WHERE row_seq IS NULL
)"""


def upsert_flat_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backfill into the item table, merging their schemas and keeping the latest row per key."""
    item_table = working_copy(spark, data_dir, ITEM_TABLE)
    backfill(spark, table_path(data_dir, BACKFILL), item_table.path)
    return item_table.read()


UPSERT_FLAT_BACKFILL_SQL = f"WITH {_MERGED_SQL} SELECT * FROM merged"


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge action for each backfill key, so downstream jobs can process only changed rows."""
    existing_df = read_stored_table(spark, data_dir, ITEM_TABLE)
    backfill_df = read_stored_table(spark, data_dir, BACKFILL)
    return change_feed(existing_df, backfill_df, LATEST_BACKFILL_ROW)


UPSERT_CHANGE_FEED_SQL = f"""
WITH {_MERGED_SQL}, packed AS (
    SELECT id, received_at, row_seq, nth, row(*COLUMNS(* EXCLUDE (received_at, row_seq, nth))) AS cells FROM ranked
), candidates AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS batch_rows FROM packed WHERE row_seq IS NOT NULL
    QUALIFY nth = min(nth) OVER (PARTITION BY id)
)
SELECT n.id,
       CASE WHEN o.id IS NULL THEN 'insert'
            WHEN n.received_at IS NULL OR n.received_at < o.received_at THEN 'late'
            WHEN n.cells IS NOT DISTINCT FROM o.cells THEN 'unchanged' ELSE 'update' END AS action,
       batch_rows, o.received_at AS old_received_at, n.received_at AS new_received_at
FROM candidates n LEFT JOIN packed o ON o.id = n.id AND o.row_seq IS NULL
"""


def flat_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the backfill as a new table version and count the changes per column against the previous version."""
    item_table = working_copy(spark, data_dir, ITEM_TABLE)
    previous_version = item_table.version().number
    backfill(spark, table_path(data_dir, BACKFILL), item_table.path)
    return column_changes(
        item_table, item_table.version(previous_version), item_table.version(), "id"
    )


FLAT_SNAPSHOT_DIFF_SQL = f"""
WITH {_MERGED_SQL}, names AS (
    SELECT column_name FROM (DESCRIBE FROM items_flat UNION ALL BY NAME FROM items_backfill)
    WHERE column_name NOT IN ('id', 'row_seq')
), old_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored)
    UNPIVOT INCLUDE NULLS (was FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), new_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM merged)
    UNPIVOT INCLUDE NULLS (now FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT column_name,
       count(id) FILTER (was IS NULL AND now IS NOT NULL) AS filled,
       count(id) FILTER (was IS NOT NULL AND now IS NULL) AS cleared,
       count(id) FILTER (was <> now) AS changed,
       count(id) FILTER (was IS NOT DISTINCT FROM now) AS same
FROM names LEFT JOIN (FROM old_cells JOIN new_cells USING (id, column_name)) USING (column_name)
GROUP BY 1
"""
