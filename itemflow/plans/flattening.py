"""Queries that flatten the raw table into the item table in four load modes, plus the queue-to-CSV ETL pipeline."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs.etl import run_etl
from itemflow.jobs.transform import ACTION, sync_messages, transform, transform_changed
from itemflow.operators.flatten import fold_params
from itemflow.operators.profile import merge_preview
from itemflow.plans.inputs import (
    ITEM_TABLE,
    RAW,
    read_stored_table,
    messages,
    new_table,
    table_path,
    working_copy,
    working_paths,
)
from itemflow.plans.items import ELEMENTS_SQL
from itemflow.schemas import FIXED_COLUMNS, FLAT
from itemflow.sources.csv_files import read_csv
from itemflow.sources.tables import Table

_FIXED_SQL = ", ".join(FIXED_COLUMNS)
_BOTH_SIDES_SQL = f"""
{ELEMENTS_SQL}, flattened AS (
    SELECT {_FIXED_SQL}, coalesce(params, []) AS params
    FROM elements LEFT JOIN (
        SELECT id, list_sort(list(param_key || '=' || cell)) AS params FROM cells WHERE cell IS NOT NULL GROUP BY id
    ) USING (id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, item_position) = 1
), stored AS (
    SELECT {_FIXED_SQL}, coalesce(params, []) AS params
    FROM items_flat LEFT JOIN (
        SELECT id, list_sort(list(name || '=' || value)) AS params
        FROM (UNPIVOT items_flat ON COLUMNS(* EXCLUDE ({_FIXED_SQL}))) GROUP BY id
    ) USING (id)
), merged AS (
    SELECT * EXCLUDE (is_new) FROM (SELECT *, true AS is_new FROM flattened UNION ALL SELECT *, false FROM stored)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, is_new DESC) = 1
)"""


def flatten_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw table into a new item table with a deterministic key and one column per parameter key."""
    item_table = new_table(spark, ITEM_TABLE)
    transform(spark, table_path(data_dir, RAW), item_table.path)
    return fold_params(item_table.read_or_empty(FLAT))


FLATTEN_FIRST_LOAD_SQL = f"WITH {_BOTH_SIDES_SQL} SELECT * FROM flattened"


def flatten_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw table and upsert it into the existing item table, adding columns for new parameter keys."""
    item_table = working_copy(spark, data_dir, ITEM_TABLE)
    transform(spark, table_path(data_dir, RAW), item_table.path)
    return fold_params(item_table.read())


FLATTEN_UPSERT_SQL = f"WITH {_BOTH_SIDES_SQL} SELECT * FROM merged"


def flatten_changed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally flatten new or updated messages into the item table and return the rows written."""
    item_table = working_copy(spark, data_dir, ITEM_TABLE)
    written_df = transform_changed(spark, table_path(data_dir, RAW), item_table.path)
    return fold_params(written_df, [ACTION]).withColumnRenamed(ACTION, "action")


FLATTEN_CHANGED_MESSAGES_SQL = f"""
WITH {_BOTH_SIDES_SQL}
SELECT *, if(id IN (SELECT id FROM items_flat), 'update', 'insert') AS action
FROM flattened n
WHERE NOT EXISTS (FROM items_flat s WHERE s.message_id = n.message_id AND s.received_at >= n.received_at)
  AND NOT EXISTS (FROM items_flat s WHERE s.id = n.id AND s.received_at > n.received_at)
"""


def flatten_sync_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge at the message level, deleting items that are missing from a newer version of the message."""
    item_table = working_copy(spark, data_dir, ITEM_TABLE)
    sync_messages(spark, table_path(data_dir, RAW), item_table.path)
    return fold_params(item_table.read())


FLATTEN_SYNC_DELETES_SQL = f"""
WITH {_BOTH_SIDES_SQL}, inserted AS (
    FROM flattened n
    WHERE NOT EXISTS (FROM items_flat s WHERE s.message_id = n.message_id AND s.received_at > n.received_at)
)
SELECT * FROM inserted
UNION ALL
SELECT * FROM stored WHERE message_id NOT IN (SELECT message_id FROM inserted) AND id NOT IN (SELECT id FROM inserted)
"""


def flatten_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the item table's size and most frequent event names and categories after a merge."""
    return merge_preview(
        messages(spark, data_dir), read_stored_table(spark, data_dir, ITEM_TABLE)
    )


FLATTEN_RUN_REPORT_SQL = f"""
WITH {_BOTH_SIDES_SQL}, counts AS (
    SELECT section, label, count(*) AS n
    FROM merged UNPIVOT INCLUDE NULLS (label FOR section IN (event_name, item_category, item_category2, item_list_name))
    GROUP BY 1, 2
), param_names AS (
    SELECT param_key FROM key_uses
    UNION SELECT column_name FROM (DESCRIBE items_flat) WHERE column_name NOT IN {FIXED_COLUMNS}
)
SELECT * FROM counts
WHERE section IN ('event_name', (SELECT min(section) FROM counts WHERE section <> 'event_name' AND label IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY section ORDER BY n DESC, label NULLS FIRST) <= 100
UNION ALL SELECT 'table', 'added', count(*) FROM merged WHERE id NOT IN (SELECT id FROM items_flat)
UNION ALL SELECT 'table', 'rows', count(*) FROM merged
UNION ALL SELECT 'table', 'columns', {len(FIXED_COLUMNS)} + count(*) FROM param_names
"""


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, transform and export in order, and return the contents of the exported CSV file."""
    paths = working_paths(spark, data_dir)
    run_etl(spark, paths)
    return fold_params(
        read_csv(spark, paths.csv_file, Table(spark, paths.flat_table).version().schema)
    )
