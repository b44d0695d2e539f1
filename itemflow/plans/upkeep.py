"""Maintenance queries that publish tables, reclaim space and erase user data, then read the result from storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from itemflow.analytics.events import REFUND, is_event
from itemflow.jobs.erasure import erase_users
from itemflow.jobs.export import export_file, publish_parquet
from itemflow.jobs.maintenance import reclaim
from itemflow.jobs.steps import Step, run_until
from itemflow.jobs.transform import backfill
from itemflow.plans.inputs import (
    BACKFILL,
    ITEM_TABLE,
    RAW,
    item_rows,
    deep_copy_table,
    table_path,
    working_copy,
)
from itemflow.plans.merging import UPSERT_FLAT_BACKFILL_SQL
from itemflow.sources.csv_files import read_csv
from itemflow.sources.files import Location
from itemflow.sources.scratch import new_workspace


def publish_plain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the item table, upsert the backfill and republish, then read the output as plain Parquet."""
    item_table = working_copy(spark, data_dir, ITEM_TABLE)
    output_dir = f"{new_workspace(spark)}/published"
    publish_parquet(spark, item_table.path, output_dir)
    backfill(spark, table_path(data_dir, BACKFILL), item_table.path)
    publish_parquet(spark, item_table.path, output_dir)
    return spark.read.parquet(output_dir)


PUBLISH_PLAIN_TABLE_SQL = UPSERT_FLAT_BACKFILL_SQL


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, interrupt and retry a merge and a re-export, then vacuum and return the rows of all remaining files."""
    workspace_dir = new_workspace(spark)
    item_table = deep_copy_table(spark, data_dir, ITEM_TABLE, workspace_dir)
    csv_path = f"{workspace_dir}/export/items.csv"
    merge = partial(backfill, spark, table_path(data_dir, BACKFILL), item_table.path)
    export = partial(export_file, spark, item_table.path, csv_path)
    export()
    for job, step in ((merge, Step.ITEMS_WRITTEN), (export, Step.EXPORT_WRITTEN)):
        run_until(step, job)
        job()
    reclaim(spark, [item_table.path], [csv_path])

    version = item_table.existing_version()
    columns = ["id", "message_id", "received_at", "item_id", "price"]
    table_files = [
        path
        for path in Location(spark, workspace_dir).all_files()
        if path.endswith(".parquet")
    ]
    records_df = item_table.scan(version, table_files).select(
        lit("table").alias("place"), *columns
    )
    for path in Location(spark, f"{workspace_dir}/export").all_files():
        records_df = records_df.union(
            read_csv(spark, path, version.schema).select(lit("export"), *columns)
        )
    return records_df


RECLAIM_STORAGE_SQL = f"""
SELECT unnest(['table', 'export']) AS place, id, message_id, received_at, item_id, price
FROM ({UPSERT_FLAT_BACKFILL_SQL})
"""


def erase_user_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users with a refund to simulate erasure requests; return the rows left in both tables and the export."""
    workspace_dir = new_workspace(spark)
    raw_table, item_table = (
        deep_copy_table(spark, data_dir, table_name, workspace_dir)
        for table_name in (RAW, ITEM_TABLE)
    )
    csv_path = f"{workspace_dir}/export/items.csv"
    export_file(spark, item_table.path, csv_path)
    erase_users(
        item_rows(spark, data_dir).filter(is_event(REFUND)),
        raw_table.path,
        item_table.path,
        csv_path,
    )

    columns = ["message_id", "received_at", "user_id", "event_name"]
    items_df = item_table.read()
    messages_df = (
        raw_table.read()
        .select("*", "body.*")
        .selectExpr("'raw' AS place", "message_id AS row_key", *columns)
    )
    exported_df = read_csv(spark, csv_path, items_df.schema).selectExpr(
        "'export'", "id", *columns
    )
    return messages_df.union(items_df.selectExpr("'flat'", "id", *columns)).union(
        exported_df
    )


ERASE_USER_DATA_SQL = """
WITH stored AS (
    SELECT 'raw' AS place, message_id AS row_key, message_id, received_at, body.user_id, body.event_name
    FROM raw_messages
    UNION ALL
    SELECT unnest(['flat', 'export']), id, message_id, received_at, user_id, event_name FROM items_flat
), erased AS (
    SELECT message_id FROM stored WHERE user_id IN (SELECT user_id FROM items_flat WHERE event_name = 'refund')
)
SELECT * FROM stored ANTI JOIN erased USING (message_id)
"""
