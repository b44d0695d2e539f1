"""Streaming upserts into the raw and item tables.

The target table itself holds the state. Merges are idempotent and independent of batch order, so late
deliveries, duplicate rows and batches replayed after a restart all produce the same result.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from itemflow.functions.params import HANDLE_COLUMN
from itemflow.jobs.ingest import LATEST_DELIVERY, as_records
from itemflow.jobs.transform import stage_messages
from itemflow.operators.merge import MergeRule
from itemflow.operators.table_merge import Batch, stage_upsert
from itemflow.schemas import DELIVERY, RECORD
from itemflow.sources.queue import fill_missing_received_at
from itemflow.sources.scratch import cached
from itemflow.sources.tables import Table
from itemflow.streaming.runner import Inbox


def queue_to_raw(spark: SparkSession, inbox: Inbox, raw_path: str) -> None:
    """Upsert incoming deliveries into the raw table, storing receipt handles as tie-breakers for later merges."""
    rule = replace(LATEST_DELIVERY, store_tie_break=True)

    def upsert_batch(deliveries_df: DataFrame) -> None:
        table = Table(deliveries_df.sparkSession, raw_path)
        stage_upsert(
            table, table.version(), Batch(deliveries_df, rule, finish=as_records)
        ).commit()

    inbox.drain_batches(
        fill_missing_received_at(inbox.read(spark, DELIVERY)), upsert_batch
    )


def raw_to_flat(spark: SparkSession, inbox: Inbox, flat_path: str) -> None:
    """Flatten incoming raw messages and upsert them into the item table, adding a column per new parameter key."""

    def upsert_batch(messages_df: DataFrame) -> None:
        table = Table(messages_df.sparkSession, flat_path)
        stage_messages(table, table.version(), messages_df).commit()

    inbox.drain_batches(inbox.read(spark, RECORD), upsert_batch)


def queue_to_flat(spark: SparkSession, inbox: Inbox, flat_path: str) -> None:
    """Decode, flatten and upsert incoming deliveries directly into the item table, bypassing the raw table."""
    rule = MergeRule(("id",), tie_break=HANDLE_COLUMN, store_tie_break=True)

    def upsert_batch(deliveries_df: DataFrame) -> None:
        table = Table(deliveries_df.sparkSession, flat_path)
        with cached(
            as_records(deliveries_df).withColumnRenamed("receipt_handle", HANDLE_COLUMN)
        ) as messages_df:
            stage_messages(table, table.version(), messages_df, rule).commit()

    inbox.drain_batches(
        fill_missing_received_at(inbox.read(spark, DELIVERY)), upsert_batch
    )
