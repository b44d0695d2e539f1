"""Queries that ingest queue messages and dumps into the raw table and report on loads and deliveries."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs.ingest import ingest, restore
from itemflow.operators import deliveries as bookkeeping
from itemflow.operators.decode import decode_records, open_body
from itemflow.operators.skew import spread
from itemflow.plans.inputs import (
    LINES,
    QUEUE,
    RAW,
    deliveries,
    messages,
    new_table,
    table_path,
    working_copy,
)
from itemflow.plans.sql_terms import iso_micros_sql
from itemflow.schemas import RECORD, RECORD_LINE
from itemflow.sources.json_lines import read_lines, write_lines
from itemflow.sources.scratch import new_workspace


def ingest_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the queue into a new raw table, keeping the latest delivery of each message."""
    raw_table = new_table(spark, RAW)
    ingest(spark, table_path(data_dir, QUEUE), raw_table.path)
    return open_body(raw_table.read_or_empty(RECORD))


def ingest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into the existing raw table, keeping the latest per message, then acknowledge them."""
    raw_table = working_copy(spark, data_dir, RAW)
    ingest(spark, table_path(data_dir, QUEUE), raw_table.path, f"{raw_table.path}_acks")
    return open_body(raw_table.read())


def load_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump as JSON Lines files and parse them with the record schema, including malformed lines."""
    dump_dir = f"{new_workspace(spark)}/dump"
    write_lines(
        spread(
            spark.read.schema(RECORD_LINE).parquet(table_path(data_dir, LINES)),
            "line_id",
        ),
        dump_dir,
    )
    return open_body(decode_records(read_lines(spark, dump_dir)))


def upsert_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dump into the existing raw table, quarantining malformed lines."""
    raw_table = working_copy(spark, data_dir, RAW)
    restore(
        spark,
        table_path(data_dir, LINES),
        raw_table.path,
        f"{raw_table.path}_set_aside",
    )
    return open_body(raw_table.read())


def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that ingesting the queue would read, insert, update and skip."""
    return bookkeeping.load_preview(
        deliveries(spark, data_dir), messages(spark, data_dir)
    )


INGEST_RUN_REPORT_SQL = """
SELECT (SELECT count(*) FROM queue_messages) AS messages_read,
       count(*) FILTER (r.message_id IS NULL) AS messages_added,
       count(*) FILTER (r.received_at <= q.received_at) AS messages_replaced,
       count(*) FILTER (r.received_at > q.received_at) AS messages_late,
       (SELECT count(*) FROM raw_messages) + count(*) FILTER (r.message_id IS NULL) AS total_after
FROM (SELECT message_id, max(received_at) AS received_at FROM queue_messages GROUP BY 1) q
LEFT JOIN raw_messages r ON r.message_id = q.message_id
"""


def poll_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages read, messages inserted and the resulting table row count for each poll."""
    return bookkeeping.poll_reports(
        deliveries(spark, data_dir), messages(spark, data_dir)
    )


POLL_RUN_REPORTS_SQL = """
WITH polls AS (
    SELECT poll_id, min(received_at) AS polled_at, count(DISTINCT receipt_handle) AS messages_read
    FROM queue_messages GROUP BY 1
), firsts AS (
    SELECT poll_id, message_id FROM queue_messages JOIN polls USING (poll_id)
    WHERE message_id NOT IN (SELECT message_id FROM raw_messages)
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY polled_at, poll_id) = 1
)
SELECT poll_id, polled_at, messages_read, count(message_id) AS messages_added,
       ((SELECT count(*) FROM raw_messages)
        + sum(count(message_id)) OVER (ORDER BY polled_at, poll_id))::BIGINT AS total_after
FROM polls LEFT JOIN firsts USING (poll_id)
GROUP BY 1, 2, 3
"""


def delivery_ack_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify deliveries after an interrupted run as persisted (safe to acknowledge) or pending ingestion."""
    return bookkeeping.ack_status(
        deliveries(spark, data_dir), messages(spark, data_dir)
    )


DELIVERY_ACK_STATUS_SQL = """
SELECT DISTINCT q.receipt_handle, q.message_id, q.received_at, r.received_at AS stored_received_at,
       CASE WHEN r.message_id IS NULL THEN 'missing'
            WHEN q.received_at > r.received_at THEN 'newer' ELSE 'durable' END AS status
FROM queue_messages q LEFT JOIN raw_messages r ON r.message_id = q.message_id
"""


def latest_delivery_per_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each message, with counts of total deliveries and early redeliveries."""
    return bookkeeping.redelivery_summary(deliveries(spark, data_dir))


LATEST_DELIVERY_PER_MESSAGE_SQL = f"""
WITH deliveries AS (
    SELECT DISTINCT *, {iso_micros_sql("received_at")} AS instant FROM queue_messages
), gaps AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY message_id ORDER BY received_at, receipt_handle) AS gap
    FROM deliveries
)
SELECT message_id, last(receipt_handle ORDER BY received_at, receipt_handle) AS receipt_handle,
       max(received_at) AS received_at, min(received_at) AS first_received_at, count(*) AS deliveries,
       count(DISTINCT raw_body) AS body_versions, count(*) FILTER (gap < 120000000) AS early_returns
FROM gaps GROUP BY 1
"""
