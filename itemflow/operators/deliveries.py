"""Reconcile at-least-once queue deliveries against the raw table, without decoding message bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from itemflow.functions.times import SECOND, parse_iso_micros
from itemflow.operators.joins import prepare_lookup, prefilter_by_keys
from itemflow.operators.ordered import OrderedGroups
from itemflow.operators.skew import spread
from itemflow.sources.queue import VISIBILITY_TIMEOUT_SECONDS
from itemflow.sources.scratch import checkpoint


def distinct_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per receipt handle with the given columns. Rows that share a handle are duplicates."""
    return deliveries.select("receipt_handle", *columns).distinct()


def distinct_payloads(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per delivery with ``raw_body`` and the given columns, repartitioned for parallel parsing."""
    return distinct_deliveries(
        spread(deliveries, "receipt_handle"), *columns, "raw_body"
    )


def load_preview(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Return a one-row summary of how many messages a load would read, add, replace and skip as late."""
    batch = deliveries.groupBy("message_id").agg(
        count("*").alias("rows"), F.max("received_at").alias("offered_at")
    )
    is_late = col("offered_at") < col("stored_received_at")
    matches = _stored_receipts(raw, deliveries).join(batch, "message_id")
    labeled = (
        batch.select(lit("offered").alias("kind"), "rows")
        .union(matches.select(when(is_late, "late").otherwise("replaced"), lit(0)))
        .union(raw.select(lit("stored"), lit(0)))
    )
    incoming, late, replaced, stored = (
        count_if(col("kind") == kind)
        for kind in ("offered", "late", "replaced", "stored")
    )
    return labeled.agg(
        coalesce(F.sum("rows"), lit(0)).alias("messages_read"),
        (incoming - replaced - late).alias("messages_added"),
        replaced.alias("messages_replaced"),
        late.alias("messages_late"),
        (stored + incoming - replaced - late).alias("total_after"),
    )


def poll_reports(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the messages each poll reads and adds, assuming polls are loaded in order of first receipt."""
    polls = deliveries.groupBy("poll_id").agg(
        F.min("received_at").alias("polled_at"),
        count_distinct("receipt_handle").alias("messages_read"),
    )
    polls = checkpoint(polls)
    first_polls = (
        deliveries.join(prepare_lookup(polls.select("poll_id", "polled_at")), "poll_id")
        .groupBy("message_id")
        .agg(F.min(struct("polled_at", "poll_id"))["poll_id"].alias("poll_id"))
    )
    new_messages = first_polls.join(
        _stored_receipts(raw, deliveries), "message_id", "left_anti"
    )
    added_counts = new_messages.groupBy("poll_id").agg(
        count("*").alias("messages_added")
    )
    reports = checkpoint(
        polls.join(added_counts, "poll_id", "left").fillna({"messages_added": 0})
    )
    running = OrderedGroups.of(reports, [], ["polled_at", "poll_id"]).with_running_sum(
        so_far=col("messages_added")
    )
    return running.rows.select(
        *reports.columns, (col("so_far") + raw.count()).alias("total_after")
    )


def ack_status(deliveries: DataFrame, raw: DataFrame) -> DataFrame:
    """Label each delivery ``durable`` if the raw table has it or a later copy, otherwise ``missing`` or ``newer``."""
    stored = _stored_receipts(raw, deliveries)
    status = (
        when(col("stored_received_at").isNull(), "missing")
        .when(col("received_at") > col("stored_received_at"), "newer")
        .otherwise("durable")
    )
    joined = distinct_deliveries(deliveries, "message_id", "received_at").join(
        stored, "message_id", "left"
    )
    return joined.select(
        "receipt_handle",
        "message_id",
        "received_at",
        "stored_received_at",
        status.alias("status"),
    )


def redelivery_summary(
    deliveries: DataFrame, visibility_timeout: int = VISIBILITY_TIMEOUT_SECONDS * SECOND
) -> DataFrame:
    """Return each message's latest delivery and its counts of deliveries, body versions and early redeliveries."""
    hashed = deliveries.withColumn("digest", unhex(sha2("raw_body", 256)))
    deduplicated = checkpoint(
        distinct_deliveries(hashed, "message_id", "received_at", "digest")
    )
    ordered = OrderedGroups.of(
        deduplicated, ["message_id"], ["received_at", "receipt_handle"]
    )
    gap_micros = parse_iso_micros(col("received_at")) - parse_iso_micros(
        col("previous_at")
    )
    return (
        ordered.with_previous(previous_at=col("received_at"))
        .rows.groupBy("message_id")
        .agg(
            F.max(struct("received_at", "receipt_handle"))["receipt_handle"].alias(
                "receipt_handle"
            ),
            F.max("received_at").alias("received_at"),
            F.min("received_at").alias("first_received_at"),
            count("*").alias("deliveries"),
            count_distinct("digest").alias("body_versions"),
            count_if(gap_micros < visibility_timeout).alias("early_returns"),
        )
    )


def _stored_receipts(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return ``stored_received_at`` for each delivered ``message_id`` in the raw table. May include other messages."""
    return prefilter_by_keys(
        raw.selectExpr("message_id", "received_at AS stored_received_at"),
        deliveries,
        ["message_id"],
    )
