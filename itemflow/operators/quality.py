"""Data quality checks for the raw and item tables: timestamps, volume, reconciliation, validation and replays."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from itemflow.functions.keys import item_row_id
from itemflow.functions.times import (
    HOUR,
    is_in_date_range,
    is_iso_time,
    parse_iso_micros,
    utc_day,
    format_utc_timestamp,
)
from itemflow.operators.flatten import row_keys
from itemflow.operators.ordered import OrderedGroups
from itemflow.schemas import EVENT_FIELDS, ITEM_FIELDS, STRING
from itemflow.sources.scratch import checkpoint

LATE_AFTER = HOUR

HISTORY_DAYS = 7
# Alert when daily volume deviates from the baseline by more than this factor, unless the baseline is too low to judge.
ALERT_FACTOR = 2
MIN_USUAL_MESSAGES = 20


def normalized_times(messages: DataFrame) -> DataFrame:
    """Return each message's event, receipt and replay timestamps as UTC strings that sort chronologically."""
    event_time = col("body.event_timestamp")
    micros_df = messages.select(
        "message_id",
        event_time.alias("event"),
        parse_iso_micros(col("received_at")).alias("received"),
        parse_iso_micros(col("body.replay_timestamp")).alias("replay"),
    )
    utc_cols = [
        format_utc_timestamp(col(name)).alias(f"{name}_utc")
        for name in ("event", "received", "replay")
    ]
    return micros_df.select(
        "message_id", *utc_cols, utc_day(col("event")).alias("event_day")
    )


def ingest_lag(messages: DataFrame) -> DataFrame:
    """Summarize event-to-receipt lag per receipt day and platform, with exact percentiles."""
    received = col("received")
    event_time = col("body.event_timestamp")
    lag = col("lag")
    lags_df = (
        messages.filter(is_in_date_range(event_time) & is_iso_time(col("received_at")))
        .withColumn("received", parse_iso_micros(col("received_at")))
        .select(
            utc_day(received).alias("received_day"),
            "body.platform",
            (received - event_time).alias("lag"),
            xxhash64("message_id").alias("tie_break"),
        )
    )
    groups = OrderedGroups.of(
        lags_df, ["received_day", "platform"], ["lag", "tie_break"]
    )
    ranked_df = groups.with_running_sum(place=lit(1)).with_totals(size=count("*")).rows

    def percentile(percent: int) -> Column:
        return F.min(when(col("place") * 100 >= col("size") * percent, lag)).alias(
            f"p{percent}_micros"
        )

    return ranked_df.groupBy("received_day", "platform").agg(
        count("*").alias("messages"),
        percentile(50),
        percentile(95),
        F.max(lag).alias("max_micros"),
        count_if(lag > LATE_AFTER).alias("late_messages"),
        count_if(lag < 0).alias("early_messages"),
    )


def volume_by_day(flat_df: DataFrame) -> DataFrame:
    """Count messages per receipt day and platform, setting ``alert`` to ``drop`` or ``spike`` for anomalies.

    ``usual_messages`` is the baseline: the median of the previous seven days. Days on which a platform sent
    no messages are included with a count of zero, as long as the baseline is above zero.
    """
    day = col("received_day")
    offset = col("ahead")
    messages = col("messages")
    baseline = col("usual_messages")
    receipts_df = flat_df.select("message_id", "received_at", "platform").distinct()
    daily = receipts_df.groupBy(
        utc_day(parse_iso_micros(col("received_at"))).alias("received_day"), "platform"
    )
    daily = checkpoint(daily.agg(count_distinct("message_id").alias("messages")))
    (last_day,) = daily.agg(F.max(unix_date(day))).first()

    # Explode each count over its own day and the following days. Days without messages contribute no rows,
    # which is equivalent to trailing zeros in the descending sort.
    prior_counts = sort_array(collect_list(when(offset > 0, messages)), asc=False)
    alert = when(messages * ALERT_FACTOR < baseline, "drop").when(
        messages > baseline * ALERT_FACTOR, "spike"
    )
    return (
        daily.withColumn("ahead", explode(lit(list(range(HISTORY_DAYS + 1)))))
        .filter(unix_date(day) + offset <= lit(last_day))
        .groupBy(date_add(day, offset).alias("received_day"), "platform")
        .agg(
            F.sum(when(offset == 0, messages).otherwise(0)).alias("messages"),
            zeroifnull(get(prior_counts, HISTORY_DAYS // 2)).alias("usual_messages"),
        )
        .filter((messages > 0) | (baseline > 0))
        .withColumn("alert", when(baseline >= MIN_USUAL_MESSAGES, alert))
    )


def reconcile(raw_df: DataFrame, flat_df: DataFrame) -> DataFrame:
    """Compare expected and stored item rows for each message in either table, and report which has the newer copy."""
    expected_df = row_keys(raw_df).selectExpr(
        "message_id", "id", "received_at AS raw_at", "1 AS expected"
    )
    stored_df = flat_df.selectExpr(
        "message_id", "id", "received_at AS flat_at", "1 AS stored"
    )
    latest_receipts = [
        F.max("raw_at").alias("raw_at"),
        F.max("flat_at").alias("flat_at"),
    ]
    per_id_df = (
        expected_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy("message_id", "id")
        .agg(
            count("expected").alias("expected"),
            count("stored").alias("stored"),
            *latest_receipts,
        )
    )
    per_message_df = per_id_df.groupBy("message_id").agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("stored").alias("stored_rows"),
        count_if(col("stored") == 0).alias("missing_rows"),
        count_if(col("expected") == 0).alias("orphan_rows"),
        *latest_receipts,
    )
    status = (
        when(col("stored_rows") == 0, "raw_only")
        .when(col("expected_rows") == 0, "flat_only")
        .when(col("flat_at") < col("raw_at"), "flat_behind")
        .when(col("flat_at") > col("raw_at"), "flat_ahead")
        .otherwise("same_receipt")
    )
    count_cols = ["expected_rows", "stored_rows", "missing_rows", "orphan_rows"]
    return per_message_df.select("message_id", status.alias("status"), *count_cols)


def find_rule_violations(flat_df: DataFrame) -> DataFrame:
    """Validate item rows against the table's data model, returning one row per item row and violated ``rule``."""
    received_at = col("received_at")
    event = struct(*EVENT_FIELDS)
    numeric_fields = [
        name for name, data_type in ITEM_FIELDS.items() if data_type != STRING
    ]
    row_rules = {
        "wrong_id": col("id") != item_row_id(col("message_id"), col("item_id")),
        "empty_event": reduce(and_, (col(name).isNull() for name in EVENT_FIELDS)),
        "bad_time": received_at.isNull()
        | ~is_iso_time(received_at)
        | ~is_iso_time(col("replay_timestamp")),
        "negative_amount": reduce(or_, (col(name) < 0 for name in numeric_fields)),
    }
    groups = OrderedGroups.of(
        flat_df.withColumns(row_rules), ["message_id"], ["id"]
    ).with_totals(
        latest_receipt=F.max(received_at),
        least_event=F.min(event),
        greatest_event=F.max(event),
    )
    rules = {name: col(name) for name in row_rules} | {
        "mixed_copies": received_at < col("latest_receipt"),
        "event_conflict": col("least_event") != col("greatest_event"),
    }
    violations = array(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return groups.rows.select(
        "id", explode(violations).alias("rule"), "message_id"
    ).dropna(subset="rule")


def mark_replays(messages: DataFrame) -> DataFrame:
    """Flag duplicates by linking each message to the first with the same user, event name, timestamp and item ids."""
    key_cols = [
        col(f"body.{name}") for name in ("user_id", "event_name", "event_timestamp")
    ]
    has_null_key = reduce(or_, (column.isNull() for column in key_cols))
    event = struct(
        *key_cols,
        coalesce("body.items.item_id", array()),
        when(has_null_key, col("message_id")),
    )
    events_df = messages.select(
        "message_id",
        "received_at",
        col("body.replay_timestamp").isNotNull().alias("is_replay"),
        sha2(to_json(event), 256).alias("event"),
    )
    earliest = F.min(struct("is_replay", "received_at", "message_id"))
    df = (
        OrderedGroups.of(events_df, ["event"], ["message_id"])
        .with_totals(first=earliest, copies=count("*"))
        .rows
    )
    first_id = col("first.message_id")
    return df.select(
        "message_id",
        first_id.alias("original_id"),
        "copies",
        (col("message_id") != first_id).alias("is_duplicate"),
    )
