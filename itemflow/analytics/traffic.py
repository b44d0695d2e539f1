"""Detect anomalous users such as bots, test devices and shared accounts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    nullif,
    pmod,
    struct,
    when,
)

from itemflow.functions.names import all_not_null
from itemflow.functions.numbers import floor_divide
from itemflow.functions.times import DAY, HOUR, MINUTE, parse_iso_micros
from itemflow.sources.scratch import checkpoint

PLATFORMS = ("ANDROID", "IOS", "WEB")
# Thresholds for plausible activity from one person on a working device.
MAX_MESSAGES_PER_MINUTE = 30
MAX_HOURS_PER_DAY = 16
MAX_SHARED_MINUTES = 2
MAX_CLOCK_AHEAD = HOUR
MAX_CLOCK_BEHIND = 365 * DAY
# Volume is an outlier beyond this many interquartile ranges above the upper quartile, on a log scale.
VOLUME_FENCE = 2.5
MIN_MESSAGES_FOR_CLOCK = 5


def detect_anomalous_users(flat_df: DataFrame) -> DataFrame:
    """Return per-user traffic metrics with an ``is_unusual`` flag and comma-separated ``reasons``.

    - ``volume``: the message count is far above that of other users.
    - ``bursts``: the peak per-minute message rate is implausible for a person.
    - ``never_sleeps``: the user is active for most hours of a day.
    - ``shared_account``: the user is repeatedly active on multiple platforms in the same minute.
    - ``wrong_clock``: most events have excessive clock skew, as seen on test devices.
    """
    metrics_df = checkpoint(_compute_traffic_metrics(flat_df))
    quartiles = metrics_df.approxQuantile("messages", [0.25, 0.75], 0.001) or [1, 1]
    log_q1, log_q3 = map(math.log, quartiles)
    volume_threshold = math.exp(log_q3 + VOLUME_FENCE * max(log_q3 - log_q1, 1.0))
    message_count = col("messages")
    anomaly_rules = {
        "volume": message_count > volume_threshold,
        "bursts": col("peak_minute_messages") > MAX_MESSAGES_PER_MINUTE,
        "never_sleeps": col("peak_day_hours") > MAX_HOURS_PER_DAY,
        "shared_account": col("shared_minutes") > MAX_SHARED_MINUTES,
        "wrong_clock": (message_count >= MIN_MESSAGES_FOR_CLOCK)
        & (2 * col("wrong_clock_messages") > message_count),
    }
    reasons = concat_ws(
        ",", *(when(condition, name) for name, condition in anomaly_rules.items())
    )
    return metrics_df.withColumns(
        {"is_unusual": reasons != "", "reasons": nullif(reasons, lit(""))}
    )


def _compute_traffic_metrics(flat_df: DataFrame) -> DataFrame:
    """Deduplicate messages, then aggregate them by minute, day and user."""
    event_time = col("event_timestamp")
    minute = col("minute")
    messages_df = (
        flat_df.filter(all_not_null("user_id"))
        .groupBy("user_id", "message_id")
        .agg(F.max(struct("received_at", event_time, "platform")).alias("latest"))
        .select("user_id", "latest.*")
    )
    received = parse_iso_micros(col("received_at"))
    platform_id = when(
        col("platform").isin(*PLATFORMS),
        array_position(lit([*PLATFORMS]), col("platform")),
    )
    per_minute_df = messages_df.groupBy(
        "user_id", floor_divide(event_time, MINUTE).alias("minute")
    ).agg(
        count("*").alias("messages"),
        count_if(
            ~event_time.between(received - MAX_CLOCK_BEHIND, received + MAX_CLOCK_AHEAD)
        ).alias("wrong_clock"),
        (F.min(platform_id) < F.max(platform_id)).alias("shared"),
    )
    hour_bit = F.pow(2, pmod(floor_divide(minute, 60), lit(24))).cast("int")
    per_day_df = per_minute_df.groupBy(
        "user_id", floor_divide(minute, DAY // MINUTE).alias("day")
    ).agg(
        F.sum("messages").alias("messages"),
        F.max(when(minute.isNotNull(), col("messages")).otherwise(0)).alias("peak"),
        coalesce(bit_count(bit_or(hour_bit)), lit(0)).alias("hours"),
        count_if(col("shared") & minute.isNotNull()).alias("shared"),
        F.sum("wrong_clock").alias("wrong_clock"),
    )
    return per_day_df.groupBy("user_id").agg(
        F.sum("messages").alias("messages"),
        count("day").alias("active_days"),
        F.max("peak").alias("peak_minute_messages"),
        F.max("hours").alias("peak_day_hours"),
        F.sum("shared").alias("shared_minutes"),
        F.sum("wrong_clock").alias("wrong_clock_messages"),
    )
