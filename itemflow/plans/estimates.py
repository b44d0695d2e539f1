"""Approximate queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from itemflow.analytics import sketches
from itemflow.plans.inputs import deliveries, item_rows, messages, new_table


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate distinct users per day, per week and overall."""
    sketch_table = new_table(spark, "user_sketches")
    sketch_table.replace(sketches.build_daily_user_sketches(item_rows(spark, data_dir)))
    return sketches.estimate_users_per_period(sketch_table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper price quantiles per event name and category."""
    return sketches.estimate_price_quantiles(item_rows(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for roughly 0.5% or more of all item rows."""
    return sketches.find_frequent_items(item_rows(spark, data_dir))


def approx_seen_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the raw table's ids and use it to identify queued messages that are definitely new."""
    bloom_filter = sketches.MessageIdBloomFilter(new_table(spark, "seen_ids"))
    bloom_filter.rebuild(messages(spark, data_dir))
    deliveries_by_message = deliveries(spark, data_dir).groupBy("message_id")
    return bloom_filter.mark(
        deliveries_by_message.agg(count_distinct("receipt_handle").alias("deliveries"))
    )
