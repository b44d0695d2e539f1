"""Audience metrics: active users, cohort retention and buyer spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from itemflow.analytics.events import PURCHASE, is_event, select_user_days
from itemflow.functions.names import all_not_null
from itemflow.functions.numbers import finite_sum, most_frequent
from itemflow.functions.times import week_start
from itemflow.operators.joins import prepare_lookup
from itemflow.operators.ordered import OrderedGroups
from itemflow.sources.scratch import checkpoint

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def compute_weekly_retention(flat_df: DataFrame) -> DataFrame:
    """Compute active users and the retention rate for each weekly cohort, by weeks since first activity."""
    user_weeks = (
        select_user_days(flat_df)
        .select("user_id", week_start(col("event_day")).alias("week"))
        .distinct()
    )
    # Each user has at most one row per calendar week here, so the window partitions stay small.
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        cohorts.groupBy("cohort_week", week_no)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def active_users(flat_df: DataFrame) -> DataFrame:
    """Count new users and exact rolling 1-, 7- and 28-day distinct users for each day with activity.

    Only a user's latest visit counts towards a given day, so each visit covers the days until their next
    one (its ``reach``). Visits are pre-aggregated by day and reach before being exploded over those days.
    """
    max_window_days = max(ACTIVITY_WINDOW_DAYS)
    age = col("age")
    visits = col("visits")
    # Each user has at most one row per calendar day here, so the window partitions stay small.
    user_window = Window.partitionBy("user_id").orderBy("event_day")
    days_covered = least(
        datediff(lead("event_day").over(user_window), "event_day"), lit(max_window_days)
    )
    return (
        select_user_days(flat_df)
        .distinct()
        .select(
            "event_day",
            days_covered.alias("reach"),
            (row_number().over(user_window) == 1).alias("is_first"),
        )
        .groupBy("event_day", "reach")
        .agg(count("*").alias("visits"), count_if("is_first").alias("firsts"))
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .groupBy(date_add("event_day", age).alias("event_day"))
        .agg(
            F.sum(when(age == 0, col("firsts"))).alias("new_users"),
            *(
                F.sum(when(age < days, visits)).alias(f"users_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
        )
        .filter(all_not_null("new_users"))
    )


def summarize_buyers(flat_df: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics, recency rank and top category for each buyer."""
    purchases = flat_df.filter(
        is_event(PURCHASE) & all_not_null("user_id", "event_timestamp")
    )
    totals = purchases.groupBy("user_id").agg(
        count_distinct("message_id").alias("order_count"),
        F.min("event_timestamp").alias("first_purchase"),
        F.max("event_timestamp").alias("last_purchase"),
        finite_sum(col("item_revenue_in_usd")).alias("revenue_usd"),
    )
    top_category = most_frequent(col("item_category"), col("count")).alias(
        "top_category"
    )
    top_categories = (
        purchases.groupBy("user_id", "item_category")
        .count()
        .groupBy("user_id")
        .agg(top_category)
    )
    buyers = checkpoint(totals.join(top_categories, "user_id"))

    recency_counts = checkpoint(
        buyers.groupBy("last_purchase")
        .count()
        .withColumn("age", bitwise_not("last_purchase"))
    )
    cumulative_counts = (
        OrderedGroups.of(recency_counts, [], ["age"])
        .with_running_sum(so_far=col("count"))
        .rows
    )
    ranks = cumulative_counts.select(
        "last_purchase", (col("so_far") - col("count") + 1).alias("recency_rank")
    )
    return buyers.join(prepare_lookup(ranks), "last_purchase").select(
        *totals.columns, "recency_rank", "top_category"
    )
