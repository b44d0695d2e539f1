"""Recommend unseen products to each user, based on views, cart adds and purchases.

The model is a popularity mixture: a user's next product is drawn by popularity from either the whole
catalogue or a subcategory they have interacted with, where recent interactions carry more weight.
Within each such category (the ``shelf`` column) the ranking is the same for all users, so only the top of
each user's categories needs scoring. This gives the exact top N without a cross join of users and products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    when,
)

from itemflow.analytics.events import (
    ADD_TO_CART,
    PURCHASE,
    USER_AND_ITEM,
    VIEW_ITEM,
    filter_product_events,
)
from itemflow.functions.numbers import most_frequent
from itemflow.operators.joins import prepare_lookup
from itemflow.operators.ordered import OrderedGroups
from itemflow.operators.skew import first_per_group
from itemflow.schemas import PLACEHOLDERS
from itemflow.sources.scratch import checkpoint

NUM_RECOMMENDATIONS = 10
MIN_PRODUCTS_TO_HOLD_OUT = 3
# Weight of global popularity, on a scale where a user's latest product gives its subcategory a weight of 1.
GLOBAL_POPULARITY_WEIGHT = 1.0
# Recency decay exponent: a user's n-th most recent product has weight n ** -RECENCY_POWER.
RECENCY_POWER = 1.5

_RANKS_PER_RUN = 256
_GLOBAL_CATEGORY = ""


def build_training_pairs(flat_df: DataFrame, hold_out: bool = True) -> DataFrame:
    """Return distinct user-item interactions with their subcategory (``shelf``) and a 1-based ``recency`` rank.

    With ``hold_out``, the most recently discovered product of each user with enough products is left out for evaluation.
    """
    subcategory = when(
        ~col("item_category2").isin(*PLACEHOLDERS), col("item_category2")
    )
    pairs = filter_product_events(flat_df, VIEW_ITEM, ADD_TO_CART, PURCHASE).groupBy(
        *USER_AND_ITEM
    )
    pairs = checkpoint(
        pairs.agg(
            F.min("event_timestamp").alias("first_known"),
            F.min(subcategory).alias("shelf"),
        )
    )
    ordered = OrderedGroups.of(pairs, ["user_id"], ["first_known", "item_id"])
    numbered = ordered.with_running_sum(nth=lit(1)).with_totals(known=count("*")).rows
    holdout_count = (lit(hold_out) & (col("known") >= MIN_PRODUCTS_TO_HOLD_OUT)).cast(
        "int"
    )
    recency = (col("known") - holdout_count - col("nth") + 1).alias("recency")
    return numbered.select(*USER_AND_ITEM, "shelf", recency).filter(col("recency") > 0)


def recommend(pairs: DataFrame, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the ``top_n`` unseen products, with ``place`` and ``score``, for each user from ``build_training_pairs``."""
    pairs = checkpoint(pairs)
    category_rankings = prepare_lookup(_rank_products_by_category(pairs))
    # Decimal sums are order-independent, so tied scores stay tied.
    weight = F.pow("recency", -RECENCY_POWER).cast("decimal(18,12)")
    candidate_ranks = (
        pairs.drop("shelf")
        .join(category_rankings, "item_id")
        .groupBy("user_id", "shelf")
        .agg(F.sum(weight).alias("weight"), count("*").alias("known"))
        # This depth still leaves ``top_n`` candidates after excluding the user's seen products in the category.
        .withColumn("depth", col("known") + top_n)
        # A shared account may have seen the whole catalogue, so repartition ranks in chunks before exploding to avoid skew.
        .withColumn("first", expr(f"explode(sequence(1, depth, {_RANKS_PER_RUN}))"))
        .repartition("user_id", "shelf", "first")
        .withColumn(
            "rank",
            expr(
                f"explode(sequence(first, least(first + {_RANKS_PER_RUN - 1}, depth)))"
            ),
        )
    )
    category_score = when(
        col("shelf") != _GLOBAL_CATEGORY, col("weight") * col("share")
    ).otherwise(0.0)
    score = category_score + GLOBAL_POPULARITY_WEIGHT * col("users") / max(
        pairs.count(), 1
    )
    candidates = (
        candidate_ranks.join(category_rankings, ["shelf", "rank"])
        .groupBy(*USER_AND_ITEM)
        .agg(F.max(score).alias("score"))
    )
    unseen_candidates = candidates.join(pairs, USER_AND_ITEM, "left_anti")
    recommendations = first_per_group(
        unseen_candidates, ["user_id"], [desc("score"), asc("item_id")], top_n
    )
    return recommendations.select("user_id", "place", "item_id", "score")


def _rank_products_by_category(pairs: DataFrame) -> DataFrame:
    """Return each product's ``users``, ``rank`` and ``share``, both in its most frequent subcategory and globally."""
    counts_by_item = pairs.groupBy("item_id", "shelf").count().groupBy("item_id")
    products = counts_by_item.agg(
        most_frequent(col("shelf"), col("count")).alias("usual"),
        F.sum("count").alias("users"),
    )
    category = explode(array_compact(array("usual", lit(_GLOBAL_CATEGORY)))).alias(
        "shelf"
    )
    category_products = checkpoint(
        products.select("item_id", "users", (-col("users")).alias("rarity"), category)
    )
    ordered = OrderedGroups.of(category_products, ["shelf"], ["rarity", "item_id"])
    ranked = (
        ordered.with_running_sum(rank=lit(1))
        .with_totals(shelf_users=F.sum("users"))
        .rows
    )
    return ranked.selectExpr(
        "shelf", "rank", "item_id", "users", "users / shelf_users AS share"
    )
