"""Market basket analysis: co-purchased pairs, frequent itemsets and connected components."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    get,
    least,
    struct,
    when,
)

from itemflow.analytics.events import PURCHASE, is_event
from itemflow.functions.names import all_not_null
from itemflow.operators.graph import component_roots
from itemflow.operators.joins import prepare_lookup
from itemflow.operators.pairs import pairs_within_groups
from itemflow.sources.scratch import checkpoint

MAX_ITEMSET_SIZE = 4
MIN_SUPPORT_COUNT = 2
# Relative minimum support: a frequent itemset must also appear in at least 1 in this many orders.
ORDERS_PER_OCCURRENCE = 10_000


def find_co_purchased_pairs(flat_df: DataFrame) -> DataFrame:
    """Return every pair of products bought in the same order, with order counts and lift."""
    order_lines = _get_order_lines(flat_df)
    order_count = order_lines.select("order").distinct().count()
    item_counts = prepare_lookup(order_lines.groupBy("item").count())
    pair_counts = (
        pairs_within_groups(order_lines, ["order"], "item")
        .groupBy("lesser", "greater")
        .count()
    )
    lift = (
        col("pair_orders").cast("double")
        * order_count
        / (col("orders_a").cast("double") * col("orders_b"))
    )
    return (
        pair_counts.toDF("item_a", "item_b", "pair_orders")
        .join(item_counts.toDF("item_a", "orders_a"), "item_a")
        .join(item_counts.toDF("item_b", "orders_b"), "item_b")
        .select(
            "item_a",
            "item_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def find_frequent_itemsets(
    flat_df: DataFrame, max_size: int = MAX_ITEMSET_SIZE
) -> DataFrame:
    """Return the frequent itemsets of up to ``max_size`` products, with exact order counts.

    As in Apriori, candidates are generated level by level from two frequent itemsets that differ in their last item.
    """
    order_lines = _get_order_lines(flat_df)
    min_support = max(
        MIN_SUPPORT_COUNT,
        -(-order_lines.select("order").distinct().count() // ORDERS_PER_OCCURRENCE),
    )
    occurrences = _get_singleton_occurrences(order_lines)
    levels = []
    for size in range(1, max_size + 1):
        levels.append(_filter_frequent_itemsets(occurrences, min_support))
        if size < max_size:
            occurrences = checkpoint(_extend_itemsets(occurrences, levels[-1]))
    itemsets = reduce(DataFrame.union, levels).withColumn(
        "items", array_append("prefix", col("item"))
    )
    return itemsets.select(
        *(get("items", index).alias(f"item_{index + 1}") for index in range(max_size)),
        F.size("items").alias("set_size"),
        "order_count",
    )


def find_co_purchase_components(flat_df: DataFrame) -> DataFrame:
    """Assign each purchased product to its connected component in the graph of repeated co-purchases."""
    order_lines = _get_order_lines(flat_df)
    singletons = _get_singleton_occurrences(order_lines)
    edges = _filter_frequent_itemsets(
        _extend_itemsets(
            singletons, _filter_frequent_itemsets(singletons, MIN_SUPPORT_COUNT)
        ),
        MIN_SUPPORT_COUNT,
    )
    roots = component_roots(edges.select(col("prefix")[0].alias("first"), "item")).toDF(
        "item", "root"
    )
    members = order_lines.select("item").distinct().join(roots, "item", "left")
    members = members.select(
        col("item").alias("item_id"), coalesce("root", "item").alias("group_id")
    )
    component_sizes = roots.groupBy(col("root").alias("group_id")).agg(
        (count("*") + 1).alias("group_size")
    )
    members_with_size = members.join(
        prepare_lookup(component_sizes), "group_id", "left"
    ).fillna({"group_size": 1})
    return members_with_size.select("item_id", "group_id", "group_size")


def _get_order_lines(flat_df: DataFrame) -> DataFrame:
    purchases = flat_df.filter(is_event(PURCHASE) & all_not_null("item_id"))
    return checkpoint(
        purchases.select(
            col("message_id").alias("order"), col("item_id").alias("item")
        ).distinct()
    )


def _get_singleton_occurrences(order_lines: DataFrame) -> DataFrame:
    """Return the occurrences of 1-itemsets. An itemset is a ``prefix`` plus a last ``item``; orders sort by size."""
    lines_with_size = order_lines.join(
        prepare_lookup(order_lines.groupBy("order").count()), "order"
    )
    return lines_with_size.selectExpr(
        "struct(count, order) AS order",
        "CAST(array() AS ARRAY<STRING>) AS prefix",
        "item",
    )


def _filter_frequent_itemsets(occurrences: DataFrame, min_support: int) -> DataFrame:
    itemsets = occurrences.groupBy("prefix", "item").agg(
        count("*").alias("order_count"), F.max("order").alias("largest")
    )
    return itemsets.filter(col("order_count") >= min_support)


def _extend_itemsets(occurrences: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    """Extend itemsets by one item and return all occurrences of the candidates that may be in two or more orders.

    Such an itemset occurs in some order that is not the largest order of either parent itemset. Candidates
    are therefore generated from the smaller orders only, so a single huge order is never exploded into pairs
    (prefix filtering, Bayardo et al. 2007). The only occurrence this can miss is in the smaller of the two
    parents' largest orders, and one semi join recovers it.
    """
    pruned = occurrences.join(
        prepare_lookup(frequent_itemsets), ["prefix", "item"]
    ).filter(col("order") < col("largest"))
    parents = checkpoint(
        pruned.select("order", "prefix", struct("item", "largest").alias("half"))
    )
    pairs = checkpoint(pairs_within_groups(parents, ["order", "prefix"], "half"))
    left, right = col("lesser"), col("greater")
    parent_to_check = when(left["largest"] < right["largest"], right).otherwise(left)
    recovered_pairs = (
        pairs.drop("order")
        .distinct()
        .withColumns(
            {
                "order": least(left["largest"], right["largest"]),
                "item": parent_to_check["item"],
            }
        )
        .join(occurrences, ["order", "prefix", "item"], "left_semi")
    )
    return pairs.unionByName(recovered_pairs.drop("item")).select(
        "order",
        array_append("prefix", left["item"]).alias("prefix"),
        right["item"].alias("item"),
    )
