"""Test graph algorithms on worst-case topologies."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from itemflow.analytics.baskets import (
    find_frequent_itemsets,
    find_co_purchase_components,
)
from itemflow.operators import graph
from itemflow.operators.graph import component_roots, page_rank
from tests.comparing import assert_same_rows


def test_long_chain_and_star_each_form_one_component(spark):
    chain = Random(3).sample(range(200), 200)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(500, 600)), (700, 700)]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in (*range(501, 600), 999)
    ]
    assert_same_rows(
        component_roots(spark.createDataFrame(edges, "one int, other int")), expected
    )


def test_page_rank_matches_exact_solution_with_skew_closed_cycle_and_dangling_nodes(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_SALT", 10)
    rng, num_nodes, damping = Random(4), 200, 0.85
    weights = np.zeros((num_nodes, num_nodes))
    for _ in range(300):
        weights[rng.choice([0, rng.randrange(num_nodes)]), rng.randrange(150)] += 1
    weights[:, 1] += 1
    weights[[197, 198, 199], [198, 199, 197]] = 1
    transitions = np.where(weights.any(axis=0), weights, 1)
    expected = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions / transitions.sum(axis=0),
        np.full(num_nodes, (1 - damping) / num_nodes),
    )

    edges = [
        (int(source), int(target), int(weights[target, source]))
        for target, source in np.argwhere(weights)
    ]
    edges = spark.createDataFrame(edges, "source bigint, target bigint, weight int")
    scores = dict(
        page_rank(spark.range(num_nodes).toDF("node"), edges, damping).collect()
    )
    assert [scores[node] for node in range(num_nodes)] == pytest.approx(
        expected, rel=1e-8
    )


def test_large_order_is_not_exploded_into_all_item_pairs(spark):
    large_order_df = spark.range(100_000).selectExpr(
        "'huge' AS message_id", "string(id) AS item_id"
    )
    small_order_df = spark.createDataFrame(
        [("small", "1"), ("small", "2")], large_order_df.schema
    )
    purchases_df = large_order_df.union(small_order_df).selectExpr(
        "*", "'purchase' AS event_name"
    )
    expected_itemsets = [
        ("1", None, None, None, 1, 2),
        ("2", None, None, None, 1, 2),
        ("1", "2", None, None, 2, 2),
    ]
    assert_same_rows(find_frequent_itemsets(purchases_df), expected_itemsets)
    assert_same_rows(
        find_co_purchase_components(purchases_df).filter("group_size > 1"),
        [("1", "1", 2), ("2", "1", 2)],
    )
