"""Test that the models return complete results on any dataset and beat simple baselines on held-out data."""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from itemflow.functions.times import DAY, HOUR, MINUTE, SECOND
from itemflow.plans import behaviour, models
from tests import odd_shop
from tests.comparing import assert_same_rows, run_concurrently, sql_rows

CART_ADDS_SQL = f"""
    SELECT id, coalesce(platform, '?'), sha256(user_id) < '4', EXISTS (
        FROM items_flat p WHERE p.event_name = 'purchase' AND p.user_id = a.user_id AND p.item_id = a.item_id
        AND p.event_timestamp::HUGEINT - a.event_timestamp BETWEEN 0 AND {DAY})
    FROM items_flat a WHERE event_name = 'add_to_cart' AND user_id || item_id || event_timestamp IS NOT NULL"""
KNOWN_PRODUCTS_SQL = """
    SELECT user_id, list(item_id ORDER BY first_known, item_id) FROM (
        SELECT user_id, item_id, min(event_timestamp) AS first_known FROM items_flat
        WHERE event_name IN ('view_item', 'add_to_cart', 'purchase')
          AND user_id || item_id || event_timestamp IS NOT NULL GROUP BY 1, 2)
    GROUP BY 1"""
MOVES_SQL = f"""
    SELECT item_id, if(event_timestamp::HUGEINT - lag(event_timestamp) OVER visit <= {30 * MINUTE},
                       nullif(lag(item_id) OVER visit, item_id), NULL)
    FROM items_flat WHERE event_name = 'view_item' AND user_id || item_id || event_timestamp IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY event_timestamp, id)"""


@pytest.fixture(params=["large_sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def rows_of(spark, data_dir):
    queries = [
        models.cart_conversion_model,
        models.item_recommendations,
        models.user_segments,
        models.item_category_model,
        behaviour.item_view_rank,
        behaviour.unusual_user_detection,
    ]
    return lambda query: run_concurrently(spark, data_dir, queries)(query).rows


@pytest.fixture
def is_measurable(data_dir, large_sample_dir) -> bool:
    """Return whether there is enough held-out data for meaningful accuracy metrics."""
    return data_dir == large_sample_dir


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_cart_conversion_auc_is_near_or_above_platform_baseline(
    rows_of, data_dir, is_measurable
):
    cart_adds = sql_rows(CART_ADDS_SQL, data_dir)
    predictions = rows_of(models.cart_conversion_model)
    assert_same_rows(
        [row[:2] for row in predictions],
        [(key, label) for key, _, is_test, label in cart_adds if is_test],
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    if is_measurable:
        cart_adds = pd.DataFrame(
            cart_adds, columns=["id", "platform", "is_test", "bought"]
        )
        train = cart_adds[~cart_adds.is_test]
        test = cart_adds[cart_adds.is_test]
        baseline_scores = test.platform.map(
            train.groupby("platform").bought.mean()
        ).fillna(train.bought.mean())
        model_scores = test.id.map({row.id: row.score for row in predictions})
        assert (
            compute_roc_auc(model_scores, test.bought)
            >= compute_roc_auc(baseline_scores, test.bought) - 0.02
        )


@pytest.mark.parametrize("query", [models.cart_conversion_model, models.user_segments])
def test_scoring_works_in_session_with_observed_metrics(spark, odd_dir, query):
    """Spark 4.1 cannot serialise a session with observed metrics, or a model whose summary references that session."""
    session = spark.newSession()
    session.range(1).observe(Observation(), count("*")).collect()
    assert query(session, odd_dir).collect()


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    rows_of, data_dir, is_measurable
):
    history = dict(sql_rows(KNOWN_PRODUCTS_SQL, data_dir))
    held_out = {
        user: products.pop() for user, products in history.items() if len(products) >= 3
    }
    popularity = Counter(
        product for products in history.values() for product in products
    )
    recommended = defaultdict(dict)
    for user, rank, product, score in sorted(rows_of(models.item_recommendations)):
        assert (
            rank == len(recommended[user]) + 1
            and product in popularity
            and product not in history[user]
        )
        assert math.isfinite(score) and score <= min(
            recommended[user].values(), default=score
        )
        recommended[user][product] = score
    assert all(
        len(recommended[user]) == min(10, len(popularity) - len(history[user]))
        for user in history
    )
    if is_measurable:
        ranking = sorted(
            popularity, key=lambda product: (-popularity[product], product)
        )
        baseline = {
            user: [*islice((item for item in ranking if item not in history[user]), 10)]
            for user in held_out
        }
        hits = [
            sum(product in top_k[user] for user, product in held_out.items())
            for top_k in (recommended, baseline)
        ]
        assert hits[0] > hits[1]


def test_segments_cover_all_users_and_form_compact_clusters(
    rows_of, data_dir, is_measurable
):
    event_names = ("view_item_list", "view_item", "add_to_cart", "purchase")
    counts_sql = ", ".join(
        f"count(DISTINCT message_id) FILTER (event_name = '{name}')"
        for name in event_names
    )
    expected = sql_rows(
        f"SELECT user_id, {counts_sql} FROM items_flat WHERE user_id IS NOT NULL GROUP BY 1",
        data_dir,
    )
    users = rows_of(models.user_segments)
    assert_same_rows([row[:-1] for row in users], expected)
    point_count = len({row[1:-1] for row in users})
    assert len({row[1:] for row in users}) == point_count
    assert {row.segment for row in users} == set(range(min(5, point_count)))
    if is_measurable:
        points = np.log1p([row[1:-1] for row in users])
        segments = np.array([row.segment for row in users])
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(5)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == segments).mean() >= 0.95
        assert ((points - centroids[segments]) ** 2).sum() <= (
            (points - points.mean(axis=0)) ** 2
        ).sum() / 2


def test_each_distinct_point_gets_own_segment_when_fewer_than_k(spark, tmp_path):
    events = {"idle": "search", "idle too": None, "buyer": "purchase"}
    rows = [
        {"id": user, "message_id": user, "user_id": user, "event_name": name}
        for user, name in events.items()
    ]
    segments_df = models.user_segments(
        spark, odd_shop.write_tables(tmp_path, items_flat=rows)
    )
    assert_same_rows(
        segments_df.select("user_id", "segment"),
        [("idle", 0), ("idle too", 0), ("buyer", 1)],
    )


def test_category_model_halves_majority_class_baseline_errors(
    rows_of, data_dir, is_measurable
):
    category_mode_sql = """
        SELECT item_id,
               first(item_category ORDER BY n DESC, item_category) FILTER (item_category NOT IN ('', '(not set)'))
        FROM (SELECT item_id, item_category, count(*) AS n FROM items_flat WHERE item_id IS NOT NULL GROUP BY 1, 2)
        GROUP BY 1"""

    def assign_split(item_id: str, category: str | None) -> str:
        is_test = hashlib.sha256(item_id.encode()).hexdigest()[0] in "0123"
        return "unlabeled" if category is None else "test" if is_test else "train"

    products = rows_of(models.item_category_model)
    assert_same_rows(
        [row[:-1] for row in products],
        [(*row, assign_split(*row)) for row in sql_rows(category_mode_sql, data_dir)],
    )
    class_counts = Counter(
        row.known_category for row in products if row.role == "train"
    )
    assert all(row.predicted_category in class_counts for row in products)
    if is_measurable:
        test = [row for row in products if row.role == "test"]
        majority_class = max(class_counts, key=class_counts.get)
        errors = sum(row.predicted_category != row.known_category for row in test)
        assert errors <= sum(row.known_category != majority_class for row in test) / 2


def test_view_rank_matches_exact_pagerank(rows_of, data_dir):
    views = sql_rows(MOVES_SQL, data_dir)
    node_index = {
        product: index
        for index, product in enumerate({product for product, _ in views})
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for target, source in views:
        if source is not None:
            transitions[node_index[target], node_index[source]] += 1
    weights = np.where(transitions.any(axis=0), transitions, 1)
    exact = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(node_index), 0.15),
    )

    ranked = rows_of(behaviour.item_view_rank)
    assert sorted(row.item_id for row in ranked) == sorted(node_index)
    for product, inbound_count, score in ranked:
        assert inbound_count == transitions[node_index[product]].sum()
        assert score == pytest.approx(
            exact[node_index[product]] / len(node_index), rel=1e-7
        )


def test_flags_synthetic_bots_and_shared_accounts(spark, tmp_path):
    def make_events(
        user: str, offsets: range, platforms: tuple[str, ...] = ("WEB",)
    ) -> list[dict]:
        return [
            {
                "id": f"{user}-{index}",
                "message_id": f"{user}-{index}",
                "received_at": "2026-02-01T00:00:00+00:00",
                "user_id": user,
                "event_timestamp": odd_shop.NEW_YEAR_MICROS + offset,
                "platform": platforms[index % len(platforms)],
            }
            for index, offset in enumerate(offsets)
        ]

    rows = [
        row
        for n in range(1, 41)
        for row in make_events(f"person{n}", range(0, n * 10 * MINUTE, 40 * MINUTE))
    ]
    rows += make_events("scraper", range(0, 40 * SECOND, SECOND))
    rows += make_events("monitor", range(0, 20 * DAY, HOUR))
    rows += make_events("family", range(0, 5 * MINUTE, 30 * SECOND), ("WEB", "IOS"))
    rows += make_events("test device", range(900 * DAY, 906 * DAY, DAY))
    users = behaviour.unusual_user_detection(
        spark, odd_shop.write_tables(tmp_path, items_flat=rows)
    ).collect()
    assert len(users) == 44
    assert {row.user_id: row.reasons for row in users if row.is_unusual} == {
        "scraper": "bursts",
        "monitor": "volume,never_sleeps",
        "family": "shared_account",
        "test device": "wrong_clock",
    }


def test_anomaly_detection_covers_all_users_with_low_flag_rate(
    rows_of, data_dir, is_measurable
):
    counts_sql = "SELECT user_id, count(DISTINCT message_id) FROM items_flat WHERE user_id IS NOT NULL GROUP BY 1"
    users = rows_of(behaviour.unusual_user_detection)
    assert_same_rows([row[:2] for row in users], sql_rows(counts_sql, data_dir))
    if is_measurable:
        assert max(users, key=lambda row: row.messages).is_unusual
        assert sum(row.is_unusual for row in users) < 0.02 * len(users)
