"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.analytics import baskets
from itemflow.plans.inputs import item_rows

_LINES_SQL = """
lines AS (
    SELECT DISTINCT message_id, item_id FROM items_flat WHERE event_name = 'purchase' AND item_id IS NOT NULL
), pairs AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders
    FROM lines a JOIN lines b USING (message_id) GROUP BY 1, 2
)"""


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products purchased in the same order, with their lift."""
    return baskets.find_co_purchased_pairs(item_rows(spark, data_dir))


ITEMS_BOUGHT_TOGETHER_SQL = f"""
WITH {_LINES_SQL}, products AS (SELECT item_id, count(*) AS n FROM lines GROUP BY 1)
SELECT pairs.*, a.n AS orders_a, b.n AS orders_b,
       pair_orders * (SELECT count(DISTINCT message_id) FROM lines) / (a.n * b.n) AS lift
FROM pairs JOIN products a ON a.item_id = item_a JOIN products b ON b.item_id = item_b
WHERE item_a < item_b
"""


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four products purchased in the same order, as bundle candidates."""
    return baskets.find_frequent_itemsets(item_rows(spark, data_dir))


FREQUENT_ITEM_SETS_SQL = f"""
WITH RECURSIVE {_LINES_SQL}, subsets AS (
    SELECT message_id, [item_id] AS items FROM lines
    UNION ALL
    SELECT message_id, list_append(items, item_id) FROM subsets JOIN lines USING (message_id)
    JOIN pairs ON item_a = items[-1] AND item_b = item_id AND pair_orders >= 2
    WHERE item_id > items[-1] AND len(items) < 4
)
SELECT items[1] AS item_1, items[2] AS item_2, items[3] AS item_3, items[4] AS item_4,
       len(items)::INTEGER AS set_size, count(*) AS order_count
FROM subsets GROUP BY items
HAVING count(*) >= 2 AND 10000 * count(*) >= (SELECT count(DISTINCT message_id) FROM lines)
"""


def item_basket_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph linking products that are repeatedly purchased together."""
    return baskets.find_co_purchase_components(item_rows(spark, data_dir))


ITEM_BASKET_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINES_SQL}, reachable AS (
    SELECT item_id, item_id AS other FROM lines
    UNION
    SELECT item_b, other FROM reachable JOIN pairs ON item_a = item_id WHERE pair_orders >= 2 AND other < item_b
)
SELECT item_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reachable GROUP BY 1
"""
