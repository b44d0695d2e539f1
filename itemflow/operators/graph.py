"""Connected components and PageRank as iterative joins, checkpointed to shared storage to truncate lineage."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from itemflow.operators.skew import task_count, with_group_totals
from itemflow.sources.scratch import cached, checkpoint

DAMPING = 0.85
# Convergence tolerance: iteration stops once the total error across all scores cannot exceed this.
MAX_TOTAL_ERROR = 1e-9
# Source nodes with more edges than this are salted to distribute their edges across tasks.
LINKS_PER_SALT = 100_000
_STEPS_PER_CHECKPOINT = 10

# Each node has a self-loop flagged ``kept`` that carries its own columns through an iteration, avoiding a second join.
_PASS_ON = """
    SELECT /*+ SHUFFLE_HASH(senders) */ target AS node, max(kept * salts) AS salts, {carried},
        sum(share * gain{last}) AS gain{step}
    FROM {{links}} JOIN (SELECT *, explode(sequence(0L, salts - 1)) AS sent_to FROM ({state})) AS senders
        ON source = node AND salt = sent_to
    GROUP BY target"""


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``edges`` has two columns, the endpoints of each edge. Uses the alternating large-star/small-star algorithm
    of Kiveris et al. (2014), which converges in few iterations even on long chains and never adds edges.
    """
    src, dst = edges.columns
    node = col("node")
    root = col("root")
    min_node = col("least")
    links = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    links = checkpoint(links.filter(node != root).distinct())
    while not _is_star_forest(links):
        bidirectional = links.union(links.select(root, node))
        neighbors = with_group_totals(
            bidirectional, ["node"], "root", least=(F.min, least(node, root))
        )
        large_star = (
            neighbors.filter(root > node)
            .select(root.alias("node"), min_node.alias("root"))
            .distinct()
        )
        parents = with_group_totals(large_star, ["node"], "root", least=(F.min, root))
        small_star = parents.select(
            when(root == min_node, node).otherwise(root).alias("node"),
            min_node.alias("root"),
        )
        links = checkpoint(small_star.distinct())
    return links


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node points to exactly one root and no root has an outgoing edge."""
    endpoints = links.select("node", lit(1).alias("out")).union(
        links.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("out").alias("out"), count("*").alias("ends")
    )
    return degrees.filter((col("out") > 0) & (col("ends") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Every node starts with a residual (``gain``) of 1. Each iteration adds the residual to the node's value and
    propagates it along outgoing edges, scaled by ``damping``. The remaining residuals bound the error.
    Dangling nodes distribute their rank uniformly. This needs no special handling, because it would only rescale
    the values, and the scores are the values normalized to sum to 1.

    Edges are partitioned once and cached. Only the per-node residuals are shuffled.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    outgoing = with_group_totals(
        edges, ["source"], "target", total=(F.sum, col("weight")), out=(F.sum, lit(1))
    )
    salt = f"pmod(xxhash64(target), ceil(out / {LINKS_PER_SALT})) AS salt"
    transitions = outgoing.selectExpr(
        "source", salt, "target", f"{damping}D * weight / total AS share", "0 AS kept"
    )
    all_edges = checkpoint(
        transitions.union(nodes.selectExpr("node", "0L", "node", "0D", "1"))
    )
    salt_counts = all_edges.groupBy(col("source").alias("node")).agg(
        (F.max("salt") + 1).alias("salts")
    )
    state = salt_counts.selectExpr("*", "0D AS value", "1D AS gain0")

    query = "SELECT * FROM {state}"
    state_cols = ["value"]
    for step in range(1, _STEPS_PER_CHECKPOINT + 1):
        state_cols.append(f"gain{step - 1}")
        sum_exprs = ", ".join(f"sum(kept * {name}) AS {name}" for name in state_cols)
        query = _PASS_ON.format(
            state=query, carried=sum_exprs, last=step - 1, step=step
        )
    with cached(
        all_edges.repartition(task_count(all_edges), "source", "salt")
    ) as links:
        while True:
            state, residual, total = _extrapolate_state(
                checkpoint(links.sparkSession.sql(query, links=links, state=state))
            )
            if 2 * residual <= (1 - damping) * MAX_TOTAL_ERROR * total:
                return state.select("node", (col("value") / total).alias("score"))


def _extrapolate_state(steps: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next state, the L1 norm of its residuals, and the sum of its values.

    Any linear combination of the per-iteration states is also a valid state if its weights sum to 1. The one that
    minimizes the residual (reduced rank extrapolation) is much closer to convergence than the last state, which
    is the fallback.
    """
    gain_cols = [f"gain{step}" for step in range(_STEPS_PER_CHECKPOINT + 1)]
    row_idx, col_idx = np.tril_indices(len(gain_cols))
    dot_products = (
        f"coalesce(sum(gain{i} * gain{j}), 0D)" for i, j in zip(row_idx, col_idx)
    )
    gram_matrix = np.zeros((len(gain_cols), len(gain_cols)))
    gram_matrix[row_idx, col_idx] = gram_matrix[col_idx, row_idx] = steps.selectExpr(
        *dot_products
    ).first()
    coef = np.linalg.solve(
        gram_matrix + np.diag(1e-12 * gram_matrix.diagonal() + 1e-100),
        np.ones(len(gain_cols)),
    )

    def combine(weights: np.ndarray) -> str:
        return " + ".join(
            f"{weight:.17e}D * {gain}" for weight, gain in zip(weights, gain_cols)
        )

    candidates = [
        (combine(w), f"value + {combine(1 - np.cumsum(w))}")
        for w in (coef / coef.sum(), np.eye(len(gain_cols))[-1])
    ]
    metrics = steps.selectExpr(
        *(f"array(sum(abs({gain})), sum({value}))" for gain, value in candidates)
    ).first()
    (residual, total), (gain, value) = min(zip(metrics, candidates))
    return (
        steps.selectExpr("node", "salts", f"{value} AS value", f"{gain} AS gain0"),
        residual or 0.0,
        total or 1.0,
    )
