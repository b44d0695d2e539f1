"""Segment users by their browsing, cart and purchase behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count_if, lit, log1p, when

from itemflow.analytics.events import (
    ADD_TO_CART,
    PURCHASE,
    VIEW_ITEM,
    VIEW_LIST,
    is_event,
)
from itemflow.functions.names import all_not_null
from itemflow.sources.scratch import checkpoint

NUM_SEGMENTS = 5
COUNTED_EVENTS = {
    "lists": VIEW_LIST,
    "views": VIEW_ITEM,
    "adds": ADD_TO_CART,
    "purchases": PURCHASE,
}
_MAX_FIT_ATTEMPTS = 5


def segment_users(flat_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each user's message counts and a ``segment`` assigned by k-means on the log-transformed counts.

    Most users share their counts with others, so the model is fitted on distinct points weighted by frequency.
    """
    is_counted_event = is_event(*COUNTED_EVENTS.values())
    event_cols = [
        when(is_counted_event, col(name)).alias(name)
        for name in ("event_name", "message_id")
    ]
    messages = (
        flat_df.filter(all_not_null("user_id"))
        .select("user_id", *event_cols)
        .distinct()
    )
    count_exprs = [
        count_if(is_event(name)).alias(column)
        for column, name in COUNTED_EVENTS.items()
    ]
    users = checkpoint(messages.groupBy("user_id").agg(*count_exprs))
    features = array_to_vector(array(*map(log1p, COUNTED_EVENTS))).alias("features")

    points = checkpoint(users.groupBy(*COUNTED_EVENTS).count())
    sample_points = points.select(array(*COUNTED_EVENTS)).take(num_segments + 1)
    if len(sample_points) <= num_segments:
        centroids = lit(sorted(row[0] for row in sample_points)).cast(
            "array<array<bigint>>"
        )
        return users.withColumn(
            "segment",
            (array_position(centroids, array(*COUNTED_EVENTS)) - 1).cast("int"),
        )
    return (
        _fit_kmeans(points.select("*", features), num_segments)
        .transform(users.select("*", features))
        .drop("features")
    )


def _fit_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Fit a k-means model with no empty clusters."""
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", maxIter=50, tol=0.01
    )
    for seed in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
    # Fall back to distinct data points as centroids, so each cluster contains at least its own centroid.
    return kmeans.setInitMode("random").setMaxIter(0).fit(points)
