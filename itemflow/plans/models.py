"""Machine learning models trained on the item table."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.analytics.categorize import predict_categories
from itemflow.analytics.conversion import score_cart_adds
from itemflow.analytics.recommendations import recommend, build_training_pairs
from itemflow.analytics.segments import segment_users
from itemflow.plans.inputs import item_rows


def cart_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the add-to-cart events of held-out users with their outcome and predicted purchase probability."""
    return score_cart_adds(
        item_rows(spark, data_dir, "number_of_installments", "in_stock")
    )


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, holding out their most recently discovered product from training."""
    return recommend(build_training_pairs(item_rows(spark, data_dir)))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by browsing, add-to-cart and purchase activity."""
    return segment_users(item_rows(spark, data_dir))


def item_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, brand and price."""
    return predict_categories(item_rows(spark, data_dir))
