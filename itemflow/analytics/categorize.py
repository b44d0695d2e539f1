"""Impute missing product categories with a classifier trained on names, brands and prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    regexp_extract_all,
    when,
)

from itemflow.functions.keys import in_test_split
from itemflow.functions.names import all_not_null
from itemflow.functions.numbers import is_finite, most_frequent
from itemflow.operators.joins import prepare_lookup
from itemflow.schemas import PLACEHOLDERS
from itemflow.sources.scratch import checkpoint

# Additive smoothing: pseudocount per feature, distributed across categories in proportion to their priors.
SMOOTHING_PSEUDOCOUNT = 1.0


def predict_categories(flat_df: DataFrame) -> DataFrame:
    """Return each product's ``known_category``, ``role`` (train, test or unlabeled) and ``predicted_category``.

    The model is naive Bayes, stored as a sparse table of weights per feature and category, so neither the
    vocabulary nor the set of categories has to fit on one machine.
    """
    price = col("price")
    observations = checkpoint(
        flat_df.filter(all_not_null("item_id"))
        .groupBy(
            "item_id",
            *(
                when(~col(name).isin(*PLACEHOLDERS), col(name)).alias(name)
                for name in ("item_category", "item_name", "item_brand")
            ),
            when(is_finite(price), floor(log2(price))).alias("price_level"),
        )
        .count()
    )
    products = checkpoint(_label_products(observations))
    train_df = products.filter(col("role") == "train").select(
        "item_id", col("known_category").alias("category")
    )
    train_count = max(train_df.count(), 1)
    priors = train_df.groupBy("category").agg((count("*") / train_count).alias("prior"))
    (majority_category,) = priors.agg(
        most_frequent(col("category"), col("prior"))
    ).first()

    features = checkpoint(_extract_features(observations))
    counts = features.join(train_df, "item_id").groupBy("feature", "category").count()
    weight = (
        log1p(col("count") / (SMOOTHING_PSEUDOCOUNT * col("prior")))
        .cast("decimal(18,12)")
        .alias("weight")
    )
    weights = counts.join(prepare_lookup(priors), "category").select(
        "feature", "category", "prior", weight
    )
    scores = (
        features.join(prepare_lookup(weights), "feature")
        .groupBy("item_id", "category")
        .agg((log(F.max("prior")) + F.sum("weight")).alias("score"))
    )
    top_categories = scores.groupBy("item_id").agg(
        most_frequent(col("category"), col("score")).alias("best")
    )
    prediction = coalesce("best", lit(majority_category)).alias("predicted_category")
    return products.join(top_categories, "item_id", "left").select(
        *products.columns, prediction
    )


def _label_products(observations: DataFrame) -> DataFrame:
    category_counts = observations.groupBy("item_id", "item_category").agg(
        F.sum("count").alias("rows")
    )
    known_category = most_frequent(col("item_category"), col("rows")).alias(
        "known_category"
    )
    role = when(~all_not_null("known_category"), "unlabeled").when(
        in_test_split(col("item_id")), "test"
    )
    return (
        category_counts.groupBy("item_id")
        .agg(known_category)
        .withColumn("role", role.otherwise("train"))
    )


def _extract_features(observations: DataFrame) -> DataFrame:
    """Return the distinct name tokens, brands and price buckets observed for each product."""
    tokens = coalesce(
        regexp_extract_all(lower("item_name"), lit(r"[\p{L}\p{N}]+"), 0), array()
    )
    attributes = array(
        concat(lit("brand:"), lower("item_brand")), concat(lit("price:"), "price_level")
    )
    return (
        observations.select(
            "item_id", explode(concat(tokens, attributes)).alias("feature")
        )
        .dropna()
        .distinct()
    )
