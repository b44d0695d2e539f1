"""Predict the probability that a cart add converts to a purchase within a day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    least,
    lit,
    log,
    when,
    zeroifnull,
)

from itemflow.analytics.journeys import CART_LIFETIME, get_cart_outcomes
from itemflow.functions.keys import in_test_split
from itemflow.functions.numbers import is_finite
from itemflow.functions.times import is_within_interval
from itemflow.operators.joins import join_null_safe, prepare_lookup
from itemflow.sources.scratch import checkpoint

FEATURES = ("platform_odds", "log_price", "has_coupon", "has_installments", "sold_out")
# Prior strength: the number of examples needed to move a rate or a weight halfway from its prior.
PRIOR_EXAMPLES = 20
TYPICAL_PRICE_USD = 50.0
HIGHEST_PRICE_USD = 20_000.0


def score_cart_adds(flat_df: DataFrame) -> DataFrame:
    """Fit a logistic regression on 75% of users and score the cart adds of the held-out users.

    Every feature comes from the cart add's own row, which prevents leakage from later events.
    """
    examples = checkpoint(_build_examples(flat_df))
    train_count, purchase_count = (
        examples.filter("NOT is_test").agg(count("*"), count_if("bought")).first()
    )
    base_rate = (purchase_count + 1) / (train_count + 2)
    if purchase_count in (0, train_count):
        return examples.filter("is_test").select(
            "id", "bought", lit(base_rate).alias("score")
        )

    examples = _with_platform_odds(examples, base_rate)
    features = array_to_vector(array(*FEATURES))
    label = col("bought").cast("double")
    train_df = examples.filter("NOT is_test").select(
        features.alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=PRIOR_EXAMPLES / train_count, tol=1e-4).fit(
        train_df
    )
    # Score with a column expression to avoid serializing the model and its training summary to the executors.
    log_odds = (
        sum(
            col(name) * float(weight)
            for name, weight in zip(FEATURES, model.coefficients)
        )
        + model.intercept
    )
    return examples.filter("is_test").select(
        "id", "bought", (1 / (1 + exp(-log_odds))).alias("score")
    )


def _build_examples(flat_df: DataFrame) -> DataFrame:
    price = col("price_in_usd")
    capped_price = when(
        is_finite(price) & (price > 0), least(price + 1, lit(HIGHEST_PRICE_USD))
    )
    cart_adds = get_cart_outcomes(
        flat_df,
        "platform",
        "price_in_usd",
        "coupon",
        "number_of_installments",
        "in_stock",
    )
    return cart_adds.select(
        "id",
        is_within_interval(
            col("event_timestamp"), col("bought_at"), CART_LIFETIME
        ).alias("bought"),
        in_test_split(col("user_id")).alias("is_test"),
        "platform",
        zeroifnull(log(capped_price / TYPICAL_PRICE_USD)).alias("log_price"),
        expr("int(coupon IS NOT NULL) AS has_coupon"),
        expr("int(number_of_installments IS NOT NULL) AS has_installments"),
        expr("IF(in_stock IN ('0', 'false'), 1, 0) AS sold_out"),
    )


def _with_platform_odds(examples: DataFrame, base_rate: float) -> DataFrame:
    """Target-encode the platform as the smoothed log odds of a purchase among its training examples."""
    smoothed_rate = (count_if("bought") + PRIOR_EXAMPLES * base_rate) / (
        count("*") + PRIOR_EXAMPLES
    )
    platform_rates = prepare_lookup(
        examples.filter("NOT is_test")
        .groupBy("platform")
        .agg(smoothed_rate.alias("rate"))
    )
    examples_with_rate = join_null_safe(
        examples, platform_rates, ["platform"], "left"
    ).fillna({"rate": base_rate})
    return examples_with_rate.withColumn("platform_odds", expr("ln(rate / (1 - rate))"))
