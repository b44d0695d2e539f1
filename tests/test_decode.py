"""Test typed decoding rules with examples and payloads of extreme size, all of them synthetic."""

import json
import math
import random

import pytest
from pyspark.sql.functions import avg, col

from itemflow.functions import items_text
from itemflow.operators.payload_audit import text_losses, text_scalars
from itemflow.plans import inputs
from itemflow.schemas import DELIVERY
from tests import by_hand

PARSE_CASES = {
    "[{item_id=P1, price=9.5, quantity=2}]": [
        {"item_id": "P1", "price": 9.5, "quantity": 2}
    ],
    "[{item_name=Shirt (red, blue), coupon=(not set)}]": [
        {"item_name": "Shirt (red, blue)"}
    ],
    "[{item_name=Shirt, blue}]": [{"item_name": "Shirt"}],
    "[{item_name=a=b, colour=red}]": [{"item_name": "a=b"}],
    "[{price=1, item_id=A, item_id=B}]": [{"item_id": "B", "price": 1.0}],
    "[{item_id=007, item_name=1.50, coupon=true}]": [
        {"item_id": "7", "item_name": "1.5", "coupon": "true"}
    ],
    "[{quantity=2.0, price=abc}]": [{}],
    "[{item_params=[{key=k, value={int_value=1}}]}]": [
        {"item_params": [{"key": "k", "value": {"int_value": 1}}]}
    ],
    "[{coupon=(x}, {coupon=x)}]": [{"coupon": "(x}"}],
    '[{"item_id": "x"}]': [{}],
    "[]": [],
    "[,]": [None],
    "": None,
    "{item_id=solo}": None,
    "[{coupon=x), item_id=P1}]": None,
}


def deliveries_from_bodies(spark, *bodies: str):
    return spark.createDataFrame(
        [("m", "t", body, str(i), i) for i, body in enumerate(bodies)], DELIVERY
    )


def deliveries_from_item_texts(spark, *texts: str):
    return deliveries_from_bodies(
        spark, *(json.dumps({"items": text}) for text in texts)
    )


def test_nearly_all_sample_texts_parse_without_python_fallback(spark, sample_dir):
    raw_items = (
        by_hand.extract_raw_items(row["raw_body"])
        for row in by_hand.read_rows(sample_dir, inputs.QUEUE)
    )
    texts_df = spark.createDataFrame(
        [(items,) for items in raw_items if isinstance(items, str)], "text string"
    )
    is_fully_parsed = items_text.is_fully_parsed(
        col("text"), items_text.to_records("text")
    )
    assert texts_df.agg(avg(is_fully_parsed.cast("int"))).first()[0] == pytest.approx(
        1, abs=0.07
    )
