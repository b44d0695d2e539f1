"""Test physical plan properties whose effects only show at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from itemflow.operators import joins
from itemflow.operators.skew import latest_per_key
from itemflow.plans import dashboard, inputs, payloads
from itemflow.sources.scratch import new_workspace, shared_folder


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_read_schema_fields(plan: str) -> set[str]:
    return set(
        re.findall(
            r"(\w+):(?:string|bigint|double)",
            " ".join(re.findall("ReadSchema: .*", plan)),
        )
    )


@pytest.mark.parametrize(
    "query",
    [
        payloads.decode_message_bodies,
        payloads.decode_items_text,
        payloads.parse_items_text,
        payloads.items_text_loss_audit,
        payloads.body_schema_drift,
        payloads.body_type_mismatches,
    ],
)
def test_audits_parse_each_body_once(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert (
        plan.count('"_seal":')
        == extract_plan_operators(plan).count("ArrowEvalPython")
        == 1
    )


def test_event_filters_are_pushed_down_to_scan(spark, odd_dir, plan_of):
    plan = plan_of(dashboard.top_items_per_category(spark, odd_dir))
    assert re.search(
        r"PushedFilters: .*EqualTo\(event_name,purchase\)", plan
    ) and "item_name" not in extract_read_schema_fields(plan)


def test_duplicates_are_dropped_before_shuffle(spark, odd_dir, plan_of):
    operators = extract_plan_operators(
        plan_of(
            latest_per_key(
                inputs.deliveries(spark, odd_dir), ["message_id"], ["received_at"]
            )
        )
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    ("size", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_when_small(spark, as_if_large, plan_of, size, join):
    assert join in extract_plan_operators(
        plan_of(spark.range(10**9).join(joins.prepare_lookup(spark.range(size)), "id"))
    )


def test_workspace_is_under_configured_checkpoint_dir(spark):
    assert new_workspace(spark).startswith(
        "file:" + spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)
