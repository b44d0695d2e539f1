"""Test that each merge strategy produces the rows and counts defined by the merge rule."""

from random import Random

import pytest

from itemflow.operators import joins
from itemflow.operators.changes import column_changes
from itemflow.operators.key_comparison import NEW, compare_keys
from itemflow.operators.merge import MergeRule
from itemflow.operators.table_merge import Batch, stage_upsert
from itemflow.sources.tables import Table
from tests import by_hand
from tests.comparing import assert_same_rows

RULE = MergeRule(("id",), tie_break="seq")
STORED_SCHEMA = "id string, received_at string, old string"
BATCH_SCHEMA = "id string, received_at string, seq int, new string"


@pytest.fixture(params=["with broadcasts", "without broadcasts"])
def any_plan(request, monkeypatch) -> None:
    if request.param == "without broadcasts":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "a table")


def merge(table: Table, rows: list, rule: MergeRule = RULE):
    staged = stage_upsert(
        table,
        table.version(),
        Batch(table.spark.createDataFrame(rows, BATCH_SCHEMA), rule),
    )
    staged.commit()
    return staged


def test_merge_keeps_entire_latest_row_and_is_idempotent(spark, table, any_plan):
    rng = Random(1)
    timestamps = [None, "", "1", "2"]
    keys = [None, "", *map(str, range(60))]
    stored_rows = [
        {"id": key, "received_at": rng.choice(timestamps), "old": "kept"}
        for key in keys[:40]
    ]
    batch_rows = [
        {
            "id": rng.choice(keys[:2] + keys[10:]),
            "received_at": rng.choice(timestamps),
            "seq": seq,
            "new": str(seq),
        }
        for seq in range(120)
    ]
    expected = by_hand.latest(stored_rows + batch_rows, "id")
    table.append(spark.createDataFrame(stored_rows, STORED_SCHEMA))

    for expected_added in (len(expected) - len(stored_rows), 0):
        staged = merge(table, rng.sample(batch_rows, len(batch_rows)))
        assert table.read().columns == ["id", "received_at", "old", "new"]
        assert_same_rows(
            table.read(), [map(row.get, table.read().columns) for row in expected]
        )
        assert (staged.rows_read, staged.rows_added) == (
            len(batch_rows),
            expected_added,
        )


def test_stored_tie_break_makes_merge_independent_of_batch_order(table, any_plan):
    rule = MergeRule(("id",), tie_break="seq", store_tie_break=True)
    merge(table, [("a", "1", 2, "wins"), ("b", "1", 1, "loses")], rule)
    merge(table, [("a", "1", 1, "loses"), ("b", "1", 2, "wins")], rule)
    assert [row.new for row in table.read().collect()] == ["wins", "wins"]


def test_empty_batch_writes_nothing(table, any_plan):
    merge(table, [])
    assert table.version() is None
    merge(table, [("a", "1", 1, "x")])
    merge(table, [])
    assert table.version_numbers() == [1]


def test_merge_rewrites_only_files_with_replaced_rows(spark, table):
    for row in [("untouched", "5", "x"), ("late", "5", "x"), ("replaced", "5", "x")]:
        table.append(spark.createDataFrame([row], STORED_SCHEMA).coalesce(1))
    merge(
        table,
        [("late", "4", 1, "y"), ("replaced", "6", 2, "y"), ("added", "1", 3, "y")],
    )
    assert table.version(3).files & table.version().files == table.version(2).files

    changes_df = column_changes(table, table.version(3), table.version(), "id")
    assert_same_rows(
        changes_df,
        [("received_at", 0, 0, 1, 2), ("old", 0, 1, 0, 2), ("new", 1, 0, 0, 2)],
    )


def test_first_merge_deduplicates_stored_keys(spark, table, any_plan):
    rows = [
        ("a", "1", "old"),
        ("a", "3", "latest"),
        ("a", "2", "old"),
        ("c", "1", "old"),
        ("c", "1", "old"),
    ]
    spark.createDataFrame(rows, STORED_SCHEMA).write.parquet(table.path)
    table.adopt()
    staged = merge(table, [("b", "1", 1, "added"), ("c", "2", 2, "replaces both")])
    assert_same_rows(
        table.read().drop("new"),
        [("a", "3", "latest"), ("b", "1", None), ("c", "2", None)],
    )
    assert (staged.rows_added, table.version().unique_by, table.version_numbers()) == (
        1,
        ("id",),
        [1, 2],
    )


def test_updating_recent_rows_rewrites_few_files(spark, table):
    rows = [
        (f"key {number}", f"2026-01-{1 + number // 1000:02}T00:00:00", 0, "first")
        for number in range(30_000)
    ]
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    try:
        files_before = merge(table, rows).version.files
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files_after = merge(
        table, [(*row[:3], "again") for row in rows[-200:]]
    ).version.files
    assert (
        len(files_before) >= 8
        and len(files_before - files_after) <= len(files_before) / 4
    )


@pytest.mark.parametrize(
    ("limit", "share"), [(joins.BROADCAST_LIMIT_BYTES, 0.005), (20_000, 0.1)]
)
def test_key_prefilter_has_few_false_positives_even_above_broadcast_limit(
    spark, monkeypatch, limit, share
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    stored_df, batch_df = (
        spark.range(count).selectExpr("nullif(string(id), '7') AS id")
        for count in (1_000_000, 10_000)
    )
    filtered_df = joins.prefilter_by_keys(stored_df, batch_df, ["id"])
    assert (
        batch_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.count() - 10_000 < share * 1_000_000
    )


def test_detects_change_when_value_moves_to_adjacent_column(spark, table):
    for row in [("a", "x", None), ("a", None, "x")]:
        table.replace(spark.createDataFrame([row], STORED_SCHEMA))
    changes_df = column_changes(table, table.version(1), table.version(2), "id")
    assert_same_rows(changes_df, [("received_at", 0, 1, 0, 0), ("old", 1, 0, 0, 0)])


def test_removing_many_keys_shuffles_only_candidate_rows(spark, as_if_large):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "string(id) AS id", "'1' AS received_at"
    )
    with compare_keys(None, df.filter("id % 20 = 0"), RULE) as comparison:
        removed_keys = comparison.keys(NEW)
        remaining_ids = [int(row.id) for row in removed_keys.removed_from(df).collect()]
    assert removed_keys.size_bytes > joins.BROADCAST_LIMIT_BYTES
    assert sorted(remaining_ids) == [number for number in range(20_000) if number % 20]
    # A shuffle join would have sorted the rows lexicographically by their string IDs.
    assert remaining_ids[:18_000] == sorted(remaining_ids[:18_000])


def test_single_duplicate_key_does_not_trigger_full_batch_ranking(spark, table):
    rows = [(str(number), "1", 1, "once") for number in range(2000)] + [
        ("7", "2", 2, "again")
    ]
    ranked_row_counts = []

    def resolve_conflicts(conflicts_df):
        ranked_row_counts.append(conflicts_df.count())
        return RULE.winners(conflicts_df)

    stage_upsert(
        table,
        None,
        Batch(
            spark.createDataFrame(rows, BATCH_SCHEMA), RULE, settle=resolve_conflicts
        ),
    ).commit()
    assert_same_rows(
        table.read().select("id", "new"), {row[0]: row[3] for row in rows}.items()
    )
    assert 2 <= sum(ranked_row_counts) < 20
