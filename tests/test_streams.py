"""Test that streams resume from checkpoints and stay correct with late data and replayed batches."""

from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from itemflow.functions.times import (
    MIN_TIMESTAMP_MICROS,
    HOUR,
    MAX_TIMESTAMP_MICROS,
    MINUTE,
)
from itemflow.plans import inputs, streams
from itemflow.schemas import PRODUCT_EVENT, RECORD
from itemflow.sources.files import Location
from itemflow.sources.tables import Table
from itemflow.streaming import feeds, shoppers, tables
from itemflow.streaming.replay import replay
from itemflow.streaming.runner import Inbox
from tests import by_hand
from tests.building import make_delivery, item, append_parquet, make_message
from tests.comparing import assert_same_rows


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(
        str(tmp_path / "inbox"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def target(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "target")


def delete_checkpoint_commit(inbox: Inbox, batch_id: int) -> None:
    """Delete a batch's commit log entry to simulate a crash between the sink write and the checkpoint commit."""
    for file in Path(inbox.checkpoint, "commits").glob(f"*{batch_id}*"):
        file.unlink()


def test_each_new_message_is_emitted_once(spark, data_dir):
    queue = by_hand.read_rows(data_dir, inputs.QUEUE)
    stored_ids = {row["message_id"] for row in by_hand.read_rows(data_dir, inputs.RAW)}
    feed = streams.stream_new_message_feed(spark, data_dir).collect()
    assert sorted(row.message_id for row in feed) == sorted(
        {row["message_id"] for row in queue} - stored_ids
    )
    assert set(map(tuple, feed)) <= {
        (row["message_id"], row["receipt_handle"], row["received_at"]) for row in queue
    }


def test_hourly_counts_ignore_redeliveries(spark, data_dir):
    groups = defaultdict(dict)
    for row in by_hand.decode_delivery_rows(by_hand.read_rows(data_dir, inputs.QUEUE)):
        time = row["body"]["event_timestamp"]
        hour = (
            time // HOUR * HOUR
            if time is not None and MIN_TIMESTAMP_MICROS <= time <= MAX_TIMESTAMP_MICROS
            else None
        )
        groups[hour, row["body"]["event_name"]][row["receipt_handle"]] = row[
            "message_id"
        ]
    expected = [
        (*group, len(set(handles.values())), len(handles))
        for group, handles in groups.items()
    ]
    assert_same_rows(streams.stream_hourly_event_counts(spark, data_dir), expected)


def test_batches_are_bounded_and_rerun_without_new_input_is_noop(spark, inbox, target):
    for handle, received_at in [("h1", "2"), ("h2", "1")]:
        append_parquet(
            Path(inbox.path),
            [
                make_delivery(handle, "m", received_at),
                make_delivery(f"{handle}b", handle, "1"),
            ],
        )
    for _ in range(2):
        tables.queue_to_raw(spark, inbox, target.path)
        assert target.version_numbers() == [1, 2]
    assert_same_rows(
        target.read().select("message_id", "received_at"),
        [("m", "2"), ("h1", "1"), ("h2", "1")],
    )


def test_param_key_keeps_its_column_when_case_variant_arrives(spark, inbox, target):
    for message_id, params in [
        ("m1", {"size": "S"}),
        ("m2", {"Size": "M", "size": "L"}),
    ]:
        append_parquet(
            Path(inbox.path),
            [make_message(message_id, "1", item("a", **params))],
            RECORD,
        )
        tables.raw_to_flat(spark, inbox, target.path)
    assert target.read().columns[-2] == "size"
    assert_same_rows(
        [row[-2:] for row in target.read().collect()], [("S", None), ("L", "M")]
    )


def test_late_event_merges_sessions_and_is_counted_once_on_replay(spark, inbox, target):
    def ingest_events(*minutes: int) -> None:
        append_parquet(
            Path(inbox.path),
            [
                make_message("m", "1", user_id="u", event_timestamp=minute * MINUTE)
                for minute in minutes
            ],
            RECORD,
        )
        shoppers.track_sessions(spark, inbox, target.path)

    ingest_events(0, 60)
    assert target.read().count() == 2
    ingest_events(30)
    delete_checkpoint_commit(inbox, 1)
    shoppers.track_sessions(spark, inbox, target.path)
    assert_same_rows(target.read(), [("u", 0, 60 * MINUTE, 3, 0)])


def test_late_purchase_clears_only_earlier_cart_events(spark, inbox, target):
    def ingest_and_get_cart(*events: tuple[str, int, int | None]) -> list[tuple]:
        rows = [
            dict(zip(PRODUCT_EVENT.names, ("id", "u", "a", *event))) for event in events
        ]
        append_parquet(Path(inbox.path), rows, PRODUCT_EVENT)
        shoppers.track_carts(spark, inbox, target.path)
        return [row[2:] for row in shoppers.open_carts(spark, target.path).collect()]

    assert ingest_and_get_cart(
        ("add_to_cart", 10, 5), ("add_to_cart", 30, 3), ("remove_from_cart", 40, None)
    ) == [(7, 40)]
    assert ingest_and_get_cart(("purchase", 20, 1)) == [(2, 40)]


def test_batch_replay_is_idempotent_for_counts_and_feeds(
    spark, inbox, target, tmp_path
):
    append_parquet(
        Path(inbox.path),
        [
            make_delivery(handle, "m", "1", event_timestamp=5, event_name="search")
            for handle in "ab"
        ],
    )
    feed_inbox = Inbox(inbox.path, str(tmp_path / "other"))
    raw_path = append_parquet(tmp_path / "raw", [], RECORD)
    for _ in range(2):
        feeds.count_events_per_hour(spark, inbox, target.path)
        feeds.announce_new_messages(spark, feed_inbox, raw_path, str(tmp_path / "feed"))
        delete_checkpoint_commit(inbox, 0)
        delete_checkpoint_commit(feed_inbox, 0)
    assert_same_rows(target.read(), [(0, "search", 1, 2)])
    assert Table(spark, tmp_path / "feed").read().count() == 1


def test_state_partition_count_is_applied_without_changing_session_conf(
    spark, inbox, target
):
    append_parquet(Path(inbox.path), [make_delivery("h", "m", "1")])
    original_conf = spark.conf.getAll
    feeds.count_events_per_hour(spark, replace(inbox, state_partitions=3), target.path)
    assert len(list(Path(inbox.checkpoint).glob("state/0/[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


def test_stream_join_distributes_hot_key_and_resumes_from_checkpoint(
    spark, inbox, tmp_path
):
    def ingest_and_get_matches(event: str, count: int):
        rows = [
            dict(zip(PRODUCT_EVENT.names, (f"{event} {index}", "u", "a", event, 5, 1)))
            for index in range(count)
        ]
        append_parquet(Path(inbox.path), rows, PRODUCT_EVENT)
        feeds.match_carts_to_purchases(
            spark, replace(inbox, state_partitions=4), str(tmp_path / "matches")
        )
        return spark.read.schema(feeds.CART_MATCH).parquet(str(tmp_path / "matches"))

    assert ingest_and_get_matches("add_to_cart", 100).isEmpty()
    matches_df = ingest_and_get_matches("purchase", 3)
    assert matches_df.distinct().count() == matches_df.count() == 300
    assert matches_df.select("_metadata.file_path").distinct().count() > 2
    assert list(Path(inbox.checkpoint).rglob("*.changelog")) and not list(
        Path(inbox.checkpoint).rglob("*.delta")
    )


def test_small_table_with_many_files_uses_few_state_partitions(spark, tmp_path):
    for index in range(70):
        queue_path = append_parquet(
            tmp_path / "queue", [make_delivery(f"h{index}", "m", "1")]
        )
    inboxes = []
    replay(
        spark.read.parquet(queue_path),
        "receipt_handle",
        str(tmp_path / "replay"),
        inboxes.append,
    )
    assert [inbox.state_partitions for inbox in inboxes] == [2, 2]


def test_updated_counts_are_upserted_from_temporary_files(
    spark, inbox, target, tmp_path, monkeypatch
):
    original_stage_upsert = feeds.stage_upsert
    files_read = []

    def stage_upsert_spy(table, base, batch):
        files_read.extend(batch.rows.inputFiles())
        return original_stage_upsert(table, base, batch)

    monkeypatch.setattr(feeds, "stage_upsert", stage_upsert_spy)
    for handle in "ab":
        append_parquet(
            Path(inbox.path),
            [make_delivery(handle, "m", "1", event_timestamp=5, event_name="search")],
        )
    feeds.count_events_per_hour(spark, inbox, target.path)
    assert_same_rows(target.read(), [(0, "search", 1, 2)])
    assert files_read and sorted(
        path.name for path in (tmp_path / "target").iterdir()
    ) == ["_versions", "data"]


def test_state_partitions_grow_at_most_with_square_root_of_table_size(
    spark, tmp_path, monkeypatch
):
    session, inboxes = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", 10_000)
    for size in (10**8, 10**10):
        monkeypatch.setattr(Location, "total_size", lambda _, size=size: size)
        replay(session.range(3), "id", str(tmp_path / str(size)), inboxes.append)
    small_table_partitions = inboxes[0].state_partitions
    large_table_partitions = inboxes[-1].state_partitions
    assert (
        small_table_partitions < large_table_partitions
        and large_table_partitions**2 <= 100 * small_table_partitions**2
    )
