"""Test that CLI commands run their jobs and print the job reports."""

import json
from pathlib import Path

import pytest

from itemflow.cli import main
from itemflow.schemas import RECORD, STRING, build_struct
from tests.building import make_delivery, item, append_parquet, make_message


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments: object) -> object:
        main([*map(str, arguments)])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


@pytest.fixture
def source(tmp_path) -> str:
    return append_parquet(
        tmp_path / "queue",
        [make_delivery("h", "m", "1", item("a"), item("b"), user_id="u")],
    )


def test_etl_stages_run_individually_and_end_to_end(run, source, tmp_path):
    raw_path, flat_path, csv_path, ack_log_path = (
        tmp_path / name for name in ("raw", "flat", "items.csv", "acks")
    )
    assert (
        run("ingest", source, raw_path, "--ack-log", ack_log_path)["messages_added"]
        == 1
    )
    assert run("transform", raw_path, flat_path, "--mode", "changed") == {
        "rows_written": 2
    }
    assert run("transform", raw_path, flat_path)["total_rows"] == 2
    assert run("export", flat_path, csv_path, "--user-share", 0) == {"rows_exported": 0}
    report = run(
        "etl", source, raw_path, flat_path, csv_path, "--ack-log", ack_log_path
    )
    assert (report["ingest"]["messages_read"], report["rows_exported"]) == (0, 2)
    assert len(run("unused-files", flat_path, "--versions-kept", 1)) == 1


def test_export_of_streamed_table_omits_internal_columns(run, source, tmp_path):
    run(
        "stream",
        "--job",
        "queue-to-flat",
        source,
        tmp_path / "checkpoint",
        tmp_path / "flat",
    )
    assert run("export", tmp_path / "flat", tmp_path / "items.csv") == {
        "rows_exported": 2
    }
    assert (
        (tmp_path / "items.csv").read_text().splitlines()[0].endswith(",creative_slot")
    )


def test_adopted_directory_supports_etl_erase_and_publish(spark, run, source, tmp_path):
    raw_path = append_parquet(
        tmp_path / "raw", [make_message("old", "0", user_id="v")], RECORD
    )
    flat_path = tmp_path / "flat"
    run("adopt", raw_path)
    run("etl", source, raw_path, flat_path, tmp_path / "items.csv")
    with pytest.raises(ValueError, match="parameter keys"):
        run("transform", raw_path, tmp_path / "other", "--max-keys", -1)
    requests_path = append_parquet(
        tmp_path / "requests", [{"user_id": "v"}], build_struct(user_id=STRING)
    )
    report = run("erase", requests_path, raw_path, flat_path, tmp_path / "items.csv")
    assert report == {
        "messages_erased": 1,
        "left_to_remove": [f"file:{file}" for file in Path(raw_path).glob("*.parquet")],
    }
    assert run("publish", raw_path, tmp_path / "plain") == {"rows_published": 1}
    assert spark.read.parquet(str(tmp_path / "plain")).first().message_id == "m"


def test_query_writes_all_rows_to_output(spark, run, odd_dir, tmp_path):
    run("query", "normalize_event_times", odd_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 300


def test_unknown_query_exits_and_lists_available_queries(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "no_such_query", "folder")
    assert "daily_revenue" in capsys.readouterr().err
