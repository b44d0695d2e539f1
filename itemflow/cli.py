"""Command-line interface with one subcommand per job. Job reports are printed as single-line JSON."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass

from pyspark.sql import SparkSession

from itemflow.jobs import erasure, export, ingest, maintenance, transform
from itemflow.jobs.etl import EtlPaths, run_etl
from itemflow.plans import ready_made_queries
from itemflow.session import build_session
from itemflow.sources.sqs import SqsQueue
from itemflow.sources.tables import Table
from itemflow.streaming import feeds, shoppers, tables
from itemflow.streaming.runner import Inbox

_STREAMS = {
    "queue-to-raw": tables.queue_to_raw,
    "raw-to-flat": tables.raw_to_flat,
    "queue-to-flat": tables.queue_to_flat,
    "hourly-counts": feeds.count_events_per_hour,
    "cart-matches": feeds.match_carts_to_purchases,
    "sessions": shoppers.track_sessions,
    "carts": shoppers.track_carts,
}
_QUEUE_OPTIONS = (
    "readers",
    "polls_per_reader",
    "max_messages_per_poll",
    "wait_seconds",
    "hiding_seconds",
)
_PREVIEW_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("itemflow").setLevel(
        logging.DEBUG if args.verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession() or build_session(args.master)
    report = args.run(spark, args)
    if report is not None:
        print(json.dumps(asdict(report) if is_dataclass(report) else report))


def _poll(spark: SparkSession, args: Namespace) -> object:
    """Poll an SQS queue, merge the messages into the raw table, then delete them from the queue."""
    queue = SqsQueue(
        args.queue_url, **{name: getattr(args, name) for name in _QUEUE_OPTIONS}
    )
    return ingest.ingest_from_queue(spark, queue, args.landing_folder, args.raw_table)


def _ingest(spark: SparkSession, args: Namespace) -> object:
    """Merge landed deliveries into the raw table."""
    return ingest.ingest(spark, args.source, args.raw_table, args.ack_log, args.format)


def _restore(spark: SparkSession, args: Namespace) -> object:
    """Merge a table of dumped JSON lines into the raw table, quarantining malformed lines."""
    return ingest.restore(spark, args.lines, args.raw_table, args.set_aside_table)


def _quarantine(spark: SparkSession, args: Namespace) -> object:
    """Quarantine deliveries whose body or item list would be lost during ingestion."""
    return {
        "deliveries_added": ingest.quarantine(
            spark, args.source, args.quarantine_table, args.format
        )
    }


def _transform(spark: SparkSession, args: Namespace) -> object:
    """Flatten the raw table into the item table."""
    if args.mode == "changed":
        return {
            "rows_written": transform.transform_changed(
                spark, args.raw_table, args.flat_table
            ).count()
        }
    if args.mode == "sync":
        return transform.sync_messages(spark, args.raw_table, args.flat_table)
    return transform.transform(
        spark, args.raw_table, args.flat_table, max_keys=args.max_keys
    )


def _backfill(spark: SparkSession, args: Namespace) -> object:
    """Merge pre-flattened item rows into the item table."""
    return transform.backfill(spark, args.batch, args.flat_table)


def _export(spark: SparkSession, args: Namespace) -> object:
    """Export the item table as CSV."""
    if args.user_share is not None:
        return {
            "rows_exported": export.export_user_sample(
                spark, args.flat_table, args.target, args.user_share
            )
        }
    job = export.export_by_day if args.by_day else export.export_file
    return {"rows_exported": job(spark, args.flat_table, args.target)}


def _publish(spark: SparkSession, args: Namespace) -> object:
    """Publish a table's current snapshot as a plain Parquet directory for external readers."""
    return {"rows_published": export.publish_parquet(spark, args.table, args.folder)}


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Enable merges into a plain Parquet directory. Standard Parquet readers will not see the merged changes."""
    Table(spark, args.folder).adopt()


def _erase(spark: SparkSession, args: Namespace) -> object:
    """Erase the users listed in a Parquet table of requests and report superseded files that still need deleting."""
    return erasure.erase_users(
        spark.read.parquet(args.requests),
        args.raw_table,
        args.flat_table,
        args.csv_file,
    )


def _etl(spark: SparkSession, args: Namespace) -> object:
    """Run the ingest, transform and export jobs in order."""
    paths = EtlPaths(
        args.source, args.raw_table, args.flat_table, args.csv_file, args.ack_log
    )
    return run_etl(spark, paths, args.format)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    _STREAMS[args.job](spark, _build_stream_source(args), args.target)
    if args.reclaim:
        maintenance.reclaim(spark, [args.target])


def _announce(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate incoming messages and append those not in the raw table to a feed."""
    feeds.announce_new_messages(
        spark, _build_stream_source(args), args.raw_table, args.feed
    )


def _compact(spark: SparkSession, args: Namespace) -> object:
    """Compact a table's small files."""
    return {"files_joined": maintenance.compact(spark, args.table)}


def _unused_files(spark: SparkSession, args: Namespace) -> object:
    """List files not referenced by a table's most recent versions."""
    return maintenance.unused_files(spark, args.table, args.versions_kept)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory and either preview or save the result."""
    result_df = ready_made_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(_PREVIEW_ROWS, truncate=False)


def _build_stream_source(args: Namespace) -> Inbox:
    return Inbox(
        args.source,
        args.checkpoint,
        args.files_per_batch,
        args.format,
        args.state_partitions,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="itemflow",
        description="Turn queued shop events into item tables and reports.",
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set one"
    )
    parser.add_argument("--verbose", action="store_true", help="log every step")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], object], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        if "source" in path_args:
            subparser.add_argument(
                "--format",
                choices=("parquet", "json", "orc"),
                default="parquet",
                help="of source",
            )
        if "checkpoint" in path_args:
            subparser.add_argument(
                "--files-per-batch", type=int, default=Inbox.files_per_batch
            )
            subparser.add_argument(
                "--state-partitions",
                type=int,
                help="fixed by the first run on a checkpoint",
            )
        return subparser

    poll_parser = add_command("poll", _poll, "queue_url", "landing_folder", "raw_table")
    for name in _QUEUE_OPTIONS:
        poll_parser.add_argument(
            f"--{name.replace('_', '-')}", type=int, default=getattr(SqsQueue, name)
        )
    for load_parser in (
        add_command("ingest", _ingest, "source", "raw_table"),
        add_command("etl", _etl, "source", "raw_table", "flat_table", "csv_file"),
    ):
        load_parser.add_argument(
            "--ack-log",
            help="table that records loaded deliveries, so that reruns skip them",
        )
    add_command("restore", _restore, "lines", "raw_table", "set_aside_table")
    add_command("quarantine", _quarantine, "source", "quarantine_table")
    transform_parser = add_command("transform", _transform, "raw_table", "flat_table")
    transform_parser.add_argument(
        "--max-keys", type=int, help="refuse to merge more parameter keys than this"
    )
    transform_parser.add_argument(
        "--mode",
        choices=("merge", "changed", "sync"),
        default="merge",
        help="merge every message, only new and newer ones, or also delete items that a message no longer has",
    )
    add_command("backfill", _backfill, "batch", "flat_table")
    export_mode_group = add_command(
        "export", _export, "flat_table", "target"
    ).add_mutually_exclusive_group()
    export_mode_group.add_argument(
        "--by-day",
        action="store_true",
        help="one folder per event day instead of one file",
    )
    export_mode_group.add_argument(
        "--user-share", type=float, help="only this repeatable share of the users"
    )
    add_command("publish", _publish, "table", "folder")
    add_command("adopt", _adopt, "folder")
    add_command("erase", _erase, "requests", "raw_table", "flat_table", "csv_file")
    stream_parser = add_command("stream", _stream, "source", "checkpoint", "target")
    stream_parser.add_argument("--job", choices=_STREAMS, required=True)
    stream_parser.add_argument(
        "--reclaim",
        action="store_true",
        help="then remove the files that its batches replaced",
    )
    add_command("announce", _announce, "source", "checkpoint", "raw_table", "feed")
    add_command("compact", _compact, "table")
    add_command("unused-files", _unused_files, "table").add_argument(
        "--versions-kept", type=int, default=2
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(ready_made_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="new folder to save the result in, as Parquet"
    )
    return parser
