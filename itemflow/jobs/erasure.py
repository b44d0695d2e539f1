"""Apply user erasure requests to the raw table, item table and export. Merges alone never erase users."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from itemflow.jobs.export import export_file
from itemflow.jobs.maintenance import reclaim
from itemflow.jobs.steps import Step, StepListener, log_step
from itemflow.jobs.transform import LATEST_MESSAGE
from itemflow.operators.joins import prefilter_by_keys
from itemflow.operators.key_comparison import STORED, compare_keys
from itemflow.operators.table_merge import stage_swap
from itemflow.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """Result of an erasure run.

    ``left_to_remove`` lists superseded files from other runs, which may contain erased rows until they are deleted.
    """

    messages_erased: int
    left_to_remove: list[str]


def erase_users(
    requests_df: DataFrame,
    raw_path: str,
    flat_path: str,
    csv_path: str,
    on_step: StepListener = log_step,
) -> ErasureReport:
    """Delete all rows of each message whose body or any item row has a requested ``user_id``.

    The link between a message and its user may exist in only one of the tables, so message IDs are first persisted
    to a pending table that lets an interrupted run resume. Null, duplicate and unknown user IDs are ignored.
    """
    spark = requests_df.sparkSession
    user_ids_df = requests_df.select("user_id").distinct()
    raw_table = Table(spark, raw_path)
    flat_table = Table(spark, flat_path)
    pending_table = Table(spark, f"{flat_table.path}/_pending_erasure")
    message_users_df = (
        raw_table.read()
        .select("message_id", "body.user_id")
        .union(flat_table.read().select("message_id", "user_id"))
    )
    matched_df = (
        prefilter_by_keys(message_users_df, user_ids_df, ["user_id"])
        .join(user_ids_df, "user_id", "left_semi")
        .select("message_id")
    )
    pending_table.replace(
        matched_df.union(pending_table.read_or_empty(matched_df.schema)).distinct()
    )
    message_ids_df = pending_table.read()
    message_count = message_ids_df.count()
    for table, step in (
        (raw_table, Step.RAW_COMMITTED),
        (flat_table, Step.ITEMS_COMMITTED),
    ):
        _remove_messages(table, message_ids_df)
        on_step(step)
    export_file(spark, flat_path, csv_path, on_step)
    pending_table.replace(message_ids_df.limit(0))
    report = ErasureReport(
        message_count,
        reclaim(
            spark, [raw_table.path, flat_table.path, pending_table.path], [csv_path]
        ).left,
    )
    if report.left_to_remove:
        log.warning(
            "the erasure is complete only once %d replaced files are removed",
            len(report.left_to_remove),
        )
    return report


def _remove_messages(table: Table, message_ids_df: DataFrame) -> None:
    """Delete the given messages, rewriting only the files that contain them."""
    base_version = table.existing_version()
    target_df = table.scan(base_version)
    with compare_keys(target_df, message_ids_df, LATEST_MESSAGE) as comparison:
        matched_keys = comparison.keys(*STORED)
        if matched_keys.count:
            staged_version = stage_swap(
                table, base_version, [matched_keys], target_df.limit(0), LATEST_MESSAGE
            )
            table.commit(replace(staged_version, unique_by=base_version.unique_by))
