"""Replay a stored table through a streaming job for backfills or testing."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from itemflow.operators.skew import task_count
from itemflow.sources.files import Location
from itemflow.streaming.runner import Inbox

# The job runs once per entry and receives that many batches.
BATCHES_PER_RUN = (2, 1)
_STATE_SIZE_UNIT = 4 << 20


def replay(
    df: DataFrame, hash_column: str, workspace: str, job: Callable[[Inbox], None]
) -> None:
    """Replay all rows unchanged and out of order, across multiple job runs that share one checkpoint."""
    root = Location(df.sparkSession, workspace)
    staging_dir = root / "waiting"
    inbox_dir = root / "inbox"
    batch_id = pmod(xxhash64(hash_column), lit(sum(BATCHES_PER_RUN)))
    df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(staging_dir.uri)
    if not staging_dir.names():
        # Write an empty batch so the job still creates its output when there are no rows.
        df.write.parquet((staging_dir / "batch=0").uri)

    pending_batches = staging_dir.names()
    inbox = Inbox(
        inbox_dir.uri,
        (root / "checkpoint").uri,
        files_per_batch=max(
            len((staging_dir / name).names()) for name in pending_batches
        ),
        state_partitions=min(
            _state_partitions(staging_dir.total_size()), task_count(df)
        ),
    )
    for num_batches in BATCHES_PER_RUN:
        for name in pending_batches[:num_batches]:
            (staging_dir / name).move_to(inbox_dir / name.replace("=", "-"))
        pending_batches = pending_batches[num_batches:]
        job(inbox)


def _state_partitions(size_bytes: int) -> int:
    """Return a state partition count that scales with the square root of the input size.

    In every batch, each state partition sends the driver a metric for each state store of each partition, and a
    join has four stores. That traffic is quadratic in the partition count, so this keeps it linear in input size.
    """
    return 2 + math.isqrt(size_bytes // _STATE_SIZE_UNIT)
