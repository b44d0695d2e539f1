"""Receive and delete Amazon SQS messages, using one client per task to scale throughput."""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from itemflow.schemas import DELIVERY
from itemflow.sources.queue import VISIBILITY_TIMEOUT_SECONDS

# Pickle this module by value so executors need boto3 installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SQS limit on the number of messages in one receive or delete request.
MAX_MESSAGES_PER_REQUEST = 10


def boto3_client() -> Any:
    """Create an SQS client using the region and credentials from the executor's environment."""
    try:
        import boto3
    except ImportError as error:
        raise RuntimeError(
            "talking to SQS needs the package boto3 on every executor"
        ) from error
    return boto3.client("sqs")


@dataclass(frozen=True)
class SqsQueue:
    """An SQS queue and its polling settings. Each of the ``readers`` tasks polls up to ``polls_per_reader`` times."""

    url: str
    readers: int = 1
    polls_per_reader: int = 1
    max_messages_per_poll: int = MAX_MESSAGES_PER_REQUEST
    wait_seconds: int = 20
    hiding_seconds: int = VISIBILITY_TIMEOUT_SECONDS
    connect: Callable[[], Any] = boto3_client

    def land(self, spark: SparkSession, output_dir: str) -> None:
        """Poll the queue and write deliveries to a new Parquet directory. SQS redelivers a failed task's messages."""
        readers_df = spark.range(self.readers, numPartitions=self.readers)
        readers_df.mapInArrow(self._receive, DELIVERY).write.parquet(output_dir)

    def delete(self, deliveries_df: DataFrame) -> int:
        """Delete the deliveries from the queue and return the failure count. Undeleted messages are redelivered."""
        handles_df = (
            deliveries_df.select("receipt_handle").distinct().repartition(self.readers)
        )
        return handles_df.mapInArrow(self._delete, handles_df.schema).count()

    def _receive(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = self.connect()
        schema = to_arrow_schema(DELIVERY)
        for reader_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            for poll_id in range(
                reader_id * self.polls_per_reader,
                (reader_id + 1) * self.polls_per_reader,
            ):
                deliveries = self._poll(client, poll_id)
                if not deliveries:
                    break
                yield pa.RecordBatch.from_pylist(deliveries, schema)

    def _poll(self, client: Any, poll_id: int) -> list[dict]:
        response = client.receive_message(
            QueueUrl=self.url,
            MaxNumberOfMessages=self.max_messages_per_poll,
            WaitTimeSeconds=self.wait_seconds,
            VisibilityTimeout=self.hiding_seconds,
        )
        metadata = {
            "received_at": datetime.now(UTC).isoformat(timespec="microseconds"),
            "poll_id": poll_id,
        }
        return [
            metadata
            | {
                "message_id": msg["MessageId"],
                "raw_body": msg["Body"],
                "receipt_handle": msg["ReceiptHandle"],
            }
            for msg in response.get("Messages", [])
        ]

    def _delete(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Delete messages by receipt handle and yield the handles whose deletion failed."""
        client = self.connect()
        for batch in batches:
            for start in range(0, len(batch), MAX_MESSAGES_PER_REQUEST):
                chunk = batch.slice(start, MAX_MESSAGES_PER_REQUEST)
                handles = enumerate(chunk["receipt_handle"].to_pylist())
                entries = [
                    {"Id": str(index), "ReceiptHandle": handle}
                    for index, handle in handles
                ]
                response = client.delete_message_batch(
                    QueueUrl=self.url, Entries=entries
                )
                yield from (
                    chunk.slice(int(failure["Id"]), 1)
                    for failure in response.get("Failed", [])
                )
