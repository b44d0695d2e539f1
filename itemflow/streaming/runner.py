"""Read a directory as a stream and run streaming queries until all available data is processed."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from itemflow.sources.files import Location
from itemflow.sources.tables import Table, Version

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE = "spark.sql.streaming.stateStore"


@dataclass(frozen=True)
class Inbox:
    """A streaming source directory and the checkpoint location that tracks one job's progress through it.

    Stateful jobs split their state into ``state_partitions`` partitions, which defaults to
    ``spark.sql.shuffle.partitions``. The first run fixes that number for the lifetime of the checkpoint.
    """

    path: str
    checkpoint: str
    files_per_batch: int = 1000
    file_format: str = "parquet"
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).format(self.file_format)
        return reader.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        ).load(self.path)

    def read_for_state(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Like ``read``, but in a cloned session that stores state on disk in RocksDB instead of on the heap."""
        session = spark.newSession()
        for key, value in spark.conf.getAll.items():
            if spark.conf.isModifiable(key) or not key.startswith("spark."):
                session.conf.set(key, value)
        session.conf.set(f"{_STATE_STORE}.providerClass", _ROCKSDB)
        # With changelog checkpointing, each batch writes only its state changes.
        session.conf.set(f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled", True)
        if self.state_partitions:
            session.conf.set("spark.sql.shuffle.partitions", self.state_partitions)
        return self.read(session, schema)

    def drain(self, writer: DataStreamWriter) -> None:
        """Process all data that has arrived since the last run in bounded micro-batches, then return."""
        writer.option("checkpointLocation", self.checkpoint).trigger(
            availableNow=True
        ).start().awaitTermination()

    def drain_batches(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Call ``batch_fn`` on each micro-batch. It must be idempotent, as progress is checkpointed only afterwards."""
        self.drain(
            stream_df.writeStream.outputMode(mode).foreachBatch(
                lambda batch_df, _: batch_fn(batch_df)
            )
        )

    def drain_once_into(
        self,
        stream_df: DataFrame,
        table_path: str,
        stage_fn: Callable[[Table, Version | None, DataFrame], Version],
    ) -> None:
        """Commit the version ``stage_fn`` stages for each micro-batch with its batch ID, so replays are skipped."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = Table(batch_df.sparkSession, table_path)
            base = table.version()
            query_id = json.loads(
                (Location(table.spark, self.checkpoint) / "metadata").read_text()
            )["id"]
            if base is None or base.notes.get(query_id, -1) < batch_id:
                table.commit(stage_fn(table, base, batch_df), {query_id: batch_id})

        self.drain(stream_df.writeStream.foreachBatch(commit_batch))
