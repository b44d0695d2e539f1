"""Read queue deliveries that have been landed as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, unix_micros

from itemflow.functions.times import format_utc_timestamp
from itemflow.schemas import DELIVERY

# How long a received message stays invisible before the queue redelivers it.
VISIBILITY_TIMEOUT_SECONDS = 120


def read_deliveries(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Recursively read deliveries from Parquet, JSON Lines or ORC files under ``path``."""
    return (
        spark.read.schema(DELIVERY)
        .format(file_format)
        .load(path, recursiveFileLookup=True)
    )


def fill_missing_received_at(deliveries_df: DataFrame) -> DataFrame:
    """Fill null ``received_at`` values with the source file's modification time, which is stable across reruns."""
    file_modified_at = format_utc_timestamp(
        unix_micros("_metadata.file_modification_time")
    )
    return deliveries_df.withColumn(
        "received_at", coalesce("received_at", file_modified_at)
    )
