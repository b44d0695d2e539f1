"""Helpers for reading and copying the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from itemflow.jobs.etl import EtlPaths
from itemflow.schemas import FLAT, RECORD, STRING
from itemflow.sources.queue import read_deliveries
from itemflow.sources.scratch import new_workspace
from itemflow.sources.tables import Table

QUEUE = "queue_messages"
LINES = "record_lines"
RAW = "raw_messages"
ITEM_TABLE = "items_flat"
BACKFILL = "items_backfill"
# Primary keys of the stored tables.
_KEYS = {RAW: ("message_id",), ITEM_TABLE: ("id",)}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, table_path(data_dir, QUEUE))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RECORD).parquet(table_path(data_dir, RAW))


def item_rows(spark: SparkSession, data_dir: str, *param_columns: str) -> DataFrame:
    """Read the item table's fixed columns and the given parameter columns. Missing columns are read as null."""
    schema = StructType([*FLAT, *(StructField(name, STRING) for name in param_columns)])
    return spark.read.schema(schema).parquet(table_path(data_dir, ITEM_TABLE))


def read_stored_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its full stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def working_copy(spark: SparkSession, data_dir: str, table_name: str) -> Table:
    """Clone a stored table so it can be modified without affecting the source."""
    return Table(spark, table_path(data_dir, table_name)).clone(
        f"{new_workspace(spark)}/{table_name}", _KEYS[table_name]
    )


def deep_copy_table(
    spark: SparkSession, data_dir: str, table_name: str, target_dir: str
) -> Table:
    """Copy a stored table into ``target_dir``, writing new data files."""
    target_table = Table(spark, f"{target_dir}/{table_name}")
    target_table.replace(read_stored_table(spark, data_dir, table_name))
    return target_table


def new_table(spark: SparkSession, table_name: str) -> Table:
    """Return a handle to a table in a new workspace, without creating the table."""
    return Table(spark, f"{new_workspace(spark)}/{table_name}")


def working_paths(spark: SparkSession, data_dir: str) -> EtlPaths:
    """Build ETL paths that read the queue in ``data_dir`` and write to working copies of the raw and item tables."""
    raw_table = working_copy(spark, data_dir, RAW)
    item_table = working_copy(spark, data_dir, ITEM_TABLE)
    return EtlPaths(
        table_path(data_dir, QUEUE),
        raw_table.path,
        item_table.path,
        f"{item_table.path}_export/items.csv",
        f"{raw_table.path}_acks",
    )
