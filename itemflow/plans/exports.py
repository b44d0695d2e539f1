"""Queries that export the item table to CSV, then read back and return the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from itemflow.jobs import export
from itemflow.plans.inputs import ITEM_TABLE, read_stored_table, table_path
from itemflow.plans.sql_terms import day_sql
from itemflow.sources.csv_files import read_csv
from itemflow.sources.scratch import new_workspace


def export_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole item table as one CSV file with a header."""
    csv_path = f"{new_workspace(spark)}/export/items.csv"
    export.export_file(spark, table_path(data_dir, ITEM_TABLE), csv_path)
    return read_csv(
        spark, csv_path, read_stored_table(spark, data_dir, ITEM_TABLE).schema
    )


EXPORT_FLAT_CSV_SQL = "SELECT * FROM items_flat"


def export_csv_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the item table as CSV files partitioned by event day."""
    output_dir = f"{new_workspace(spark)}/export"
    export.export_by_day(spark, table_path(data_dir, ITEM_TABLE), output_dir)
    schema = StructType(
        [
            *read_stored_table(spark, data_dir, ITEM_TABLE).schema,
            StructField("event_day", DateType()),
        ]
    )
    return read_csv(spark, output_dir, schema)


EXPORT_CSV_BY_DAY_SQL = f"SELECT *, {day_sql()} AS event_day FROM items_flat"


def export_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all rows for a deterministic 10% sample of users."""
    csv_path = f"{new_workspace(spark)}/export/sample.csv"
    export.export_user_sample(spark, table_path(data_dir, ITEM_TABLE), csv_path)
    return read_csv(
        spark, csv_path, read_stored_table(spark, data_dir, ITEM_TABLE).schema
    )


EXPORT_USER_SAMPLE_SQL = "SELECT * FROM items_flat WHERE ('0x' || right(sha256(user_id), 8))::BIGINT < 0.1 * pow(2, 32)"
