"""Queries that decode queue payloads, audit them for data loss and repair malformed ones."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.jobs.ingest import quarantine
from itemflow.operators import payload_audit
from itemflow.operators.repair import repaired_items
from itemflow.plans.inputs import QUEUE, deliveries, new_table, table_path


def decode_message_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed event fields, items format and item count of each delivery."""
    return payload_audit.decoded_events(deliveries(spark, data_dir))


def quarantine_bad_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries whose body or item list would be lost on ingestion, recording the payload and reason."""
    quarantine_table = new_table(spark, "quarantine")
    quarantine(spark, table_path(data_dir, QUEUE), quarantine_table.path)
    return quarantine_table.read()


def parse_items_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ``items`` string without a schema and return every scalar value with its path and type."""
    return payload_audit.text_scalars(deliveries(spark, data_dir))


def decode_items_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivery's ``items`` string into typed item rows."""
    return payload_audit.items_from_text(deliveries(spark, data_dir))


def items_text_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose ``items`` string loses data due to stray commas, duplicate keys or unbalanced brackets."""
    return payload_audit.text_losses(deliveries(spark, data_dir))


def items_text_respelt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs and names altered by numeric coercion, such as those that lose leading zeros."""
    return payload_audit.find_reformatted_numbers(deliveries(spark, data_dir))


def repair_items_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names, prices and whole items that can be recovered from malformed payloads."""
    return repaired_items(deliveries(spark, data_dir))


def body_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message fields that producers send but the fixed schema drops."""
    return payload_audit.schema_drift(deliveries(spark, data_dir))


def body_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per field that are parsed as null because of a type mismatch."""
    return payload_audit.type_mismatches(deliveries(spark, data_dir))
