"""Helpers for building small synthetic test inputs."""

import json
import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itemflow.schemas import DELIVERY


def append_parquet(
    directory: Path, rows: Iterable[dict], schema: StructType = DELIVERY
) -> str:
    """Write the rows to a new Parquet file in ``directory`` and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
        directory / f"{uuid.uuid4().hex}.parquet",
    )
    return str(directory)


def item(item_id: str | None, **params: str) -> dict:
    item_params = [
        {"key": key, "value": {"string_value": value}} for key, value in params.items()
    ]
    return {"item_id": item_id, "item_params": item_params}


def make_message(
    message_id: str | None, received_at: str, *items: dict, **event_fields: object
) -> dict:
    return {
        "message_id": message_id,
        "received_at": received_at,
        "body": {"items": list(items), **event_fields},
    }


def make_delivery(
    handle: str,
    message_id: str,
    received_at: str | None,
    *items: dict,
    **event_fields: object,
) -> dict:
    body = json.dumps({"items": items, **event_fields})
    return {
        "message_id": message_id,
        "received_at": received_at,
        "raw_body": body,
        "receipt_handle": handle,
    }
