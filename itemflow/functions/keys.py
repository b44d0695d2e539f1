"""Deterministic item row keys that make message processing idempotent."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, conv, lit, sha2, substring, when

# An item row's ID is the SHA-256 of "<message_id>::<item_id>"; a sentinel replaces a null item ID.
KEY_SEPARATOR = "::"
NO_ITEM = "__no_item__"


def item_key(item_id: Column) -> Column:
    """Return the key that identifies an item within a message."""
    return coalesce(item_id, lit(NO_ITEM))


def item_row_id(message_id: Column, item_id: Column) -> Column:
    """Compute the primary key of the item table."""
    return sha2(concat_ws(KEY_SEPARATOR, message_id, item_key(item_id)), 256)


def occurrence_id(row_id: Column, occurrence: Column) -> Column:
    """Return a unique key per item occurrence. The suffix is added after hashing to avoid collisions with row IDs."""
    return when(occurrence == 1, row_id).otherwise(
        concat_ws("-", row_id, occurrence.cast("string"))
    )


def in_test_split(key: Column) -> Column:
    """Return whether the key belongs to the deterministic 25% holdout set."""
    return sha2(key, 256) < "4"


def in_sample(key: Column, fraction: float) -> Column:
    """Return whether the key is in a deterministic sample of the given ``fraction``, or null for a null key.

    Increasing the fraction retains all previously sampled keys.
    """
    hash_value = conv(substring(sha2(key, 256), -8, 8), 16, 10).cast("bigint")
    return hash_value < fraction * 2**32
