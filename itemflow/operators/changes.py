"""Row-level change feeds for a pending merge, and column-level diffs between two table versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, max_by, struct, when

from itemflow.functions.names import string_array_sql, with_safe_column_names
from itemflow.operators.joins import join_null_safe, prepare_lookup, prefilter_by_keys
from itemflow.operators.merge import MergeRule, conform_to_schema
from itemflow.operators.profile import as_cells
from itemflow.sources.tables import Table, Version

_CELL_CHANGES = """
    zip_with(old_cells, coalesce(cells, array()), (was, now) -> CASE
        WHEN was <=> now THEN NULL WHEN was IS NULL THEN 'filled' WHEN now IS NULL THEN 'cleared' ELSE 'changed' END)"""


def change_feed(target: DataFrame, batch: DataFrame, rule: MergeRule) -> DataFrame:
    """Classify each batch key by its merge action: ``insert``, ``update``, ``late`` or ``unchanged``."""
    schema = rule.merged_schema(target.schema, batch.schema)
    value_cols = [name for name in schema.names if name not in (*rule.keys, rule.order)]

    def pack_values(df: DataFrame) -> DataFrame:
        merge_cols = (*rule.keys, *rule.ranking(df))
        df, aliases = with_safe_column_names(df)
        casts = (
            f"CAST({aliases.get(name, 'NULL')} AS {schema[name].dataType.simpleString()})"
            for name in value_cols
        )
        return df.selectExpr(
            *map(aliases.get, merge_cols), f"struct({', '.join(casts)})"
        ).toDF(*merge_cols, "cells")

    latest = max_by(struct(rule.order, "cells"), struct(*rule.ranking(batch)))
    new = (
        pack_values(batch)
        .groupBy(*rule.keys)
        .agg(count("*").alias("batch_rows"), latest.alias("new"))
    )
    old = pack_values(prefilter_by_keys(target, batch, rule.keys)).select(
        *rule.keys, struct(rule.order, "cells").alias("old")
    )
    old_order = col("old")[rule.order]
    new_order = col("new")[rule.order]
    action = (
        when(col("old").isNull(), "insert")
        .when(struct(new_order) < struct(old_order), "late")
        .when(col("new.cells") == col("old.cells"), "unchanged")
        .otherwise("update")
    )
    return join_null_safe(new, old, rule.keys, "left").select(
        *rule.keys,
        action.alias("action"),
        "batch_rows",
        old_order.alias(f"old_{rule.order}"),
        new_order.alias(f"new_{rule.order}"),
    )


def column_changes(table: Table, old: Version, new: Version, key: str) -> DataFrame:
    """For each column of ``new``, count the keys of ``old`` whose value was filled, cleared, changed or unchanged.

    Files shared by both versions are skipped. For the rest, only row hashes are shuffled at first, followed by
    the full values of the rows whose hashes differ.
    """
    before, after = (
        conform_to_schema(df, new.schema) for df in table.differing_files(old, new)
    )
    old_hashes = _row_hashes(before, key)
    new_hashes = _row_hashes(after, key).hint("merge")
    unmatched_hashes = join_null_safe(
        old_hashes, new_hashes, [key, "_hash"], "left_anti"
    )
    changed_keys = prepare_lookup(unmatched_hashes.select(key))
    old_df, new_df = (
        as_cells(join_null_safe(df, changed_keys, [key], "left_semi"), key)
        for df in (before, after)
    )
    joined = join_null_safe(
        old_df.withColumnRenamed("cells", "old_cells"), new_df, ["key"], "left"
    )
    changes = joined.selectExpr(
        f"posexplode({_CELL_CHANGES}) AS (position, change)"
    ).filter("change IS NOT NULL")

    # Add one placeholder row per column so that columns with no changes still appear in the result.
    placeholders = table.spark.range(len(new.schema), numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    counts = (
        expr(f"count_if(change = '{change}') AS {change}")
        for change in ("filled", "cleared", "changed")
    )
    return (
        changes.union(placeholders)
        .groupBy(expr(f"{string_array_sql(new.schema.names)}[position] AS column_name"))
        .agg(*counts, (table.scan(old).count() - count("change")).alias("same"))
        .filter(col("column_name") != key)
    )


def _row_hashes(df: DataFrame, key: str) -> DataFrame:
    """Return the key and a ``_hash`` of each row. Null flags are hashed too, because xxhash64 skips nulls."""
    df, aliases = with_safe_column_names(df)
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in aliases.values())
    return df.selectExpr(
        f"{aliases[key]} AS {key}", f"xxhash64(struct({hash_inputs})) AS _hash"
    )
