"""Copy-on-write merge of a batch into a stored table.

The table is never shuffled or rewritten as a whole, regardless of size. Its keys are first compared with the
batch's, and only files with superseded rows are rewritten, together with the upserted rows. Old rows therefore
stay in old files, which later batches do not touch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from itemflow.operators.joins import split_by_keys
from itemflow.operators.key_comparison import (
    LATE,
    NEW,
    NEWER,
    STORED,
    TIED,
    KeyComparison,
    KeySet,
    compare_keys,
    repeated_keys,
)
from itemflow.operators.merge import MergeRule, conform_to_schema
from itemflow.sources.scratch import cached
from itemflow.sources.tables import Table, Version

RowMapping = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Batch:
    """Incoming rows and the rule used to merge them.

    ``cheap_keys`` optionally provides the key and ranking columns at a lower cost than computing the full rows.
    ``finish`` optionally transforms the rows into table rows, and runs only on those selected for upsert.
    ``settle`` optionally overrides the rule's deduplication to one row per key. Unique keys may bypass it.
    """

    rows: DataFrame
    rule: MergeRule
    cheap_keys: DataFrame | None = None
    finish: RowMapping | None = None
    settle: RowMapping | None = None

    @property
    def keys(self) -> DataFrame:
        return self.rows if self.cheap_keys is None else self.cheap_keys


@dataclass(frozen=True)
class StagedMerge:
    """A merge that is written but not yet committed. For a no-op merge, ``version`` is ``base``.

    ``rows_added`` counts the distinct keys that were not already in the table.
    """

    table: Table
    base: Version | None
    version: Version | None
    rows_read: int = 0
    rows_added: int = 0

    def commit(self, **metadata: object) -> None:
        """Commit the staged version, making it visible to readers."""
        if self.version is not self.base:
            self.table.commit(self.version, metadata)

    def total_rows(self) -> int:
        return self.table.scan(self.version).count() if self.version else 0


def stage_upsert(table: Table, base: Version | None, batch: Batch) -> StagedMerge:
    """Stage an upsert of the batch on top of version ``base``, if any, leaving one row per key.

    Unless the batch has a ``finish`` transform, its new columns are added to the schema even if no rows are upserted.
    """
    rule = batch.rule
    version = base and _deduplicate_table(table, base, rule)
    with compare_keys(version and table.scan(version), batch.keys, rule) as comparison:
        batch_keys = comparison.keys(NEW, *STORED)
        late_keys = comparison.keys(LATE)
        if late_keys.count < batch_keys.count:
            deduplicated_df = rule.laid_out(_deduplicate_batch(batch, comparison))
            incoming_df = (
                batch.finish(deduplicated_df) if batch.finish else deduplicated_df
            )
            version = stage_swap(
                table, version, [comparison.keys(NEWER, TIED)], incoming_df, rule
            )
        elif (
            base
            and not batch.finish
            and rule.merged_schema(base.schema, batch.rows.schema) != base.schema
        ):
            version = stage_swap(table, version, [], batch.rows.limit(0), rule)
    if version is not base:
        version = replace(
            version, number=base.number + 1 if base else 1, unique_by=rule.keys
        )
    return StagedMerge(
        table, base, version, batch_keys.batch_rows, comparison.keys(NEW).count
    )


def stage_regroup(
    table: Table,
    base: Version | None,
    batch: DataFrame,
    keys: Sequence[str],
    merge_fn: RowMapping,
    pruning_filter: Callable[[DataFrame], Column] | None = None,
) -> Version:
    """Stage a version that recomputes each group in the batch by applying ``merge_fn`` to its stored and new rows.

    ``merge_fn`` must be idempotent. ``pruning_filter`` optionally derives a predicate from the batch that matches
    the stored rows it can affect; files with no matching rows are neither compared nor rewritten.
    """
    if base is None:
        return table.stage(merge_fn(batch), None)
    rule = MergeRule(tuple(keys))
    with cached(batch):
        stored_df = (
            table.scan(base).filter(pruning_filter(batch))
            if pruning_filter
            else table.scan(base)
        )
        with compare_keys(stored_df, batch, rule) as comparison:
            matched = comparison.keys(*STORED)
            df = (
                batch.unionByName(matched.found_in(table.scan(base, matched.files)))
                if matched.count
                else batch
            )
            return stage_swap(table, base, [matched], merge_fn(df), rule)


def stage_swap(
    table: Table,
    base: Version | None,
    keys_to_delete: Sequence[KeySet],
    incoming_df: DataFrame,
    rule: MergeRule,
) -> Version:
    """Stage a version that deletes the rows matching ``keys_to_delete`` and inserts ``incoming_df``."""
    schema = rule.merged_schema(base.schema if base else None, incoming_df.schema)
    output_df = conform_to_schema(incoming_df, schema)
    files_to_rewrite = {name for key_set in keys_to_delete for name in key_set.files}
    if files_to_rewrite:
        retained_df = table.scan(base, files_to_rewrite)
        for key_set in keys_to_delete:
            retained_df = key_set.removed_from(retained_df)
        output_df = conform_to_schema(retained_df, schema).union(output_df)
    return table.stage(output_df, base, files_to_rewrite)


def _deduplicate_batch(batch: Batch, comparison: KeyComparison) -> DataFrame:
    """Return one batch row per key, excluding late keys. Only rows that may be superseded are shuffled."""
    late_keys = comparison.keys(LATE)
    if not comparison.keys(NEW, *STORED).has_repeats:
        return late_keys.removed_from(batch.rows)
    conflicting_df, conflict_free_df = split_by_keys(
        batch.rows, comparison.contested_keys(), batch.rule.keys
    )
    return conflict_free_df.union(
        late_keys.removed_from((batch.settle or batch.rule.winners)(conflicting_df))
    )


def _deduplicate_table(table: Table, base: Version, rule: MergeRule) -> Version:
    """Deduplicate rows written outside a merge, which may repeat a key. Costs one full key scan on the first merge."""
    if base.unique_by == rule.keys:
        return base
    with repeated_keys(table.scan(base), rule.keys) as duplicate_keys:
        if not duplicate_keys.count:
            return base
        return stage_swap(
            table,
            base,
            [duplicate_keys],
            rule.winners(duplicate_keys.found_in(table.scan(base))),
            rule,
        )
