"""Compare batch keys against a target table, reading only the key and ranking columns.

This is the first phase of every merge. It determines how many keys are new, newer or late, which of the table's
files contain them, and whether they are small enough to broadcast.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from itemflow.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    join_null_safe,
    prefilter_by_keys,
    split_by_keys,
    total_bytes,
)
from itemflow.operators.merge import MergeRule
from itemflow.sources.scratch import cached
from itemflow.sources.tables import file_name

# Outcomes of comparing a key's latest batch row with its latest target row.
NEW = "new"
NEWER = "newer"
TIED = "tied"
LATE = "late"
STORED = (NEWER, TIED, LATE)
_DUPLICATED = "repeated"


@dataclass(frozen=True)
class KeySet:
    """A subset of batch keys, with their count, batch row count, size, and the target files that contain them."""

    keys: DataFrame
    count: int
    batch_rows: int
    size_bytes: int
    files: frozenset[str]

    @property
    def has_repeats(self) -> bool:
        return self.batch_rows > self.count

    def removed_from(self, df: DataFrame) -> DataFrame:
        """Anti-join ``df`` against these keys. Above the broadcast limit, only possible matches are shuffled."""
        if not self.count:
            return df
        if fits_broadcast(self.size_bytes):
            return self._join(df, "left_anti")
        candidates, unmatched = split_by_keys(df, self.keys, self.keys.columns)
        return unmatched.union(self._join(candidates, "left_anti"))

    def found_in(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return join_null_safe(
            df, broadcast_if_small(self.keys, self.size_bytes), self.keys.columns, how
        )


class KeyComparison:
    """Distinct batch keys grouped by outcome. Only one summary row per outcome is collected to the driver."""

    def __init__(self, outcomes: DataFrame, keys: Sequence[str]):
        self._outcomes, self._keys = outcomes, keys
        per_file = outcomes.selectExpr("*", "posexplode_outer(files) AS (nth, file)")
        totals = per_file.groupBy("outcome").agg(
            expr("count_if(coalesce(nth, 0) = 0) AS key_count"),
            expr("sum(IF(nth > 0, 0, batch_rows)) AS batch_rows"),
            total_bytes(*keys).alias("size_bytes"),
            expr("collect_set(file) AS files"),
        )
        self._totals = totals.collect()

    def keys(self, *outcomes: str) -> KeySet:
        """Return the keys with any of the given outcomes."""
        totals = [row for row in self._totals if row.outcome in outcomes]
        return KeySet(
            keys=self._outcomes.filter(col("outcome").isin(*outcomes)).select(
                *self._keys
            ),
            count=sum(row.key_count for row in totals),
            batch_rows=sum(row.batch_rows for row in totals),
            size_bytes=sum(row.size_bytes for row in totals),
            files=frozenset(file_name(uri) for row in totals for uri in row.files),
        )

    def contested_keys(self) -> DataFrame:
        """Return the keys with a batch row that is superseded by another batch row or a target row."""
        return self._outcomes.filter(
            (col("batch_rows") > 1) | (col("outcome") == LATE)
        ).select(*self._keys)


@contextmanager
def compare_keys(
    scan: DataFrame | None, batch: DataFrame, rule: MergeRule
) -> Iterator[KeyComparison]:
    """Compare a batch with a table's file scan (None if there is no table). Either side may have duplicate keys."""
    rank_cols = rule.ranking(batch)
    combined = batch.selectExpr(*rule.keys, *rank_cols, "string(NULL) AS file")
    if scan is not None:
        target = scan.select(
            *rule.keys,
            *(name for name in rank_cols if name in scan.columns),
            _file_path_column(scan),
        )
        combined = combined.unionByName(
            prefilter_by_keys(target, batch, rule.keys), allowMissingColumns=True
        )

    rank_expr = f"struct({', '.join(rank_cols) or 0})"
    per_key = combined.groupBy(*rule.keys).agg(
        expr(f"max(IF(file IS NULL, {rank_expr}, NULL)) AS offered"),
        expr(f"max(IF(file IS NULL, NULL, {rank_expr})) AS stored"),
        expr("count_if(file IS NULL) AS batch_rows"),
        expr("collect_set(file) AS files"),
    )
    outcome = f"""CASE WHEN stored IS NULL THEN '{NEW}' WHEN offered > stored THEN '{NEWER}'
                       WHEN offered = stored THEN '{TIED}' ELSE '{LATE}' END AS outcome"""
    with cached(
        per_key.filter("batch_rows > 0").selectExpr(
            *rule.keys, outcome, "batch_rows", "files"
        )
    ) as outcomes:
        yield KeyComparison(outcomes, rule.keys)


@contextmanager
def repeated_keys(scan: DataFrame, keys: Sequence[str]) -> Iterator[KeySet]:
    """Yield the set of duplicate keys in a table's file scan."""
    per_key = scan.select(*keys, _file_path_column(scan)).groupBy(*keys)
    key_counts = per_key.agg(
        F.count("*").alias("batch_rows"), collect_set("file").alias("files")
    )
    with cached(
        key_counts.filter("batch_rows > 1").withColumn("outcome", lit(_DUPLICATED))
    ) as outcomes:
        yield KeyComparison(outcomes, keys).keys(_DUPLICATED)


def _file_path_column(scan: DataFrame) -> Column:
    return scan.metadataColumn("_metadata")["file_path"].alias("file")
