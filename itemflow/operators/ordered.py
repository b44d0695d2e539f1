"""Skew-tolerant lag, running sums, group totals and as-of joins.

A window sorts each group in a single task, so hot keys such as a shared account or a best seller cause
stragglers. This module samples the data to find oversized groups and the split points that divide them into
slices of about half a task's share of the rows. Windows run within each slice, and one summary row per slice
carries the group's state across slice boundaries. Sampling affects only load balancing, never the result.
If it finds no oversized group, the plan is a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    get,
    last,
    lit,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from itemflow.functions.names import all_not_null
from itemflow.operators.joins import join_null_safe
from itemflow.operators.skew import task_count

SLICES_PER_TASK = 2
# Up to this many rows, sorting in a single task is faster than splitting and recombining.
MIN_SLICE_ROWS = 100_000
SAMPLES_PER_SLICE = 16
# Caps the number of split points in the plan, and therefore the number of broadcast summary rows.
MAX_CUTS = 2**14

_EARLIER = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, with each group sorted by ``order`` ascending, nulls first.

    If any group is split, ``_slice`` holds the slice number and the ``_is_cut`` predicate selects the split groups.
    """

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_cut: Column | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Assign rows to slices. Empty ``keys`` means one group. ``df`` is rescanned, so it should be cheap to read."""
        group_hash = f"xxhash64({', '.join(keys) or '0'})"
        position = expr(f"struct({group_hash} AS _group, {', '.join(order)})")
        splits = _sample_split_points(df.select(position.alias("position")))
        if splits is None:
            return cls(df, keys, order)
        is_split = expr(f"{group_hash} IN ({', '.join(map(str, splits.groups))})")
        return cls(
            df.withColumn("_slice", when(is_split, splits.count_below(position))),
            keys,
            order,
            is_split,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def with_previous(self, **values: Column) -> "OrderedGroups":
        """Add the last non-null value of each expression over the group's preceding rows."""
        window = self._slice().orderBy(*self._order).rowsBetween(*_EARLIER)
        sort_key = struct(*self._order)
        return self._carried_forward(
            {
                name: last(value, ignorenulls=True).over(window)
                for name, value in values.items()
            },
            {
                name: max_by(value, when(value.isNotNull(), sort_key))
                for name, value in values.items()
            },
            lambda summary: last(summary, ignorenulls=True),
            coalesce,
        )

    def with_running_sum(self, **values: Column) -> "OrderedGroups":
        """Add running sums within each group, including the current row. The values must not be null."""
        window = (
            self._slice()
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return self._carried_forward(
            {name: F.sum(value).over(window) for name, value in values.items()},
            {name: F.sum(value) for name, value in values.items()},
            F.sum,
            lambda slice_sum, offset: slice_sum + coalesce(offset, lit(0)),
        )

    def with_totals(self, **aggregates: Column) -> "OrderedGroups":
        """Add aggregates over the whole group."""
        df = self._rows.withColumns(
            {name: agg.over(self._slice()) for name, agg in aggregates.items()}
        )
        if self._is_cut is None:
            return replace(self, _rows=df)
        slice_ids = collect_set("_slice").alias("_slices")
        totals = (
            self._rows.filter(self._is_cut)
            .groupBy(*self._keys)
            .agg(_pack_columns(aggregates), slice_ids)
        )
        per_slice = totals.select(
            *self._keys, "_carry", explode("_slices").alias("_slice")
        )
        return self._combined(
            df,
            per_slice,
            lambda slice_total, group_total: coalesce(group_total, slice_total),
        )

    def _slice(self) -> WindowSpec:
        return (
            Window.partitionBy(*self._keys)
            if self._is_cut is None
            else Window.partitionBy(*self._keys, "_slice")
        )

    def _carried_forward(
        self,
        window_exprs: Mapping[str, Column],
        summaries: Mapping[str, Column],
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Combine each slice-local window result with the aggregated summaries of the group's preceding slices."""
        df = self._rows.withColumns(window_exprs)
        if self._is_cut is None:
            return replace(self, _rows=df)
        per_slice = (
            self._rows.filter(self._is_cut)
            .groupBy(*self._keys, "_slice")
            .agg(_pack_columns(summaries))
        )
        window = (
            Window.partitionBy(*self._keys).orderBy("_slice").rowsBetween(*_EARLIER)
        )
        prior_state = _pack_columns(
            {name: agg_fn(col("_carry")[name]).over(window) for name in summaries}
        )
        return self._combined(
            df, per_slice.select(*self._keys, "_slice", prior_state), combine_fn
        )

    def _combined(
        self,
        df: DataFrame,
        slice_state: DataFrame,
        combine_fn: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Broadcast-join ``slice_state`` and combine it with the slice-local values.

        ``slice_state`` has one row per slice of each split group, so at most ``2 * MAX_CUTS`` rows.
        """
        joined = join_null_safe(
            df, broadcast(slice_state), [*self._keys, "_slice"], "left"
        )
        names = slice_state.schema["_carry"].dataType.names
        combined = joined.withColumns(
            {name: combine_fn(col(name), col("_carry")[name]) for name in names}
        )
        return replace(self, _rows=combined.drop("_carry"))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the nearest right row with the same keys, at or before its time.

    With ``forward``, match at or after its time instead. Right rows with the same time are resolved by the greatest
    ``tie_break``, a column present on both sides. Each right column is looked up independently, skipping nulls.
    A null key or time never matches. The two sides are unioned and sorted, which avoids a many-to-many join.
    """
    value_cols = [
        name for name in right.columns if name not in (*keys, time_col, tie_break)
    ]
    valid_right = right.filter(all_not_null(*keys, time_col)).withColumn(
        "_is_probe", lit(False)
    )
    timeline = valid_right.unionByName(
        left.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    # Bitwise NOT reverses the sort order of integers and, unlike negation, cannot overflow.
    timeline = timeline.withColumn(
        "_time", bitwise_not(time_col) if forward else col(time_col)
    )
    ordered = OrderedGroups.of(timeline, keys, ["_time", "_is_probe", tie_break])
    matched = ordered.with_previous(**{name: col(name) for name in value_cols})
    return matched.rows.filter("_is_probe").select(*left.columns, *value_cols)


@dataclass(frozen=True)
class _SplitPoints:
    """The hashes of the groups to split, and a sorted constant array of ``count`` split positions."""

    groups: Sequence[int]
    positions: Column
    count: int

    def count_below(self, position: Column) -> Column:
        """Count the split points before ``position`` using binary search."""
        steps = lit([2**power for power in reversed(range(self.count.bit_length()))])

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    get(self.positions, index + step - 1) < target, index + step
                ).otherwise(index)

            return aggregate(steps, lit(0), advance)

        # Wrap the position in a one-element array so it is evaluated once rather than at every step.
        return transform(array(position), binary_search)[0]


def _sample_split_points(positions: DataFrame) -> _SplitPoints | None:
    """Pick every ``SAMPLES_PER_SLICE``-th sampled row per group as a split point. Return None if there are none."""
    row_count = positions.count()
    slice_count = min(
        SLICES_PER_TASK * task_count(positions), MAX_CUTS, row_count // MIN_SLICE_ROWS
    )
    if slice_count < 2:
        return None
    splits = (
        positions.sample(min(1.0, SAMPLES_PER_SLICE * slice_count / row_count), seed=0)
        .selectExpr(
            "position",
            "row_number() OVER (PARTITION BY position._group ORDER BY position) AS nth",
        )
        .filter(f"nth % {SAMPLES_PER_SLICE} = 0")
        .selectExpr(f"sort_array(slice(collect_set(position), 1, {MAX_CUTS})) AS cuts")
        .selectExpr(
            "array_distinct(cuts._group) AS groups",
            "to_json(cuts) AS text",
            "size(cuts) AS size",
        )
        .first()
    )
    array_literal = from_json(
        lit(splits.text), ArrayType(positions.schema["position"].dataType)
    )
    return (
        _SplitPoints(splits.groups, array_literal, splits.size) if splits.size else None
    )


def _pack_columns(columns: Mapping[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items())).alias(
        "_carry"
    )
