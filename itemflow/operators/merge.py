"""Upsert rules that keep the latest row per key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from itemflow.functions.names import with_safe_column_names
from itemflow.operators.skew import latest_per_key


@dataclass(frozen=True)
class MergeRule:
    """An upsert rule: among rows with equal ``keys``, keep the entire row with the greatest ``order``.

    Null keys compare equal and a null ``order`` ranks lowest. On a tie, a batch row replaces the target row,
    and the greatest ``tie_break`` wins within the batch. That column is persisted only with
    ``store_tie_break``, in which case it also breaks ties across batches, regardless of arrival order.

    ``period`` is a SQL expression that clusters rows into files. It defaults to the hour of receipt:
    redeliveries are recent, so the rows that a later batch replaces are concentrated in a few files.
    If ``period`` is None, the existing partitioning is kept.
    """

    keys: tuple[str, ...]
    order: str = "received_at"
    tie_break: str | None = None
    store_tie_break: bool = False
    period: str | None = "left(received_at, 13)"

    def ranking(self, df: DataFrame) -> list[str]:
        """Return the columns of ``df`` used to rank duplicates, in order of precedence."""
        return [name for name in (self.order, self.tie_break) if name in df.columns]

    def winners(self, batch: DataFrame) -> DataFrame:
        """Deduplicate the batch, keeping the latest row per key."""
        return latest_per_key(batch, self.keys, self.ranking(batch))

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by period. Spark coalesces small partitions and splits large ones to even out task sizes."""
        if self.period is None:
            return df
        period_col = "_itemflow_period"
        return (
            df.withColumn(period_col, expr(self.period))
            .hint("rebalance", period_col)
            .drop(period_col)
        )

    def merged_schema(
        self, target_schema: StructType | None, batch_schema: StructType
    ) -> StructType:
        """Return the target schema with any new batch columns appended."""
        target_schema = target_schema or StructType()
        excluded = {
            *target_schema.names,
            None if self.store_tie_break else self.tie_break,
        }
        return StructType(
            [
                *target_schema,
                *(field for field in batch_schema if field.name not in excluded),
            ]
        )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema`` exactly, filling missing columns with null."""
    dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if df.dtypes == dtypes:
        return df
    df, aliases = with_safe_column_names(df)
    return df.selectExpr(
        *(f"CAST({aliases.get(name, 'NULL')} AS {dtype})" for name, dtype in dtypes)
    ).toDF(*schema.names)
