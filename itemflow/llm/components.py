"""Assign documents to connected components using edges between distinct fingerprints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from itemflow.operators.graph import component_roots
from itemflow.operators.skew import task_count, with_group_totals


def with_component_root(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``first``, the minimum document in the connected component, to rows of ``document`` and ``fingerprint``.

    Documents are ``document_key`` structs, ordered by ID with nulls last. ``edges`` has two fingerprint columns.
    Rows sharing a fingerprint are salted to avoid skew and pre-aggregated to one row per fingerprint and salt.
    """
    salted = members.withColumn(
        "salt", pmod(xxhash64("document"), lit(task_count(members)))
    )
    sort_key = struct(col("document.doc_id").isNull().alias("has_no_id"), "document")
    partial_mins = salted.groupBy("fingerprint", "salt").agg(
        F.min(sort_key).alias("rank")
    )
    roots = (
        component_roots(edges).withColumnRenamed("node", "fingerprint").hint("merge")
    )
    with_roots = partial_mins.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_mins = with_group_totals(
        with_roots, ["root"], "rank", least=(F.min, col("rank"))
    )
    representatives = component_mins.select(
        "fingerprint", "salt", col("least.document").alias("first")
    )
    return salted.join(representatives.hint("merge"), ["fingerprint", "salt"]).drop(
        "salt"
    )
