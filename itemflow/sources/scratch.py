"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from itemflow.sources.files import Draft, Location
from itemflow.sources.tables import without_globbing


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = _app_scratch_folder(spark, f"file:{tempfile.gettempdir()}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_workspace(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return _app_scratch_folder(spark, shared_folder(spark))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared checkpoint directory and truncate its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a ``with`` block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def stored_beside(df: DataFrame, path: str) -> Iterator[DataFrame]:
    """Truncate lineage by writing to a hidden directory next to ``path``, deleted when the ``with`` block exits."""
    temp_dir = Location(df.sparkSession, path).draft()
    try:
        df.write.parquet(data_path := f"{temp_dir.uri}/rows")
        yield df.sparkSession.read.schema(df.schema).parquet(
            without_globbing(data_path)
        )
    finally:
        temp_dir.discard()


def _app_scratch_folder(spark: SparkSession, parent: str) -> str:
    scratch_dir = Draft(spark, parent, "itemflow")
    scratch_dir.keep_until_exit()
    return scratch_dir.uri
