"""Read and write JSON Lines dumps of decoded messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from itemflow.functions.items_text import is_blank
from itemflow.schemas import STRING, build_struct


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write the ``line_text`` column as JSON Lines files in a new directory."""
    # JSON treats a carriage return like a line feed, so swapping them keeps each record on one line.
    lines_df.select(replace("line_text", lit("\n"), lit("\r"))).write.text(
        path, lineSep="\n"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines into a ``line_text`` column for ``decode_records``.

    The files are read as text because Spark's JSON source would expand a top-level array into multiple
    rows and accept invalid trailing content.
    """
    lines_df = spark.read.schema(build_struct(line_text=STRING)).text(
        path, lineSep="\n"
    )
    return lines_df.filter(~is_blank(col("line_text")))
