"""Five-stage pipeline that turns a raw text corpus into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. The two classifiers are
trained on that directory's ``documents`` and ``labels`` tables, so that their class priors match the labelled
corpus. All stages but the last filter rows and preserve the input schema, and every stage handles nulls,
duplicate rows and empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from itemflow.llm.decontamination import drop_contaminated
from itemflow.llm.queries import (
    THRESHOLD,
    build_packing_plan,
    train_quality_model,
    train_toxicity_model,
)
from itemflow.llm.simhash import drop_near_duplicates
from itemflow.plans.inputs import read_stored_table
from itemflow.session import build_session
from itemflow.sources.scratch import new_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the compression-based quality classifier rejects, including null and empty texts."""
    return docs.filter(train_quality_model(spark, data_dir).score("text") >= THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the positive-unlabelled classifier flags as toxic. Null and empty texts are kept."""
    return docs.filter(train_toxicity_model(spark, data_dir).score("text") < THRESHOLD)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id per connected component. Texts without words form one component."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_stored_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text yields only the end-of-text token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared workspace."""
    workspace = new_workspace(spark)
    docs = read_stored_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
