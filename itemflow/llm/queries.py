"""Predefined queries over a data directory containing the ``documents``, ``labels`` and ``benchmark`` Parquet tables.

The tokenizer directory defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from itemflow.llm.decontamination import find_contamination
from itemflow.llm.learning import in_fold
from itemflow.llm.packing import split_into_pieces, pack_pieces
from itemflow.llm.quality import CompressionClassifier, fit_quality_classifier
from itemflow.llm.simhash import find_simhash_components
from itemflow.llm.token_files import read_token_files, write_token_files
from itemflow.llm.tokens import Encoding
from itemflow.llm.toxicity import (
    ToxicityClassifier,
    fit_toxicity_classifier,
    estimate_toxic_prior,
)
from itemflow.plans.inputs import read_stored_table
from itemflow.sources.scratch import new_workspace

# Minimum score at which a document is classified as high quality or as toxic.
THRESHOLD = 0.3


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. 20% are held out of training for evaluation."""
    score = train_quality_model(spark, data_dir).score("text")
    return _predict_holdout(
        read_stored_table(spark, data_dir, "documents"), _in_quality_holdout(), score
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score. 25% are held out of training for evaluation."""
    score = train_toxicity_model(spark, data_dir).score("text")
    return _predict_holdout(
        read_stored_table(spark, data_dir, "documents"), _in_toxicity_holdout(), score
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_stored_table(spark, data_dir, "documents"),
        read_stored_table(spark, data_dir, "benchmark"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT doc_id AS id, false AS is_item, text FROM documents UNION SELECT item_id, true, text FROM benchmark
    ), words AS (
        SELECT id, is_item, regexp_extract_all(lower(text), '[\pL\pN\pM]+') AS words FROM texts
    ), shingles AS (
        SELECT DISTINCT id, is_item, unnest(
            [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM words WHERE len(words) > 0
    ), items AS (
        SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE is_item
    )
    SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, item_shingles HAVING 5 * count(*) >= 4 * item_shingles"""


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = f"{new_workspace(spark)}/tokens"
    encoding = _load_encoding(spark, tokenizer_dir, "word_bpe_49k.json", 1)
    write_token_files(
        read_stored_table(spark, data_dir, "documents"), encoding, output_dir
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near duplicates."""
    components = find_simhash_components(
        read_stored_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the placement of each document piece."""
    return build_packing_plan(
        read_stored_table(spark, data_dir, "documents"), tokenizer_dir
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    return fit_quality_classifier(
        *_load_training_tables(spark, data_dir, _in_quality_holdout())
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    """Train the toxicity classifier, taking the positives and class prior from labels outside the holdout set.

    No document is treated as a confirmed negative.
    """
    documents, labels = _load_training_tables(spark, data_dir, _in_toxicity_holdout())
    return fit_toxicity_classifier(
        documents, labels.filter(col("toxic") == 1), estimate_toxic_prior(labels)
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces, replacing their token ids with a checksum to avoid shuffling the ids."""
    pieces = split_into_pieces(
        documents,
        _load_encoding(documents.sparkSession, tokenizer_dir, "byte_bpe_50k.json", 0),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _in_quality_holdout() -> Column:
    return in_fold(0, 5)


def _in_toxicity_holdout() -> Column:
    return in_fold(2, 4)


def _load_training_tables(
    spark: SparkSession, data_dir: str, held_out: Column
) -> list[DataFrame]:
    return [
        read_stored_table(spark, data_dir, table).filter(~held_out)
        for table in ("documents", "labels")
    ]


def _predict_holdout(
    documents: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _load_encoding(
    spark: SparkSession, tokenizer_dir: str | None, filename: str, end_id: int
) -> Encoding:
    return Encoding.from_file(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename), end_id
    )
