"""Tests for the corpus pipeline on synthetic low-quality, toxic, duplicate and benchmark-contaminated documents."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_ROWS,
    documents,
    make_toxic_text,
    junk,
    make_prose,
)

ITEM = make_prose(4242, 40)
CLEAN = [(seed, make_prose(seed, 120)) for seed in range(600)]
PLANTED = {
    "quality": [(seed, junk(seed)) for seed in range(1000, 1150)],
    "toxicity": [(seed, make_toxic_text(seed)) for seed in range(2000, 2150)],
    "simhash_near_dedup": [
        (3000, CLEAN[1][1]),
        (3001, CLEAN[2][1].replace(" ", "\n", 3).replace("the", "The", 1)),
    ],
    "decontamination": [
        (4000, f"{make_prose(4000, 3000)} {ITEM} {make_prose(4001, 50)}")
    ],
}


def write_tables(spark, data_dir, rows: list[tuple], labels: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rows = CLEAN + [row for injected_rows in PLANTED.values() for row in injected_rows]
    labels = [
        (doc_id, int(doc_id // 1000 != 1), int(doc_id // 1000 == 2))
        for doc_id, _ in rows
        if doc_id % 4
    ]
    data_dir = write_tables(spark, tmp_path, rows + EDGE_CASE_ROWS, labels)
    docs_df, expected_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {
        doc_id for doc_id, _ in rows
    }
    input_columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        expected_ids -= {doc_id for doc_id, _ in PLANTED.get(name, [])}
        assert {row.doc_id for row in docs_df.select("doc_id").collect()} - {
            row[0] for row in EDGE_CASE_ROWS
        } == expected_ids, name


@pytest.mark.parametrize("rows", [[], [(1, None), (None, "")]])
def test_corpus_without_text_produces_no_packed_sequences(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, [])).collect()
        == []
    )
