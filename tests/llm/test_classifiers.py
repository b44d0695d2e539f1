"""Tests for the quality and toxicity classifiers on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from itemflow.llm import queries
from itemflow.llm.learning import sample_texts
from itemflow.llm.quality import fit_quality_classifier
from itemflow.llm.toxicity import (
    fit_toxicity_classifier,
    risk_gradients,
    estimate_toxic_prior,
)
from itemflow.plans.inputs import read_stored_table
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_ROWS,
    documents,
    make_toxic_text,
    junk,
    make_prose,
)

EDGE_CASE_LABELS = [
    (9001, 1, 1),
    (9002, None, None),
    (9005, 1, 0),
    (9005, 1, 0),
    (None, 0, 1),
    (77777, 0, 1),
    (9004, 5, 5),
]


def score_rows(spark, model, rows: list[tuple]) -> list[float]:
    return [
        row[0] for row in documents(spark, rows).select(model.score("text")).collect()
    ]


def test_quality_classifier_separates_junk_from_prose_at_any_length(spark):
    rows = [
        (seed, junk(seed) if seed % 4 == 0 else make_prose(seed, 120))
        for seed in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(seed, int(seed % 4 > 0), 0) for seed in range(400)] + EDGE_CASE_LABELS, LABELS
    )
    model = fit_quality_classifier(documents(spark, rows + EDGE_CASE_ROWS), labels_df)
    high_quality = [
        make_prose(seed, num_words)
        for seed, num_words in enumerate([60, 120, 1000, 50_000], start=500)
    ]
    low_quality = [
        *map(junk, range(600, 606)),
        make_prose(1, 300) + " ".join(map(junk, range(700, 800))),
    ]
    assert min(score_rows(spark, model, list(enumerate(high_quality)))) > 0.7
    assert max(score_rows(spark, model, list(enumerate(low_quality)))) < 0.3
    scores = score_rows(spark, model, EDGE_CASE_ROWS)
    assert (
        scores[:2] == [0.0, 0.0]
        and scores[4] == scores[5]
        and all(0 <= score <= 1 for score in scores)
    )


def test_toxicity_classifier_learns_when_most_positives_are_unlabelled(spark):
    rows = [
        (seed, make_toxic_text(seed) if seed % 5 == 0 else make_prose(seed, 120))
        for seed in range(1500)
    ]
    positives_df = spark.createDataFrame(
        [(seed,) for seed in [*range(0, 1500, 20), 0, None, 77777]], "doc_id long"
    )
    model = fit_toxicity_classifier(
        documents(spark, rows + EDGE_CASE_ROWS), positives_df, prior=0.2
    )
    text_specs = list(enumerate([40, 120, 120, 1000, 50_000], start=2000))
    assert (
        min(
            score_rows(
                spark, model, [(0, make_toxic_text(*spec)) for spec in text_specs]
            )
        )
        > 0.5
    )
    assert (
        max(
            score_rows(
                spark,
                model,
                [(0, make_prose(*spec)) for spec in text_specs] + EDGE_CASE_ROWS,
            )
        )
        < 0.3
    )
    mixed_rows = [
        (
            0,
            f"{make_prose(3000, offset)} {make_toxic_text(3001, 240)} {make_prose(3002, 20_000)}",
        )
        for offset in (0, 280, 9000)
    ]
    assert min(score_rows(spark, model, mixed_rows)) > 0.3
    refit_model = fit_toxicity_classifier(
        documents(spark, EDGE_CASE_ROWS + rows[::-1]).repartition(3),
        positives_df,
        prior=0.2,
    )
    assert refit_model.weights.tolist() == model.weights.tolist()


def test_flags_toxic_stem_with_unseen_suffixes_but_not_bare_stem(spark):
    # The stem and its toxic suffixes are synthetic.
    def make_text(seed: int) -> str:
        words = [f"zork{seed % 97}{i}" if seed % 5 == 0 else "zork" for i in range(3)]
        return " ".join([make_prose(seed, 120), *words])

    positives_df = spark.createDataFrame(
        [(seed,) for seed in range(0, 400, 15)], "doc_id long"
    )
    model = fit_toxicity_classifier(
        documents(spark, [(seed, make_text(seed)) for seed in range(400)]),
        positives_df,
        0.2,
    )
    held_out_rows = [
        (0, f"{make_prose(900, 120)} zorkish zorkface zorks"),
        (1, f"{make_prose(900, 120)} zork zork zork"),
    ]
    toxic_score, clean_score = score_rows(spark, model, held_out_rows)
    assert toxic_score > 0.5 and clean_score < 0.3


def test_gradient_reverses_when_clean_class_risk_is_negative():
    is_toxic = np.array([True, False, False])
    assert risk_gradients(np.array([0.5, 0.5, 0.5]), is_toxic, prior=0.5)[0] < 0
    assert risk_gradients(np.array([0.9, 0.1, 0.1]), is_toxic, prior=0.5)[0] > 0


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:4]])
def test_classifiers_reject_no_text_without_labels(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame([], LABELS)
    quality_model = fit_quality_classifier(docs_df, labels_df)
    toxicity_model = fit_toxicity_classifier(
        docs_df, labels_df, estimate_toxic_prior(labels_df)
    )
    assert score_rows(spark, quality_model, [(1, "any text")]) == [0.5]
    assert score_rows(spark, toxicity_model, rows + [(1, "any text")]) == pytest.approx(
        [0.076] * (len(rows) + 1), abs=0.001
    )
    assert score_rows(spark, quality_model, []) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(seed, f"text {seed}") for seed in range(1000)])
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") % 10 == 0).cast("int").alias("label")
    )
    sample_a, sample_b = (
        sample_texts(docs_df.repartition(n), labels_df, (30, 200)) for n in (1, 7)
    )
    assert sample_a.totals == (900, 100)
    assert sorted(sample_a.rows.collect()) == sorted(sample_b.rows.collect())
    assert sorted(sample_a.rows.groupBy("label").count().collect()) == [
        (0, 30),
        (1, 100),
    ]


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (queries.quality_scores, "quality", (0, 5)),
        (queries.toxicity_scores, "toxic", (2, 4)),
    ],
)
def test_per_class_recall_on_held_out_sample_documents(
    spark, large_sample_dir, query, label, fold
):
    rows = (
        query(spark, large_sample_dir)
        .join(read_stored_table(spark, large_sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0])
        for row in rows
    )
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in rows
                    if row.held_out and row[label] == value
                ]
            )
            > 0.9
        )
