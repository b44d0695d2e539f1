"""Test spot signatures and clustering against a reference implementation using Python sets."""

import re

import pytest

from itemflow.llm import spotsigs
from itemflow.llm.spotsigs import (
    ANCHORS,
    FUNCTION_WORDS,
    compare_texts,
    pruned_jaccard,
    cluster_by_spot_signatures,
    spot_signatures,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    expected_component_ids,
    make_prose,
)


def spots(text: str | None) -> set[tuple]:
    words = re.findall(r"\w+", (text or "").lower())
    content_positions = [
        position
        for position, word in enumerate(words)
        if word not in ANCHORS | FUNCTION_WORDS
    ]
    signatures = [
        (words[position - 1], *(words[i] for i in content_positions[index : index + 2]))
        for index, position in enumerate(content_positions)
        if position and words[position - 1] in ANCHORS
    ]
    is_prose = signatures and 50 * len(signatures) >= len(words)
    return (
        {*signatures, tuple(words[:3])}
        if is_prose
        else {tuple(words[i : i + 3]) for i in range(len(words))}
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def test_text_similarity_matches_jaccard_of_spot_signatures(spark):
    article = make_prose(1, 300)
    pairs = [
        (
            "The cat of Rome sat. A dog and the bird",
            "the CAT, Rome; sat a dog, the bird!",
        ),
        (article, replace_words(article, 1, 10)),
        (article, make_prose(2, 300)),
        (article, f"{article} Home | Shop | Contact"),
        ("kein anker hier heute", "kein anker hier morgen"),
        (None, ""),
        (None, "word"),
        (make_prose(3, 50_000), make_prose(3, 25_000)),
    ]
    comparison_df = compare_texts(
        spark.createDataFrame(pairs, "text string, later string"),
        "text",
        revision="later",
    )
    for row in comparison_df.collect():
        assert row.near_revision == pytest.approx(
            jaccard(spots(row.text), spots(row.later))
        )
        assert (row.fingerprint == row.revision_fingerprint) == (row.near_revision == 1)
        assert row.matches_revision == (row.near_revision >= 0.8)
    assert (
        "EvalPython"
        not in comparison_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_length_filter_prunes_sets_of_dissimilar_size(spark):
    pairs_df = spark.createDataFrame(
        [(make_prose(1, 1000), make_prose(1, size)) for size in (500, 950)],
        "text string, part string",
    )
    result_df = pairs_df.select(
        pruned_jaccard(spot_signatures("text"), spot_signatures("part")) > 0
    )
    assert result_df.collect() == [(False,), (True,)]


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_clusters_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(spotsigs, "_ENTRIES_PER_SLICE", 10)
    rows = [
        (
            seed,
            replace_words(make_prose(seed % 4, 100 + seed % 11 * 8), seed, seed % 23),
        )
        for seed in range(200)
    ] + EDGE_CASE_ROWS
    signature_sets = [(doc_id, spots(text)) for doc_id, text in rows]
    cluster_ids = expected_component_ids(
        signature_sets, lambda left, right: jaccard(left, right) >= similarity
    )
    assert 10 < len(set(cluster_ids)) < 190
    assert_same_rows(
        cluster_by_spot_signatures(documents(spark, rows), similarity),
        zip((row[0] for row in rows), cluster_ids),
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_spot_signatures(documents(spark, [])).collect() == []
