"""Tests for the containment search against a brute-force comparison of all documents and benchmark items."""

import random
import re

import duckdb
import numpy as np
import pytest

from itemflow.llm import bloom, queries
from itemflow.llm.decontamination import drop_contaminated, find_contamination
from itemflow.llm.words import Words
from itemflow.plans.inputs import table_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, make_prose

STOCK_PHRASE = "which of the following statements about this passage is true"
ITEMS = [
    *(
        (size, make_prose(size, size))
        for size in (2, 5, 6, 9, 14, 20, 37, 60, 150, 400)
    ),
    *(
        (1000 + seed, f"{STOCK_PHRASE} {make_prose(1000 + seed, 1 + seed)}")
        for seed in range(20)
    ),
    (14, make_prose(14, 14)),
    (None, make_prose(1, 25)),
    (3000, None),
    (3001, "?!"),
]


def make_corpus() -> list[tuple]:
    texts = [
        f"{make_prose(7, 50)} {STOCK_PHRASE} {make_prose(8, 50)}",
        make_prose(2, 2),
    ]
    for seed, (_, item) in enumerate(ITEMS[:-2]):
        words, padding = item.split(), make_prose(
            5000 + seed, random.Random(seed).choice([3, 200, 5000])
        )
        min_words = -(-4 * (len(words) - 4) // 5) + 4
        midpoint = len(words) // 2
        at_threshold = " ".join(words[:min_words])
        below_threshold = " ".join(words[: min_words - 1])
        variants = [
            item.upper().replace(" ", ",\n"),
            replace_words(item, seed, 1),
            at_threshold,
            below_threshold,
        ]
        texts += [f"{padding} {variant} {padding}" for variant in variants]
        texts.append(
            f"{' '.join(words[midpoint:])} {padding} {' '.join(words[:midpoint])}"
        )
    return [
        *enumerate(texts),
        (None, texts[2 + 5 * 5]),
        (9006, texts[2 + 5 * 6]),
        (9006, texts[2 + 5 * 6]),
        *EDGE_CASE_ROWS,
    ]


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"\w+", (text or "").lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def expected_matches(rows: list[tuple]) -> dict[tuple, list[tuple]]:
    items = [
        (item_id, item_shingles)
        for item_id, text in set(ITEMS)
        if (item_shingles := shingles(text))
    ]
    matches_by_row = {}
    for row in set(rows):
        doc_shingles = shingles(row[1])
        counts = [
            (item_id, len(doc_shingles & item_shingles), len(item_shingles))
            for item_id, item_shingles in items
        ]
        matches_by_row[row] = [
            (row[0], item_id, overlap, total, overlap / total)
            for item_id, overlap, total in counts
            if 5 * overlap >= 4 * total
        ]
    return matches_by_row


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def test_finds_items_of_all_sizes_at_or_above_threshold(spark, benchmark):
    expected = [
        match
        for matches in expected_matches(make_corpus()).values()
        for match in matches
    ]
    assert any(match[-1] == 0.8 for match in expected)
    assert_same_rows(
        find_contamination(documents(spark, make_corpus()), benchmark), expected
    )


def test_drops_only_contaminated_rows_with_saturated_filter_and_no_broadcast(
    spark, benchmark, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_ADDRESS_BITS", 9)
    rows = make_corpus()
    docs_df = documents(spark, rows)
    matches_by_row = expected_matches(rows)
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not matches_by_row[row]],
    )


def test_empty_inputs_produce_no_matches(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark.limit(0)
    ).count() == len(EDGE_CASE_ROWS)


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert expected
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)


def test_word_hashes_ignore_case_position_and_punctuation():
    words = Words(["Été, ΟΔΟΣ ab", "", "…ba «οδος» éTÉ"])
    hashes = words.hashes()
    assert words.counts.tolist() == [3, 0, 3]
    assert hashes[0] == hashes[5] and hashes[1] == hashes[4] and len(set(hashes)) == 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    matched_indices = bloom.BloomFilter.of(keys[:5000]).find(keys)
    assert (
        matched_indices[:5000].tolist() == list(range(5000))
        and len(matched_indices) < 5010
    )
