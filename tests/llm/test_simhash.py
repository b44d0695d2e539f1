"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

from itemflow.llm.simhash import (
    bucket_masks,
    find_close_pairs,
    drop_near_duplicates,
    find_hamming_edges,
    find_simhash_components,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    expected_component_ids,
    make_prose,
)

ROWS = [
    *(
        (seed, replace_words(make_prose(seed % 5, 400), seed, seed % 7))
        for seed in range(150)
    ),
    *((seed, "A\tB\x0bc  D") for seed in range(200, 300)),
    (300, "a b c d"),
    (301, "É b"),
    (302, "é b"),
    *EDGE_CASE_ROWS,
]


def are_close(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 3


def majority_bits(hashes: np.ndarray) -> int:
    signed_bits = [*(1 << bit for bit in range(63)), -(1 << 63)]
    return sum(
        bit for bit in signed_bits if 2 * np.count_nonzero(hashes & bit) > len(hashes)
    )


@pytest.fixture(scope="module")
def fingerprints(spark) -> list[tuple]:
    """Return reference (doc_id, fingerprint) pairs, using Spark's XXH64 and a bitwise majority vote in Python."""
    lowercase_text = translate(
        coalesce("text", lit("")),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )
    words_df = documents(spark, ROWS).withColumn(
        "w", regexp_extract_all(lowercase_text, lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    hashes_template = "if(size(w) = 0, array(), transform(sequence(1, greatest(size(w) - 2, 1)), i -> {}))"
    rows = words_df.selectExpr(
        "doc_id", hashes_template.format("xxhash64(array_join(slice(w, i, 3), ' '))")
    ).collect()
    return [
        (doc_id, majority_bits(np.array(shingle_hashes, np.int64)))
        for doc_id, shingle_hashes in rows
    ]


def test_components_match_brute_force(spark, fingerprints):
    expected = [
        (*row, component_id)
        for row, component_id in zip(
            fingerprints, expected_component_ids(fingerprints, are_close)
        )
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_same_rows(find_simhash_components(documents(spark, ROWS)), expected)


def test_deduplication_keeps_one_row_per_component(spark, fingerprints):
    documents_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    root_indices = expected_component_ids(
        [(index, value) for index, (_, value) in enumerate(fingerprints)], are_close
    )
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [ROWS[index] for index in set(root_indices)],
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(0)
    skewed_fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 40, 2), rng.choice([2, 7])))
        for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in skewed_fingerprints], "fingerprint long"
    )
    edges = {
        frozenset(edge)
        for edge in find_hamming_edges(fingerprints_df, max_bucket=16).collect()
    }
    rows = [(value, value) for value in skewed_fingerprints]
    assert expected_component_ids(
        rows, lambda *pair: frozenset(pair) in edges
    ) == expected_component_ids(rows, are_close)


@pytest.mark.parametrize("distance", range(5))
def test_every_close_pair_passes_chain_filter_in_a_shared_bucket(distance):
    bits = [1 << bit for bit in range(0, 64, 1 if distance < 4 else 2)]
    differences = np.array(
        [
            sum(flipped_bits)
            for n in range(distance + 1)
            for flipped_bits in combinations(bits, n)
        ],
        np.uint64,
    )
    is_found = np.zeros(len(differences), bool)
    for mask, start in bucket_masks(0, distance):
        candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
        is_found[
            candidates[
                find_close_pairs(
                    differences[candidates], np.full(len(candidates), start), distance
                )
            ]
        ] = True
    assert is_found.all()


def test_chain_exceeding_distance_threshold_is_pruned():
    two_bits_in_second_segment = np.array([0b11 << 16] * 4, np.uint64)
    assert find_close_pairs(two_bits_in_second_segment, np.arange(4), 3).tolist() == [
        2,
        3,
    ]
    assert {mask.bit_count() for mask, _ in bucket_masks(0, 3)} == {32}


def test_empty_input_returns_no_components(spark):
    assert find_simhash_components(documents(spark, [])).collect() == []
