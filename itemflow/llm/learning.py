"""Shared training utilities: fold assignment, bounded sampling of labelled rows, and an Adam optimiser."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, crc32, lit, pmod, xxhash64

from itemflow.llm.tasks import select_id_and_text
from itemflow.sources.scratch import checkpoint

_HASH_RANGE = 1 << 53


class Sample(NamedTuple):
    """Distinct sampled rows of ``label`` (0 or 1) and ``text``, plus the document count per label before sampling."""

    rows: DataFrame
    totals: tuple[int, int]


def in_fold(fold: int, fold_count: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % fold_count).eqNullSafe(fold)


def bounded_sample(
    df: DataFrame, key: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows with the smallest key hashes, independent of partitioning.

    A pre-filter reduces the input to a small multiple of the sample size, so the final single-task top-k is cheap.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = min(1.0, (2 * sample_size + 100) / max(total_rows, 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def sample_texts(
    documents: DataFrame, labelled_ids: DataFrame, limits: tuple[int, int]
) -> Sample:
    """Sample the texts of at most ``limits[label]`` ids per label from ``labelled_ids`` (``doc_id``, ``label``).

    Sampling shuffles only the ids. The limits keep the sampled ids small enough to broadcast.
    """
    texts = select_id_and_text(documents)
    matched_ids = labelled_ids.join(texts.select("doc_id"), "doc_id", "left_semi")
    ids = checkpoint(matched_ids.select("doc_id", "label").distinct())
    totals = tuple(
        ids.agg(*(count_if(col("label") == label) for label in (0, 1))).first()
    )
    negatives, positives = (
        bounded_sample(
            ids.filter(col("label") == label), "doc_id", limits[label], totals[label]
        )
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(negatives.union(positives)), "doc_id")
    return Sample(checkpoint(sampled.select("label", "text").distinct()), totals)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    size: int,
    steps: int,
    rate: float,
    least: float = -np.inf,
) -> np.ndarray:
    """Run Adam from zero weights with linear learning rate decay, clipping weights to the lower bound ``least``."""
    weights, first_moment, second_moment = np.zeros((3, size))
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(
            weights - rate * (1 - (step - 1) / steps) * direction, least
        )
    return weights
