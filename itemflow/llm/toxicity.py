"""A toxicity classifier trained on confirmed toxic and unlabelled documents, without labelled clean examples.

Uses non-negative positive-unlabelled learning (Kiryo et al., 2017). Unlabelled text is a mixture of clean text and a
known fraction of toxic text, the class prior. The risk on clean text is therefore the risk on unlabelled text minus
the prior times the same risk on toxic text, and training keeps that estimate non-negative.

The model is linear in words and word prefixes. Each feature can only increase the score, according to its density.
Prefixes and whole words are separate features, so a stem can contribute even if it is harmless as a word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode_outer,
    greatest,
    lit,
    log,
    xxhash64,
)

from itemflow.llm.bloom import BloomFilter
from itemflow.llm.learning import minimize_with_adam, sample_texts, sigmoid
from itemflow.llm.tasks import (
    distinct_values_per_row,
    map_batches,
    map_texts,
    sizes_to_offsets,
    positions_in_segments,
    split_text_batches,
)
from itemflow.llm.words import Words

MAX_TOXIC_EXAMPLES = 4_000
MAX_UNLABELLED_EXAMPLES = 20_000
MAX_FEATURES = 20_000
PREFIX_LENGTHS = range(3, 8)
PASSAGE_WORDS = 400
# Reference length in words at which one occurrence has feature value 1. Longer texts need more occurrences.
_UNIT_WORDS = 50
_LENGTH_NORMALIZATION = 0.75
_MAX_STRENGTH = 2
# The logit of a text with no features, which scores 0.08.
_BIAS = -2.5
# A feature must be three times as common in toxic text and pass a likelihood-ratio test (G-test) at the 5% level.
_MIN_LIFT = 3
_MIN_G_STATISTIC = 3.84
# Elastic net penalties, in units of misclassified toxic examples. They decrease as a feature's G-statistic grows,
# which avoids assigning weight to words that a few examples share by chance.
_LASSO, _RIDGE = 0.05, 0.2
# Minimum L2 penalty, even for the most significant features, so that co-occurring words each get their own weight.
_MIN_RIDGE = 0.04


class SparseFeatureMatrix(NamedTuple):
    """A sparse text-by-feature matrix of feature values in coordinate (COO) format, sorted by row."""

    text: np.ndarray
    feature: np.ndarray
    strength: np.ndarray
    text_count: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return sigmoid(
            _BIAS
            + np.bincount(
                self.text, self.strength * weights[self.feature], self.text_count
            )
        )


@dataclass(frozen=True, eq=False)
class ToxicityClassifier:
    """A linear classifier holding the sorted hashes of features that indicate toxicity, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Score toxicity from 0 to 1 as the maximum over the text and its passages, so clean text cannot dilute it.

        Passages are equal-sized, with up to ``PASSAGE_WORDS`` words. Null and empty texts get the minimum score, 0.08.
        """
        return map_texts(self._score_texts, text, "double")

    def _score_texts(self, texts: list[str]) -> pa.Array:
        words = Words(texts)
        matches = _match_features(self.features, words)
        n_passages = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
        passage_sizes = (
            np.repeat(words.counts, n_passages) + positions_in_segments(n_passages)
        ) // np.repeat(n_passages, n_passages)
        text_scores, passage_scores = (
            _build_feature_matrix(*matches, sizes).scores(self.weights)
            for sizes in (words.counts, passage_sizes)
        )
        return pa.array(
            np.maximum(
                text_scores,
                np.maximum.reduceat(passage_scores, sizes_to_offsets(n_passages)[:-1]),
            )
        )


def estimate_toxic_prior(labels: DataFrame) -> float:
    """Estimate the class prior as the mean of the ``toxic`` labels that are 0 or 1. Return 0 if there are none."""
    return labels.filter(col("toxic").isin(0, 1)).agg(avg("toxic")).first()[0] or 0.0


def fit_toxicity_classifier(
    documents: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_toxic_examples: int = MAX_TOXIC_EXAMPLES,
    max_unlabelled_examples: int = MAX_UNLABELLED_EXAMPLES,
) -> ToxicityClassifier:
    """Train on ``documents`` (``doc_id``, ``text``), using those with a ``doc_id`` in ``confirmed_toxic`` as positives.

    ``prior`` is the fraction of all documents that are toxic. Unlabelled examples are sampled from all documents,
    confirmed or not; the two limits cap the sample sizes. Other columns, null ids and unmatched confirmed ids are
    ignored, and identical texts are deduplicated. Without toxic examples, every text gets the minimum score.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be between 0 and 1")
    labels = documents.select("doc_id", lit(0).alias("label")).union(
        confirmed_toxic.select("doc_id", lit(1))
    )
    examples = sample_texts(
        documents, labels, (max_unlabelled_examples, max_toxic_examples)
    ).rows
    features, g_stats = _select_features(examples)
    if not len(features):
        return ToxicityClassifier(features, np.zeros(0))
    # A deterministic row order makes floating-point sums, and therefore the weights, reproducible.
    keyed = examples.withColumn("key", xxhash64("label", "text"))
    schema = "key long, label int, feature array<long>, strength array<double>"
    vectors = (
        map_batches(keyed, partial(_vectorize_batches, features), schema)
        .toArrow()
        .sort_by("key")
    )
    feature_idx, values = (
        vectors[name].combine_chunks() for name in ("feature", "strength")
    )
    coo_arrays = (
        feature_idx.value_parent_indices(),
        feature_idx.flatten(),
        values.flatten(),
    )
    matrix = SparseFeatureMatrix(
        *(array.to_numpy() for array in coo_arrays), len(vectors)
    )
    weights = _minimise_risk(matrix, vectors["label"].to_numpy() == 1, prior, g_stats)
    return ToxicityClassifier(features[weights > 0], weights[weights > 0])


def risk_gradients(
    scores: np.ndarray, is_toxic: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the sigmoid-loss risk with respect to each example's logit.

    A negative risk estimate on clean text indicates overfitting, in which case the update raises that estimate instead.
    """
    toxic_weight = prior * is_toxic / is_toxic.sum()
    clean_weight = ~is_toxic / (~is_toxic).sum() - toxic_weight
    weight = (
        clean_weight - toxic_weight if clean_weight @ scores >= 0 else -clean_weight
    )
    return weight * scores * (1 - scores)


def _minimise_risk(
    matrix: SparseFeatureMatrix, is_toxic: np.ndarray, prior: float, g_stats: np.ndarray
) -> np.ndarray:
    toxic_count = is_toxic.sum()
    feature_count = len(g_stats)
    penalty_scale = np.sqrt(toxic_count) / g_stats

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        logit_grads = risk_gradients(matrix.scores(weights), is_toxic, prior)
        penalty_grad = (
            (penalty_scale * _LASSO + (penalty_scale * _RIDGE + _MIN_RIDGE) * weights)
            * prior
            / toxic_count
        )
        return (
            np.bincount(
                matrix.feature,
                logit_grads[matrix.text] * matrix.strength,
                feature_count,
            )
            + penalty_grad
        )

    return minimize_with_adam(
        compute_gradient, feature_count, steps=300, rate=0.3, least=0.0
    )


def _select_features(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and G-statistics of features significantly more common in toxic than unlabelled examples."""
    toxic_rate = examples.agg(avg("label")).first()[0]
    if not toxic_rate or toxic_rate == 1:
        return np.zeros(0, np.uint64), np.zeros(0)
    feature_sets = map_texts(_feature_sets, "text", "array<long>")
    counts = (
        examples.select("label", explode_outer(feature_sets).alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("other"))
    )
    toxic, unlabelled = col("toxic"), col("other")
    terms = ((toxic, toxic_rate), (unlabelled, 1 - toxic_rate))
    g = 2 * sum(
        count * log(greatest(count, lit(1)) / ((toxic + unlabelled) * rate))
        for count, rate in terms
    )
    significant = counts.filter(
        (toxic / toxic_rate > _MIN_LIFT * unlabelled / (1 - toxic_rate))
        & (g > _MIN_G_STATISTIC)
    )
    top = (
        significant.select("feature", g.alias("g"))
        .orderBy(desc("g"), "feature")
        .limit(MAX_FEATURES)
        .toArrow()
    )
    features, g_stats = (column.to_numpy() for column in top.drop_null().columns)
    order = np.argsort(features.view(np.uint64))
    return features.view(np.uint64)[order], g_stats[order]


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and hash of every word and prefix occurrence."""
    positions, hashes = zip(*map(words.beginnings, PREFIX_LENGTHS))
    return np.concatenate([np.arange(len(words.lengths)), *positions]), np.concatenate(
        [words.hashes(), *hashes]
    )


def _feature_sets(texts: list[str]) -> pa.Array:
    words = Words(texts)
    positions, hashes = _extract_features(words)
    return distinct_values_per_row(words.text_numbers()[positions], hashes, len(texts))


def _match_features(
    features: np.ndarray, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and feature index of every occurrence of the given features."""
    positions, hashes = _extract_features(words)
    candidates = BloomFilter.of(features).find(hashes)
    feature_idx = np.minimum(
        np.searchsorted(features, hashes[candidates]), len(features) - 1
    )
    is_match = features[feature_idx] == hashes[candidates]
    return positions[candidates[is_match]], feature_idx[is_match]


def _build_feature_matrix(
    positions: np.ndarray, feature_idx: np.ndarray, word_counts: np.ndarray
) -> SparseFeatureMatrix:
    """Build the length-normalised feature matrix for consecutive texts or passages with the given word counts."""
    width = feature_idx.max(initial=0) + 1
    text_idx = np.searchsorted(np.cumsum(word_counts), positions, side="right")
    flat_idx, occurrences = np.unique(
        text_idx * width + feature_idx, return_counts=True
    )
    text_idx, feature_idx = np.divmod(flat_idx, width)
    values = np.minimum(
        _MAX_STRENGTH,
        occurrences * (_UNIT_WORDS / word_counts[text_idx]) ** _LENGTH_NORMALIZATION,
    )
    return SparseFeatureMatrix(text_idx, feature_idx, values, len(word_counts))


def _vectorize_batches(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = Words(batch["text"].to_pylist())
        matrix = _build_feature_matrix(*_match_features(features, words), words.counts)
        offsets = sizes_to_offsets(
            np.bincount(matrix.text, minlength=len(batch))
        ).astype(np.int32)
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (matrix.feature, matrix.strength)
        ]
        yield pa.record_batch(
            [batch["key"], batch["label"], *lists],
            ["key", "label", "feature", "strength"],
        )
