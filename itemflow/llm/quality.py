"""Quality classifier that compares compression under Zstandard dictionaries trained on high- and low-quality text.

Texts are compressed in short windows, because back-references in a long text soon outweigh the dictionary. The
per-byte difference in compressed size is averaged over all windows and calibrated to a probability with Platt
scaling. Repetitive text compresses equally well with either dictionary, so the calibration also uses the
compression ratio without a dictionary.
"""

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from itemflow.llm.learning import sample_texts, sigmoid
from itemflow.llm.tasks import map_texts

MAX_EXAMPLES_PER_CLASS = 4_000
DICTIONARY_BYTES = 400_000
WINDOW_BYTES = 1024
# Train dictionaries on at most this many evenly spaced windows per example, so long examples do not dominate.
WINDOWS_PER_EXAMPLE = 8
_COMPRESSION_LEVEL = 3
_FRAME_OVERHEAD_BYTES = 9
# Size differences saturate beyond this fraction of a window, so one memorised passage cannot dominate the score.
_CLEAR_DIFFERENCE = 0.1

DictionaryPair = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality model with one dictionary pair for each of two training folds, plus calibration weights."""

    dictionaries: tuple[DictionaryPair, DictionaryPair]
    weights: tuple[float, float, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is high quality. Null or empty text scores 0."""
        return map_texts(self._score_texts, text, "double")

    def _score_texts(self, texts: list[str]) -> pa.Array:
        features = np.array(
            [_compute_compression_features(self.dictionaries, text) for text in texts]
        )
        scores = sigmoid(
            _calibration_inputs(features[:, :2].mean(axis=1), features[:, 2])
            @ self.weights
        )
        return pa.array(np.where([bool(text) for text in texts], scores, 0.0))


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
) -> CompressionClassifier:
    """Fit a classifier on the ``documents`` (``doc_id``, ``text``) whose ``quality`` in ``labels`` is 0 or 1.

    At most ``max_examples_per_class`` documents of each class are used. Calibration features are computed out of
    fold, so text memorised by a dictionary does not leak into the calibration.

    Other columns, null labels, null ids and labels without a document are ignored, and texts are deduplicated
    per class. With no examples, every text scores 0.5; with only one class, every text scores as that class.
    """
    labelled_ids = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").alias("label")
    )
    sample = sample_texts(
        documents, labelled_ids, (max_examples_per_class, max_examples_per_class)
    )
    examples = sample.rows.withColumn("half", pmod(xxhash64("text"), lit(2)))
    windows = examples.select(
        "half", "label", explode(_sample_windows("text")).alias("window")
    ).collect()
    dictionaries = tuple(
        tuple(
            _train_dictionary(
                {row.window for row in windows if row[:2] == (fold, label)}
            )
            for label in (0, 1)
        )
        for fold in (0, 1)
    )
    features = map_texts(
        partial(_compute_batch_features, dictionaries), "text", "array<double>"
    )
    out_of_fold = examples.select(
        "label", features[1 - col("half").cast("int")], features[2]
    ).collect()
    label, size_diff, baseline_ratio = (
        np.array(sorted(out_of_fold), float).reshape(-1, 3).T
    )
    weights = _fit_platt_scaling(
        _calibration_inputs(size_diff, baseline_ratio), label.astype(int), sample.totals
    )
    return CompressionClassifier(dictionaries, tuple(weights))


def _sample_windows(text_col: str) -> Column:
    data = col(text_col).cast("binary")
    step = greatest(
        lit(WINDOW_BYTES), ceil(length(data) / WINDOWS_PER_EXAMPLE).cast("int")
    )
    starts = sequence(lit(1), greatest(length(data), lit(1)), step)
    return transform(starts, lambda start: substring(data, start, WINDOW_BYTES))


def _train_dictionary(windows: set[bytes]) -> bytes:
    samples = sorted(windows)
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so fall back to a raw content dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES]


@lru_cache(maxsize=8)
def _get_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data, write_dict_id=False)


def _compute_batch_features(
    dictionaries: tuple[DictionaryPair, ...], texts: list[str]
) -> pa.Array:
    return pa.array(
        [_compute_compression_features(dictionaries, text) for text in texts],
        pa.list_(pa.float64()),
    )


def _compute_compression_features(
    dictionaries: tuple[DictionaryPair, ...], text: str
) -> list[float]:
    """Return the normalised size difference per dictionary pair, then the compression ratio without a dictionary.

    Differences range from -1 (low quality) to 1 (high quality).
    """
    data = text.encode()
    window_count = max(1, -(-len(data) // WINDOW_BYTES))
    windows = [
        data[len(data) * i // window_count : len(data) * (i + 1) // window_count]
        for i in range(window_count)
    ]

    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        return np.fromiter(
            map(len, map(_get_compressor(dictionary).compress, windows)),
            float,
            window_count,
        )

    scale = _CLEAR_DIFFERENCE * (len(data) / window_count + _FRAME_OVERHEAD_BYTES)
    diffs = [
        np.tanh((compressed_sizes(bad) - compressed_sizes(good)) / scale).sum()
        / window_count
        for bad, good in dictionaries
    ]
    return [
        *diffs,
        len(_get_compressor(b"").compress(data)) / (len(data) + _FRAME_OVERHEAD_BYTES),
    ]


def _calibration_inputs(
    size_diff: np.ndarray, baseline_ratio: np.ndarray
) -> np.ndarray:
    return np.column_stack([size_diff, np.log(baseline_ratio), np.ones(len(size_diff))])


def _fit_platt_scaling(
    inputs: np.ndarray, labels: np.ndarray, class_totals: tuple[int, int]
) -> np.ndarray:
    """Fit logistic regression on Platt's smoothed targets, reweighting classes to their pre-sampling proportions."""
    counts = np.bincount(labels, minlength=2)
    targets = np.array([1 / (counts[0] + 2), (counts[1] + 1) / (counts[1] + 2)])[labels]
    sample_weight = (
        np.array(class_totals)
        / np.maximum(counts, 1)
        * len(labels)
        / max(sum(class_totals), 1)
    )[labels]
    weights = np.zeros(inputs.shape[1])
    ridge = 1e-3 * np.eye(inputs.shape[1])
    for _ in range(100):
        probs = sigmoid(inputs @ weights)
        hessian = (inputs.T * (sample_weight * probs * (1 - probs))) @ inputs + ridge
        weights -= 0.5 * np.linalg.solve(
            hessian, inputs.T @ (sample_weight * (probs - targets)) + ridge @ weights
        )
    return weights
