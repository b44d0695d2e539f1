"""SimHash near-duplicate detection, using the pigeonring principle (Qin and Xiao, 2018) to find all close pairs.

Split the 64 bits into a ring of ``k + 1`` segments. If two fingerprints differ in at most ``k`` bits, there is a
segment from which every chain of ``n`` consecutive segments differs in at most ``n * k / (k + 1)`` bits. For
``k = 3`` the thresholds for chains of length 1, 2 and 3 are 0, 1 and 2. This is applied in two stages:

* Bucketing: the first segment matches exactly, as do two of the four halves of the next two segments. These 32
  bits form the bucket key, with 20 buckets per fingerprint. Unlike 16-bit keys, they keep buckets small even with
  billions of fingerprints.
* Filtering: each candidate pair in a bucket is checked along the chain and pruned as soon as it exceeds a
  threshold. Only the remaining pairs get the full Hamming distance check.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct
from xxhash import xxh64_intdigest

from itemflow.llm.components import with_component_root
from itemflow.llm.tasks import document_key, map_batches, map_texts
from itemflow.operators.joins import prepare_lookup
from itemflow.operators.skew import task_count
from itemflow.sources.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Buckets with more distinct fingerprints are split again by applying the same principle to their unmasked bits.
MAX_BUCKET_SIZE = 2048
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A to Z are lower-cased, and repeated shingles count each time. A text
    with fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint zero.
    """
    return map_texts(partial(_compute_fingerprints, shingle_words), text, "long")


def find_simhash_components(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. No match is missed,
    regardless of text length or component size. Blank texts are matched like any others. Duplicate rows are
    preserved, ``component_id`` is null only if all ids in the component are null, and other columns are ignored.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    return components.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id per ``find_simhash_components`` component, preserving all columns."""
    root_keys = (
        _assign_components(documents, shingle_words, max_distance)
        .filter("document = first")
        .select("document")
    )
    keyed = documents.select(
        document_key(documents).alias("document"), struct("*").alias("row")
    )
    return (
        keyed.join(root_keys.hint("merge"), "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``one``, ``other``) that give the same connected components as all close ``fingerprint`` pairs.

    Tasks emit a spanning forest of the pairs they find, so a cluster of near duplicates yields no more edges than
    rows. Bucket splitting terminates because each split leaves fewer unmasked bits, which bounds the number of
    distinct fingerprints per bucket.
    """
    if not 0 <= max_distance < max_bucket.bit_length():
        raise ValueError(
            f"max_distance must be between 0 and {max_bucket.bit_length() - 1}"
        )
    pending = checkpoint(
        fingerprints.selectExpr("fingerprint", "0L AS mask", "0L AS start").distinct()
    )
    levels = []
    while True:
        # Set the partition count explicitly, since Spark would size partitions before the rows are exploded.
        deduped = pending.repartition(
            task_count(pending), "fingerprint", "mask"
        ).distinct()
        keyed = map_batches(
            deduped,
            partial(_split_buckets, max_distance),
            "fingerprint long, mask long, start long",
        )
        keyed = keyed.withColumn(
            "bucket", expr("xxhash64(start, mask, fingerprint & mask)")
        )
        oversized = prepare_lookup(
            keyed.groupBy("bucket")
            .count()
            .filter(col("count") > max_bucket)
            .select("bucket")
        )
        levels.append(keyed.join(oversized, "bucket", "left_anti"))
        if not oversized.count():
            break
        pending = checkpoint(
            keyed.join(oversized, "bucket", "left_semi").drop("bucket")
        )
    buckets = reduce(DataFrame.union, levels).select("bucket", "fingerprint", "start")
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_buckets,
        partial(_find_bucket_edges, max_distance),
        "one long, other long",
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    members = checkpoint(
        documents.select(document_key(documents).alias("document"), fingerprint)
    )
    return with_component_root(members, find_hamming_edges(members, max_distance))


def _compute_fingerprints(shingle_words: int, texts: list[str]) -> pa.Array:
    bit_counts = np.zeros((len(texts), 64), np.int64)
    shingle_counts = np.zeros((len(texts), 1), np.int64)
    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        shingle_counts[row] = len(hashes)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(2 * bit_counts > shingle_counts).view("<i8"))


def _split_mask(mask: int, count: int) -> list[int]:
    """Split the set bits of ``mask``, in order, into ``count`` masks of near-equal size."""
    bits = [1 << position for position in range(64) if mask >> position & 1]
    return [
        sum(bits[len(bits) * i // count : len(bits) * (i + 1) // count])
        for i in range(count)
    ]


@cache
def bucket_masks(parent_mask: int, max_distance: int) -> list[tuple[int, int]]:
    """Return wider masks such that any close pair matching on ``parent_mask`` also matches on at least one of them.

    Each mask is paired with the start segment of its chain. Within the thresholds, at most one half of the second
    segment differs, and at most two halves of the second and third segments combined.
    """
    ring = _split_mask(~parent_mask, max_distance + 1)
    masks = []
    for start in range(len(ring)):
        first_segment, *next_segments = (ring[start:] + ring[:start])[:3]
        halves = [half for segment in next_segments for half in _split_mask(segment, 2)]
        for half_indices in combinations(range(len(halves)), len(next_segments)):
            if not half_indices or half_indices[0] < 2:
                masks.append(
                    (
                        parent_mask
                        | first_segment
                        | sum(halves[i] for i in half_indices),
                        start,
                    )
                )
    return masks


def _split_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row once per child mask. ``start`` is kept from the first split, whose ring spans all 64 bits."""
    for batch in batches:
        fingerprint, mask, start = (
            batch[name].to_numpy() for name in ("fingerprint", "mask", "start")
        )
        unique_masks, inverse = np.unique(mask.view(np.uint64), return_inverse=True)
        child_masks = np.array(
            [bucket_masks(int(m), max_distance) for m in unique_masks], np.uint64
        ).view(np.int64)[inverse]
        starts = np.where(mask[:, None] == 0, child_masks[..., 1], start[:, None])
        columns = [
            np.repeat(fingerprint, child_masks.shape[1]),
            child_masks[..., 0].ravel(),
            starts.ravel(),
        ]
        yield pa.record_batch(columns, ["fingerprint", "mask", "start"])


def _find_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by bucket, buffering each batch's last bucket in case it continues in the next."""
    buffered = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_forest(*complete, max_distance)
    yield _build_spanning_forest(*buffered, max_distance)


def _build_spanning_forest(
    bucket: np.ndarray, fingerprint: np.ndarray, start: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of close pairs by comparing rows within each bucket at offsets 1, 2, and so on."""
    roots = np.arange(len(bucket))
    rows = np.arange(len(bucket))
    offset = 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(bucket)]
        rows = rows[bucket[rows] == bucket[rows + offset]]
        unmerged = rows[roots[rows] != roots[rows + offset]]
        matches = unmerged[
            find_close_pairs(
                fingerprint[unmerged] ^ fingerprint[unmerged + offset],
                start[unmerged],
                max_distance,
            )
        ]
        roots = _union_roots(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"one": fingerprint[non_roots], "other": fingerprint[roots[non_roots]]}
    )


def find_close_pairs(
    diff_bits: np.ndarray, start: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of pairs that pass every chain threshold from ``start`` and the full Hamming check."""
    diff_bits, indices = diff_bits.view(np.uint64), np.arange(len(diff_bits))
    for length, chain_masks in enumerate(_build_chain_masks(max_distance), start=1):
        threshold = length * max_distance // (max_distance + 1)
        indices = indices[
            np.bitwise_count(diff_bits[indices] & chain_masks[start[indices]])
            <= threshold
        ]
    return indices[np.bitwise_count(diff_bits[indices]) <= max_distance]


@cache
def _build_chain_masks(max_distance: int) -> np.ndarray:
    """Return the bitmask of every chain shorter than the ring, indexed by length and start segment."""
    ring = _split_mask(~0, max_distance + 1)
    starts = range(len(ring))
    lengths = range(1, len(ring))
    return np.array(
        [
            [sum((2 * ring)[start : start + length]) for start in starts]
            for length in lengths
        ],
        np.uint64,
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge each (``src``, ``dst``) pair with union-find and return the root of every row."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
