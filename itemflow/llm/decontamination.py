"""Detect short benchmark items in long documents using a size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document that contains it.
Following LSH Ensemble (Zhu et al., 2016), items are partitioned by size and the containment threshold is converted
to a collision probability per partition. For items of up to ``u`` shingles, documents are sketched in passages of
``u`` shingles. If a document contains ``s`` of an item's ``q`` shingles at any positions, then in each band some
passage matches the item's MinHash with probability at least ``s / (q + u - 1)``. This bound determines the number
of bands, independent of document length. Candidates are then verified by counting the shared shingles.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from itemflow.llm.bloom import BloomFilter
from itemflow.llm.tasks import (
    distinct_values_per_row,
    document_key,
    map_batches,
    map_texts,
    sizes_to_offsets,
    positions_in_segments,
    text_or_empty,
    split_text_batches,
)
from itemflow.llm.words import Words, mix64
from itemflow.operators.joins import broadcast_if_small, prepare_lookup
from itemflow.operators.skew import with_group_totals
from itemflow.sources.scratch import checkpoint

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Probability of missing an item whose containment is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6
# Items with more shingles than this fall into the largest size partition.
_MAX_PASSAGE = 128
# Shingles in more items than this are treated as boilerplate, such as a prompt shared by all benchmark questions.
_COMMON_SHINGLE_THRESHOLD = 16
_BROADCAST_BYTES_PER_HASH = 96
_COLUMNS_PER_BATCH = 1024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Find document-item pairs where the document has at least ``min_containment`` of the item's distinct shingles.

    ``documents`` needs ``doc_id`` and ``text``, and ``benchmark`` needs ``item_id`` and ``text``; extra columns are
    ignored. Returns ``doc_id``, ``item_id``, ``shared_shingles``, ``item_shingles`` and ``containment``. Shingles are
    compared as 64-bit hashes, ignoring case and punctuation, and texts are never truncated.

    Null and empty texts never match. An item shorter than one shingle matches only a document with exactly the same
    words. Duplicate rows count once, and null IDs are treated like any other ID.
    """
    matches = _find_matches(documents, benchmark, min_containment, shingle_words)
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    return matches.select(
        "document.doc_id", "item_id", "shared_shingles", "item_shingles", containment
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    contaminated = prepare_lookup(
        _find_matches(documents, benchmark, min_containment, shingle_words).select(
            "document"
        )
    )
    return documents.join(
        contaminated, document_key(documents) == contaminated["document"], "left_anti"
    )


def _find_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_containment: float,
    shingle_words: int,
) -> DataFrame:
    """Generate candidate document-item pairs and keep those that meet the containment threshold.

    Document text is scanned once and never shuffled. Tasks emit only hashes that pass the benchmark's Bloom filter.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = checkpoint(
        _sketch_benchmark_items(benchmark, min_containment, shingle_words)
    )
    hashes = concat("minima", "shingles")
    size_stats = (
        items.groupBy("passage").agg(F.max("bands"), F.sum(size(hashes))).collect()
    )
    bands = {passage: max_bands for passage, max_bands, _ in size_stats}
    hash_count = sum(row[2] for row in size_stats)
    bloom_filter = BloomFilter.of_rows(items.select(explode(hashes)), hash_count)
    sketch_fn = partial(
        _find_candidates,
        documents.sparkSession.sparkContext.broadcast(bloom_filter),
        bands,
        shingle_words,
    )
    texts = documents.select(
        document_key(documents).alias("document"), text_or_empty("text").alias("text")
    )
    schema = "document struct<doc_id: long, text_hash: long>, minima array<long>, shingles array<long>"
    candidate_docs = checkpoint(map_batches(texts, sketch_fn, schema))

    def build_item_lookup(*columns) -> DataFrame:
        return broadcast_if_small(
            items.select("item", *columns), hash_count * _BROADCAST_BYTES_PER_HASH
        )

    minhash = explode("minima").alias("minimum")
    shingle = explode("shingles").alias("shingle")
    candidate_pairs = (
        candidate_docs.select("document", minhash)
        .join(build_item_lookup(minhash), "minimum")
        .select("document", "item")
    )
    return (
        candidate_pairs.distinct()
        .join(build_item_lookup("item_id", "item_shingles", "needed", shingle), "item")
        .join(
            candidate_docs.select("document", shingle).hint("merge"),
            ["document", "shingle"],
            "left_semi",
        )
        .groupBy("document", "item", "item_id", "item_shingles", "needed")
        .agg(F.count("*").alias("shared_shingles"))
        .filter("shared_shingles >= needed")
    )


def _sketch_benchmark_items(
    benchmark: DataFrame, min_containment: float, shingle_words: int
) -> DataFrame:
    """Compute each distinct item's ``shingles``, required overlap (``needed``), size partition and MinHash per band.

    A boilerplate shingle would make every document containing it a candidate for every item containing it. Such
    shingles are excluded from the sketch, up to half the required overlap, and more bands are used to preserve recall.
    """
    shingles = map_texts(partial(_shingle_sets, shingle_words), "text", "array<long>")
    distinct_items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("item", xxhash64("item_id", "text"))
    )
    postings = distinct_items.select("item", "item_id", explode(shingles).alias("hash"))
    items = (
        with_group_totals(postings, ["hash"], "item", items=(F.sum, lit(1)))
        .groupBy("item", "item_id")
        .agg(
            sort_array(collect_list(struct("items", "hash")))["hash"].alias("shingles"),
            F.count("*").alias("item_shingles"),
            count_if(col("items") > _COMMON_SHINGLE_THRESHOLD).alias("stock"),
        )
    )
    min_overlap = ceil(col("item_shingles") * min_containment - 1e-9)
    n_excluded = least("stock", floor(min_overlap / 2))
    n_sketched = col("item_shingles") - n_excluded
    passage = least(F.pow(2, ceil(log2(n_sketched))), lit(_MAX_PASSAGE)).cast("int")
    band_miss_prob = greatest(
        1 - (min_overlap - n_excluded) / (n_sketched + passage - 1),
        lit(FALSE_NEGATIVE_RATE),
    )
    bands = ceil(math.log(FALSE_NEGATIVE_RATE) / log(band_miss_prob))
    minhashes = arrow_udf(_compute_item_minhashes, "array<long>")(
        F.slice("shingles", 1, n_sketched.cast("int")), passage, bands
    )
    return items.withColumns(
        {"needed": min_overlap, "passage": passage, "bands": bands, "minima": minhashes}
    )


def _shingle_sets(shingle_words: int, texts: list[str]) -> pa.Array:
    counts, shingles = Words(texts).shingles(shingle_words)
    return distinct_values_per_row(
        np.repeat(np.arange(len(texts)), counts), shingles, len(texts)
    )


def _permutations(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers. Multiplying by an odd number permutes the 64-bit hash space."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _compute_item_minhashes(
    shingles: pa.Array, passage: pa.Array, bands: pa.Array
) -> pa.Array:
    """Compute each item's MinHash per band, offset by the passage size to avoid collisions across size partitions."""
    hashes, bands = shingles.flatten().to_numpy().view(np.uint64), bands.to_numpy()
    starts = sizes_to_offsets(shingles.value_lengths().to_numpy())[:-1]
    minhashes = np.column_stack(
        [
            np.minimum.reduceat(hashes * factor, starts)
            for factor in _permutations(bands.max())
        ]
    )
    minhashes += passage.to_numpy().astype(np.uint64)[:, None]
    band_mask = np.arange(bands.max()) < bands[:, None]
    return pa.ListArray.from_arrays(
        sizes_to_offsets(bands).astype(np.int32), minhashes[band_mask].view(np.int64)
    )


def _find_candidates(
    known: Broadcast,
    bands: Mapping[int, int],
    shingle_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield documents with a MinHash that passes the Bloom filter, along with the MinHashes and shingles that pass."""
    for batch in split_text_batches(batches):
        counts, shingles = Words(batch["text"].to_pylist()).shingles(shingle_words)
        if not bands or not len(shingles):
            continue
        minhashes = distinct_values_per_row(
            *_find_matching_minhashes(known.value, bands, counts, shingles), len(batch)
        )
        is_candidate = minhashes.value_lengths().to_numpy() > 0
        doc_indices = np.repeat(np.flatnonzero(is_candidate), counts[is_candidate])
        candidate_shingles = shingles[np.repeat(is_candidate, counts)]
        hits = known.value.find(candidate_shingles)
        columns = [
            batch["document"],
            minhashes,
            distinct_values_per_row(
                doc_indices[hits], candidate_shingles[hits], len(batch)
            ),
        ]
        yield pa.record_batch(columns, ["document", "minima", "shingles"]).filter(
            is_candidate
        )


def _find_matching_minhashes(
    known: BloomFilter,
    bands: Mapping[int, int],
    counts: np.ndarray,
    shingles: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices and values of all passage MinHashes that pass the Bloom filter.

    Each document is split into columns of the longest passage size and padded with its last shingle. Only the
    shortest passages are sketched from shingles; longer ones take the minimum of their sub-passages' MinHashes.
    """
    min_passage = min(bands)
    max_passage = max(bands)
    factors = _permutations(max(bands.values()))
    columns_per_doc = -(-counts // max_passage)
    offsets = sizes_to_offsets(counts)
    column_to_doc = np.repeat(np.arange(len(counts)), columns_per_doc)
    column_offsets = offsets[column_to_doc] + max_passage * positions_in_segments(
        columns_per_doc
    )
    matched_docs, matched_hashes = [], []
    for start in range(0, len(column_offsets), _COLUMNS_PER_BATCH):
        doc_indices, batch_offsets = (
            values[start : start + _COLUMNS_PER_BATCH]
            for values in (column_to_doc, column_offsets)
        )
        matrix = shingles[
            np.minimum(
                batch_offsets + np.arange(max_passage)[:, None],
                offsets[doc_indices + 1] - 1,
            )
        ]
        minhashes = np.stack(
            [
                (matrix * factor).reshape(-1, min_passage, len(doc_indices)).min(axis=1)
                for factor in factors
            ]
        )
        for passage in sorted(bands):
            minhashes = minhashes.reshape(
                len(minhashes), max_passage // passage, -1, len(doc_indices)
            ).min(axis=2)
            keys = minhashes[: bands[passage]].ravel() + np.uint64(passage)
            hits = known.find(keys)
            matched_docs.append(doc_indices[hits % len(doc_indices)])
            matched_hashes.append(keys[hits])
    return np.concatenate(matched_docs), np.concatenate(matched_hashes)
