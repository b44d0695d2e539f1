"""SpotSigs fingerprints (Theobald et al., 2008), implemented with built-in Spark functions.

Articles and auxiliary verbs are common in prose and rare in menus and banners, so the content words that follow
them identify a page's main text regardless of the surrounding boilerplate. A fingerprint is the set of these spot
signatures. Fingerprints are compared by Jaccard similarity.
"""

import math
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    conv,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from itemflow.llm.components import with_component_root
from itemflow.llm.tasks import document_key, text_or_empty
from itemflow.operators.graph import component_roots
from itemflow.operators.skew import with_group_totals
from itemflow.sources.scratch import checkpoint

# Articles and forms of "to be" and "to have" in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the is are was were be been has have had
    der die das den dem des ein eine einen einer ist sind war hat
    le la les un une du est sont ont
    el los las una es son fue han
    """.split())
# The most common prepositions, conjunctions and pronouns in the same languages.
FUNCTION_WORDS = frozenset("""
    of to in on at by for from with as and or but not that this it
    von zu im auf mit für und oder nicht sich
    de à au en dans sur par pour avec et ou pas que qui
    del al con por para y o no se su lo
    """.split())
CHAIN_LENGTH = 2
SPOT_DISTANCE = 1
MIN_SIMILARITY = 0.8
# A text with fewer than one spot per this many words is not treated as prose in a supported language.
_WORDS_PER_SPOT = 50
_ENTRIES_PER_SLICE = 1000
_BUCKET = ["spot", "partition"]


def spot_signatures(
    text: Column | str,
    anchors: Collection[str] = ANCHORS,
    function_words: Collection[str] = FUNCTION_WORDS,
    chain_length: int = CHAIN_LENGTH,
    spot_distance: int = SPOT_DISTANCE,
) -> Column:
    """Return the sorted, distinct 64-bit hashes of all spots in a text, ignoring case and punctuation.

    A spot is an anchor that directly precedes a content word, plus every ``spot_distance``-th following content
    word, up to ``chain_length`` of them. The first words of the text also form a spot. Texts with very few anchors
    fall back to word shingles so that they do not all look alike. Null or wordless texts yield an empty set.
    """

    def build_signatures(words: Column) -> Column:
        def shingle_hash(pos: Column) -> Column:
            return xxhash64(
                *(get(words, pos + offset) for offset in range(chain_length + 1))
            )

        def anchor_signatures(content_positions: Column) -> Column:
            def spot_hash(pos: Column, idx: Column) -> Column:
                anchor = get(words, pos - 1)
                chain = (
                    get(content_positions, idx + k * spot_distance - 1)
                    for k in range(1, chain_length + 1)
                )
                return when(
                    anchor.isin(*sorted(anchors)),
                    xxhash64(anchor, *(get(words, i) for i in chain)),
                )

            return array_compact(transform(content_positions, spot_hash))

        def finalize_signatures(spots: Column) -> Column:
            is_prose = (F.size(spots) > 0) & (
                F.size(spots) >= F.size(words) / _WORDS_PER_SPOT
            )
            shingles = transform(words, lambda _, pos: shingle_hash(pos))
            return when(is_prose, array_append(spots, shingle_hash(lit(0)))).otherwise(
                shingles
            )

        stopwords = sorted({*anchors, *function_words})
        content_positions = array_compact(
            transform(words, lambda word, pos: when(~word.isin(*stopwords), pos))
        )
        return _evaluate_once(
            _evaluate_once(content_positions, anchor_signatures), finalize_signatures
        )

    words = regexp_extract_all(
        lower(text_or_empty(text)), lit(r"[\p{L}\p{N}\p{M}]+"), 0
    )
    return sort_array(array_distinct(_evaluate_once(words, build_signatures)))


def serialize_signatures(signatures: Column | str) -> Column:
    """Serialize a signature set as a string of space-separated base-36 values."""
    return lower(
        array_join(transform(signatures, lambda spot: conv(F.hex(spot), 16, 36)), " ")
    )


def length_partition(size: Column, min_similarity: float = MIN_SIMILARITY) -> Column:
    """Map a set size to a partition, so that sets meeting ``min_similarity`` are at most one partition apart."""
    # The margin stops floating-point error in the logarithm from placing similar sets two partitions apart.
    width = math.log(1.01 / min_similarity) if min_similarity else math.inf
    return floor(log(greatest(size, lit(1))) / width)


def pruned_jaccard(
    one: Column, other: Column, min_similarity: float = MIN_SIMILARITY
) -> Column:
    """Return the Jaccard similarity of two sets, short-circuiting to 0 if their sizes rule out ``min_similarity``.

    Two empty sets are equal and have similarity 1.
    """
    small = least(F.size(one), F.size(other))
    large = greatest(F.size(one), F.size(other))
    jaccard = _evaluate_once(
        F.size(array_intersect(one, other)),
        lambda overlap: overlap / (small + large - overlap),
    )
    return (
        when(large == 0, 1.0)
        .when(_passes_length_filter(small, large, min_similarity), jaccard)
        .otherwise(0.0)
    )


def compare_texts(
    df: DataFrame, text: str, min_similarity: float = MIN_SIMILARITY, **other_cols: str
) -> DataFrame:
    """Fingerprint the column ``text`` and compare it with other columns of the same row, such as its revisions.

    Adds ``fingerprint`` and its length ``partition``. For each ``name=column``, also adds ``<name>_fingerprint``,
    ``matches_<name>`` (whether the pruned similarity meets ``min_similarity``) and ``near_<name>`` (the unpruned
    similarity). Existing columns with these names are overwritten; all rows and other columns are preserved.
    """
    fingerprint = col("fingerprint")
    source_cols = {"fingerprint": text}
    result_cols = {"partition": length_partition(F.size(fingerprint), min_similarity)}
    for name, column in other_cols.items():
        source_cols[f"{name}_fingerprint"], other = column, col(f"{name}_fingerprint")
        result_cols[f"matches_{name}"] = (
            pruned_jaccard(fingerprint, other, min_similarity) >= min_similarity
        )
        result_cols[f"near_{name}"] = pruned_jaccard(fingerprint, other, 0.0)
    signatures = df.withColumns(
        {name: spot_signatures(column) for name, column in source_cols.items()}
    )
    return signatures.withColumns(result_cols).withColumns(
        {name: serialize_signatures(name) for name in source_cols}
    )


def cluster_by_spot_signatures(
    documents: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component of near-duplicates.

    No similar pair is missed. Identical signature sets are deduplicated before comparison. Within each index
    bucket, all sets are first compared with one representative, which merges large groups of near-duplicates in
    linear time. Only cross-cluster pairs then remain to be compared.

    Null and wordless texts form one cluster. Duplicate rows are preserved, a null id becomes the ``class_id`` only
    if the cluster has no other id, and other columns are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    signatures = documents.select(
        document_key(documents).alias("document"),
        spot_signatures("text").alias("spots"),
    )
    signatures = checkpoint(
        signatures.withColumn(
            "fingerprint", unhex(sha2(serialize_signatures("spots"), 256))
        )
    )
    sets = checkpoint(
        signatures.select(col("fingerprint").alias("node"), "spots").dropDuplicates(
            ["node"]
        )
    )
    index = checkpoint(_build_prefix_index(sets, min_similarity))
    with_leaders = with_group_totals(
        index, _BUCKET, "node", leader=(F.min, struct("node", "size"))
    )
    leader_pairs = with_leaders.selectExpr(
        "node", "size", "leader.node AS other", "leader.size AS other_size"
    )
    roots = component_roots(_filter_similar_pairs(leader_pairs, sets, min_similarity))
    edges = roots.union(
        _filter_similar_pairs(
            _find_cross_cluster_pairs(index, roots), sets, min_similarity
        )
    )
    clustered = with_component_root(signatures.drop("spots"), edges)
    return clustered.select("document.doc_id", col("first.doc_id").alias("class_id"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating the value once even if it is reused or captured by nested lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def _passes_length_filter(
    small: Column, large: Column, min_similarity: float
) -> Column:
    same_or_adjacent = (
        length_partition(large, min_similarity)
        - length_partition(small, min_similarity)
        <= 1
    )
    return same_or_adjacent & (small >= large * min_similarity - 1e-9)


def _build_prefix_index(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Index each set by its rarest spots (prefix filtering), in its own length partition and the next.

    The prefix is long enough to guarantee that similar sets share a spot.
    """
    postings = sets.select(
        "node", F.size("spots").alias("size"), explode("spots").alias("spot")
    )
    counted = with_group_totals(postings, ["spot"], "node", sets=(F.sum, lit(1)))
    rank = row_number().over(Window.partitionBy("node").orderBy("sets", "spot"))
    size = col("size")
    part = length_partition(col("size"), min_similarity)
    prefixes = counted.withColumn("rank", rank).filter(
        col("rank") <= size - ceil(size * min_similarity - 1e-9) + 1
    )
    return prefixes.filter("sets > 1").select(
        "node", "size", "spot", explode(array(part, part + 1)).alias("partition")
    )


def _find_cross_cluster_pairs(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Return candidate pairs that share a bucket but belong to different clusters.

    Buckets are salted into slices. Only sets outside a bucket's largest cluster are replicated to every slice, which
    avoids joining that cluster with itself.
    """
    entries = index.join(roots.hint("merge"), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    entries = with_group_totals(
        entries, [*_BUCKET, "root"], "node", members=(F.sum, lit(1))
    )
    aggs = {"largest": (F.max, struct("members", "root")), "entries": (F.sum, lit(1))}
    mixed_buckets = checkpoint(
        with_group_totals(entries, _BUCKET, "node", **aggs).filter("members < entries")
    )
    slice_count = ceil(col("entries") / _ENTRIES_PER_SLICE)
    salted = mixed_buckets.select(
        *_BUCKET,
        "node",
        "size",
        "root",
        pmod(xxhash64("node"), slice_count).alias("slice"),
    )
    replicated = (
        mixed_buckets.filter("root != largest.root")
        .withColumn("slice", explode(sequence(lit(0), slice_count - 1)))
        .selectExpr(
            *_BUCKET,
            "slice",
            "node AS other",
            "size AS other_size",
            "root AS other_root",
        )
    )
    return salted.join(replicated.hint("merge"), [*_BUCKET, "slice"]).filter(
        "root != other_root"
    )


def _filter_similar_pairs(
    candidates: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet ``min_similarity``, pruning by size before joining the sets."""
    small = least("size", "other_size")
    large = greatest("size", "other_size")
    pairs = candidates.filter(
        (col("node") != col("other"))
        & _passes_length_filter(small, large, min_similarity)
    )
    return (
        pairs.select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
        .join(sets.hint("merge"), "node")
        .join(
            sets.selectExpr("node AS other", "spots AS other_spots").hint("merge"),
            "other",
        )
        .filter(
            pruned_jaccard(col("spots"), col("other_spots"), min_similarity)
            >= min_similarity
        )
        .select("node", "other")
    )
