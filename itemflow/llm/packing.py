"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

Open sequences are counted by remaining capacity (gap), and each piece is placed to minimise the sum of the squared
counts. This keeps a wide range of gap sizes available, so most pieces end up filling one exactly.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from itemflow.llm.tasks import (
    select_id_and_text,
    map_batches,
    positions_in_segments,
    split_text_batches,
)
from itemflow.llm.tokens import TEXT_BYTES_AT_ONCE, Encoding, pack_token_ids
from itemflow.operators.skew import task_count
from itemflow.sources.scratch import checkpoint

MAX_SEQUENCE_LENGTH = 2048
# Groups are packed independently, and each wastes about one sequence of capacity.
PIECES_PER_GROUP = 8192


class SumOfSquaresPacker:
    """Online bin packer that opens a new sequence only when a piece does not fit in any open one."""

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._by_gap: dict[int, list[int]] = {}
        self._counts = np.zeros(capacity + 1, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence id and offset. Ties go to the smallest gap."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self._capacity}"
            )
        counts = self._counts
        residuals = np.flatnonzero(counts[length:] != 0)
        if len(residuals):
            # Placement decrements the old gap's count and increments the new gap's, unless it fills the sequence.
            cost_delta = (1 - 2 * counts[residuals + length]) + (
                2 * counts[residuals] + 1
            ) * (residuals > 0)
            gap = int(residuals[cost_delta.argmin()]) + length
            sequence_id = self._by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, sequence_id = self._capacity, self._opened
            self._opened += 1
        if gap > length:
            self._by_gap.setdefault(gap - length, []).append(sequence_id)
            counts[gap - length] += 1
        return sequence_id, self._capacity - gap


def split_into_pieces(
    documents: DataFrame, encoding: Encoding, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length``, and
    binary ``ids``. Only documents longer than ``capacity`` are split, and every piece after the first is full. A
    null or empty text yields one piece containing the end token. Duplicate rows and null ids are processed like
    any others, and other columns are ignored.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        select_id_and_text(documents),
        partial(_tokenize_and_split, encoding, capacity),
        schema,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces are hashed into groups, and each group is packed in descending order of length. A task holds only the
    open sequences in memory. Ties are broken by row values, so placement is deterministic across task retries.

    Existing ``sequence_id`` and ``offset`` columns are overwritten, and all others are preserved. A length that is
    null, non-positive or greater than ``capacity`` fails the job.
    """
    checkpointed = checkpoint(pieces.drop("sequence_id", "offset"))
    group_count = max(1, math.ceil(checkpointed.count() / pieces_per_group))
    group = pmod(xxhash64("doc_id", "piece", "length"), lit(group_count)).alias("group")
    keyed = checkpointed.select(
        group, coalesce("length", lit(0)).alias("length"), struct("*").alias("row")
    )
    sorted_pieces = keyed.repartition(task_count(keyed), "group").sortWithinPartitions(
        "group",
        desc("length"),
        "row.doc_id",
        "row.piece",
        xxhash64(col("row").cast("string")),
    )
    schema = f"{keyed.select('row').schema.toDDL()}, sequence_id long, offset long"
    packed_pieces = map_batches(
        sorted_pieces, partial(_pack_batches, capacity, group_count), schema
    )
    return packed_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces per ``sequence_id``, and list their document ids and lengths."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    ).alias("ids")
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        token_ids,
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def _tokenize_and_split(
    encoding: Encoding, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, TEXT_BYTES_AT_ONCE):
        token_counts, ids = encoding.encode(batch["text"])
        piece_counts = -(-token_counts // capacity)
        row = np.repeat(np.arange(len(batch)), piece_counts)
        piece = positions_in_segments(piece_counts)
        end = token_counts[row] - (piece_counts[row] - 1 - piece) * capacity
        start = np.maximum(end - capacity, 0)
        columns = [
            batch["doc_id"].take(row),
            piece.astype(np.int32),
            start,
            end - start,
            pack_token_ids(end - start, ids),
        ]
        yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _pack_batches(
    capacity: int, group_count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_group, packer = None, None
    for batch in batches:
        placements = []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                packer = SumOfSquaresPacker(capacity)
            placements.append(packer.place(length))
        sequence_ids, offsets = np.array(placements).T
        columns = [
            batch["row"],
            sequence_ids * group_count + batch["group"].to_numpy(),
            offsets,
        ]
        yield pa.record_batch(columns, ["row", "sequence_id", "offset"])
