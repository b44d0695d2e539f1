"""Compact random-access binary storage for a tokenised corpus, sorted by ascending ``doc_id``.

A folder holds numbered shards and ``manifest.jsonl``, which is written last and lists each shard with its starting
token offset. The shard layout is (little-endian):

    magic | patched blocks | block start offsets and the final end offset (8 bytes each)
    per document: id, token count, has-id flag | index offset, block count, document count (8 bytes each) | magic
"""

import json
import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from itemflow.llm.patched_blocks import (
    IDS_PER_BLOCK,
    PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from itemflow.llm.task_files import new_file, open_file, require_empty_folder
from itemflow.llm.tasks import (
    size_bounded_slices,
    select_id_and_text,
    map_batches,
    sizes_to_offsets,
    split_text_batches,
)
from itemflow.llm.tokens import TEXT_BYTES_AT_ONCE, Encoding, pack_token_ids
from itemflow.operators.skew import task_count
from itemflow.sources.files import Location

MANIFEST = "manifest.jsonl"
_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<qqq8s")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_IDS_AT_ONCE = 1024 * IDS_PER_BLOCK


class TokenShard:
    """Reader for an open shard. Uses the block index to read only the blocks that cover a requested token range."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        index_offset, block_count, document_count, _ = _FOOTER.unpack(footer)
        metadata = file.read_at(file.size() - index_offset, index_offset)
        self._file = file
        self._block_starts = np.frombuffer(metadata, "<i8", block_count + 1)
        self.documents = np.frombuffer(
            metadata, _DOCUMENT, document_count, self._block_starts.nbytes
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        offsets = self._block_starts[
            start // IDS_PER_BLOCK : -(-stop // IDS_PER_BLOCK) + 1
        ]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[start % IDS_PER_BLOCK :][
            : stop - start
        ]


def write_token_files(
    documents: DataFrame,
    encoding: Encoding,
    path: str,
    shards: int | None = None,
    percentile: float = PERCENTILE,
) -> None:
    """Tokenise full texts and write the token ids to a new folder, by default as one shard per shuffle partition.

    A null or empty text is encoded as just the end-of-document token. Null document ids sort first, rows with
    duplicate ids are all written in a deterministic order, and other columns are ignored. Empty input produces a
    manifest with no shards.
    """
    folder = require_empty_folder(documents.sparkSession, path)
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned = select_id_and_text(documents).repartitionByRange(
        shards or task_count(documents), *sort_keys
    )
    write = partial(_write_shard, encoding, folder.uri, percentile)
    shard_stats = map_batches(
        partitioned.sortWithinPartitions(*sort_keys),
        write,
        "file string, n_tokens long",
    ).collect()
    lines, start = [], 0
    for file, n_tokens in sorted(shard_stats):
        lines.append(
            json.dumps({"file": file, "start": start, "n_tokens": n_tokens}) + "\n"
        )
        start += n_tokens
    (folder / MANIFEST).publish_text("".join(lines))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and binary ``ids``."""
    folder = Location(spark, path)
    shards = spark.read.schema("file string, start long").json((folder / MANIFEST).uri)
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        shards.repartition(task_count(shards)),
        partial(_read_shards, folder.uri),
        schema,
    )


def _write_shard(
    encoding: Encoding,
    folder: str,
    percentile: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    name = f"shard-{TaskContext.get().partitionId():08}.pfor"
    documents = []
    block_sizes = []
    pending_ids = np.zeros(0, np.uint32)
    with new_file(f"{folder}/{name}") as file:

        def write_blocks(ids: np.ndarray) -> None:
            for start in range(0, len(ids), _IDS_AT_ONCE):
                data, sizes = encode_blocks(
                    ids[start : start + _IDS_AT_ONCE], percentile
                )
                file.write(data)
                block_sizes.append(sizes)

        file.write(_MAGIC)
        for batch in split_text_batches(
            chain([first_batch], batches), TEXT_BYTES_AT_ONCE
        ):
            counts, ids = encoding.encode(batch["text"])
            columns = [batch["doc_id"].fill_null(0), counts, batch["doc_id"].is_valid()]
            documents.append(np.rec.fromarrays(columns, _DOCUMENT))
            ids = np.concatenate([pending_ids, ids])
            full_blocks, pending_ids = np.split(
                ids, [len(ids) - len(ids) % IDS_PER_BLOCK]
            )
            write_blocks(full_blocks)
        write_blocks(pending_ids)
        block_starts = len(_MAGIC) + sizes_to_offsets(np.concatenate(block_sizes))
        doc_table = np.concatenate(documents)
        file.write(block_starts.astype("<i8").tobytes() + doc_table.tobytes())
        file.write(
            _FOOTER.pack(
                block_starts[-1], len(block_starts) - 1, len(doc_table), _MAGIC
            )
        )
    yield pa.record_batch(
        {"file": [name], "n_tokens": [int(doc_table["n_tokens"].sum())]}
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            shard = TokenShard(file)
            doc_ids, counts, has_id = (
                shard.documents[name].copy() for name in _DOCUMENT.names
            )
            offsets = sizes_to_offsets(counts)
            for rows in size_bounded_slices(counts, _IDS_AT_ONCE):
                ids = pack_token_ids(
                    counts[rows], shard.ids(offsets[rows.start], offsets[rows.stop])
                )
                columns = [
                    pa.array(doc_ids[rows], mask=~has_id[rows]),
                    entry["start"] + offsets[rows],
                    counts[rows],
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
