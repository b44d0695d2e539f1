"""Tokenisation from a ``tokenizers`` file, with a per-worker cache to avoid re-encoding repeated words."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from itemflow.llm.tasks import sizes_to_offsets

# The word cache is scanned once per text slice, so large slices amortise the cost.
TEXT_BYTES_AT_ONCE = 4 << 20
KNOWN_WORDS_BYTES = 40 << 20
_WORDS_AT_ONCE = 256
_WORDS_PER_CHUNK = 20_000
# If splitting this text into words changes its token ids, the encoder falls back to encoding whole texts.
_PROBE = "It's a  test, e.g. of\n\n Wörter.\n\tAnd  l'été 12,5 ...  \n"


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | Path, end_id: int
    ) -> "Encoding":
        """Load and broadcast a tokenizer file. Only the driver needs access to it."""
        return cls(
            spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")), end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text token counts and flattened ids. Each text gets ``end_id`` appended and no special tokens."""
        end_offsets, ids = word_encoder(self.definition.value).encode(texts)
        # Arrow's pool would otherwise retain memory freed by each slice, which long-lived workers cannot afford.
        pa.default_memory_pool().release_unused()
        return np.diff(end_offsets, prepend=0) + 1, np.insert(
            ids, end_offsets, self.end_id
        )


class WordEncoder:
    """Encoder that caches token ids per word and evicts the newer half of the cache when it exceeds its size limit."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))
        self._by_word = True
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self._by_word = self.encode(pa.array([_PROBE]))[1].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset of each text's tokens and the flattened token ids."""
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        ids = self._ids_of(
            pa.StringArray.from_buffers(
                len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
            )
        )
        end_offsets = ids.offsets.to_numpy()[
            np.searchsorted(offsets, text_offsets[1:].astype(np.int32))
        ]
        return end_offsets.astype(np.int64), ids.values.to_numpy()

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > KNOWN_WORDS_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        dict_encoded = words.dictionary_encode()
        # Build the hash table on the slice's words and probe with the larger cache: building costs far more.
        dict_indices = pc.index_in(self._words, dict_encoded.dictionary)
        hits = dict_indices.drop_null().to_numpy()
        misses = np.setdiff1d(
            np.arange(len(dict_encoded.dictionary)), hits, assume_unique=True
        )
        new_words = dict_encoded.dictionary.take(misses)
        batches = (
            new_words[start : start + _WORDS_AT_ONCE]
            for start in range(0, len(misses) + 1, _WORDS_AT_ONCE)
        )
        new_ids = pa.concat_arrays(list(map(self._tokenize, batches)))
        ids = pa.concat_arrays(
            [*self._ids.filter(dict_indices.is_valid()).chunks, new_ids]
        )
        self._words, self._ids = _append_chunked(
            self._words, new_words
        ), _append_chunked(self._ids, new_ids)
        return ids.take(
            np.argsort(np.concatenate([hits, misses]))[dict_encoded.indices.to_numpy()]
        )

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    # Spark allocates one core per task, so the library must not start its own threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(definition)


def pack_token_ids(counts: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Pack each token sequence in the package's binary format: little-endian uint32, readable by ``np.frombuffer``."""
    buffers = [
        pa.py_buffer(4 * sizes_to_offsets(counts)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, *buffers]).cast(
        pa.binary()
    )


def _append_chunked(known: pa.ChunkedArray, new: pa.Array) -> pa.ChunkedArray:
    """Append without copying more than the last chunk."""
    chunks = known.chunks
    if chunks and len(chunks[-1]) < _WORDS_PER_CHUNK:
        new = pa.concat_arrays([chunks.pop(), new])
    return pa.chunked_array([*chunks, new])


def _word_boundary_mask(data: bytes) -> np.ndarray:
    """Return a mask over all byte offsets, including the end offset, marking boundaries that no token can span.

    Boundaries are at the start of a whitespace run and at a comma or full stop after an ASCII letter. All non-ASCII
    whitespace has the lead byte C2 or E1 to E3, so text is never split after a character with one of those.
    """
    padded = np.frombuffer(b"\0\0\0" + data + b"\0", np.uint8)
    curr = padded[3:]
    prev = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    after_non_space = (
        (prev > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev | 0x20 >= ord("a")) & (prev | 0x20 <= ord("z"))
    is_space = (curr == ord(" ")) | (curr == ord("\n"))
    is_punct = (curr == ord(",")) | (curr == ord("."))
    return is_space & after_non_space | is_punct & after_letter
