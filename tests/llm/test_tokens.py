"""Test token IDs against the reference tokenizer, token file round trips, and sequence packing against brute force."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from itemflow.llm import queries, tokens
from itemflow.llm.packing import (
    SumOfSquaresPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from itemflow.llm.patched_blocks import (
    IDS_PER_BLOCK,
    HEADER,
    decode_blocks,
    encode_blocks,
)
from itemflow.llm.task_files import new_file, open_file
from itemflow.llm.tasks import sizes_to_offsets
from itemflow.llm.token_files import TokenShard, read_token_files, write_token_files
from itemflow.llm.tokens import Encoding, WordEncoder
from itemflow.plans.inputs import read_stored_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_prose

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
ROWS = [
    (seed * 37 % 101, make_prose(seed, seed * 3)) for seed in range(100)
] + EDGE_CASE_ROWS
TRICKY_PIECES = [
    *"aZé.,'s1 \n\t\r\x1c\x85\xa0 　́Σ漢😀",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
]


def expected_token_ids(path, texts: list[str | None], eos_id: int) -> list[list[int]]:
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("name", "adds_space"), [(BYTE_BPE, False), (WORD_BPE, False), (BYTE_BPE, True)]
)
def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_dir, monkeypatch, name, adds_space
):
    monkeypatch.setattr(tokens, "KNOWN_WORDS_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    rng = random.Random(0)
    if adds_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = WordEncoder(tokenizer.to_str())
    for batch_size in [1, 1, 1, 5000, 5000]:
        texts = [
            "".join(rng.choices(TRICKY_PIECES, k=rng.randint(0, 14) * (batch_size > 1)))
            for _ in range(batch_size)
        ]
        end_offsets, ids = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
        ] == expected


@settings(deadline=None)
@given(
    st.integers(0, 1000),
    st.integers(0, 32),
    st.integers(0, 32),
    st.floats(0.01, 1),
    st.integers(0, 2**32),
)
def test_block_encoding_round_trips(
    count, typical_bits, outlier_bits, percentile, seed
):
    rng = np.random.default_rng(seed)
    ids = rng.integers(
        0, 2 ** np.where(rng.random(count) < 0.1, outlier_bits, typical_bits)
    ).astype(np.uint32)
    data, sizes = encode_blocks(ids, percentile)
    assert (
        decode_blocks(data, sizes_to_offsets(sizes)[:-1])[:count].tolist()
        == ids.tolist()
    )


def test_outliers_do_not_increase_block_bit_width():
    ids = 40_000 + np.arange(IDS_PER_BLOCK) % 8
    ids[[3, 200]] = 2**32 - 1
    data, sizes = encode_blocks(ids)
    assert data[: HEADER.itemsize].view(HEADER).tolist() == [(40_000, 3, 2, 4)]
    assert sizes.tolist() == [HEADER.itemsize + 3 * IDS_PER_BLOCK // 8 + 2 * (1 + 4)]


def test_token_files_contain_all_documents_in_order(spark, tokenizer_dir, tmp_path):
    encoding = Encoding.from_file(spark, tokenizer_dir / WORD_BPE, 1)
    output_dir = tmp_path / "token files"
    write_token_files(documents(spark, ROWS), encoding, str(output_dir), shards=5)
    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = map(
        as_bytes,
        expected_token_ids(tokenizer_dir / WORD_BPE, [text for _, text in ROWS], 1),
    )
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        zip((row[0] for row in ROWS), expected)
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) // 4 for row in actual[:-1]),
    ]
    with open_file(str(min(output_dir.glob("*.pfor")))) as file:
        assert (
            TokenShard(file).ids(250, 700).tobytes()
            == b"".join(row.ids for row in actual)[4 * 250 : 4 * 700]
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ROWS), encoding, str(output_dir))


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(RuntimeError), new_file(str(tmp_path / "shard")) as file:
        file.write(b"half")
        raise RuntimeError
    assert list(tmp_path.iterdir()) == []


def test_empty_input_returns_no_rows(spark, tokenizer_dir, tmp_path):
    encoding = Encoding.from_file(spark, tokenizer_dir / WORD_BPE, 1)
    write_token_files(documents(spark, []), encoding, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        pack_pieces(split_into_pieces(documents(spark, []), encoding)).collect() == []
    )


@given(st.lists(st.integers(1, 20), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps: list[int], sequence_id: int, length: int) -> int:
        gap_counts = Counter(
            gap - length * (index == sequence_id) for index, gap in enumerate(gaps)
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    packer, gaps = SumOfSquaresPacker(20), []
    for length in lengths:
        costs = {
            index: sum_of_squares(gaps, index, length)
            for index, gap in enumerate(gaps)
            if gap >= length
        }
        sequence_id, offset = packer.place(length)
        if costs:
            assert costs[sequence_id] == min(costs.values())
        else:
            gaps.append(20)
        assert offset == 20 - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_packed_sequences_contain_every_token_exactly_once(spark, tokenizer_dir):
    pieces_df = split_into_pieces(
        documents(spark, ROWS),
        Encoding.from_file(spark, tokenizer_dir / BYTE_BPE, 0),
        256,
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("old"), "group": lit("kept")}), 256, 400
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    expected = []
    for (doc_id, _), ids in zip(
        ROWS,
        expected_token_ids(tokenizer_dir / BYTE_BPE, [text for _, text in ROWS], 0),
    ):
        for piece_index, end in enumerate(range(len(ids), 0, -256)[::-1]):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    max(end - 256, 0),
                    as_bytes(ids[max(end - 256, 0) : end]),
                )
            )
    assert Counter(actual) == Counter(expected)
    assert max(map(len, sequences.values())) == 4 * 256
    assert sum(map(len, sequences.values())) == sum(len(row[-1]) for row in expected)


def test_sample_round_trips_through_token_files(spark, sample_dir, tokenizer_dir):
    doc_ids, texts = zip(
        *sorted(
            read_stored_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    ids = expected_token_ids(tokenizer_dir / WORD_BPE, texts, 1)
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(as_bytes, ids)),
    )
    assert_same_rows(queries.token_file_digests(spark, sample_dir), expected)


def test_sample_packing_is_contiguous_and_near_optimal(spark, sample_dir):
    rows = sorted(
        queries.packed_sequences(spark, sample_dir)
        .select("sequence_id", "offset", "length")
        .collect()
    )
    sequences = [
        list(pieces) for _, pieces in groupby(rows, lambda row: row.sequence_id)
    ]
    for pieces in sequences:
        offsets = list(accumulate((piece.length for piece in pieces), initial=0))
        assert [piece.offset for piece in pieces] == offsets[:-1] and offsets[
            -1
        ] <= 2048
    assert len(sequences) <= sum(row.length for row in rows) / 2048 + 3
