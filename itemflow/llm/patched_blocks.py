"""Patched frame-of-reference (PFOR) coding (Zukowski et al., 2006) of unsigned 32-bit ids, in blocks of 256.

Each id is stored as a delta from the block minimum, bit-packed at a width that fits most deltas. The few larger
deltas are exceptions, whose high bits are stored separately and patched in during decoding:

    minimum (4 bytes) | width | exception count | bytes per exception
    256 deltas of ``width`` bits | index of each exception (1 byte) | high bits of each exception

All values are little-endian. Blocks with the same width are packed and unpacked together.
"""

import math

import numpy as np

from itemflow.llm.tasks import sizes_to_offsets, positions_in_segments

IDS_PER_BLOCK = 256
# Fraction of a block's deltas that must fit in its bit width.
PERCENTILE = 0.95
HEADER = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)


def encode_blocks(
    ids: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ids and return the bytes and the size of each block. The last block is padded with the last id."""
    if not 0 < percentile <= 1:
        raise ValueError("percentile must be above 0 and at most 1")
    blocks = (
        np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % IDS_PER_BLOCK)])
        .astype("<u4")
        .reshape(-1, IDS_PER_BLOCK)
    )
    headers = np.zeros(len(blocks), HEADER)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"][:, None]
    sorted_deltas = np.sort(deltas, axis=1)
    headers["width"] = _bit_length(
        sorted_deltas[:, math.ceil(percentile * IDS_PER_BLOCK) - 1]
    )
    headers["exception_bytes"] = (
        _bit_length(sorted_deltas[:, -1]) - headers["width"] + 7
    ) // 8
    high_bits = (deltas >> headers["width"][:, None]).ravel()
    exception_idx = np.flatnonzero(high_bits != 0)
    headers["exceptions"] = np.bincount(
        exception_idx // IDS_PER_BLOCK, minlength=len(blocks)
    )

    sizes = _exception_starts(headers) + headers["exceptions"] * (
        1 + headers["exception_bytes"].astype(np.int64)
    )
    starts = sizes_to_offsets(sizes)[:-1]
    data = np.zeros(sizes.sum(), np.uint8)
    data[starts[:, None] + np.arange(HEADER.itemsize)] = headers.view(np.uint8).reshape(
        -1, HEADER.itemsize
    )
    for width, block_idx in _group_by_width(headers):
        bits = np.unpackbits(
            deltas[block_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        packed = np.packbits(bits, bitorder="little").reshape(len(block_idx), -1)
        _sliding_windows(data, width)[starts[block_idx] + HEADER.itemsize] = packed
    _, index_offsets, high_offsets, is_stored = _exception_layout(headers, starts)
    data[index_offsets] = exception_idx % IDS_PER_BLOCK
    data[high_offsets[is_stored]] = (
        high_bits[exception_idx].view(np.uint8).reshape(-1, 4)[is_stored]
    )
    return data, sizes


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the ids from the blocks at byte offsets ``starts`` in ``data``."""
    headers = data[starts[:, None] + np.arange(HEADER.itemsize)].view(HEADER).ravel()
    deltas = np.zeros((len(starts), IDS_PER_BLOCK), "<u4")
    for width, block_idx in _group_by_width(headers):
        packed = _sliding_windows(data, width)[starts[block_idx] + HEADER.itemsize]
        bits = np.zeros((len(block_idx) * IDS_PER_BLOCK, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        deltas[block_idx] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, IDS_PER_BLOCK)
        )
    exception_blocks, index_offsets, high_offsets, is_stored = _exception_layout(
        headers, starts
    )
    high_bytes = np.zeros(is_stored.shape, np.uint8)
    high_bytes[is_stored] = data[high_offsets[is_stored]]
    deltas[exception_blocks, data[index_offsets]] |= (
        high_bytes.view("<u4").ravel() << headers["width"][exception_blocks]
    )
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _group_by_width(headers: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (int(width), np.flatnonzero(headers["width"] == width))
        for width in np.unique(headers["width"])
        if width
    ]


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view in which row ``n`` spans one block of packed deltas starting at byte ``n``."""
    return np.lib.stride_tricks.sliding_window_view(
        data, width * IDS_PER_BLOCK // 8, writeable=data.flags.writeable
    )


def _exception_starts(headers: np.ndarray) -> np.ndarray:
    return HEADER.itemsize + headers["width"].astype(np.int64) * IDS_PER_BLOCK // 8


def _exception_layout(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block, the offsets of its index and four high bytes, and a mask of the stored bytes."""
    counts = headers["exceptions"].astype(np.int64)
    block_idx = np.repeat(np.arange(len(headers)), counts)
    ordinal = positions_in_segments(counts)
    base_offset = (starts + _exception_starts(headers))[block_idx]
    size = headers["exception_bytes"][block_idx]
    high_offsets = (base_offset + counts[block_idx] + ordinal * size)[
        :, None
    ] + np.arange(4)
    return block_idx, base_offset + ordinal, high_offsets, np.arange(4) < size[:, None]
