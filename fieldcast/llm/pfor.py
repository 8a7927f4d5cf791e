"""Patched frame-of-reference (PFOR) block encoding for unsigned 32-bit integers.

Each block holds 128 values in the following little-endian layout:

- header: minimum (4 bytes), then bit width, exception count and bytes per exception (1 byte each);
- the low bits of each value after subtracting the minimum, as one 16-byte plane per bit;
- exceptions (values exceeding the bit width): their positions (1 byte each), then their high bits.
"""

from __future__ import annotations

import math

import numpy as np

from fieldcast.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_VALUES = 128

_PLANE_BYTES = BLOCK_VALUES // 8
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("patches", "u1"), ("patch_bytes", "u1")]
)


def pack_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as PFOR blocks and return the packed bytes and each block's byte length.

    Each block's bit width fits ``percentile`` percent of its values. The final block is padded
    with the last value.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK_VALUES)
    blocks = np.concatenate([values, padding]).astype("<u4").reshape(-1, BLOCK_VALUES)
    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["base"] = blocks.min(axis=1)
    blocks -= headers["base"][:, None]
    rank = max(math.ceil(percentile / 100 * BLOCK_VALUES), 1) - 1
    headers["width"] = _bit_lengths(np.partition(blocks, rank, axis=1)[:, rank])
    high_bits = blocks >> headers["width"][:, None]
    patch_blocks, patch_positions = np.nonzero(high_bits)
    headers["patches"] = np.bincount(patch_blocks, minlength=len(blocks))
    headers["patch_bytes"] = (_bit_lengths(high_bits.max(axis=1)) + 7) // 8

    position_offsets, high_offsets, lengths = _section_offsets(headers)
    starts = lengths_to_offsets(lengths)[:-1]
    packed = np.empty(lengths.sum(), np.uint8)
    packed[_span_indices(starts, _HEADER_DTYPE.itemsize)] = headers[:, None].view(
        np.uint8
    )
    for bit in range(headers["width"].max(initial=0)):
        has_plane = headers["width"] > bit
        plane = np.packbits(blocks & 1 << bit != 0, axis=1)
        packed[_bit_plane_indices(starts[has_plane], bit)] = plane[has_plane]
    packed[
        concat_ranges(starts + position_offsets, high_offsets - position_offsets)
    ] = patch_positions
    byte_mask = np.arange(4) < headers["patch_bytes"][patch_blocks, None]
    high_bytes = high_bits[patch_blocks, patch_positions][:, None].view(np.uint8)
    packed[concat_ranges(starts + high_offsets, lengths - high_offsets)] = high_bytes[
        byte_mask
    ]
    return packed, lengths


def unpack_blocks(packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets without reading any other blocks."""
    starts = starts.astype(np.int64)
    headers = packed[_span_indices(starts, _HEADER_DTYPE.itemsize)].view(_HEADER_DTYPE)[
        :, 0
    ]
    blocks = np.zeros((len(starts), BLOCK_VALUES), "<u4")
    for bit in reversed(range(headers["width"].max(initial=0))):
        has_plane = headers["width"] > bit
        plane = np.zeros((len(starts), _PLANE_BYTES), np.uint8)
        plane[has_plane] = packed[_bit_plane_indices(starts[has_plane], bit)]
        blocks <<= 1
        blocks |= np.unpackbits(plane, axis=1)

    position_offsets, high_offsets, lengths = _section_offsets(headers)
    patch_blocks = np.repeat(np.arange(len(starts)), headers["patches"])
    patch_positions = packed[
        concat_ranges(starts + position_offsets, high_offsets - position_offsets)
    ]
    high_bytes = np.zeros((len(patch_positions), 4), np.uint8)
    byte_mask = np.arange(4) < headers["patch_bytes"][patch_blocks, None]
    high_bytes[byte_mask] = packed[
        concat_ranges(starts + high_offsets, lengths - high_offsets)
    ]
    blocks[patch_blocks, patch_positions] |= (
        high_bytes.view("<u4")[:, 0] << headers["width"][patch_blocks]
    )
    blocks += headers["base"][:, None]
    return blocks.ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _span_indices(starts: np.ndarray, length: int) -> np.ndarray:
    return starts[:, None] + np.arange(length)


def _bit_plane_indices(starts: np.ndarray, bit: int) -> np.ndarray:
    return _span_indices(
        starts + _HEADER_DTYPE.itemsize + bit * _PLANE_BYTES, _PLANE_BYTES
    )


def _section_offsets(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return block-relative byte offsets of the exception positions, high bits and block end."""
    width, patches, patch_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    position_offsets = _HEADER_DTYPE.itemsize + width * _PLANE_BYTES
    return (
        position_offsets,
        position_offsets + patches,
        position_offsets + patches * (1 + patch_bytes),
    )
