"""Binary shard format that stores the token ids of complete documents.

All numbers are little-endian. The sections are, in order:

1. Header.
2. Document ids (8 bytes each).
3. Document token offsets (8 bytes each, ``n_docs + 1`` entries).
4. Block byte offsets (4 bytes each, ``n_blocks + 1`` entries).
5. Blocks compressed with :mod:`fieldcast.llm.pfor`.

Documents with a null id come last, and the header stores their count. Bytes after the last block
are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fieldcast.llm.arrays import lengths_to_offsets
from fieldcast.llm.pfor import BLOCK_VALUES, pack_blocks, unpack_blocks

MAGIC = b"PFORTOK1"
HEADER_DTYPE = np.dtype(
    [
        ("magic", "S8"),
        ("number", "<i8"),
        ("tokens", "<i8"),
        ("docs", "<i8"),
        ("unnamed", "<i8"),
    ]
)

# Number of blocks packed or unpacked at a time, sized to keep the working set in the CPU cache.
_BLOCK_BATCH_SIZE = 1024


class ShardBuilder:
    """Builds a shard from documents added in order, compressing their token ids incrementally."""

    def __init__(self, percentile: float = 90) -> None:
        self.n_tokens = 0
        self._percentile = percentile
        self._doc_ids = []
        self._lengths = []
        self._packed = []
        self._unpacked = np.zeros(0, np.uint32)

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray) -> None:
        self.n_tokens += len(tokens)
        self._doc_ids += doc_ids.to_pylist()
        self._lengths.append(lengths)
        pending = np.concatenate([self._unpacked, tokens])
        batch_size = _BLOCK_BATCH_SIZE * BLOCK_VALUES
        *batches, self._unpacked = np.split(
            pending, range(batch_size, len(pending), batch_size)
        )
        self._packed += [pack_blocks(batch, self._percentile) for batch in batches]

    def content(self, number: int) -> bytes:
        """Serialize the shard to bytes. ``number`` determines its order among the shards."""
        blocks, sizes = zip(
            *self._packed, pack_blocks(self._unpacked, self._percentile)
        )
        block_offsets = lengths_to_offsets(np.concatenate(sizes))
        doc_ids = pa.array(self._doc_ids, pa.int64())
        if block_offsets[-1] >= 1 << 31:
            raise ValueError("a token file must stay under 2 GB; lower shard_tokens")
        header_fields = MAGIC, number, self.n_tokens, len(doc_ids), doc_ids.null_count
        header = np.array([header_fields], HEADER_DTYPE)
        doc_tables = (
            doc_ids.fill_null(0).to_numpy(),
            lengths_to_offsets(np.concatenate(self._lengths)),
        )
        return b"".join(
            [
                header,
                *(t.astype("<i8") for t in doc_tables),
                block_offsets.astype("<u4"),
                *blocks,
            ]
        )


class TokenShard:
    """Random-access reader for a shard's bytes, which may be memory-mapped."""

    def __init__(self, content) -> None:
        data = np.frombuffer(content, np.uint8)
        if len(data) < HEADER_DTYPE.itemsize or data[: len(MAGIC)].tobytes() != MAGIC:
            raise ValueError("not a token file")
        _, self.number, self.n_tokens, n_docs, n_null_ids = (
            data[: HEADER_DTYPE.itemsize].view(HEADER_DTYPE).item()
        )
        n_blocks = -(-self.n_tokens // BLOCK_VALUES)
        section_ends = np.cumsum(
            [HEADER_DTYPE.itemsize, 8 * n_docs, 8 * (n_docs + 1), 4 * (n_blocks + 1)]
        )
        _, doc_ids, doc_offsets, block_offsets, self._blocks = np.split(
            data, section_ends
        )
        if (
            len(data) < section_ends[-1]
            or len(self._blocks) < block_offsets.view("<u4")[-1]
        ):
            raise ValueError("the token file is cut off")
        self.doc_ids = pa.array(
            doc_ids.view("<i8"), mask=np.arange(n_docs) >= n_docs - n_null_ids
        )
        self.doc_offsets = doc_offsets.view("<i8")
        self._block_starts = block_offsets.view("<u4")[:-1]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        first_block, offset = divmod(start, BLOCK_VALUES)
        block_starts = self._block_starts[first_block : -(-stop // BLOCK_VALUES)]
        batches = np.split(
            block_starts, range(_BLOCK_BATCH_SIZE, len(block_starts), _BLOCK_BATCH_SIZE)
        )
        values = np.concatenate(
            [unpack_blocks(self._blocks, batch) for batch in batches]
        )
        return values[offset : offset + min(stop, self.n_tokens) - start]
