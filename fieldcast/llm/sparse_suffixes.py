"""Sample suffixes at minimiser positions and find matches between neighbours in sorted order.

A *window* is a sequence of ``min_words`` consecutive words. Its *anchor* (minimiser) is the n-gram
of ``anchor_words`` words within it that has the smallest hash. The anchor depends only on the
window's words, so identical windows have the same anchor offset and only suffixes starting at
anchors need to be indexed. Each suffix stores the hashes of the words before and after its anchor,
up to the bounds of the windows that selected it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldcast.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    pad_lists,
    concat_ranges,
    run_offsets,
    hash_integers,
    window_hashes,
    window_starts,
)
from fieldcast.llm.tasks import Fields
from fieldcast.llm.words import from_bytes, split_words, get_bytes_and_offsets

# Match types: the window also occurs elsewhere (_REPEAT), or has an earlier occurrence (_COPY).
_REPEAT, _COPY = 0, 1


class _Anchors(NamedTuple):
    text: np.ndarray
    place: np.ndarray
    digest: np.ndarray
    words_before: np.ndarray
    words_after: np.ndarray


@dataclass(frozen=True)
class SparseSuffixIndex:
    """Sparse suffix index that finds every repeat of at least ``min_words`` words.

    Only about ``2 / (min_words - anchor_words + 2)`` of all suffixes are indexed.
    """

    min_words: int = 50
    anchor_words: int = 25

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words < self.min_words:
            raise ValueError("anchor_words must be positive and below min_words")

    @property
    def reach(self) -> int:
        """Number of words in a window, excluding its anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, texts: pa.Array, keys: pa.Array) -> Fields:
        """Return the document key, word position and hash of each anchor."""
        words = split_words(texts)
        anchors = self._select(words.hashes(), words.offsets)
        return (
            keys.take(anchors.text),
            anchors.place - words.offsets[anchors.text],
            anchors.digest,
        )

    def suffixes(self, texts: pa.Array, keys: pa.Array, positions: pa.Array) -> Fields:
        """Return the key, position, hash, and left and right context of anchors at ``positions``."""
        words = split_words(texts)
        hashes = words.hashes()
        anchors = self._select(hashes, words.offsets)
        base_offsets = np.repeat(
            words.offsets[:-1], pc.list_value_length(positions).to_numpy()
        )
        is_requested = np.isin(
            anchors.place, base_offsets + positions.flatten().to_numpy()
        )
        text_idx, anchor_pos, digest, n_before, n_after = (
            column[is_requested] for column in anchors
        )

        def pack_context(word_indices: np.ndarray, lengths: np.ndarray) -> pa.Array:
            short_hashes = hashes[word_indices].astype("<u4")
            return from_bytes(
                short_hashes, 4 * lengths_to_offsets(lengths), pa.large_binary()
            )

        return (
            keys.take(text_idx),
            anchor_pos - words.offsets[text_idx],
            digest,
            pack_context(
                np.repeat(anchor_pos - 1, n_before) - concat_ranges(0, n_before),
                n_before,
            ),
            pack_context(
                concat_ranges(anchor_pos + self.anchor_words, n_after), n_after
            ),
        )

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Fields]:
        """Compare sorted suffixes with their neighbours, and extend the matches left and right.

        Yields key, start, end, whether the span is a later copy, and a window hash. A null hash
        marks a confirmed repeat. A batch's first and last anchors may continue in other batches,
        so the first occurrence of each of their windows within the batch is emitted with a hash
        for cross-batch matching downstream.
        """
        for batch in batches:
            keys, position, digest, before, after = batch.columns
            yield from self._extend(
                keys, position.to_numpy(), digest.to_numpy(), before, after
            )

    def _extend(
        self,
        keys: pa.Array,
        position: np.ndarray,
        digest: np.ndarray,
        before: pa.Array,
        after: pa.Array,
    ) -> Iterator[Fields]:
        key_fields = (
            field.to_numpy(zero_copy_only=False) for field in reversed(keys.flatten())
        )
        corpus_order = np.lexsort((position, *key_fields))
        group_ids = list_parent_indices(run_offsets(digest))
        at_batch_boundary = (group_ids == 0) | (group_ids == group_ids[-1])
        left, right = (
            _AnchorContext(side, group_ids, self.reach) for side in (before, after)
        )

        # A match is long enough if its left and right extensions sum to ``reach``. Try every split,
        # since the neighbour with the longest right match may not match on the left at all.
        # Track the minimum and maximum left extension for each match type and suffix.
        min_left = np.full((2, len(keys)), self.reach)
        max_left = np.full((2, len(keys)), -1)
        for left_len, right_len in enumerate(range(self.reach, -1, -1)):
            rows = corpus_order[
                ((left.lengths >= left_len) & (right.lengths >= right_len))[
                    corpus_order
                ]
            ]
            window_ids = (
                left.classes(left_len)[rows] * len(keys)
                + right.classes(right_len)[rows]
            )
            _, first_idx, inverse, counts = np.unique_all(window_ids)
            is_copy = first_idx[inverse] != np.arange(len(rows))
            for match_type, matched in [
                (_REPEAT, rows[counts[inverse] > 1]),
                (_COPY, rows[is_copy]),
            ]:
                min_left[match_type, matched] = min_left[match_type, matched].clip(
                    max=left_len
                )
                max_left[match_type, matched] = left_len

            unresolved = rows[~is_copy & at_batch_boundary[rows]]
            hashes = hash_integers(
                hash_integers(digest[unresolved]) + left.digest(unresolved, left_len)
            )
            hashes = hash_integers(hashes + right.digest(unresolved, right_len))
            start = position[unresolved] - left_len
            copy_flags = np.zeros(len(unresolved), bool)
            yield keys.take(
                unresolved
            ), start, start + self.min_words, copy_flags, hashes.view("i8")

        # Every copy is also a repeat, so avoid emitting the same span twice.
        max_left[
            _REPEAT,
            (min_left[_REPEAT] == min_left[_COPY])
            & (max_left[_REPEAT] == max_left[_COPY]),
        ] = -1
        match_type, rows = np.nonzero(max_left >= 0)
        start = position[rows] - max_left[match_type, rows]
        last_start = position[rows] - min_left[match_type, rows]
        end = last_start + self.min_words
        yield keys.take(rows), start, end, match_type == _COPY, pa.nulls(len(rows))

    def _select(self, hashes: np.ndarray, offsets: np.ndarray) -> _Anchors:
        digests = window_hashes(hashes, self.anchor_words)
        starts, _ = window_starts(offsets, self.min_words)
        # Pack the position into the low 32 bits so that hash ties resolve to the leftmost anchor.
        packed = digests >> 32 << 32 | np.arange(len(digests), dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            packed = np.minimum(packed[:-step], packed[step:])
            width = width + step
        minimisers = (packed[starts] & 0xFFFFFFFF).astype(np.int64)

        runs = run_offsets(minimisers)
        anchor_pos = minimisers[runs[:-1]]
        first_start = starts[runs[:-1]]
        last_start = starts[runs[1:] - 1]
        text_idx = np.searchsorted(offsets, anchor_pos, "right") - 1
        n_before = anchor_pos - first_start
        n_after = last_start + self.reach - anchor_pos
        return _Anchors(
            text_idx, anchor_pos, digests[anchor_pos].view("i8"), n_before, n_after
        )


class _AnchorContext:
    """Left or right anchor contexts, with their sort ranks and longest common prefixes (LCP)."""

    def __init__(self, packed: pa.Array, group_ids: np.ndarray, reach: int) -> None:
        data, offsets = get_bytes_and_offsets(packed)
        self.lengths = np.diff(offsets) // 4
        self.words = pad_lists(data.view("<u4"), self.lengths, reach)
        rows = np.column_stack([group_ids.astype("<u4"), self.words])
        order = np.argsort(rows.view(f"S{4 * (reach + 1)}").ravel())
        matches_previous = rows[order[1:]] == rows[order[:-1]]
        prefix_lengths = np.logical_and.accumulate(matches_previous, axis=1).sum(axis=1)
        # LCP with the previous suffix, in words, or -1 where the anchor changes.
        self._common = np.concatenate([[0], prefix_lengths]) - 1
        self._rank = np.argsort(order)

    def classes(self, prefix_len: int) -> np.ndarray:
        """Return each suffix's equivalence class id, by anchor and first ``prefix_len`` words."""
        return np.cumsum(self._common < prefix_len)[self._rank] - 1

    def digest(self, rows: np.ndarray, prefix_len: int) -> np.ndarray:
        indexed_words = (
            self.words[rows, :prefix_len] | np.arange(prefix_len, dtype=np.uint64) << 32
        )
        return hash_integers(indexed_words).sum(axis=1)
