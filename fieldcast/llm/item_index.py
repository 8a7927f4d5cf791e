"""Exact-match indexes of benchmark passages, with full recall regardless of the number of items."""

from __future__ import annotations

import numpy as np

from fieldcast.llm.arrays import (
    find_matching_indices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    hash_integers,
    window_hashes,
)
from fieldcast.llm.latent import Passages


class TermIndex:
    """Inverted index for finding item passages that may share ``min_weight`` of their IDF weight.

    A passage's most common terms, up to half of the required weight, are assumed to occur in every
    row of terms. Only the rest are indexed, which saves most of the work and never underestimates
    the shared weight.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray, min_weight: float) -> None:
        terms = np.take_along_axis(terms, np.argsort(idf[terms], axis=1), axis=1)
        weights = idf[terms].astype(float)
        # Allow for rounding error, since the weights are summed in single precision.
        thresholds = (1 - 1e-5) * min_weight * weights.sum(axis=1)
        is_indexed = weights.cumsum(axis=1) > thresholds[:, None] / 2
        self.needed = thresholds - (weights * ~is_indexed).sum(axis=1)
        order = np.argsort(terms[is_indexed])
        self.queries = np.nonzero(is_indexed)[0][order]
        self.weights = idf[terms[is_indexed][order]]
        self.counts = np.bincount(terms[is_indexed], minlength=len(idf))
        self.offsets = lengths_to_offsets(self.counts)

    def reached(self, half_passages: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Return a mask of the (row, item passage) pairs that may meet the weight threshold.

        Each row of ``contexts`` holds the indices of the ``half_passages`` that supply its terms.
        """
        shape = len(contexts), len(self.needed)
        used_indices, contexts = np.unique(contexts, return_inverse=True)
        half_passages = half_passages.take(used_indices, axis=0)
        positions = np.flatnonzero((self.counts > 0).take(half_passages))
        term_counts = np.bincount(
            positions // half_passages.shape[1], minlength=len(half_passages)
        )
        terms = half_passages.take(positions)[
            concat_ranges(
                lengths_to_offsets(term_counts)[contexts].ravel(),
                term_counts[contexts].ravel(),
            )
        ]
        keys = np.sort(
            np.repeat(np.arange(shape[0]) << 32, term_counts[contexts].sum(axis=1))
            | terms
        )
        keys = keys[run_offsets(keys)[:-1]]
        rows, terms = keys >> 32, keys & 0xFFFFFFFF
        posting_counts = self.counts[terms]
        postings = concat_ranges(self.offsets[terms], posting_counts)
        queries = self.queries[postings]
        is_candidate = np.zeros(shape, bool)
        pairs = np.repeat(rows * shape[1], posting_counts) + queries
        shared_weights = np.zeros(is_candidate.size, np.float32)
        np.add.at(shared_weights, pairs, self.weights[postings])
        is_candidate.put(pairs[shared_weights[pairs] >= self.needed[queries]], True)
        return is_candidate


class NgramIndex:
    """Hash index of the items' n-grams of ``size`` terms that meet an IDF weight threshold.

    ``min_weights`` holds the threshold for each item. An n-gram belongs to the last passage that
    starts at or before it. Item passages are numbered among those selected by ``query_mask``.
    """

    def __init__(
        self,
        items: Passages,
        query_mask: np.ndarray,
        idf: np.ndarray,
        size: int,
        min_weights: np.ndarray,
    ) -> None:
        self.size = size
        self.foreign = np.bincount(items.ids, minlength=len(idf)) == 0
        starts, passage_indices, hashes = self.runs(items)
        weights = sum_distinct_idf(items.ids[starts[:, None] + np.arange(size)], idf)
        is_indexed = query_mask[passage_indices] & (
            weights >= min_weights[items.texts[passage_indices]]
        )
        queries = (np.cumsum(query_mask) - 1)[passage_indices[is_indexed]].astype(
            np.uint64
        )
        self.hashes, self.queries = np.unique([hashes[is_indexed], queries], axis=1)

    def runs(self, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, passage index and hash of each n-gram, in order of position.

        N-grams containing a term that occurs in no benchmark item are skipped.
        """
        positions = np.flatnonzero(~self.foreign.take(passages.ids))
        end_positions = positions[self.size - 1 :]
        indices = np.flatnonzero(
            end_positions - positions[: len(end_positions)] == self.size - 1
        )
        text_ends = passages.offsets[
            np.searchsorted(passages.offsets, positions[indices], "right")
        ]
        indices = indices[end_positions[indices] < text_ends]
        starts = positions[indices]
        hashes = window_hashes(hash_integers(passages.ids[positions]), self.size)[
            indices
        ]
        return starts, np.searchsorted(passages.starts, starts, "right") - 1, hashes

    def shared(
        self, rows: np.ndarray, hashes: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return a mask of the (row, item passage) pairs that share an n-gram.

        Rows outside ``shape`` are ignored.
        """
        in_bounds = slice(*np.searchsorted(rows, [0, shape[0]]))
        postings, match_indices = find_matching_indices(self.hashes, hashes[in_bounds])
        has_match = np.zeros(shape, bool)
        has_match[rows[in_bounds][match_indices], self.queries[postings]] = True
        return has_match


def sum_distinct_idf(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Sum the IDF of the distinct terms in each row."""
    terms = np.sort(terms, axis=1)
    return (idf[terms] * (np.diff(terms, axis=1, prepend=-1) > 0)).sum(axis=1)
