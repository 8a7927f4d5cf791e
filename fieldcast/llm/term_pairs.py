"""Co-occurrence weights of frequent terms, which are sufficient for an SVD of their passages."""

from __future__ import annotations

import numpy as np

from fieldcast.llm.arrays import lengths_to_offsets, pad_lists


class TermPairs:
    """Row-major layout of a packed lower triangular matrix with one weight per pair of ``terms``.

    The matrix plus its transpose equals the weighted Gram matrix of the passages' term counts.
    """

    def __init__(self, terms: np.ndarray, unknown_id: int) -> None:
        self.terms = terms
        self.offsets = lengths_to_offsets(np.arange(len(terms)) + 1)
        self.places = np.full(unknown_id + 1, len(terms), np.int32)
        self.places[terms] = np.arange(len(terms))
        # Mask of in-vocabulary terms that are excluded from the triangular matrix.
        self.outside = np.append(self.places[:-1] == len(terms), False)

    def add(
        self, triangle: np.ndarray, passages: np.ndarray, weights: np.ndarray
    ) -> None:
        """Add each passage's weight to all of its term pairs, updating ``triangle`` in place.

        Each passage is a row of term ids and must not contain any term flagged in ``outside``.
        """
        rows = np.sort(self.places.take(passages), axis=1)
        is_known = rows < len(self.terms)
        # Sort passages by descending known-term count, so known terms come first in each column.
        order = np.argsort(-is_known.sum(axis=1, dtype=np.int32))
        columns = rows[order].T.astype(np.intp, order="C")
        weights = weights[order].astype(float)
        for col_idx, count in enumerate(is_known.sum(axis=0)):
            *previous_columns, current_column = columns[: col_idx + 1, :count]
            row_starts = self.offsets.take(current_column)
            np.add.at(triangle, row_starts + current_column, weights[:count] / 2)
            for column in previous_columns:
                np.add.at(triangle, row_starts + column, weights[:count])

    def times(
        self, values: np.ndarray, offsets: np.ndarray, matrix: np.ndarray
    ) -> np.ndarray:
        """Return the given triangular rows' contribution to the Gram matrix times ``matrix``.

        Rows are concatenated in ``values`` and delimited by ``offsets``. Each row's index is
        inferred from its length.
        """
        lengths = np.diff(offsets)
        product = np.zeros_like(matrix)
        rows = pad_lists(values, lengths, lengths.max())
        row_terms = self.terms[lengths - 1]
        col_terms = self.terms[: rows.shape[1]]
        product[col_terms] = rows.T @ matrix[row_terms]
        np.add.at(product, row_terms, rows @ matrix[col_terms])
        return product
