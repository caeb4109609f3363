"""Sparse incidence matrix multiplication for row blocks that fit in a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leadloom.llm.shingles import offsets, concat_ranges

# Dense multiplication is cheaper for a column that contributes to at least this fraction of the product's cells.
_DENSITY_THRESHOLD = 1 / 512
_PANEL_COLUMNS = 2048
_UPDATE_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class IncidenceMatrix:
    """A column-compressed binary matrix: `columns[i]` has ones at `rows[starts[i] : starts[i] + counts[i]]`."""

    height: int
    columns: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array) -> IncidenceMatrix:
        """Build a matrix with one row per list of distinct column ids."""
        column_ids = lists.flatten().to_numpy()
        sort_order = np.argsort(column_ids)
        sorted_ids = column_ids[sort_order]
        starts = np.flatnonzero(
            np.append(True, sorted_ids[1:] != sorted_ids[:-1])[: len(sorted_ids)]
        )
        rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())[
            sort_order
        ]
        return cls(
            len(lists),
            sorted_ids[starts],
            starts,
            np.diff(starts, append=len(sorted_ids)),
            rows,
        )

    def holders(self, column_idx: np.ndarray) -> np.ndarray:
        """Return the nonzero row indices of the columns at the given positions, concatenated by column."""
        return self.rows[
            concat_ranges(self.starts[column_idx], self.counts[column_idx])
        ]

    def panel(self, column_idx: np.ndarray) -> np.ndarray:
        """Return the columns at the given positions as a dense matrix."""
        dense = np.zeros((self.height, len(column_idx)), np.float32)
        dense[
            self.holders(column_idx),
            np.repeat(np.arange(len(column_idx)), self.counts[column_idx]),
        ] = 1
        return dense


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Count the columns shared by each pair of rows by multiplying `left` by the transpose of `right`.

    Only columns present in both contribute. Sparse ones are summed as outer products; frequent ones use dense panels.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    product = np.zeros((left.height, right.height), np.int64)
    updates = left.counts[left_idx] * right.counts[right_idx]
    is_dense = updates >= _DENSITY_THRESHOLD * product.size

    dense = np.flatnonzero(is_dense)
    for start in range(0, len(dense), _PANEL_COLUMNS):
        batch = dense[start : start + _PANEL_COLUMNS]
        product += (
            left.panel(left_idx[batch]) @ right.panel(right_idx[batch]).T
        ).astype(np.int64)

    sparse = np.flatnonzero(~is_dense)
    for batch in np.split(
        sparse,
        np.flatnonzero(np.diff(offsets(updates[sparse])[:-1] // _UPDATE_BATCH_SIZE))
        + 1,
    ):
        right_cols = np.repeat(right_idx[batch], left.counts[left_idx[batch]])
        cells = np.repeat(
            left.holders(left_idx[batch]), right.counts[right_cols]
        ) * right.height + right.holders(right_cols)
        product += np.bincount(cells, minlength=product.size).reshape(product.shape)
    return product
