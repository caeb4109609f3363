"""Small gradient-boosted trees compiled to a SQL expression.

MLlib's trees score whole rows. These can also score array elements, so a text's candidates
are scored within its row, avoiding a shuffle to regroup them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


def boosted_trees_sql(
    features: np.ndarray,
    labels: np.ndarray,
    feature_exprs: Sequence[str],
    num_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> str:
    """Fit trees with Newton boosting on logistic loss, and return SQL for the probability of label 1.

    `features` has one row of integers per label. `feature_exprs` holds the SQL expression for each column.
    """
    margins = np.zeros(len(labels))

    def grow_tree(
        rows: np.ndarray,
        remaining_depth: int,
        neg_gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> str:
        split = (
            _find_best_split(features[rows], neg_gradients[rows], hessians[rows])
            if remaining_depth and len(rows)
            else None
        )
        if split is None:
            leaf_value = round(
                float(
                    learning_rate
                    * neg_gradients[rows].sum()
                    / (hessians[rows].sum() + _L2_PENALTY)
                ),
                4,
            )
            margins[rows] += leaf_value
            return f"{leaf_value}D"
        feature_index, threshold = split
        is_left = features[rows, feature_index] <= threshold
        left_sql, right_sql = (
            grow_tree(child_rows, remaining_depth - 1, neg_gradients, hessians)
            for child_rows in (rows[is_left], rows[~is_left])
        )
        return f"if({feature_exprs[feature_index]} <= {threshold}, {left_sql}, {right_sql})"

    tree_exprs = []
    for _ in range(num_trees):
        probs = 1 / (1 + np.exp(-margins))
        tree_exprs.append(
            grow_tree(
                np.arange(len(labels)), max_depth, labels - probs, probs * (1 - probs)
            )
        )
    return f"1 / (1 + exp(-({' + '.join(tree_exprs)})))"


def _find_best_split(
    features: np.ndarray, neg_gradients: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    best_split, best_gain = None, _MIN_GAIN
    for feature_index, values in enumerate(features.T):
        thresholds, bin_indices = np.unique(values, return_inverse=True)
        cum_grad = np.bincount(bin_indices, neg_gradients).cumsum()
        cum_hess = np.bincount(bin_indices, hessians).cumsum()
        scores = cum_grad**2 / (cum_hess + _L2_PENALTY) + (
            cum_grad[-1] - cum_grad
        ) ** 2 / (cum_hess[-1] - cum_hess + _L2_PENALTY)
        if scores.max() - scores[-1] > best_gain:
            best_split = (feature_index, int(thresholds[scores.argmax()]))
            best_gain = scores.max() - scores[-1]
    return best_split
