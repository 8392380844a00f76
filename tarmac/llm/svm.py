"""Linear support vector machines on sparse rows, implemented in NumPy."""

from dataclasses import dataclass

import numpy as np

from tarmac.llm.slabs import sizes_to_offsets, concat_ranges


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix. Row i spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``. Rows must be non-empty."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.offsets)[row_indices]
        value_indices = concat_ranges(self.offsets[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.columns[value_indices],
            self.values[value_indices],
        )

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the column indices and values of each row."""
        return list(
            zip(
                np.split(self.columns, self.offsets[1:-1]),
                np.split(self.values, self.offsets[1:-1]),
            )
        )


@dataclass(frozen=True)
class LinearSvm:
    weights: np.ndarray
    bias: float

    def margins(self, rows: SparseRows) -> np.ndarray:
        products = self.weights.take(rows.columns) * rows.values
        return (
            np.add.reduceat(products, rows.offsets[:-1], dtype=np.float64) + self.bias
        )


def train_svm(
    rows: list[tuple[np.ndarray, np.ndarray]],
    is_positive: np.ndarray,
    n_features: int,
    cost: float = 1.0,
    max_epochs: int = 30,
    tolerance: float = 0.1,
) -> LinearSvm:
    """Minimise the regularised hinge loss on unit-norm rows by dual coordinate descent (Hsieh et al., 2008)."""
    rng = np.random.default_rng(0)
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    duals = [0.0] * len(rows)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(rows)).tolist():
            columns, values = rows[i]
            gradient = signs[i] * (float(weights.take(columns) @ values) + bias) - 1
            # Including the constant bias feature, each row has a squared norm of 2.
            if step := min(max(duals[i] - gradient / 2, 0.0), cost) - duals[i]:
                duals[i] += step
                weights[columns] += step * signs[i] * values
                bias += step * signs[i]
                max_step = max(max_step, abs(step))
        if 2 * max_step < tolerance:
            break
    return LinearSvm(weights, bias)
