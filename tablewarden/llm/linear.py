"""Sparse linear algebra and gradient descent for models that are fitted on a bounded sample."""

import functools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablewarden.llm.arrays import (
    to_list_array,
    flatten_lists,
    parent_indices,
    row_sums,
)

SPARSE_COLUMNS = "features array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, height: int, rows: np.ndarray, features: np.ndarray
    ) -> "SparseRows":
        """Build a count matrix from (row, feature) pairs."""
        packed_keys, counts = np.unique(
            rows << 32 | features.astype(np.int64), return_counts=True
        )
        return cls(height, packed_keys >> 32, packed_keys.astype(np.int32), counts)

    @classmethod
    def from_table(cls, table: pa.Table) -> "SparseRows":
        features, lengths = flatten_lists(table["features"])
        return cls(
            len(table),
            parent_indices(lengths),
            features,
            flatten_lists(table["values"])[0],
        )

    def columns(self) -> dict[str, pa.Array]:
        """Return the rows as Arrow arrays matching the `SPARSE_COLUMNS` schema."""
        return {
            "features": to_list_array(self.features, self._lengths),
            "values": to_list_array(self.values.astype(np.float32), self._lengths),
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        products = np.asarray(weights, np.float64).take(self._indices)
        products *= self.values
        return row_sums(products, self._lengths)

    def transposed_times(
        self, row_weights: np.ndarray, num_features: int
    ) -> np.ndarray:
        products = np.asarray(row_weights, np.float64).repeat(self._lengths)
        products *= self.values
        return np.bincount(self._indices, products, num_features)

    @functools.cached_property
    def _lengths(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.height)

    @functools.cached_property
    def _indices(self) -> np.ndarray:
        """Feature indices cast to `intp` once, so NumPy doesn't convert them at every step."""
        return self.features.astype(np.intp)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimise(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015) with linear learning rate decay towards zero."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - (step - 1) / steps) * direction
    return params
