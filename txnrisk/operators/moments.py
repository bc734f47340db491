"""Single-pass pairwise means, variances and covariances for data with missing values.

Hundreds of columns yield tens of thousands of pairs, too many for SQL aggregates, so each task computes them with
matrix products over its Arrow batches. Batches are merged with the pairwise update of Chan, Golub and LeVeque (1979).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame

from txnrisk.operators.summaries import (
    to_matrix,
    first_equal_column_indices,
    aggregate_partitions,
)

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation and is recomputed.
_CANCELLATION_TOLERANCE = 1e-5


@dataclass
class PairwiseMoments:
    """Pairwise-complete moments: entry [i, j] of each matrix covers the rows where columns i and j are both non-null.

    ``pairs`` counts those rows, ``means`` and ``squares`` are column i's mean and centred sum of squares over them,
    and ``products`` is the centred sum of cross-products.
    """

    rows: int
    pairs: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PairwiseMoments:
        """Compute the moments of one batch, treating NaN as missing."""
        not_null = ~np.isnan(values)
        # Columns with the same null pattern share one mask, so only one full-size matrix product is needed.
        representatives, pattern_ids = np.unique(
            first_equal_column_indices(not_null), return_inverse=True
        )
        masks = not_null[:, representatives].astype(float)
        shift = np.nan_to_num(
            values[not_null.argmax(axis=0), np.arange(values.shape[1])]
        )
        shifted = np.where(not_null, values - shift, 0.0)

        pair_counts = (masks.T @ masks)[np.ix_(pattern_ids, pattern_ids)]
        sums = (shifted.T @ masks)[:, pattern_ids]
        raw_squares = (np.square(shifted).T @ masks)[:, pattern_ids]
        shifted_means = sums / np.maximum(pair_counts, 1)
        means = np.where(pair_counts > 0, shift[:, None] + shifted_means, 0.0)
        squares = raw_squares - sums * shifted_means
        products = shifted.T @ shifted - sums * shifted_means.T

        for col_idx, pattern_id in np.argwhere(
            (squares < _CANCELLATION_TOLERANCE * raw_squares)[:, representatives]
        ):
            complete_rows = np.flatnonzero(
                not_null[:, col_idx] & not_null[:, representatives[pattern_id]]
            )
            pattern_cols = np.flatnonzero(pattern_ids == pattern_id)
            shifted_col = (
                values[complete_rows, col_idx] - values[complete_rows[0], col_idx]
            )
            pattern_values = values[np.ix_(complete_rows, pattern_cols)]
            centred = shifted_col - shifted_col.mean()
            means[col_idx, pattern_cols] = (
                values[complete_rows[0], col_idx] + shifted_col.mean()
            )
            squares[col_idx, pattern_cols] = centred @ centred
            products[col_idx, pattern_cols] = products[pattern_cols, col_idx] = (
                centred @ (pattern_values - pattern_values[0])
            )
        return cls(len(values), pair_counts, means, squares, products)

    def merge(self, other: PairwiseMoments) -> PairwiseMoments:
        pair_counts = self.pairs + other.pairs
        other_fraction = other.pairs / np.maximum(pair_counts, 1)
        delta = other.means - self.means
        weight = self.pairs * other_fraction
        return PairwiseMoments(
            self.rows + other.rows,
            pair_counts,
            self.means + delta * other_fraction,
            self.squares + other.squares + delta * delta * weight,
            self.products + other.products + delta * delta.T * weight,
        )

    def correlations(self) -> np.ndarray:
        """Return pairwise-complete Pearson correlations, with NaN where either column is constant over those rows."""
        denominator = np.sqrt(self.squares) * np.sqrt(self.squares.T)
        return np.clip(
            self.products / np.where(denominator > 0, denominator, np.nan), -1.0, 1.0
        )

    def filled_covariance(self) -> np.ndarray:
        """Return the sample covariance matrix as if missing values were imputed with their column means."""
        mean_offsets = self.means - self.means.diagonal()[:, None]
        return (self.products + self.pairs * mean_offsets * mean_offsets.T) / max(
            self.rows - 1, 1
        )


def compute_block_moments(
    df: DataFrame, block_col: Column | str
) -> PairwiseMoments | None:
    """Compute the pairwise moments of the elements of an ``array<double>`` column. Return None if ``df`` is empty."""

    def compute_partition_moments(batches) -> PairwiseMoments:
        return reduce(
            PairwiseMoments.merge,
            (PairwiseMoments.of(to_matrix(batch.column(0))) for batch in batches),
        )

    return aggregate_partitions(
        df.select(block_col).toDF("block"),
        compute_partition_moments,
        PairwiseMoments.merge,
    )
