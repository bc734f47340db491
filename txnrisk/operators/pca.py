"""PCA on a block of numeric features, with missing values imputed using the training means.

Fitting takes a single pass to compute the block's covariance matrix, whose size is independent of the row count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from txnrisk.operators.moments import compute_block_moments
from txnrisk.operators.stage import Stored
from txnrisk.operators.summaries import to_list_array, to_matrix

DEFAULT_VARIANCE_SHARE = 0.98

# Floating-point error in a matrix product depends on a row's position in its batch. Round so equal rows get equal scores.
_DECIMALS = 10


@dataclass
class BlockPCA(Stored, Estimator):
    """Fits ``components`` principal components or, if that is None, enough to explain ``variance_share``.

    ``block`` names an array column. The component that crosses the explained variance threshold is kept unless
    ``keep_crossing`` is false. With ``whiten``, training scores have unit variance. Features that are entirely
    null, or whose null fraction exceeds ``max_null_share``, are excluded.
    """

    block: str
    components: int | None = None
    whiten: bool = False
    variance_share: float = DEFAULT_VARIANCE_SHARE
    keep_crossing: bool = True
    max_null_share: float = 1.0
    output: str = "scores"

    def _fit(self, df: DataFrame) -> BlockPCAModel:
        moments = compute_block_moments(df, self.block)
        if moments is None:
            raise ValueError(
                f"There are no rows to fit the components of {self.block} on"
            )
        non_null_counts = moments.pairs.diagonal()
        valid_idx = np.flatnonzero(
            (non_null_counts > 0)
            & ((moments.rows - non_null_counts) / moments.rows <= self.max_null_share)
        )
        variances, axes = _principal_axes(
            moments.filled_covariance()[np.ix_(valid_idx, valid_idx)]
        )
        if self.whiten:
            axes = axes / np.sqrt(variances)
        n_components = (
            self._components_needed(variances)
            if self.components is None
            else self.components
        )
        projection = np.zeros((len(non_null_counts), n_components))
        projection[valid_idx, : len(variances)] = axes[:, :n_components]
        return BlockPCAModel(
            self.block,
            moments.means.diagonal().copy(),
            projection,
            variances,
            self.output,
        )

    def _components_needed(self, variances: np.ndarray) -> int:
        n_within_threshold = int(
            np.sum(np.cumsum(variances) <= self.variance_share * variances.sum())
        )
        return min(n_within_threshold + self.keep_crossing, len(variances))


def _principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order and their unit eigenvectors.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not covariance.any():
        return np.zeros(0), np.zeros((len(covariance), 0))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    positive_idx = np.flatnonzero(
        eigenvalues > eigenvalues[-1] * len(eigenvalues) * np.finfo(float).eps
    )[::-1]
    eigenvalues = eigenvalues[positive_idx]
    eigenvectors = eigenvectors[:, positive_idx]
    largest_entries = eigenvectors[
        np.abs(eigenvectors).argmax(axis=0), np.arange(len(positive_idx))
    ]
    return eigenvalues, eigenvectors * np.sign(largest_entries)


@dataclass
class BlockPCAModel(Stored, Model):
    """Adds an array column of PCA scores. ``variances`` holds all positive component variances, retained or not."""

    block: str
    means: np.ndarray
    projection: np.ndarray
    variances: np.ndarray
    output: str

    @property
    def components(self) -> int:
        return self.projection.shape[1]

    def scores(self) -> Column:
        """Return a column expression that computes the PCA scores with one matrix product per Arrow batch."""
        means, projection = self.means, self.projection

        def project(values: pa.Array) -> pa.Array:
            centred = to_matrix(values) - means
            centred[np.isnan(centred)] = 0.0
            return to_list_array((centred @ projection).round(_DECIMALS))

        return arrow_udf(project, "array<double>")(self.block)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.output, self.scores())
