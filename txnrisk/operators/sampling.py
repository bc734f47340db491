"""Deterministic holdout splits, folds and bootstrap samples, independent of row order and partitioning.

Each row gets a pseudorandom hash of its key. Exact-size splits need only the hash thresholds, which are found with
a few histogram passes over the key column. The rows themselves are never sorted, ranked or shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, shiftright, when

from txnrisk.functions.draws import random_bits, times_drawn
from txnrisk.schema import KEY, LABEL

SPLIT_COL = "side"
TRAIN = "train"
HOLDOUT = "holdout"
FOLD_COL = "fold"

_HASH_BITS = 60
_BITS_PER_PASS = 12


@dataclass
class _CutPointSearch:
    """Search state for one cut point in a stratum: ``low`` is its lower bound, with ``missing`` rows left to skip."""

    stratum: object
    missing: int
    low: int = 0

    def narrow(self, bucket_counts: dict[int, int], shift: int) -> None:
        """Advance ``low`` past the buckets, each of width 2**shift, that lie entirely below the cut point."""
        while (
            self.missing
            and (bucket_count := bucket_counts.get(self.low >> shift, 0))
            <= self.missing
        ):
            self.missing -= bucket_count
            self.low += 1 << shift


def _find_cut_points(
    df: DataFrame,
    key_hash: Column,
    stratum: Column,
    target_ranks: Callable[[int], list[int]],
) -> list[_CutPointSearch]:
    """Radix-select the hash thresholds at ``target_ranks(n)`` in each stratum of n rows. Assumes few strata."""
    hashes_df = df.select(stratum.alias("stratum"), key_hash.alias("draw"))

    def compute_histogram(
        subset_df: DataFrame, shift: int
    ) -> dict[object, dict[int, int]]:
        counts = defaultdict(dict)
        for stratum_value, bucket, count in (
            subset_df.groupBy("stratum", shiftright("draw", shift)).count().collect()
        ):
            counts[stratum_value][bucket] = count
        return counts

    shift = _HASH_BITS - _BITS_PER_PASS
    counts = compute_histogram(hashes_df, shift)
    cuts = [
        _CutPointSearch(stratum_value, rank)
        for stratum_value, buckets in counts.items()
        for rank in target_ranks(sum(buckets.values()))
    ]
    while True:
        for cut in cuts:
            cut.narrow(counts[cut.stratum], shift)
        unresolved_buckets = [cut.low >> shift for cut in cuts if cut.missing]
        if not unresolved_buckets or shift == 0:
            return cuts
        candidates_df = hashes_df.filter(
            shiftright("draw", shift).isin(unresolved_buckets)
        )
        shift -= _BITS_PER_PASS
        counts = compute_histogram(candidates_df, shift)


def assign_split(
    df: DataFrame, holdout_fraction: float = 0.25, seed: int = 42
) -> Column:
    """Return a stratified split: 'holdout' for ``holdout_fraction`` of each label, to the nearest row, else 'train'."""
    if not 0 <= holdout_fraction <= 1:
        raise ValueError(
            f"The holdout share must lie between 0 and 1, not {holdout_fraction}"
        )
    key_hash = random_bits(_HASH_BITS, KEY, seed)
    is_holdout = lit(False)
    for cut in _find_cut_points(
        df, key_hash, col(LABEL), lambda count: [round(count * holdout_fraction)]
    ):
        is_holdout |= col(LABEL).eqNullSafe(cut.stratum) & (key_hash < cut.low)
    return when(is_holdout, HOLDOUT).otherwise(TRAIN)


def assign_fold(df: DataFrame, num_folds: int = 5, seed: int = 1) -> Column:
    """Return an expression that assigns each row a zero-based fold index. Fold sizes differ by at most one."""
    key_hash = random_bits(_HASH_BITS, KEY, seed)
    cuts = _find_cut_points(
        df,
        key_hash,
        lit(True),
        lambda count: [count * fold // num_folds for fold in range(1, num_folds)],
    )
    return sum(((key_hash >= cut.low).cast("int") for cut in cuts), start=lit(0))


def bootstrap_sample(df: DataFrame, bag_id: Column | int, seed: int = 1) -> DataFrame:
    """Sample with replacement to about the input size. Each sampled row appears once, weighted by ``times_drawn``."""
    return df.withColumn("times_drawn", times_drawn(KEY, seed, bag_id)).filter(
        "times_drawn > 0"
    )


def bootstrap_samples(df: DataFrame, num_bags: int = 10, seed: int = 1) -> DataFrame:
    """Generate independent bootstrap samples, identified by the ``bag`` column."""
    return bootstrap_sample(
        df.withColumn("bag", explode(sequence(lit(0), lit(num_bags - 1)))),
        col("bag"),
        seed,
    )
