"""Group ratio features: a value divided by the mean or standard deviation of its group."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, stddev_samp, try_divide, when

from txnrisk.operators.lookup import Dictionaries, Lookup, join_lookups
from txnrisk.operators.stage import Stored
from txnrisk.schema import AMOUNT

AMOUNT_GROUPS = {AMOUNT: ["card1", "card4"]}
D15_GROUPS = {"d15": ["card1", "card4", "addr1"]}
PAYMENT_GROUPS = AMOUNT_GROUPS | D15_GROUPS

_RATIO_STATISTICS = ("mean", "std")
# A mean this small relative to the group's mean absolute value is floating-point cancellation error; treat it as 0.
_ROUNDING_TOLERANCE = 1e-15


def ratio_column_names(groups: dict[str, list[str]]) -> list[str]:
    """Return the output column names for ``groups``, formatted as VALUE_to_STATISTIC_KEY."""
    return [
        f"{value_col}_to_{stat}_{key}"
        for value_col, keys in groups.items()
        for stat in _RATIO_STATISTICS
        for key in keys
    ]


def sample_stddev(value_col: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, and exactly 0 when all are equal."""
    return stddev_samp(value_col) * (F.min(value_col) < F.max(value_col)).cast("double")


def _mean(value_col: str) -> Column:
    mean = avg(value_col)
    return when(
        F.abs(mean) <= _ROUNDING_TOLERANCE * avg(F.abs(value_col)), 0.0
    ).otherwise(mean)


@dataclass
class GroupRatios(Stored, Estimator):
    """Computes per-group means and standard deviations. ``groups`` maps each value column to its grouping keys.

    All keys are handled in one pass with partial aggregation, so no task holds a whole group. Null keys are excluded.
    """

    groups: dict[str, list[str]] = field(default_factory=PAYMENT_GROUPS.copy)

    def _fit(self, df: DataFrame) -> GroupRatiosModel:
        keys = list(dict.fromkeys(key for keys in self.groups.values() for key in keys))
        stats_df = (
            df.groupingSets([[key] for key in keys], *keys)
            .agg(
                *(
                    _mean(value_col).alias(f"{value_col}_mean")
                    for value_col in self.groups
                ),
                *(
                    sample_stddev(value_col).alias(f"{value_col}_std")
                    for value_col in self.groups
                ),
            )
            .withColumn(
                "column_name",
                coalesce(*(when(col(key).isNotNull(), key) for key in keys)),
            )
            .filter("column_name IS NOT NULL")
        )
        return GroupRatiosModel(self.groups, keys, Dictionaries.store(stats_df))


@dataclass
class GroupRatiosModel(Stored, Model):
    """Adds the ratio columns. A ratio is null if the value is null, the group is unseen, or the divisor is 0 or null."""

    groups: dict[str, list[str]]
    keys: list[str]
    statistics: Dictionaries

    def fits_broadcast(self) -> bool:
        """Return whether the largest lookup table can be broadcast, so that the input needs no shuffle."""
        return self._lookup(
            max(self.keys, key=lambda key: self.statistics.sizes.get(key, 0))
        ).fits_broadcast()

    def _transform(self, df: DataFrame) -> DataFrame:
        column_pairs = (
            (value_col, name)
            for value_col, keys in self.groups.items()
            for name in ratio_column_names({value_col: keys})
        )
        ratios = {name: try_divide(value_col, name) for value_col, name in column_pairs}
        return join_lookups(df, *map(self._lookup, self.keys)).withColumns(ratios)

    def _lookup(self, key: str) -> Lookup:
        """Build the statistics lookup for one key, aliasing each divisor to the name of its ratio column."""
        value_cols = [
            value_col for value_col, keys in self.groups.items() if key in keys
        ]
        divisors = {
            f"{value_col}_to_{stat}_{key}": f"{value_col}_{stat}"
            for value_col in value_cols
            for stat in _RATIO_STATISTICS
        }
        return self.statistics.lookup(key, col(key), key, **divisors)
