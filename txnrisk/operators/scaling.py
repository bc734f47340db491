"""Mean imputation and standardisation of numeric columns, using statistics from the training data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    count,
    lit,
    size,
    var_pop,
    when,
    zip_with,
)

from txnrisk.functions.wide import array_of, constant, quoted
from txnrisk.operators.cells import column_statistics
from txnrisk.operators.stage import Stored


def _is_constant() -> Column:
    return F.min("value") == F.max("value")


def _mean() -> Column:
    """Return the mean, using the exact value for a constant column to avoid rounding error."""
    return when(_is_constant(), F.min("value")).otherwise(avg("value"))


@dataclass
class MeanImputer(Stored, Estimator):
    """Computes the mean of each column for imputation."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> MeanImputerModel:
        means = {
            name: stats.mean
            for name, stats in column_statistics(df, self.columns, mean=_mean()).items()
        }
        return MeanImputerModel(
            means, [name for name in self.columns if name not in means]
        )


@dataclass
class MeanImputerModel(Stored, Model):
    """Replaces the columns with the mean-imputed array ``filled`` and counts the imputed values in ``imputed_cells``.

    Columns that were entirely null in training are excluded from the array.
    """

    means: dict[str, float]
    empty_columns: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        means = constant(list(self.means.values()), "array<double>")
        assembled_df = df.select("*", array_of(self.means).alias("filled")).drop(
            *self.means, *self.empty_columns
        )
        return assembled_df.withColumns(
            {
                "filled": zip_with(
                    "filled", means, lambda value, mean: coalesce(value, mean)
                ),
                "imputed_cells": len(self.means) - size(array_compact("filled")),
            }
        )


@dataclass
class Standardizer(Stored, Estimator):
    """Computes each column's mean and its population standard deviation after mean imputation.

    Imputed values add nothing to the sum of squared deviations, so both come from one pass over the unimputed data.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> StandardizerModel:
        sum_of_squares = when(_is_constant(), 0.0).otherwise(
            var_pop("value") * count("value")
        )
        # Add a non-null column to get the row count in the same pass.
        with_counter_df = df.withColumn("_row", lit(1))
        column_stats = column_statistics(
            with_counter_df,
            [*self.columns, "_row"],
            mean=_mean(),
            squares=sum_of_squares,
        )
        row_count = column_stats.pop("_row").value_count if column_stats else 0
        return StandardizerModel(
            means={name: stats.mean for name, stats in column_stats.items()},
            scales={
                name: math.sqrt(stats.squares / row_count) or 1.0
                for name, stats in column_stats.items()
            },
            empty_columns=[name for name in self.columns if name not in column_stats],
        )


@dataclass
class StandardizerModel(Stored, Model):
    """Standardises columns in place. Nulls become 0; columns that were entirely null in training are set to null."""

    means: dict[str, float]
    scales: dict[str, float]
    empty_columns: list[str]

    def as_array(self) -> Column:
        """Return the standardised values as one array, excluding columns that were entirely null in training."""
        column_stats = [
            {"mean": mean, "scale": self.scales[name]}
            for name, mean in self.means.items()
        ]
        return zip_with(
            array_of(self.means),
            constant(column_stats, "array<struct<mean:double,scale:double>>"),
            lambda value, stats: _standardize(value, stats["mean"], stats["scale"]),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_columns = {
            name: _standardize(df[quoted(name)], mean, self.scales[name])
            for name, mean in self.means.items()
        }
        return df.withColumns(
            scaled_columns | dict.fromkeys(self.empty_columns, lit(None).cast("double"))
        )


def _standardize(value: Column, mean: Column | float, scale: Column | float) -> Column:
    return coalesce((value - mean) / scale, lit(0.0))
