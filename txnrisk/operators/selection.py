"""Select and cast columns by name, data type, null fraction and value range."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count_if, lit

from txnrisk.functions.wide import quoted
from txnrisk.operators.cells import column_statistics, null_counts
from txnrisk.operators.stage import Stored
from txnrisk.runtime import create_local_dataframe

# Bit width of each integer type, ordered from narrowest to widest.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
INTEGER_TYPES = tuple(INTEGER_BITS)
FLOATING_TYPES = ("float", "double")
NUMERIC_TYPES = INTEGER_TYPES + FLOATING_TYPES


def columns_of_type(df: DataFrame, *sql_types: str) -> list[str]:
    """Return the names of the columns that have one of the given types, in schema order."""
    return [name for name, sql_type in df.dtypes if sql_type in sql_types]


def replace_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Replace columns in place with SQL expressions, in a single projection."""
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named columns in place."""
    return replace_columns(
        df,
        {
            name: f"CAST({quoted(name)} AS {sql_type})"
            for name, sql_type in types.items()
        },
    )


@dataclass
class ColumnSelector(Stored, Transformer):
    """Selects the columns in ``names``, followed by all other columns whose type is in ``types``."""

    names: Sequence[str] = ()
    types: Sequence[str] = ()

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *map(
                quoted, dict.fromkeys([*self.names, *columns_of_type(df, *self.types)])
            )
        )


@dataclass
class NullColumnFilter(Stored, Estimator):
    """Learns which columns to keep: those whose null fraction is at most ``threshold``, or below it if ``strict``."""

    threshold: float = 1.0
    strict: bool = False

    def _fit(self, df: DataFrame) -> NullColumnFilterModel:
        return NullColumnFilterModel(self.threshold, self.strict, *null_counts(df))


@dataclass
class NullColumnFilterModel(Stored, Model):
    """Drops the columns whose null fraction in training exceeded ``threshold``, or equalled it if ``strict``."""

    threshold: float
    strict: bool
    row_count: int
    null_counts: dict[str, int]

    @property
    def null_shares(self) -> dict[str, float]:
        return {
            name: null_count / max(self.row_count, 1)
            for name, null_count in self.null_counts.items()
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        null_fractions = self.null_shares.items()
        return df.drop(
            *(
                name
                for name, fraction in null_fractions
                if fraction > self.threshold or self._at_strict_limit(fraction)
            )
        )

    def _at_strict_limit(self, null_fraction: float) -> bool:
        return self.strict and null_fraction == self.threshold


class ColumnRange(NamedTuple):
    """A column's min and max, the narrowest type that holds them, and whether they fit in a half-precision float."""

    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str
    fits_half: bool


@dataclass
class TypeDowncaster(Stored, Estimator):
    """Infers the narrowest integer or floating-point type whose range strictly contains each numeric column's values."""

    def _fit(self, df: DataFrame) -> TypeDowncasterModel:
        bounds = {}
        for types in (INTEGER_TYPES, FLOATING_TYPES):
            columns = columns_of_type(df, *types)
            bounds |= column_statistics(
                df, columns, types[-1], low=F.min("value"), high=F.max("value")
            )
        ranges = [
            (
                _infer_narrowest_type(
                    name, sql_type, bounds[name].low, bounds[name].high
                )
                if name in bounds
                else ColumnRange(
                    name,
                    None,
                    None,
                    "bigint" if sql_type in INTEGER_TYPES else sql_type,
                    False,
                )
            )
            for name, sql_type in df.dtypes
        ]
        return TypeDowncasterModel(ranges)


def _infer_narrowest_type(
    name: str, sql_type: str, min_value: float, max_value: float
) -> ColumnRange:
    if sql_type in INTEGER_TYPES:
        candidate_types = (
            int_type
            for int_type, bits in INTEGER_BITS.items()
            if max(-min_value, max_value + 1) < 2 ** (bits - 1)
        )
        return ColumnRange(
            name,
            float(min_value),
            float(max_value),
            next(candidate_types, "bigint"),
            False,
        )
    fits_half, fits_float = (
        max(-min_value, max_value) < float(np.finfo(dtype).max)
        for dtype in (np.float16, np.float32)
    )
    return ColumnRange(
        name, min_value, max_value, "float" if fits_float else "double", fits_half
    )


@dataclass
class TypeDowncasterModel(Stored, Model):
    """Downcasts columns to their inferred types. Doubles cast to float keep about seven significant digits."""

    ranges: list[ColumnRange]

    def _transform(self, df: DataFrame) -> DataFrame:
        return cast_columns(
            df, {name: narrow_type for name, _, _, narrow_type, _ in self.ranges}
        )


def flag_columns(df: DataFrame) -> DataFrame:
    """Report the floating-point columns whose max is 1, with their min, count of ones, and whether they are binary."""
    value = col("value")
    column_stats = column_statistics(
        df,
        columns_of_type(df, *FLOATING_TYPES),
        low=F.min(value),
        high=F.max(value),
        ones=count_if(value == 1),
        binary=bool_and((value == 0) | (value == 1)),
    )
    records = [
        (name, stats.low, stats.ones, stats.binary)
        for name, stats in column_stats.items()
        if stats.high == 1
    ]
    schema = "column_name string, min_value double, ones bigint, only_zero_one boolean"
    return create_local_dataframe(df.sparkSession, records, schema).withColumn(
        "flag_columns", lit(len(records))
    )
