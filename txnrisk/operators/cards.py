"""Count encoding of card codes, based on their payment and fraud counts in the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from txnrisk.functions.payments import to_integer_code
from txnrisk.operators.cells import cells, named
from txnrisk.operators.lookup import Dictionaries, Lookup, join_lookups
from txnrisk.operators.stage import Stored
from txnrisk.schema import CARD_CODES, LABEL


def unpivot_codes(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot card or address columns and convert their values to integer codes."""
    return cells(df, columns, keep=keep).withColumn(
        "value", to_integer_code(col("value"))
    )


def count_cards(
    df: DataFrame,
    columns: Sequence[str] = CARD_CODES,
    keep: Sequence[str] = (),
    **aggregations: Column,
) -> DataFrame:
    """Count ``payments`` and ``frauds`` per ``column_name`` and ``card_value`` in a batch or streaming DataFrame.

    Additional ``aggregations`` may reference the ``keep`` columns.
    """
    counts_df = (
        unpivot_codes(df, columns, keep=[LABEL, *keep])
        .groupBy("position", col("value").alias("card_value"))
        .agg(
            F.count("*").alias("payments"),
            count_if(col(LABEL) == 1).alias("frauds"),
            *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
        )
    )
    return named(counts_df, columns)


def find_shared_codes(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the (``column_name``, integer ``code``) pairs that occur in both DataFrames."""
    union_df = unpivot_codes(left_df, columns).withColumn("table", lit(0))
    union_df = union_df.union(
        unpivot_codes(right_df, columns).withColumn("table", lit(1))
    )
    shared_df = (
        union_df.groupBy("position", "value")
        .agg((F.min("table") < F.max("table")).alias("shared"))
        .filter("shared")
    )
    return named(shared_df, columns).select(
        "column_name", col("value").cast("bigint").alias("code")
    )


def card_feature_names(columns: Sequence[str] = CARD_CODES) -> list[str]:
    """Return the names of the columns added by ``CardCountEncoderModel``."""
    return [
        f"{name}_{feature}"
        for name in columns
        for feature in ("count", "fraudcases", "proportion")
    ]


@dataclass
class CardCountEncoder(Stored, Estimator):
    """Computes the payment and fraud counts for each card code.

    ``frauds_by_count`` reproduces the legacy encoding that older models were trained on, which looks up the fraud
    count using the card's payment count as the join key instead of its code.
    """

    columns: Sequence[str] = CARD_CODES
    frauds_by_count: bool = False

    def _fit(self, df: DataFrame) -> CardCountEncoderModel:
        return CardCountEncoderModel(
            self.columns,
            self.frauds_by_count,
            Dictionaries.store(count_cards(df, self.columns)),
        )


@dataclass
class CardCountEncoderModel(Stored, Model):
    """Adds C_count, C_fraudcases and C_proportion for each card column C. Counts are clipped to a minimum of 1."""

    columns: Sequence[str]
    frauds_by_count: bool
    counts: Dictionaries

    def _transform(self, df: DataFrame) -> DataFrame:
        joined_df = join_lookups(df, *(self._by_code(name) for name in self.columns))
        if self.frauds_by_count:
            joined_df = join_lookups(
                joined_df, *(self._by_count(name) for name in self.columns)
            )
        features = {}
        for name in self.columns:
            count, frauds = (
                f"CAST(greatest({name}_{suffix}, 1) AS double)"
                for suffix in ("count", "fraudcases")
            )
            features.update(
                zip(
                    card_feature_names([name]),
                    map(expr, (count, frauds, f"{frauds} / {count}")),
                )
            )
        return joined_df.withColumns(features)

    def _by_code(self, name: str) -> Lookup:
        output_cols = {f"{name}_count": "payments"}
        if not self.frauds_by_count:
            output_cols[f"{name}_fraudcases"] = "frauds"
        return self.counts.lookup(
            name, to_integer_code(col(name)), "card_value", **output_cols
        )

    def _by_count(self, name: str) -> Lookup:
        count = coalesce(f"{name}_count", lit(1.0))
        return self.counts.lookup(
            name, count, "card_value", **{f"{name}_fraudcases": "frauds"}
        )
