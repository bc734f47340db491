"""End-to-end feature extraction, from the modelling table to model inputs.

Columns are routed by type. String and boolean columns are indexed as category codes. Card codes are count-encoded,
then imputed and standardised along with the other numeric columns. The anonymised V block and the day-count D block
are each reduced to whitened principal components.

Encoded rows hold two compact arrays, ``codes`` and ``numbers``. Each model expands them as needed, so one
materialized table serves all model families and one-hot vectors are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from txnrisk.functions.wide import pack_columns, quoted, unpack_columns
from txnrisk.operators.cards import (
    CardCountEncoder,
    CardCountEncoderModel,
    card_feature_names,
)
from txnrisk.operators.categories import (
    CODES_COL,
    CategoryIndexer,
    CategoryIndexerModel,
    get_category_sizes,
    one_hot,
)
from txnrisk.operators.pca import BlockPCA, BlockPCAModel
from txnrisk.operators.scaling import Standardizer, StandardizerModel
from txnrisk.operators.selection import NUMERIC_TYPES, NullColumnFilter, columns_of_type
from txnrisk.operators.stage import Stored
from txnrisk.runtime import run_concurrently, create_local_dataframe
from txnrisk.schema import BLOCKS, CARD_CODES, D_VALUES, KEY, LABEL, V_VALUES

NUMERIC_FEATURES_COL = "numbers"
V_COMPONENTS = 10
D_COMPONENTS = 3


@dataclass
class FeatureExtractor(Stored, Estimator):
    """Fits all feature branches on labelled data. Every column except ``not_features`` and the label is a feature.

    Columns whose null fraction exceeds ``max_null_share`` are dropped first. The V and D blocks may be passed
    as arrays or as individual columns. The branches read different columns and run concurrently, so the input
    should be a materialized table.
    """

    max_null_share: float = 1.0
    v_components: int = V_COMPONENTS
    d_components: int = D_COMPONENTS
    frauds_by_count: bool = False
    not_features: Sequence[str] = (KEY,)

    def _fit(self, df: DataFrame) -> FeatureExtractorModel:
        return self.fit_apart(pack_columns(df, BLOCKS).drop(*BLOCKS), df)

    def fit_apart(
        self,
        scalars_df: DataFrame,
        blocks_df: DataFrame,
        v_block: BlockPCAModel | None = None,
    ) -> FeatureExtractorModel:
        """Fit on two DataFrames covering the same payments, reading the V and D blocks from ``blocks_df``.

        Cleaning does not modify the blocks, so they can be read from the raw table without a join or materialization.
        Pass the result of ``fit_v_block`` for these payments as ``v_block`` to avoid rescanning the V block.
        """
        scalars_df, blocks_df = scalars_df.drop(*self.not_features), pack_columns(
            blocks_df, BLOCKS
        )
        input_cols = [
            name for name in (*scalars_df.columns, *BLOCKS) if name not in (KEY, LABEL)
        ]
        if self.max_null_share < 1:
            scalars_df = (
                NullColumnFilter(self.max_null_share)
                .fit(scalars_df)
                .transform(scalars_df)
            )
        fit_tasks = (
            partial(self._fit_numbers, scalars_df),
            partial(CategoryIndexer().fit, scalars_df),
            lambda: v_block or self.fit_v_block(blocks_df),
            partial(self._fit_block, blocks_df, D_VALUES, self.d_components),
        )
        (card_encoder, scaler), indexer, *pca_models = run_concurrently(
            scalars_df.sparkSession, fit_tasks
        )
        return FeatureExtractorModel(
            input_cols, indexer, card_encoder, scaler, *pca_models
        )

    def fit_v_block(self, df: DataFrame) -> BlockPCAModel:
        """Fit only the V block PCA, on either raw or cleaned payments."""
        return self._fit_block(pack_columns(df, BLOCKS), V_VALUES, self.v_components)

    def _fit_block(
        self, df: DataFrame, block_col: str, n_components: int
    ) -> BlockPCAModel:
        return BlockPCA(
            block_col, n_components, whiten=True, max_null_share=self.max_null_share
        ).fit(df)

    def _fit_numbers(
        self, df: DataFrame
    ) -> tuple[CardCountEncoderModel, StandardizerModel]:
        numeric_cols = set(columns_of_type(df, *NUMERIC_TYPES)) - {LABEL}
        card_cols = [name for name in CARD_CODES if name in numeric_cols]
        card_encoder = CardCountEncoder(card_cols, self.frauds_by_count).fit(df)
        scaled_cols = sorted(
            numeric_cols.difference(card_cols).union(card_feature_names(card_cols))
        )
        return card_encoder, Standardizer(scaled_cols).fit(
            card_encoder.transform(df.selectExpr(*map(quoted, sorted(numeric_cols))))
        )


@dataclass
class FeatureExtractorModel(Stored, Model):
    """Replaces the feature columns with ``codes`` and ``numbers``; all other columns pass through."""

    inputs: list[str]
    categories: CategoryIndexerModel
    cards: CardCountEncoderModel
    scaler: StandardizerModel
    v_block: BlockPCAModel
    d_block: BlockPCAModel

    def number_slots(self) -> list[tuple[str, str]]:
        """Return the block and feature name of each element of ``numbers``."""
        slots = [("numeric", name) for name in self.scaler.means]
        for block, pca in (("v_pca", self.v_block), ("d_pca", self.d_block)):
            slots += [(block, f"pc{i}") for i in range(1, pca.components + 1)]
        return slots

    def sources(self) -> dict[str, list[str]]:
        """Return the source input column of each element of ``codes`` and ``numbers``."""
        card_sources = {
            feature: name
            for name in self.cards.columns
            for feature in card_feature_names([name])
        }
        pca_sources = [
            pca.block
            for pca in (self.v_block, self.d_block)
            for _ in range(pca.components)
        ]
        return {
            CODES_COL: self.categories.columns,
            NUMERIC_FEATURES_COL: [
                card_sources.get(name, name) for name in self.scaler.means
            ]
            + pca_sources,
        }

    def layout(self, spark: SparkSession) -> DataFrame:
        """Describe each slot of ``dense_features`` with the columns slot, block, column_name and category."""
        vocabulary_df = self.categories.vocabulary(spark)
        indexed_slots = enumerate(self.number_slots(), start=sum(self.categories.sizes))
        numeric_rows = [
            (slot, block, name, None) for slot, (block, name) in indexed_slots
        ]
        return vocabulary_df.selectExpr(
            "slot", "'one_hot' AS block", "column_name", "category"
        ).union(
            create_local_dataframe(
                spark,
                numeric_rows,
                "slot int, block string, column_name string, category string",
            )
        )

    def transform_reduced(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, for input whose V block has already been replaced with the ``v_block`` PCA scores."""
        return self._encode(df, col(V_VALUES))

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._encode(df, self.v_block.scores())

    def _encode(self, df: DataFrame, v_scores: Column) -> DataFrame:
        df = pack_columns(df, BLOCKS)
        passthrough_cols = [
            quoted(name) for name in df.columns if name not in self.inputs
        ]
        pca_scores = concat(v_scores, self.d_block.scores())
        indexed_df = self.categories.transform(
            df.withColumn("_components", pca_scores).drop(*BLOCKS)
        )
        # Pack the other features into three compact arrays before the card lookups, which may require a shuffle.
        pack_spec = {
            "_plain": [name for name in self.scaler.means if name in self.inputs]
        }
        encoded_df = unpack_columns(
            self.cards.transform(pack_columns(indexed_df, pack_spec)), pack_spec
        )
        numeric_features = concat(self.scaler.as_array(), "_components")
        return encoded_df.select(
            *passthrough_cols,
            CODES_COL,
            numeric_features.alias(
                NUMERIC_FEATURES_COL, metadata={"width": len(self.number_slots())}
            ),
        )


def get_numeric_feature_count(encoded_df: DataFrame) -> int:
    """Return the length of the ``numbers`` array from its column metadata."""
    return encoded_df.schema[NUMERIC_FEATURES_COL].metadata["width"]


def dense_features(encoded_df: DataFrame) -> Column:
    """Build the full feature array: one-hot slots, standardised numeric features, V components and D components."""
    return concat(one_hot(get_category_sizes(encoded_df)), NUMERIC_FEATURES_COL)
