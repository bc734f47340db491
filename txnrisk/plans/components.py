"""Jobs that reduce the dimensionality of the V and D column blocks with PCA."""

from __future__ import annotations

from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from txnrisk.functions.wide import array_of
from txnrisk.operators.copies import deduplicate_payments
from txnrisk.operators.features import D_COMPONENTS, V_COMPONENTS
from txnrisk.operators.pca import DEFAULT_VARIANCE_SHARE, BlockPCA, BlockPCAModel
from txnrisk.runtime import run_concurrently, create_local_dataframe
from txnrisk.schema import D_COLUMNS, KEY, V_COLUMNS
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables

_BLOCK_COLUMNS = {"v": V_COLUMNS, "d": D_COLUMNS}


def _select_block(df: DataFrame, block: str) -> DataFrame:
    return df.select(KEY, array_of(_BLOCK_COLUMNS[block]).alias(block))


def _fit(tables: SourceTables, pca: BlockPCA) -> BlockPCAModel:
    return pca.fit(_select_block(tables.labelled_payments(), pca.block))


def _project_unlabelled(tables: SourceTables, model: BlockPCAModel) -> DataFrame:
    """Project the test payments, then deduplicate, so that the scores are shuffled instead of the full block."""
    return deduplicate_payments(
        model.transform(
            _select_block(tables.read("test_transaction"), model.block)
        ).drop(model.block)
    )


def _whitened_scores(
    spark: SparkSession, data_dir: str, output: str | None, block: str, components: int
) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    model = Outputs(spark, output).stage(
        f"{block}_components", _fit(tables, BlockPCA(block, components, whiten=True))
    )
    score_exprs = (
        f"{model.output}[{index}] AS pc{index + 1}" for index in range(components)
    )
    return _project_unlabelled(tables, model).selectExpr(KEY, *score_exprs)


def v_block_pca(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce the test payments' 327 anonymised V columns to ten whitened components, and save the fitted model."""
    return _whitened_scores(spark, data_dir, output, "v", V_COMPONENTS)


def d_block_pca(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reduce the test payments' 15 day-count D columns to three whitened components, and save the fitted model."""
    return _whitened_scores(spark, data_dir, output, "d", D_COMPONENTS)


def auto_pca(
    spark: SparkSession, data_dir: str, variance_share: float = DEFAULT_VARIANCE_SHARE
) -> DataFrame:
    """Project the test payments' V block onto the fewest components that explain ``variance_share`` of the variance."""
    tables = SourceTables(spark, data_dir)
    model = _fit(tables, BlockPCA("v", variance_share=variance_share))
    return _project_unlabelled(tables, model).select(
        KEY, lit(model.components).alias("n_components"), model.output
    )


def pca_explained_variance(
    spark: SparkSession, data_dir: str, variance_share: float = DEFAULT_VARIANCE_SHARE
) -> DataFrame:
    """Report each block's explained variance per component up to ``variance_share``, to help choose how many to keep."""
    tables = SourceTables(spark, data_dir)
    fit_jobs = (
        partial(_fit, tables, BlockPCA(block, variance_share=variance_share))
        for block in _BLOCK_COLUMNS
    )
    records = []
    for model in run_concurrently(spark, fit_jobs):
        total_variance = float(model.variances.sum())
        top_variances = model.variances[: model.components].tolist()
        for component, (variance, cumulative_variance) in enumerate(
            zip(top_variances, accumulate(top_variances)), start=1
        ):
            records.append(
                (
                    model.block,
                    component,
                    variance,
                    variance / total_variance,
                    cumulative_variance / total_variance,
                )
            )
    schema = "block string, component int, explained_variance double, variance_share double, cumulative_share double"
    return create_local_dataframe(spark, records, schema)
