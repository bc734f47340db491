"""Splits the cross join between two sides of a group into tiles of bounded size, to handle arbitrarily large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from txnrisk.llm.frames import MaterializedTable

TILE_COLUMNS = ("cell", "row", "col")


def assign_tiles(df: DataFrame, block_weight: int, weight: Column) -> DataFrame:
    """Replicate rows so that each query row shares exactly one tile with each stored row of the same ``cell``.

    ``df`` needs a ``cell`` grouping key and a ``visits`` flag (true for query rows), and is scanned twice. Each side
    of a cell is hash-partitioned on the first column into blocks with a total ``weight`` of about ``block_weight``.
    A tile is a pair of blocks, identified by ``TILE_COLUMNS``. Cells with rows on only one side are dropped.
    """

    def count_blocks(side_filter: Column) -> Column:
        return ceil(F.sum(when(side_filter, weight)) / block_weight).cast("int")

    is_query = col("visits")
    block_counts = (
        df.groupBy("cell")
        .agg(
            count_blocks(~is_query).alias("rows"),
            count_blocks(is_query).alias("columns"),
        )
        .dropna()
    )
    block_id = pmod(xxhash64(df.columns[0]), expr("IF(visits, columns, rows)")).cast(
        "int"
    )
    other_block_id = explode(sequence(lit(0), expr("IF(visits, rows, columns) - 1")))
    replicated_df = (
        MaterializedTable.store(block_counts)
        .matches(df, "cell")
        .select("*", block_id.alias("own"), other_block_id.alias("other"))
    )
    return replicated_df.selectExpr(
        *df.columns, "IF(visits, other, own) AS row", "IF(visits, own, other) AS col"
    )
