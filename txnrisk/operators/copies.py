"""Deduplicate rows that were delivered more than once.

Spark applies the window group limit both before and after the shuffle, so each task shuffles only one row per key,
even for heavily duplicated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from txnrisk.schema import KEY


def keep_latest(
    df: DataFrame, *version_cols: str, keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_cols``."""
    newest_first = Window.partitionBy(*keys).orderBy(
        *(desc(name) for name in version_cols)
    )
    return (
        df.select("*", row_number().over(newest_first).alias("_age"))
        .filter("_age = 1")
        .drop("_age")
    )


def deduplicate_payments(df: DataFrame) -> DataFrame:
    """Return one row per payment, treating rows with the same payment id as duplicates.

    A window keeps rows intact, whereas ``dropDuplicates`` would run one aggregate for each of hundreds of columns.
    """
    return keep_latest(df, KEY)
