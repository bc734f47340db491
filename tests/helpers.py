"""Assertion helpers and reference implementations shared across test modules."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def table(data_dir, name):
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def query(data_dir, sql):
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` matches the SQL query's column names, types and order, and its rows in any order."""
    expected = query(data_dir, sql)
    types = [str(dtype) for dtype in expected.types]
    spark_types = [
        (
            f"array<{SPARK_TYPES[dtype[:-2]]}>"
            if dtype.endswith("[]")
            else SPARK_TYPES[dtype]
        )
        for dtype in types
    ]
    assert result.dtypes == list(zip(expected.columns, spark_types))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        pairs = enumerate(zip(actual_row, expected_row, strict=True))
        differences = [(index, *pair) for index, pair in pairs if not _close(*pair)]
        assert not differences, f"in the row that starts with {expected_row[:3]}"


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _close(found, wanted):
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted


def to_pandas_by_id(df):
    """Convert a Spark or pandas DataFrame to pandas, with one row per transaction, indexed and sorted by id."""
    if isinstance(df, pd.DataFrame):
        return (
            df.drop_duplicates("transactionid").set_index("transactionid").sort_index()
        )
    return (
        df.toArrow()
        .to_pandas()
        .set_index("transactionid", verify_integrity=True)
        .sort_index()
    )


def pairwise_auc(scored):
    """Compute the AUC by comparing every (fraud, non-fraud) pair of scores."""
    positives, negatives = (
        scored.score[scored.isfraud == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2


def reference_pca_scores(train, test, n_components, whiten):
    """Return the PCA scores of ``test`` and all component variances, from an SVD of the mean-imputed training data."""
    means = train.mean().dropna()
    train_centred, test_centred = (
        (df[means.index].fillna(means) - means).to_numpy() for df in (train, test)
    )
    _, singular_values, components = np.linalg.svd(train_centred, full_matrices=False)
    components *= np.sign(
        [component[np.abs(component).argmax()] for component in components]
    )[:, None]
    variances = singular_values**2 / (len(train) - 1)
    scores = test_centred @ components[:n_components].T
    return (scores / np.sqrt(variances[:n_components]) if whiten else scores), variances


def read_score_file(score_dir):
    """Read the CSV score output into a Series indexed by transaction id, without Spark."""
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in Path(score_dir).glob("*.csv")
    ]
    assert all(list(part.columns) == ["TransactionID", "isFraud"] for part in parts)
    return (
        pd.concat(part for part in parts if len(part))
        .set_index("TransactionID")
        .isFraud.sort_index()
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
