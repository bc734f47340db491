"""Edge-case tests for row-wise expressions."""

import pytest

from txnrisk.functions import devices, payments
from txnrisk.functions.wide import pack_columns, unpack_columns
from txnrisk.runtime import create_local_dataframe


def test_pack_columns_preserves_nulls_and_is_idempotent_and_reversible(spark):
    df = create_local_dataframe(
        spark, [(1, None, 2.0, "x")], "id int, `a b` double, `c.d` double, text string"
    )
    column_groups = {"both": ["a b", "c.d"]}
    packed_df = pack_columns(pack_columns(df, column_groups), column_groups)
    assert packed_df.first().asDict() == {"id": 1, "both": [None, 2.0], "text": "x"}
    assert (
        unpack_columns(packed_df, column_groups).first().asDict() == df.first().asDict()
    )
