"""Expressions over hundreds of columns or values, each built in a single call into the JVM."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, from_json, get, lit, struct

# Maps each array column name to the columns packed into it.
ArrayColumnGroups = Mapping[str, Sequence[str]]


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def array_of(
    columns: Iterable[str], element_type: str = "double", each: str = "{0}"
) -> Column:
    """Combine columns into one array, preserving nulls. ``each`` is a SQL template applied to every column."""
    elements = ", ".join(
        f"{element_type}({each.format(quoted(name))})" for name in columns
    )
    return F.expr(
        f"array({elements})" if elements else f"CAST(array() AS array<{element_type}>)"
    )


def pack_columns(df: DataFrame, groups: ArrayColumnGroups) -> DataFrame:
    """Replace each column group with an array at the position of its first column. Already packed groups are skipped."""
    column_to_array = {
        member: name for name, members in groups.items() for member in members
    }
    array_exprs = {
        name: f"array({', '.join(map(quoted, members))}) AS {quoted(name)}"
        for name, members in groups.items()
    }
    select_exprs = (
        array_exprs[column_to_array[name]] if name in column_to_array else quoted(name)
        for name in df.columns
    )
    return df.selectExpr(*dict.fromkeys(select_exprs))


def unpack_columns(df: DataFrame, groups: ArrayColumnGroups) -> DataFrame:
    """Expand each packed array back into its individual columns."""
    element_exprs = {
        name: [
            f"{quoted(name)}[{index}] AS {quoted(member)}"
            for index, member in enumerate(groups[name])
        ]
        for name in groups
    }
    return df.selectExpr(
        *(
            expr
            for name in df.columns
            for expr in element_exprs.get(name, [quoted(name)])
        )
    )


def constant(value: Sequence | dict, sql_type: str) -> Column:
    """Convert a Python list or dict to an array or map column, which the optimizer constant-folds into one literal."""
    return from_json(lit(json.dumps(value)), sql_type)


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Return whether a string column's value is in ``values``."""
    return array_contains(constant(sorted(values), "array<string>"), col(column))


def name_at(names: Sequence[str], position: Column | str = "position") -> Column:
    """Return the element of ``names`` at a zero-based position."""
    return get(constant(list(names), "array<string>"), position)


def null_safe_join_key(columns: Sequence[str]) -> Column:
    """Build a single join key from zero or more grouping columns, with nulls comparing equal."""
    return struct(lit(True).alias("_any"), *columns)
