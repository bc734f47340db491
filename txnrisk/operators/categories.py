"""Label and one-hot encoding for string and boolean columns. Nulls are treated as the category 'Unknown'."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from operator import itemgetter

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    floor,
    least,
    lit,
    try_element_at,
    when,
    zip_with,
)

from txnrisk.functions.wide import array_of, constant, quoted
from txnrisk.operators.cells import cells, named
from txnrisk.operators.lookup import Dictionaries, Lookup, join_lookups
from txnrisk.operators.ordering import add_row_numbers
from txnrisk.operators.selection import columns_of_type, replace_columns
from txnrisk.operators.stage import Stored
from txnrisk.runtime import create_local_dataframe
from txnrisk.schema import KEY
from txnrisk.storage import materialize

UNKNOWN_CATEGORY = "Unknown"
CODES_COL = "codes"
# Sentinels for values not seen in training: UNSEEN internally, UNSEEN_LABEL in exported label codes.
UNSEEN = -1
UNSEEN_LABEL = 999

# The neural model embeds columns whose cardinality exceeds the threshold, in at most MAX_EMBEDDING_WIDTH dimensions.
LOW_CARDINALITY_THRESHOLD = 4
MAX_EMBEDDING_WIDTH = 50

# Vocabularies up to this size are inlined as literals in the query plan to avoid a join.
_MAX_INLINE_BYTES = 16 << 10
_CATEGORY_EXPR_TEMPLATE = f"coalesce(string({{0}}), '{UNKNOWN_CATEGORY}')"


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the sorted names of string and boolean columns. Cast a column to string to treat it as categorical."""
    return sorted(columns_of_type(df, "string", "boolean"))


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into string category values, replacing nulls with 'Unknown'."""
    return cells(df, columns, "string", keep).withColumn(
        "value", expr(_CATEGORY_EXPR_TEMPLATE.format("value"))
    )


def fill_null_categories(df: DataFrame) -> DataFrame:
    """Cast every categorical column to string and fill nulls with 'Unknown', replacing the original columns."""
    return replace_columns(
        df,
        {
            name: _CATEGORY_EXPR_TEMPLATE.format(quoted(name))
            for name in get_categorical_columns(df)
        },
    )


@dataclass
class CategoryIndexer(Stored, Estimator):
    """Indexes each column's distinct values from 0, keeping only columns whose cardinality exceeds ``more_than``.

    Values are indexed in code-point order or, with ``by_first_appearance``, by the smallest payment id they occur
    with. Vocabulary sizes are computed first. Small vocabularies are collected into lists; the rest are ranked and
    materialized as a table, so there is no size limit.
    """

    columns: Sequence[str] | None = None
    more_than: int = 0
    by_first_appearance: bool = False

    def _fit(self, df: DataFrame) -> CategoryIndexerModel:
        columns = get_categorical_columns(df) if self.columns is None else self.columns
        if self.by_first_appearance:
            sort_cols = [KEY, "value"]
            distinct_df = (
                unpivot_categories(df, columns, [KEY])
                .groupBy("position", "value")
                .agg(F.min(KEY).alias(KEY))
            )
        else:
            sort_cols = ["value"]
            distinct_df = unpivot_categories(df, columns).distinct()
        vocabs = Dictionaries.store(named(distinct_df, columns))
        indexed_cols = [
            name for name in columns if vocabs.entries.get(name, 0) > self.more_than
        ]

        small_vocabs = {
            name: [] for name in indexed_cols if vocabs.sizes[name] <= _MAX_INLINE_BYTES
        }
        for row in sorted(
            vocabs.of(small_vocabs).collect(), key=itemgetter(*sort_cols)
        ):
            small_vocabs[row.column_name].append(row.value)
        large_vocabs = None
        if len(small_vocabs) < len(indexed_cols):
            ranked_df = add_row_numbers(
                vocabs.of(set(indexed_cols) - set(small_vocabs)),
                ["column_name"],
                sort_cols,
                "code",
            )
            large_vocabs = replace(
                vocabs,
                table=materialize(
                    ranked_df.selectExpr("column_name", "value", "int(code) AS code")
                ),
            )
        return CategoryIndexerModel(
            indexed_cols,
            [vocabs.entries[name] for name in indexed_cols],
            small_vocabs,
            large_vocabs,
        )


@dataclass
class CategoryIndexerModel(Stored, Model):
    """Adds ``codes``, an array with one code for each of ``columns``. Unseen values are encoded as -1.

    ``sizes`` holds each column's cardinality in the training data.
    """

    columns: list[str]
    sizes: list[int]
    short_vocabularies: dict[str, list[str]]
    long_vocabularies: Dictionaries | None

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``column_name`` and ``category``, with its ``code`` and one-hot ``slot``."""
        small_vocabs = self.short_vocabularies.items()
        entries = [
            (name, value, code)
            for name, values in small_vocabs
            for code, value in enumerate(values)
        ]
        vocab_df = create_local_dataframe(
            spark, entries, "column_name string, category string, code int"
        )
        if self.long_vocabularies:
            vocab_df = vocab_df.union(self.long_vocabularies.table)
        offsets = constant(
            dict(zip(self.columns, compute_slot_offsets(self.sizes))), "map<string,int>"
        )
        return vocab_df.withColumn(
            "slot", try_element_at(offsets, "column_name") + col("code")
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        inline_vocabs = constant(
            [self.short_vocabularies.get(name, []) for name in self.columns],
            "array<array<string>>",
        )
        values = array_of(self.columns, "string", each=_CATEGORY_EXPR_TEMPLATE)
        codes = zip_with(
            inline_vocabs,
            values,
            lambda vocab, value: (array_position(vocab, value) - 1).cast("int"),
        )

        lookup_cols = {
            name: f"_{name}_code"
            for name in self.columns
            if name not in self.short_vocabularies
        }
        if lookup_cols:
            df = join_lookups(
                df,
                *(
                    self._lookup(name, output_col)
                    for name, output_col in lookup_cols.items()
                ),
            )
            lookup_codes = array(
                *(lookup_cols.get(name, lit(None)) for name in self.columns)
            )
            codes = zip_with(
                lookup_codes,
                codes,
                lambda lookup_code, inline_code: coalesce(lookup_code, inline_code),
            )
        codes_with_metadata = codes.alias(
            CODES_COL, metadata={"columns": self.columns, "sizes": self.sizes}
        )
        return df.select("*", codes_with_metadata).drop(*lookup_cols.values())

    def _lookup(self, name: str, output_col: str) -> Lookup:
        join_key = expr(_CATEGORY_EXPR_TEMPLATE.format(quoted(name)))
        return self.long_vocabularies.lookup(
            name, join_key, "value", **{output_col: "code"}
        )


def get_category_sizes(encoded_df: DataFrame) -> list[int]:
    """Read the vocabulary sizes from the metadata of the ``codes`` column."""
    return list(encoded_df.schema[CODES_COL].metadata["sizes"])


def compute_slot_offsets(sizes: Sequence[int]) -> list[int]:
    """Return each column's start offset in the concatenated one-hot vector."""
    return list(accumulate(sizes, initial=0))[:-1]


def active_slots(sizes: Sequence[int]) -> Column:
    """Return the sparse one-hot encoding of ``codes`` as ascending active indices. Unseen values are omitted."""
    offsets = constant(compute_slot_offsets(sizes), "array<int>")
    return array_compact(
        zip_with(
            CODES_COL, offsets, lambda code, offset: when(code != UNSEEN, offset + code)
        )
    )


def one_hot(sizes: Sequence[int], element_type: str = "double") -> Column:
    """Return the dense one-hot encoding of ``codes``, with 0 or 1 in every slot."""
    zero, one = (lit(digit).cast(element_type) for digit in (0, 1))

    def encode(code: Column, size: Column) -> Column:
        vector = concat(
            array_repeat(zero, code), array(one), array_repeat(zero, size - code - 1)
        )
        return when(code == UNSEEN, array_repeat(zero, size)).otherwise(vector)

    return flatten(zip_with(CODES_COL, constant(list(sizes), "array<int>"), encode))


def label_code(code: Column) -> Column:
    """Convert a code to its exported form, mapping unseen values to 999."""
    return when(code == UNSEEN, UNSEEN_LABEL).otherwise(code)


def embedding_width(cardinality: int) -> int:
    """Return the embedding dimension for a column: a quarter of the input size plus 2, up to the maximum."""
    return min((cardinality + 1) // 4 + 2, MAX_EMBEDDING_WIDTH)


def plan_embeddings(df: DataFrame) -> DataFrame:
    """Return each categorical column's cardinality, whether it is embedded and, if so, the embedding shape."""
    columns = get_categorical_columns(df)
    counts_df = (
        unpivot_categories(df, columns)
        .distinct()
        .groupBy("position")
        .agg(count("*").alias("distinct_values"))
    )
    cardinality = col("distinct_values")
    input_size = when(cardinality > LOW_CARDINALITY_THRESHOLD, cardinality + 1)
    width = when(
        cardinality > LOW_CARDINALITY_THRESHOLD,
        least(floor(input_size / 4) + 2, lit(MAX_EMBEDDING_WIDTH)),
    )
    return named(counts_df, columns).withColumns(
        {
            "is_embedded": cardinality > LOW_CARDINALITY_THRESHOLD,
            "input_size": input_size,
            "embedding_width": width.cast("int"),
        }
    )
