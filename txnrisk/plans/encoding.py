"""Jobs that select columns, fit encoders on the labelled payments and apply them to unlabelled payments."""

from __future__ import annotations

from functools import partial
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, size, transform

from txnrisk.functions.wide import constant, name_at
from txnrisk.operators.cards import (
    CardCountEncoder,
    card_feature_names,
    count_cards,
    find_shared_codes,
)
from txnrisk.operators.categories import (
    CODES_COL,
    LOW_CARDINALITY_THRESHOLD,
    UNSEEN,
    CategoryIndexer,
    active_slots,
    get_categorical_columns,
    fill_null_categories,
    label_code,
    one_hot,
    plan_embeddings,
)
from txnrisk.operators.cells import entries
from txnrisk.operators.cleaning import join_devices
from txnrisk.operators.copies import deduplicate_payments
from txnrisk.operators.features import (
    NUMERIC_FEATURES_COL,
    FeatureExtractor,
    FeatureExtractorModel,
    dense_features,
)
from txnrisk.operators.scaling import MeanImputer, Standardizer
from txnrisk.operators.selection import (
    ColumnSelector,
    NullColumnFilter,
    TypeDowncaster,
    columns_of_type,
    flag_columns,
)
from txnrisk.plans.preparation import labelled_facts, unlabelled_facts
from txnrisk.runtime import (
    run_concurrently,
    create_local_dataframe,
    repartition_if_small,
)
from txnrisk.schema import (
    ADDRESS_CODES,
    AMOUNT,
    BLOCKS,
    CARD_CODES,
    DIST_COLUMNS,
    KEY,
    LABEL,
    UNCAPPED_COUNT_COLUMNS,
    V_COLUMNS,
)
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables
from txnrisk.storage import scratch

ORDINAL_COLUMNS = ("deviceinfo", "id_30", "id_31", "id_33")
SCALED_COLUMNS = (AMOUNT, *DIST_COLUMNS, *UNCAPPED_COUNT_COLUMNS)


def card_count_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a lookup table of the payment count and fraud count for each card code."""
    counts_df = count_cards(SourceTables(spark, data_dir).labelled_payments())
    return Outputs(spark, output).table(
        "card_counts", counts_df.withColumnRenamed("column_name", "card_column")
    )


def _card_features(
    spark: SparkSession, data_dir: str, encoder: CardCountEncoder
) -> DataFrame:
    tables = SourceTables(spark, data_dir)
    model = encoder.fit(tables.labelled_payments())
    return model.transform(tables.unlabelled_payments(*CARD_CODES)).select(
        KEY, *card_feature_names()
    )


def card_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode unlabelled payments by the training frequency, fraud count and fraud rate of their card codes."""
    return _card_features(spark, data_dir, CardCountEncoder())


def card_features_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the legacy card encoding used to train older models, which looks up frauds by count instead of card code."""
    return _card_features(spark, data_dir, CardCountEncoder(frauds_by_count=True))


def common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card and address codes that occur in both the labelled and unlabelled payments."""
    tables = SourceTables(spark, data_dir)
    return find_shared_codes(
        tables.labelled_payments(),
        tables.read("test_transaction"),
        CARD_CODES + ADDRESS_CODES,
    )


def missing_value_selection(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = 0.4,
) -> DataFrame:
    """Report the null rate of each raw payment and device column, and write the data without the high-null columns."""
    tables = SourceTables(spark, data_dir)
    payments_df = tables.labelled_payments()
    devices_df = tables.labelled_devices()
    # Count nulls per table so that the join only needs the payment IDs, not the wide payment rows.
    input_dfs = (
        payments_df,
        join_devices(payments_df.select(KEY), devices_df).drop(KEY),
    )
    payment_filter, device_filter = run_concurrently(
        spark, (partial(NullColumnFilter(threshold).fit, df) for df in input_dfs)
    )
    selected_df = repartition_if_small(
        payment_filter.transform(payments_df), payments_df, KEY
    )
    selected_devices_df = device_filter.transform(devices_df)
    if selected_devices_df.columns != [KEY]:
        selected_df = join_devices(selected_df, selected_devices_df)
    Outputs(spark, output).table("filled_columns", selected_df)
    report_rows = [
        (
            name,
            model.null_counts[name],
            null_rate,
            null_rate <= threshold,
            null_rate < threshold,
        )
        for model in (payment_filter, device_filter)
        for name, null_rate in model.null_shares.items()
    ]
    schema = "column_name string, null_count bigint, null_share double, keep_at_most boolean, keep_below boolean"
    return create_local_dataframe(spark, report_rows, schema)


def narrow_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the narrowest type that fits each payment column, and write the payments downcast to those types."""
    payments_df = SourceTables(spark, data_dir).labelled_payments()
    model = TypeDowncaster().fit(payments_df)
    Outputs(spark, output).table(
        "narrow_transactions",
        repartition_if_small(model.transform(payments_df), payments_df, KEY),
    )
    schema = "column_name string, min_value double, max_value double, narrow_type string, fits_half boolean"
    return create_local_dataframe(spark, model.ranges, schema)


def binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric payment columns whose maximum is 1, which suggests they are binary flags."""
    return flag_columns(SourceTables(spark, data_dir).labelled_payments())


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an indexer on the raw payment string columns, and return each unlabelled payment's one-hot indices."""
    tables = SourceTables(spark, data_dir)
    model = Outputs(spark, output).stage(
        "categories", CategoryIndexer().fit(tables.labelled_payments())
    )
    encoded_df = model.transform(tables.unlabelled_payments(*model.columns))
    return encoded_df.select(
        KEY,
        lit(sum(model.sizes)).alias("width"),
        active_slots(model.sizes).alias("active_slots"),
    )


def label_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a label encoding of the high-cardinality device string columns, and apply it to unlabelled records.

    Unseen categories are encoded as 999.
    """
    tables = SourceTables(spark, data_dir)
    fitted_model = CategoryIndexer(more_than=LOW_CARDINALITY_THRESHOLD).fit(
        tables.read("train_identity")
    )
    model = Outputs(spark, output).stage("label_codes", fitted_model)
    encoded_df = entries(
        model.transform(tables.unlabelled_devices()).select(KEY, CODES_COL), CODES_COL
    )
    return encoded_df.select(
        KEY,
        name_at(model.columns).alias("column_name"),
        label_code(col("value")).alias("code"),
        (col("value") != UNSEEN).alias("is_seen"),
    )


def ordinal_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ordinal-encode device categories in order of first appearance, and save the encoding for other batches."""
    tables = SourceTables(spark, data_dir)
    fitted_model = CategoryIndexer(ORDINAL_COLUMNS, by_first_appearance=True).fit(
        tables.read("train_identity")
    )
    encoded_df = (
        Outputs(spark, output)
        .stage("ordinal_codes", fitted_model)
        .transform(tables.labelled_devices())
    )
    return encoded_df.select(
        KEY,
        *(
            get(CODES_COL, index).alias(f"{name}_code")
            for index, name in enumerate(ORDINAL_COLUMNS)
        ),
    )


def embedding_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which raw string columns to embed and the dimensions of each embedding."""
    tables = SourceTables(spark, data_dir)
    return plan_embeddings(
        join_devices(tables.labelled_payments(), tables.labelled_devices())
    )


def mean_impute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the training means of the V columns and use them to impute nulls in the unlabelled payments."""
    tables = SourceTables(spark, data_dir)
    model = Outputs(spark, output).stage(
        "v_means", MeanImputer(V_COLUMNS).fit(tables.labelled_payments())
    )
    imputed_df = model.transform(tables.read("test_transaction")).select(
        KEY, "filled", "imputed_cells"
    )
    return deduplicate_payments(imputed_df).withColumn(
        "dropped_columns", constant(model.empty_columns, "array<string>")
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute and standardise unlabelled payments' amounts, distances and counts using saved training statistics."""
    tables = SourceTables(spark, data_dir)
    model = Outputs(spark, output).stage(
        "scaler", Standardizer(SCALED_COLUMNS).fit(tables.labelled_payments())
    )
    return model.transform(tables.unlabelled_payments(*SCALED_COLUMNS))


def named_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled payments' features before encoding, for analysts and for models that take named columns.

    The columns are the ID, the label, the categorical features (non-null strings) and the numeric features (unscaled,
    nulls preserved). Card codes are replaced by their count features. The anonymised V and D columns are excluded.
    """
    tables = SourceTables(spark, data_dir)
    tasks = (
        partial(labelled_facts, tables),
        lambda: CardCountEncoder().fit(tables.labelled_payments()),
    )
    facts_df, card_model = run_concurrently(spark, tasks)
    features_df = card_model.transform(facts_df).drop(*CARD_CODES)
    selector = ColumnSelector(
        [
            KEY,
            LABEL,
            *get_categorical_columns(features_df),
            *sorted(columns_of_type(features_df, "double")),
        ]
    )
    return Outputs(spark, output).table(
        "named_features", fill_null_categories(selector.transform(features_df))
    )


def _fit_feature_extractor(tables: SourceTables) -> FeatureExtractorModel:
    with scratch(labelled_facts(tables).drop(*BLOCKS)) as scalar_features_df:
        return FeatureExtractor().fit_apart(
            scalar_features_df, tables.labelled_payments()
        )


def _encode_unlabelled(
    tables: SourceTables, outputs: Outputs
) -> tuple[FeatureExtractorModel, DataFrame]:
    fitted_model, unlabelled_df = run_concurrently(
        tables.spark,
        (partial(_fit_feature_extractor, tables), partial(unlabelled_facts, tables)),
    )
    model = outputs.stage("features", fitted_model)
    return model, model.transform(unlabelled_df)


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each index of the fitted feature vector, showing how columns are encoded by type."""
    return _fit_feature_extractor(SourceTables(spark, data_dir)).layout(spark)


def feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the feature extractor on the labelled payments, save it, and return feature vectors for unlabelled payments."""
    _, encoded_df = _encode_unlabelled(
        SourceTables(spark, data_dir), Outputs(spark, output)
    )
    vectors_df = encoded_df.select(KEY, dense_features(encoded_df).alias("features"))
    return vectors_df.select(KEY, size("features").alias("width"), "features")


def embedding_feature_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build neural network inputs for unlabelled payments: one-hot vectors, high-cardinality codes and numeric features."""
    model, encoded_df = _encode_unlabelled(
        SourceTables(spark, data_dir), Outputs(spark, output)
    )
    cardinalities = model.categories.sizes
    is_high_cardinality = [
        cardinality > LOW_CARDINALITY_THRESHOLD for cardinality in cardinalities
    ]
    codes = F.filter(
        CODES_COL,
        lambda _, index: get(constant(is_high_cardinality, "array<boolean>"), index),
    )
    return encoded_df.select(
        KEY,
        one_hot(cardinalities, "int").alias("one_hot"),
        constant(
            list(compress(model.categories.columns, is_high_cardinality)),
            "array<string>",
        ).alias("coded_columns"),
        transform(codes, label_code).alias("codes"),
        col(NUMERIC_FEATURES_COL).alias("numeric_features"),
    )
