"""Jobs that clean payments and device records and build the fact table used for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txnrisk.functions import payments
from txnrisk.functions.wide import pack_columns
from txnrisk.operators.cleaning import (
    EMAIL_PREFIXES,
    CountCapper,
    DeviceCleaner,
    PaymentCleaner,
    PaymentCleanerModel,
    WatchLists,
    address_lookup,
    address_risk,
    build_fact_table,
    provider_lookup,
)
from txnrisk.operators.lookup import join_lookups
from txnrisk.operators.ratios import (
    AMOUNT_GROUPS,
    D15_GROUPS,
    PAYMENT_GROUPS,
    GroupRatios,
    ratio_column_names,
)
from txnrisk.runtime import repartition_if_small
from txnrisk.schema import (
    ADDRESS_CODES,
    AMOUNT,
    CAPPED_COUNT_COLUMNS,
    DEVICE_SCHEMA,
    DIST_COLUMNS,
    KEY,
    M_COLUMNS,
    PAYMENT_SCHEMA,
    UNCAPPED_COUNT_COLUMNS,
    TIME_SECONDS,
    V_VALUES,
)
from txnrisk.sources.outputs import Outputs
from txnrisk.sources.tables import SourceTables

RATIO_COLUMNS = ratio_column_names(PAYMENT_GROUPS)

# These column groups are also packed into arrays to reduce the number of output columns.
_PAYMENT_ARRAYS = {
    "dist_values": DIST_COLUMNS,
    "c_values": UNCAPPED_COUNT_COLUMNS,
    "c_capped": CAPPED_COUNT_COLUMNS,
    "m_values": M_COLUMNS,
}
_SCALAR_DEVICE_COLUMNS = (
    "id_30",
    "id_31",
    "id_33",
    "devicetype",
    "deviceinfo",
    "id_31_mapped",
)
_FACT_ARRAYS = _PAYMENT_ARRAYS | {
    "group_ratios": sorted(RATIO_COLUMNS),
    "id_numbers": DEVICE_SCHEMA.of_type("double"),
    "id_texts": [
        name
        for name in DEVICE_SCHEMA.of_type("string")
        if name not in _SCALAR_DEVICE_COLUMNS
    ],
}
_AMOUNT_DECIMAL_COL = f"{AMOUNT}_decimal"
_FLAG_AND_TIME_COLUMNS = ("p_isprivate", "r_isprivate", "day", "hours")


def _move_columns_to_end(df: DataFrame, *trailing_columns: str) -> DataFrame:
    return df.selectExpr(
        *(name for name in df.columns if name not in trailing_columns),
        *trailing_columns,
    )


def pack_fact_table(facts_df: DataFrame) -> DataFrame:
    """Pack each of the fact table's column groups into an array column."""
    device_columns = ("id_numbers", "id_texts", *_SCALAR_DEVICE_COLUMNS)
    return _move_columns_to_end(
        pack_columns(facts_df, _FACT_ARRAYS),
        "group_ratios",
        _AMOUNT_DECIMAL_COL,
        *_FLAG_AND_TIME_COLUMNS,
        *device_columns,
        V_VALUES,
    )


def build_facts_from_raw(
    raw_payments_df: DataFrame, raw_devices_df: DataFrame, lists: WatchLists
) -> DataFrame:
    """Build the fact table for the given payments, computing group ratios from those same payments."""
    return build_fact_table(
        raw_payments_df, raw_devices_df, PaymentCleaner(lists).fit(raw_payments_df)
    )


def labelled_cleaning(tables: SourceTables) -> tuple[DataFrame, PaymentCleanerModel]:
    """Return the labelled payments conformed to the payment schema, and the cleaner fitted on them."""
    raw_df = tables.labelled_payments()
    conformed_df = PAYMENT_SCHEMA.conform(raw_df)
    return repartition_if_small(conformed_df, raw_df, KEY), PaymentCleaner(
        tables.watch_lists()
    ).fit(conformed_df)


def labelled_facts(tables: SourceTables) -> DataFrame:
    """Build the fact table for the labelled payments."""
    payments_df, cleaner = labelled_cleaning(tables)
    return build_fact_table(payments_df, tables.labelled_devices(), cleaner)


def unlabelled_facts(tables: SourceTables) -> DataFrame:
    """Build the fact table for the unlabelled payments, with the same columns except for the label."""
    return build_facts_from_raw(
        tables.unlabelled_payments(), tables.unlabelled_devices(), tables.watch_lists()
    )


def clean_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned payments with group ratios, capped counts, and email, address, card and time features."""
    payments_df, cleaner = labelled_cleaning(SourceTables(spark, data_dir))
    cleaned_df = pack_columns(
        Outputs(spark, output).table(
            "clean_transactions", cleaner.transform(payments_df)
        ),
        _PAYMENT_ARRAYS,
    )
    derived_columns = (
        *ratio_column_names(AMOUNT_GROUPS),
        _AMOUNT_DECIMAL_COL,
        *ratio_column_names(D15_GROUPS),
        *_FLAG_AND_TIME_COLUMNS,
    )
    return _move_columns_to_end(cleaned_df, *derived_columns, V_VALUES)


def clean_identity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned device records, one row per payment that has device data."""
    tables = SourceTables(spark, data_dir)
    cleaned_df = DeviceCleaner(tables.read("flagged_browsers")).transform(
        tables.labelled_devices()
    )
    return Outputs(spark, output).table("clean_identity", cleaned_df)


def fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labelled fact table: cleaned payments left-joined to their cleaned device records."""
    return pack_fact_table(
        Outputs(spark, output).table(
            "facts", labelled_facts(SourceTables(spark, data_dir))
        )
    )


def unlabelled_fact_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fact table for scoring, cleaned and joined like the labelled one but without using training data."""
    facts_df = unlabelled_facts(SourceTables(spark, data_dir))
    return pack_fact_table(Outputs(spark, output).table("unlabelled_facts", facts_df))


def amount_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's fractional part and its ratios to the mean and standard deviation by card and card network."""
    payments_df = (
        SourceTables(spark, data_dir)
        .labelled_payments()
        .select(KEY, AMOUNT, "card1", "card4")
    )
    amount_fraction = payments.fractional_part(col(AMOUNT)).alias(_AMOUNT_DECIMAL_COL)
    return (
        GroupRatios(AMOUNT_GROUPS)
        .fit(payments_df)
        .transform(payments_df)
        .select(KEY, *ratio_column_names(AMOUNT_GROUPS), amount_fraction)
    )


def d15_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each d15 day count's ratios to the mean and standard deviation by card, card network and billing region."""
    payments_df = (
        SourceTables(spark, data_dir)
        .labelled_payments()
        .select(KEY, "d15", "card1", "card4", "addr1")
    )
    return (
        GroupRatios(D15_GROUPS)
        .fit(payments_df)
        .transform(payments_df)
        .select(KEY, *ratio_column_names(D15_GROUPS))
    )


def ratios_from_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the ten group ratios for unlabelled payments from saved training statistics to avoid data leakage."""
    tables = SourceTables(spark, data_dir)
    model = Outputs(spark, output).stage(
        "group_ratios", GroupRatios().fit(tables.labelled_payments())
    )
    unlabelled_df = tables.unlabelled_payments(*PAYMENT_GROUPS, *model.keys)
    return model.transform(unlabelled_df).select(KEY, *RATIO_COLUMNS)


def weekday_hour(
    spark: SparkSession, data_dir: str, offset_days: float = 0.58
) -> DataFrame:
    """Derive each payment's hour and weekday, plus the weekday with the day boundary shifted by ``offset_days``."""
    payments_df = SourceTables(spark, data_dir).labelled_payments()
    seconds = col(TIME_SECONDS)
    return payments_df.select(
        KEY,
        payments.weekday(seconds).alias("weekday"),
        payments.weekday(seconds, offset_days).alias("weekday_shifted"),
        payments.hour_of_day(seconds).alias("hour_of_day"),
    )


def email_features(
    spark: SparkSession,
    data_dir: str,
    private_domain: str = payments.PRIVATE_EMAIL_DOMAIN,
) -> DataFrame:
    """Map the payer and recipient email domains to their providers, and flag the private email domain."""
    tables = SourceTables(spark, data_dir)
    providers_df = tables.read("email_providers")
    payments_df = tables.labelled_payments().select(
        KEY, "p_emaildomain", "r_emaildomain"
    )
    private_flags = (
        payments.is_private_email(col(f"{prefix}_emaildomain"), private_domain).alias(
            f"{prefix}_isprivate"
        )
        for prefix in EMAIL_PREFIXES
    )
    joined_df = join_lookups(
        payments_df,
        *(provider_lookup(providers_df, prefix) for prefix in EMAIL_PREFIXES),
    )
    return joined_df.select(KEY, "p_provider", "r_provider", *private_flags)


def address_risk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the billing region and country codes to their watch list risk index, or 999 if unlisted."""
    tables = SourceTables(spark, data_dir)
    payments_df = tables.labelled_payments().select(KEY, *ADDRESS_CODES)
    joined_df = join_lookups(
        payments_df,
        *(address_lookup(tables.read(f"risky_{name}"), name) for name in ADDRESS_CODES),
    )
    return joined_df.select(
        KEY, *(address_risk(name).alias(f"{name}_risk") for name in ADDRESS_CODES)
    )


def card_address_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the issuer codes card3 and card5 to categorical strings, and flag high-risk billing countries."""
    payments_df = SourceTables(spark, data_dir).labelled_payments()
    issuer_codes = (
        payments.to_integer_string(payments.to_integer_code(col(name))).alias(
            f"{name}_code"
        )
        for name in ("card3", "card5")
    )
    return payments_df.select(
        KEY, *issuer_codes, *payments.high_risk_country_flags(col("addr2"))
    )


def cap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the six skewed count columns of the unlabelled payments at 2, keeping them numeric."""
    return CountCapper().transform(
        SourceTables(spark, data_dir).unlabelled_payments(*CAPPED_COUNT_COLUMNS)
    )
