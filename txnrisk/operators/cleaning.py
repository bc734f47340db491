"""Clean raw payments and device records and join them into the modelling table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from txnrisk.functions import devices, payments
from txnrisk.functions.wide import pack_columns
from txnrisk.operators.lookup import Lookup, join_lookups
from txnrisk.operators.ratios import GroupRatios, GroupRatiosModel, ratio_column_names
from txnrisk.operators.stage import Stored
from txnrisk.schema import (
    ADDRESS_CODES,
    AMOUNT,
    BLOCKS,
    CAPPED_COUNT_COLUMNS,
    CARD_CODES,
    DEVICE_SCHEMA,
    KEY,
    PAYMENT_SCHEMA,
    TIME_SECONDS,
)

# Prefixes of the payer and recipient email columns.
EMAIL_PREFIXES = ("p", "r")


@dataclass
class WatchLists(Stored):
    """Lookup tables maintained by analysts. The first column of each table is a unique key.

    ``email_providers`` has (email_domain, provider), ``risky_addr1`` and ``risky_addr2`` have
    (addr_code, risk_index), and ``flagged_browsers`` has (browser).
    """

    email_providers: DataFrame
    risky_addr1: DataFrame
    risky_addr2: DataFrame
    flagged_browsers: DataFrame
    private_domain: str = payments.PRIVATE_EMAIL_DOMAIN


def provider_lookup(email_providers: DataFrame, prefix: str) -> Lookup:
    """Build a lookup that adds ``<prefix>_provider`` for the email domain of the payer ('p') or recipient ('r')."""
    lookup_df = email_providers.select(
        "email_domain", col("provider").alias(f"{prefix}_provider")
    )
    return Lookup(col(f"{prefix}_emaildomain"), lookup_df)


def address_lookup(watch_list_df: DataFrame, address_col: str) -> Lookup:
    """Build a lookup that adds ``<address_col>_risk``, the address code's index in its watch list."""
    lookup_df = watch_list_df.select(
        "addr_code", col("risk_index").alias(f"{address_col}_risk")
    )
    return Lookup(
        payments.to_integer_code(col(address_col)).try_cast("bigint"), lookup_df
    )


def address_risk(address_col: str) -> Column:
    """Return the risk index added by ``address_lookup``, or 999 if the code is not on the watch list."""
    return coalesce(f"{address_col}_risk", lit(payments.MISSING_CODE))


@dataclass
class CountCapper(Stored, Transformer):
    """Caps skewed count columns in place and keeps them numeric."""

    columns: Sequence[str] = CAPPED_COUNT_COLUMNS
    cap: int = payments.COUNT_CAP

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: payments.cap_count(col(name), self.cap) for name in self.columns}
        )


@dataclass
class PaymentCleaner(Stored, Estimator):
    """Computes the group statistics required for cleaning.

    Fit it on the batch being cleaned to compare payments within that batch, or on the training data so that
    a payment's features are independent of the rest of the scoring batch.
    """

    lists: WatchLists

    def _fit(self, raw_df: DataFrame) -> PaymentCleanerModel:
        return PaymentCleanerModel(
            self.lists, GroupRatios().fit(PAYMENT_SCHEMA.conform(raw_df))
        )


@dataclass
class PaymentCleanerModel(Stored, Model):
    """Derives the ratio, email, address, card and time features. String and boolean outputs are categorical.

    The V and D column blocks are packed into arrays. Without ``group_ratios``, the ratio columns are omitted and no
    fitting is required.
    """

    lists: WatchLists
    group_ratios: GroupRatiosModel | None = None

    def _transform(self, raw_df: DataFrame) -> DataFrame:
        watch_lists = self.lists
        df = PAYMENT_SCHEMA.conform(raw_df)
        enriched_df = join_lookups(
            self.group_ratios.transform(df) if self.group_ratios else df,
            *(
                provider_lookup(watch_lists.email_providers, prefix)
                for prefix in EMAIL_PREFIXES
            ),
            address_lookup(watch_lists.risky_addr1, "addr1"),
            address_lookup(watch_lists.risky_addr2, "addr2"),
        )
        features = {
            **{name: payments.to_integer_code(col(name)) for name in CARD_CODES},
            "card6": payments.funding_type(col("card6")),
            **{name: address_risk(name).cast("string") for name in ADDRESS_CODES},
            **{
                f"{prefix}_emaildomain": col(f"{prefix}_provider")
                for prefix in EMAIL_PREFIXES
            },
            **{
                name: payments.to_integer_string(payments.cap_count(col(name)))
                for name in CAPPED_COUNT_COLUMNS
            },
            f"{AMOUNT}_decimal": payments.fractional_part(col(AMOUNT)),
            **{
                f"{prefix}_isprivate": payments.is_private_email(
                    col(f"{prefix}_emaildomain"), watch_lists.private_domain
                )
                for prefix in EMAIL_PREFIXES
            },
            "day": payments.weekday(col(TIME_SECONDS)).cast("string"),
            "hours": payments.hour_of_day(col(TIME_SECONDS)).cast("string"),
        }
        cleaned_df = enriched_df.withColumns(features).drop(
            TIME_SECONDS, "p_provider", "r_provider", "addr1_risk", "addr2_risk"
        )
        return pack_columns(cleaned_df, BLOCKS)


@dataclass
class DeviceCleaner(Stored, Transformer):
    """Derives the device family, platform code, screen aspect ratio and browser watch list flag.

    The flag is 1 for browsers on the watch list and ``unflagged`` otherwise. With the default of null, downstream
    mean imputation makes the flag constant; pass 0 to make it usable as a model feature.
    """

    flagged_browsers: DataFrame
    unflagged: float | None = None

    def _transform(self, raw_df: DataFrame) -> DataFrame:
        flags_df = self.flagged_browsers.select(
            "browser", lit(1.0).alias("id_31_mapped")
        )
        return join_lookups(
            DEVICE_SCHEMA.conform(raw_df), Lookup(col("id_31"), flags_df)
        ).withColumns(
            {
                "deviceinfo": devices.common_device(col("deviceinfo")),
                "id_30": devices.platform_code(col("id_30")).cast("string"),
                "id_33": devices.screen_aspect_ratio(col("id_33")),
                "id_31_mapped": coalesce("id_31_mapped", lit(self.unflagged)),
            }
        )


def join_devices(payments_df: DataFrame, devices_df: DataFrame) -> DataFrame:
    """Left join payments to their device records. Device records must be unique by payment id."""
    return payments_df.join(devices_df, KEY, "left")


def build_fact_table(
    raw_payments_df: DataFrame, raw_devices_df: DataFrame, cleaner: PaymentCleanerModel
) -> DataFrame:
    """Build the modelling table from cleaned payments and device records. Both inputs must be unique by payment id.

    The wide payment rows are shuffled at most once, by payment id. Group statistics too large to broadcast are
    joined to a narrow projection of the columns the ratios need, and the ratios are joined back in that same shuffle.
    """
    ratios_model = cleaner.group_ratios
    if ratios_model is None or ratios_model.fits_broadcast():
        cleaned_df = cleaner.transform(raw_payments_df)
    else:
        ratios_df = ratios_model.transform(
            PAYMENT_SCHEMA.conform(raw_payments_df)
        ).select(KEY, *ratio_column_names(ratios_model.groups))
        cleaned_df = (
            PaymentCleanerModel(cleaner.lists)
            .transform(raw_payments_df)
            .join(ratios_df, KEY, "left")
        )
    return join_devices(
        cleaned_df,
        DeviceCleaner(cleaner.lists.flagged_browsers).transform(raw_devices_df),
    )
