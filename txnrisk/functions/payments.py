"""Row-level payment features: codes, counts, amounts, email domains and time of day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, format_string, lit, pmod, when

MISSING_CODE = 999
COUNT_CAP = 2
PRIVATE_EMAIL_DOMAIN = "cipherpost.example"

# Funding types that are treated as debit cards.
DEBIT_CARD_TYPES = ("debit", "debit or credit", "charge card")
# Billing country codes that each get an indicator column.
HIGH_RISK_COUNTRIES = (87, 60, 96, 65)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR
_SECONDS_PER_WEEK = 7 * _SECONDS_PER_DAY


def truncate(number: Column) -> Column:
    """Round toward zero. The result stays a double, so large values cannot overflow."""
    return number - number % 1.0


def fractional_part(amount: Column) -> Column:
    """Return the fractional part of the amount, preserving its sign."""
    return amount - truncate(amount)


def to_integer_code(code: Column) -> Column:
    """Truncate a card or address code to a whole number, filling nulls with 999."""
    return coalesce(truncate(code), lit(float(MISSING_CODE)))


def to_integer_string(number: Column) -> Column:
    """Truncate a number and format it as an integer string for use as a categorical value."""
    return when(F.abs(number) >= 2.0**63, format_string("%.0f", number)).otherwise(
        number.try_cast("bigint").cast("string")
    )


def cap_count(count: Column, cap: int = COUNT_CAP) -> Column:
    """Limit a count to ``cap``. Unlike ``least``, this preserves nulls."""
    return when(count >= cap, cap).otherwise(count)


def funding_type(card6: Column) -> Column:
    """Normalize the card type to 'credit', 'debit' or null."""
    return when(card6 == "credit", "credit").when(
        card6.isin(*DEBIT_CARD_TYPES), "debit"
    )


def is_private_email(
    domain: Column, private_domain: str = PRIVATE_EMAIL_DOMAIN
) -> Column:
    """Return whether the domain exactly matches the private email domain; false for null."""
    return domain.eqNullSafe(private_domain)


def high_risk_country_flags(addr2: Column) -> list[Column]:
    """Return an aliased 0/1 indicator column for each high-risk billing country."""
    return [
        addr2.eqNullSafe(code).cast("int").alias(f"addr2_high_risk_{code}")
        for code in HIGH_RISK_COUNTRIES
    ]


def weekday(seconds: Column, offset_days: float = 0.0) -> Column:
    """Return the day of the week (0-6), where 0 is the day starting 24 hours after the epoch.

    ``offset_days`` shifts day boundaries earlier, for timestamps whose epoch is not at midnight.
    """
    seconds_into_week = pmod(seconds, lit(_SECONDS_PER_WEEK)) + round(
        offset_days * _SECONDS_PER_DAY
    )
    return pmod(floor(seconds_into_week / _SECONDS_PER_DAY) - 1, lit(7)).cast("int")


def hour_of_day(seconds: Column) -> Column:
    """Return the hour of the day (0-23), including for negative timestamps."""
    return floor(pmod(seconds, lit(_SECONDS_PER_DAY)) / _SECONDS_PER_HOUR).cast("int")
