"""DuckDB reference queries for the cleaning jobs, run against views of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from txnrisk.schema import (
    CAPPED_COUNT_COLUMNS,
    CARD_CODES,
    D_COLUMNS,
    DEVICE_SCHEMA,
    M_COLUMNS,
    UNCAPPED_COUNT_COLUMNS,
    V_COLUMNS,
)


def render_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render a SQL template once per name, substituting it for ``{0}``, and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


UNLABELLED_PAYMENTS = "(SELECT DISTINCT * FROM test_transaction)"
UNLABELLED_DEVICES = "(SELECT DISTINCT * FROM test_identity)"
LABELLED_DEVICES = "(SELECT DISTINCT * FROM train_identity)"

# Truncation can produce -0.0; adding zero normalises it to 0.0.
CODE_TEMPLATE = "(trunc(coalesce({0}, 999)) + 0e0)"
PROVIDER_TEMPLATE = (
    "(SELECT provider FROM email_providers WHERE email_domain = p.{0}_emaildomain)"
)
HOUR_EXPR = "((floor(transactiondt / 3600)::BIGINT % 24 + 24) % 24)::INT"
FUNDING_TYPE_EXPR = """CASE WHEN card6 = 'credit' THEN 'credit'
    WHEN card6 IN ('debit', 'debit or credit', 'charge card') THEN 'debit' END"""
PLATFORM_EXPR = """CASE WHEN id_30 LIKE '%Linux%' THEN 4 WHEN id_30 LIKE '%iOS%' OR id_30 LIKE '%Mac%' THEN 3
    WHEN id_30 LIKE '%Windows%' THEN 2 WHEN id_30 LIKE '%Android%' THEN 1 ELSE 0 END"""

_WEEKDAY_TEMPLATE = (
    "(((floor((transactiondt + {0}) / 86400)::BIGINT - 1) % 7 + 7) % 7)::INT"
)
_IS_PRIVATE_TEMPLATE = (
    "coalesce(p.{0}_emaildomain = 'cipherpost.example', false) AS {0}_isprivate"
)
_ADDRESS_RISK_TEMPLATE = f"coalesce((SELECT risk_index FROM risky_{{0}} WHERE addr_code = {CODE_TEMPLATE.format('p.{0}')}), 999)"
_CAPPED_COUNT_TEMPLATE = "CASE WHEN {0} >= 2 THEN 2 ELSE {0} END"
_AMOUNT_DECIMAL_EXPR = (
    "transactionamt - trunc(transactionamt) AS transactionamt_decimal"
)

_AMOUNT_RATIO_COLUMNS = [
    f"transactionamt_to_{stat}_{key}"
    for stat in ("mean", "std")
    for key in ("card1", "card4")
]
_D15_RATIO_COLUMNS = [
    f"d15_to_{stat}_{key}"
    for stat in ("mean", "std")
    for key in ("card1", "card4", "addr1")
]
_RATIO_COLUMNS = _AMOUNT_RATIO_COLUMNS + _D15_RATIO_COLUMNS


def _ratio_expressions(ratio_columns: Iterable[str], stats_table: str) -> str:
    """Return SELECT expressions for the ratio columns of table alias ``p``, with group statistics from ``stats_table``."""
    expressions = []
    for name in ratio_columns:
        value_column, _, stat, group_key = name.split("_")
        divisor = (
            "favg(x)"
            if stat == "mean"
            else "CASE WHEN min(x) < max(x) THEN stddev_samp(x) END"
        )
        stats_query = f"SELECT k, {divisor} AS d FROM (SELECT {group_key} AS k, {value_column} AS x FROM {stats_table}) GROUP BY k"
        expressions.append(
            f"p.{value_column} / (SELECT nullif(d, 0) FROM ({stats_query}) WHERE k = p.{group_key}) AS {name}"
        )
    return ", ".join(expressions)


def _cleaned_payments_query(raw_table: str) -> str:
    return f"""(
SELECT COLUMNS('^(transactionid|isfraud)$'), transactionamt, productcd, card4, dist1, dist2,
    {render_each("{0}", UNCAPPED_COUNT_COLUMNS + D_COLUMNS + M_COLUMNS + V_COLUMNS)},
    {_ratio_expressions(_RATIO_COLUMNS, raw_table)}, {_AMOUNT_DECIMAL_EXPR},
    {render_each(_IS_PRIVATE_TEMPLATE, "pr")}, {render_each(PROVIDER_TEMPLATE + " AS {0}_emaildomain", "pr")},
    {render_each(CODE_TEMPLATE + " AS {0}", CARD_CODES)}, {FUNDING_TYPE_EXPR} AS card6,
    {render_each(_ADDRESS_RISK_TEMPLATE + "::VARCHAR AS {0}", ["addr1", "addr2"])},
    {render_each(f"trunc({_CAPPED_COUNT_TEMPLATE})::BIGINT::VARCHAR AS {{0}}", CAPPED_COUNT_COLUMNS)},
    {_WEEKDAY_TEMPLATE.format(0)}::VARCHAR AS day, {HOUR_EXPR}::VARCHAR AS hours
FROM {raw_table} p)"""


def _cleaned_devices_query(raw_table: str) -> str:
    dimension_template = (
        "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN trim({0})::DOUBLE END"
    )
    width, height = (
        dimension_template.format(f"split_part(id_33, 'x', {index})")
        for index in (1, 2)
    )
    return f"""(
SELECT * REPLACE (
        ({PLATFORM_EXPR})::VARCHAR AS id_30,
        nullif({width} / nullif({height}, 0), 999) AS id_33,
        CASE WHEN deviceinfo IN ('Windows', 'iOS Device', 'MacOS', 'Trident/7.0') THEN deviceinfo END AS deviceinfo),
    CASE WHEN id_31 IN (SELECT browser FROM flagged_browsers) THEN 1::DOUBLE END AS id_31_mapped
FROM (SELECT {render_each("{0}", DEVICE_SCHEMA.types)} FROM {raw_table}))"""


def facts(raw_payments: str, raw_devices: str) -> str:
    """Return a subquery for the unpacked fact table: cleaned payments left-joined to cleaned device records."""
    return f"(FROM {_cleaned_payments_query(raw_payments)} LEFT JOIN {_cleaned_devices_query(raw_devices)} USING (transactionid))"


_PACKED_PAYMENT_COLUMNS = f"""COLUMNS('^(transactionid|isfraud)$'), transactionamt, productcd,
    card1, card2, card3, card4, card5, card6, addr1, addr2, [dist1, dist2] AS dist_values, p_emaildomain, r_emaildomain,
    [{render_each("{0}", UNCAPPED_COUNT_COLUMNS)}] AS c_values, [{render_each("{0}", CAPPED_COUNT_COLUMNS)}] AS c_capped,
    [{render_each("{0}", D_COLUMNS)}] AS d_values, [{render_each("{0}", M_COLUMNS)}] AS m_values"""
_PACKED_V_EXPR = f"[{render_each('{0}', V_COLUMNS)}] AS v_values"


def packed_facts_query(unpacked_facts: str) -> str:
    """Return a query that packs each of the fact table's column groups into an array column."""
    return f"""
SELECT {_PACKED_PAYMENT_COLUMNS}, [{render_each("{0}", sorted(_RATIO_COLUMNS))}] AS group_ratios,
    transactionamt_decimal, p_isprivate, r_isprivate, day, hours,
    [{render_each("id_{0:02}", [*range(1, 12), 13, 14, 17, 18, 19, 20, 32])}] AS id_numbers,
    [{render_each("id_{0}", [12, 15, 16, 28, 29, *range(34, 39)])}] AS id_texts,
    id_30, id_31, id_33, devicetype, deviceinfo, id_31_mapped, {_PACKED_V_EXPR}
FROM {unpacked_facts}"""


LABELLED_FACTS = facts("train_transaction", LABELLED_DEVICES)
UNLABELLED_FACTS = facts(UNLABELLED_PAYMENTS, UNLABELLED_DEVICES)

CLEAN_TRANSACTIONS = f"""
SELECT {_PACKED_PAYMENT_COLUMNS}, {render_each("{0}", _AMOUNT_RATIO_COLUMNS)}, transactionamt_decimal, {render_each("{0}", _D15_RATIO_COLUMNS)},
    p_isprivate, r_isprivate, day, hours, {_PACKED_V_EXPR}
FROM {_cleaned_payments_query("train_transaction")}"""

CLEAN_IDENTITY = f"SELECT * FROM {_cleaned_devices_query(LABELLED_DEVICES)}"

FACT_TABLE = packed_facts_query(LABELLED_FACTS)

UNLABELLED_FACT_TABLE = packed_facts_query(UNLABELLED_FACTS)

AMOUNT_RATIOS = f"""
SELECT transactionid, {_ratio_expressions(_AMOUNT_RATIO_COLUMNS, "train_transaction")}, {_AMOUNT_DECIMAL_EXPR} FROM train_transaction p"""

D15_RATIOS = f"SELECT transactionid, {_ratio_expressions(_D15_RATIO_COLUMNS, 'train_transaction')} FROM train_transaction p"

RATIOS_FROM_TRAINING = f"SELECT transactionid, {_ratio_expressions(_RATIO_COLUMNS, 'train_transaction')} FROM {UNLABELLED_PAYMENTS} p"

WEEKDAY_HOUR = f"""
SELECT transactionid, {_WEEKDAY_TEMPLATE.format(0)} AS weekday, {_WEEKDAY_TEMPLATE.format(50112)} AS weekday_shifted,
    {HOUR_EXPR} AS hour_of_day
FROM train_transaction"""

EMAIL_FEATURES = f"""
SELECT transactionid, {render_each(PROVIDER_TEMPLATE + " AS {0}_provider", "pr")}, {render_each(_IS_PRIVATE_TEMPLATE, "pr")} FROM train_transaction p"""

ADDRESS_RISK_INDEX = f"""
SELECT transactionid, {render_each(_ADDRESS_RISK_TEMPLATE + " AS {0}_risk", ["addr1", "addr2"])} FROM train_transaction p"""

CARD_ADDRESS_FLAGS = f"""
SELECT transactionid, {render_each(CODE_TEMPLATE + "::BIGINT::VARCHAR AS {0}_code", ["card3", "card5"])},
    {render_each("coalesce(addr2 = {0}, false)::INT AS addr2_high_risk_{0}", [87, 60, 96, 65])}
FROM train_transaction"""

CAP_COUNTS = f"SELECT DISTINCT transactionid, {render_each(_CAPPED_COUNT_TEMPLATE + ' AS {0}', CAPPED_COUNT_COLUMNS)} FROM test_transaction"
