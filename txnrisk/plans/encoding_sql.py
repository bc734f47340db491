"""DuckDB reference queries for the column selection and encoding jobs, run against views of the input tables."""

from __future__ import annotations

from txnrisk.plans.preparation_sql import (
    CODE_TEMPLATE,
    LABELLED_DEVICES,
    LABELLED_FACTS,
    UNLABELLED_DEVICES,
    UNLABELLED_PAYMENTS,
    render_each,
)
from txnrisk.schema import ADDRESS_CODES, CARD_CODES, UNCAPPED_COUNT_COLUMNS, V_COLUMNS


def cells(table: str) -> str:
    """Return a subquery that unpivots ``table`` to one row per cell.

    Each row has the payment ``id``, ``column_name``, ``column_type``, ``value`` and ``category``. Values are cast to
    strings; numeric values are also cast back to doubles as ``number``, without loss of precision.
    """
    return f"""(
SELECT *, coalesce(value, 'Unknown') AS category,
    CASE WHEN column_type NOT IN ('VARCHAR', 'BOOLEAN') THEN value::DOUBLE END AS number
FROM (SELECT transactionid AS id, COLUMNS(*)::VARCHAR FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
JOIN (SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM {table})) USING (column_name))"""


_RAW_PAYMENTS_WITH_DEVICES = (
    f"(FROM train_transaction LEFT JOIN {LABELLED_DEVICES} USING (transactionid))"
)

CARD_COUNTS = f"""
SELECT '{{0}}' AS card_column, {CODE_TEMPLATE} AS card_value, count(*) AS payments, sum(isfraud)::BIGINT AS frauds,
    max(transactiondt) AS last_seen
FROM train_transaction GROUP BY ALL"""

CARD_COUNT_MAPS = f"SELECT * EXCLUDE (last_seen) FROM ({render_each(CARD_COUNTS, CARD_CODES, ' UNION ALL ')})"

CARD_FEATURES = """coalesce({0}_seen.payments, 1)::DOUBLE AS {0}_count,
    coalesce(nullif({0}_fraud.frauds, 0), 1)::DOUBLE AS {0}_fraudcases, {0}_fraudcases / {0}_count AS {0}_proportion"""
_PAYMENT_COUNT_JOIN = (
    f"LEFT JOIN ({CARD_COUNTS}) {{0}}_seen ON {{0}}_seen.card_value = {CODE_TEMPLATE}"
)
_FRAUD_COUNT_JOIN_PREFIX = (
    f"LEFT JOIN ({CARD_COUNTS}) {{0}}_fraud ON {{0}}_fraud.card_value ="
)
CARD_JOINS = f"{_PAYMENT_COUNT_JOIN} {_FRAUD_COUNT_JOIN_PREFIX} {CODE_TEMPLATE}"

CARD_COUNT_FEATURES = f"""
SELECT transactionid, {render_each(CARD_FEATURES, CARD_CODES)} FROM {UNLABELLED_PAYMENTS} {render_each(CARD_JOINS, CARD_CODES, " ")}"""

CARD_FEATURES_BY_COUNT = f"""
SELECT transactionid, {render_each(CARD_FEATURES, CARD_CODES)}
FROM {UNLABELLED_PAYMENTS} {render_each(f"{_PAYMENT_COUNT_JOIN} {_FRAUD_COUNT_JOIN_PREFIX} coalesce({{0}}_seen.payments, 1)", CARD_CODES, " ")}"""

_SELECT_CODES_FROM = (
    f"SELECT '{{0}}' AS column_name, {CODE_TEMPLATE}::BIGINT AS code FROM"
)
COMMON_VALUES = render_each(
    f"({_SELECT_CODES_FROM} train_transaction INTERSECT {_SELECT_CODES_FROM} test_transaction)",
    CARD_CODES + ADDRESS_CODES,
    " UNION ALL ",
)

MISSING_VALUE_SELECTION = f"""
SELECT column_name, count(*) - count(value) AS null_count, null_count / count(*) AS null_share,
    5 * null_count <= 2 * count(*) AS keep_at_most, 5 * null_count < 2 * count(*) AS keep_below
FROM {cells(_RAW_PAYMENTS_WITH_DEVICES)} GROUP BY column_name"""

NARROW_TYPES = f"""
SELECT column_name, min(number) AS min_value, max(number) AS max_value,
    CASE WHEN column_type = 'VARCHAR' THEN 'string'
        WHEN column_type = 'DOUBLE' THEN IF(max(abs(number)) < 3.4028234663852886e38, 'float', 'double')
        WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
        WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
        WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
        ELSE 'bigint' END AS narrow_type,
    coalesce(column_type = 'DOUBLE' AND max(abs(number)) < 65504, false) AS fits_half
FROM {cells("train_transaction")} GROUP BY column_name, column_type"""

BINARY_COLUMNS = f"""
SELECT column_name, min(number) AS min_value, count(*) FILTER (number = 1) AS ones,
    bool_and(number IN (0, 1)) AS only_zero_one, (count(*) OVER ())::INT AS flag_columns
FROM {cells("train_transaction")} WHERE column_type = 'DOUBLE' GROUP BY column_name HAVING max(number) = 1"""

ONE_HOT_ENCODE = f"""
WITH slots AS (
    SELECT column_name, category, (row_number() OVER (ORDER BY column_name, category) - 1)::INT AS slot
    FROM {cells("train_transaction")} WHERE column_type = 'VARCHAR' GROUP BY column_name, category)
SELECT id AS transactionid, (SELECT count(*)::INT FROM slots) AS width,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
FROM {cells(UNLABELLED_PAYMENTS)} LEFT JOIN slots USING (column_name, category) GROUP BY id"""

LABEL_ENCODE = f"""
WITH codes AS (
    SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS place
    FROM {cells("train_identity")} WHERE column_type = 'VARCHAR' GROUP BY column_name, category)
SELECT id AS transactionid, column_name, coalesce(place, 999)::INT AS code, place IS NOT NULL AS is_seen
FROM {cells(UNLABELLED_DEVICES)} LEFT JOIN codes USING (column_name, category)
WHERE column_name IN (SELECT column_name FROM codes WHERE place = 4)"""

_ORDINAL_COLUMNS = ("deviceinfo", "id_30", "id_31", "id_33")
ORDINAL_ENCODE = f"""
SELECT transactionid, {render_each("(dense_rank() OVER (ORDER BY {0}_first) - 1)::INT AS {0}_code", _ORDINAL_COLUMNS)}
FROM (
    SELECT transactionid,
        {render_each("min(transactionid) OVER (PARTITION BY coalesce({0}, 'Unknown')) AS {0}_first", _ORDINAL_COLUMNS)}
    FROM {LABELLED_DEVICES})"""

EMBEDDING_PLAN = f"""
SELECT column_name, count(DISTINCT category) AS distinct_values, distinct_values > 4 AS is_embedded,
    IF(is_embedded, distinct_values + 1, NULL) AS input_size,
    IF(is_embedded, least(input_size // 4 + 2, 50), NULL)::INT AS embedding_width
FROM {cells(_RAW_PAYMENTS_WITH_DEVICES)} WHERE column_type = 'VARCHAR' GROUP BY column_name"""

MEAN_IMPUTE = f"""
WITH means AS (
    SELECT column_name, list_position({list(V_COLUMNS)}, column_name) AS place, avg(number) AS mean
    FROM {cells("train_transaction")} GROUP BY column_name HAVING place IS NOT NULL)
SELECT id AS transactionid, list(coalesce(number, mean) ORDER BY place) AS filled,
    (count(*) - count(number))::INT AS imputed_cells,
    (SELECT coalesce(list(column_name ORDER BY place), []) FROM means WHERE mean IS NULL) AS dropped_columns
FROM {cells(UNLABELLED_PAYMENTS)} JOIN means USING (column_name) WHERE mean IS NOT NULL GROUP BY id"""

_SCALED_COLUMNS = ("transactionamt", "dist1", "dist2", *UNCAPPED_COUNT_COLUMNS)
_SCALE_TEMPLATE = """(coalesce({0}, (SELECT avg({0}) FROM filled)) - (SELECT avg({0}) FROM filled))
    / (SELECT IF(min({0}) = max({0}), 1, stddev_pop({0})) FROM filled) AS {0}"""
STANDARD_SCALE = f"""
WITH filled AS (SELECT {render_each("coalesce({0}, avg({0}) OVER ()) AS {0}", _SCALED_COLUMNS)} FROM train_transaction)
SELECT transactionid, {render_each(_SCALE_TEMPLATE, _SCALED_COLUMNS)} FROM {UNLABELLED_PAYMENTS}"""

FEATURE_LAYOUT = f"""
WITH cells AS MATERIALIZED {cells(LABELLED_FACTS)},
numbers AS (
    SELECT DISTINCT column_name FROM cells
    WHERE number IS NOT NULL AND NOT regexp_full_match(column_name, 'transactionid|isfraud|(v|d|card)[0-9]+')
    UNION ALL
    SELECT unnest([{render_each("'{0}_count', '{0}_fraudcases', '{0}_proportion'", CARD_CODES)}])),
slots(place, block, column_name, category) AS (
    SELECT DISTINCT 0, 'one_hot', column_name, category FROM cells WHERE column_type IN ('VARCHAR', 'BOOLEAN')
    UNION ALL SELECT 1, 'numeric', column_name, NULL FROM numbers
    UNION ALL SELECT 1 + n, 'v_pca', 'pc' || n, NULL FROM generate_series(1, 10) AS components(n)
    UNION ALL SELECT 11 + n, 'd_pca', 'pc' || n, NULL FROM generate_series(1, 3) AS components(n))
SELECT (row_number() OVER (ORDER BY place, column_name, category) - 1)::INT AS slot, block, column_name, category
FROM slots"""
