"""DuckDB SQL reference queries for the exact profiling jobs, run against views of the input tables."""

from __future__ import annotations

from itertools import combinations

from txnrisk.plans.encoding_sql import cells
from txnrisk.plans.preparation_sql import (
    LABELLED_DEVICES,
    LABELLED_FACTS,
    UNLABELLED_DEVICES,
    UNLABELLED_PAYMENTS,
    UNLABELLED_FACTS,
    render_each,
)
from txnrisk.schema import C_COLUMNS, CARD_CODES

_RAW_CELLS = f"""
SELECT 'transaction' AS dataset, * FROM {cells("train_transaction")}
UNION ALL SELECT 'identity', * FROM {cells("train_identity")}"""

PROFILE_REPORT = f"""
SELECT dataset, column_name, IF(column_type IN ('VARCHAR', 'BOOLEAN'), 'categorical', 'numeric') AS kind,
    count(*) AS row_count, count(*) - count(value) AS null_count,
    CASE WHEN contains(column_name, '_to_') THEN NULL WHEN column_type = 'DOUBLE' THEN count(DISTINCT number)
        ELSE count(DISTINCT value) END AS distinct_count,
    IF(kind = 'numeric', count(*) FILTER (number = 0), NULL) AS zero_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value, stddev_samp(centred) AS std_value
FROM (
    SELECT *, number - avg(number) OVER (PARTITION BY dataset, column_name) AS centred
    FROM ({_RAW_CELLS} UNION ALL SELECT 'joined', * FROM {cells(LABELLED_FACTS)}))
GROUP BY dataset, column_name, column_type"""

PROFILE_TOP_VALUES = f"""
SELECT dataset, column_name,
    (row_number() OVER (PARTITION BY dataset, column_name ORDER BY value IS NULL, count(*) DESC, value))::INT
        AS value_rank,
    value AS value_text, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY dataset, column_name) AS row_share
FROM ({_RAW_CELLS}) WHERE column_type = 'VARCHAR' GROUP BY dataset, column_name, value
QUALIFY value IS NOT NULL AND value_rank <= 10"""

PROFILE_HISTOGRAMS = f"""
SELECT column_name, IF(low = high, 0, least(floor((10 * (number - low)) / (high - low)), 9))::INT AS bin,
    count(*) AS row_count, min(number) AS bin_min, max(number) AS bin_max
FROM (
    SELECT *, min(number) OVER (PARTITION BY column_name) AS low, max(number) OVER (PARTITION BY column_name) AS high
    FROM {cells("train_transaction")} WHERE column_type = 'DOUBLE' AND number IS NOT NULL)
GROUP BY ALL"""

_RANKED_COLUMNS = ("isfraud", "transactionamt", "d1", *C_COLUMNS)
_COMPLETE_ROWS = f"""(
SELECT transactionid, {render_each("{0}", _RANKED_COLUMNS)} FROM train_transaction
WHERE {render_each("{0} IS NOT NULL", _RANKED_COLUMNS, " AND ")})"""
PROFILE_RANK_CORRELATIONS = f"""
WITH ranks AS (
    SELECT id, column_name, rank() OVER (PARTITION BY column_name ORDER BY number)
        + (count(*) OVER (PARTITION BY column_name, number) - 1) / 2 AS mean_rank
    FROM {cells(_COMPLETE_ROWS)} WHERE column_name <> 'transactionid')
SELECT column_a, column_b, count(a.id) AS complete_rows,
    nullif(corr(a.mean_rank, b.mean_rank), 'NaN'::DOUBLE) AS correlation
FROM (VALUES {render_each("{0}", combinations(sorted(_RANKED_COLUMNS), 2))}) AS pairs(column_a, column_b)
    LEFT JOIN (ranks a JOIN ranks b ON a.id = b.id) ON a.column_name = column_a AND b.column_name = column_b
GROUP BY ALL"""

PROFILE_MISSING_PATTERNS = f"""
SELECT column_name, len(gaps) AS null_count, min(column_name) OVER (PARTITION BY gaps) AS group_leader,
    (count(*) OVER (PARTITION BY gaps))::INT AS group_size
FROM (
    SELECT column_name, coalesce(list(id ORDER BY id) FILTER (value IS NULL), []) AS gaps
    FROM {cells("train_transaction")} GROUP BY column_name)"""

_DUPLICATE_ROWS_TEMPLATE = """
SELECT '{0}' AS dataset, first_id, last_id, row_count, id_count FROM (
    SELECT * EXCLUDE (transactionid), min(transactionid) AS first_id, max(transactionid) AS last_id,
        count(*) AS row_count, count(DISTINCT transactionid) AS id_count
    FROM {0}_transaction GROUP BY ALL)
WHERE row_count > 1"""
PROFILE_DUPLICATES = render_each(
    _DUPLICATE_ROWS_TEMPLATE, ["train", "test"], " UNION ALL "
)

CATEGORY_FRAUD_RATES = f"""
SELECT column_name, category, count(*) AS payments, sum(isfraud)::BIGINT AS frauds, avg(isfraud) AS fraud_rate,
    avg(isfraud) / (SELECT nullif(avg(isfraud), 0) FROM train_transaction) AS lift
FROM {cells(LABELLED_FACTS)} JOIN train_transaction ON id = transactionid
WHERE column_type IN ('VARCHAR', 'BOOLEAN') GROUP BY column_name, category"""

_CATEGORY_COUNTS_TEMPLATE = f"""(
SELECT column_name, category, count(*) AS payments FROM {{0}}
WHERE column_type IN ('VARCHAR', 'BOOLEAN') OR column_name IN {CARD_CODES} GROUP BY ALL)"""
UNSEEN_CATEGORY_REPORT = f"""
SELECT column_name, count(train.payments) AS train_values, count(test.payments) AS test_values,
    count(train.payments + test.payments) AS shared_values,
    coalesce(sum(test.payments) FILTER (train.payments IS NULL), 0)::BIGINT AS unseen_rows,
    unseen_rows / sum(test.payments) AS unseen_share
FROM {_CATEGORY_COUNTS_TEMPLATE.format(cells(LABELLED_FACTS))} train
    FULL JOIN {_CATEGORY_COUNTS_TEMPLATE.format(cells(UNLABELLED_FACTS))} test USING (column_name, category)
GROUP BY column_name"""

NUMERIC_DRIFT_REPORT = f"""
WITH numbers AS (
    SELECT dataset, column_name, is_test, number + 0e0 AS number
    FROM (
        SELECT 'transaction' AS dataset, false AS is_test, * FROM {cells("train_transaction")}
        UNION ALL SELECT 'transaction', true, * FROM {cells(UNLABELLED_PAYMENTS)}
        UNION ALL SELECT 'identity', false, * FROM {cells(LABELLED_DEVICES)}
        UNION ALL SELECT 'identity', true, * FROM {cells(UNLABELLED_DEVICES)})
    WHERE column_type = 'DOUBLE'),
shares AS (
    SELECT *,
        count(number) FILTER (NOT is_test) OVER up_to / nullif(count(number) FILTER (NOT is_test) OVER whole, 0)
        - count(number) FILTER (is_test) OVER up_to / nullif(count(number) FILTER (is_test) OVER whole, 0) AS gap
    FROM numbers
    WINDOW whole AS (PARTITION BY dataset, column_name), up_to AS (PARTITION BY dataset, column_name ORDER BY number))
SELECT dataset, column_name,
    count(number) FILTER (NOT is_test) AS train_count, count(number) FILTER (is_test) AS test_count,
    avg((number IS NULL)::INT) FILTER (NOT is_test) AS train_null_share,
    avg((number IS NULL)::INT) FILTER (is_test) AS test_null_share,
    max(abs(gap)) AS distance
FROM shares GROUP BY ALL"""

CATEGORY_ASSOCIATIONS = f"""
WITH categories AS (
    SELECT id, column_name, value FROM {cells(LABELLED_FACTS)}
    WHERE column_type IN ('VARCHAR', 'BOOLEAN') OR column_name = 'isfraud'),
paired AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.value AS value_a, b.value AS value_b, count(*) AS n
    FROM categories a JOIN categories b ON a.id = b.id AND a.column_name < b.column_name GROUP BY ALL),
observed AS (FROM paired WHERE value_a IS NOT NULL AND value_b IS NOT NULL),
measured AS (
    SELECT column_a, column_b, total::BIGINT AS pair_rows,
        count(DISTINCT value_a) AS values_a, count(DISTINCT value_b) AS values_b,
        sum((coalesce(n, 0) - n_a * n_b / total) ** 2 / (n_a * n_b / total)) AS statistic
    FROM (SELECT column_a, column_b, sum(n) AS total FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, value_a, sum(n) AS n_a FROM observed GROUP BY ALL)
    NATURAL JOIN (SELECT column_a, column_b, value_b, sum(n) AS n_b FROM observed GROUP BY ALL)
    NATURAL LEFT JOIN observed
    GROUP BY ALL)
SELECT column_a, column_b, coalesce(pair_rows, 0) AS pair_rows,
    coalesce(values_a, 0) AS values_a, coalesce(values_b, 0) AS values_b,
    IF(least(values_a, values_b) > 1, statistic, NULL) AS chi_square,
    sqrt(chi_square / (pair_rows * (least(values_a, values_b) - 1))) AS association
FROM (SELECT DISTINCT column_a, column_b FROM paired) NATURAL LEFT JOIN measured"""
