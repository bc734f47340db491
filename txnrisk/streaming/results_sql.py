"""DuckDB reference queries for the final output of the streaming jobs, defined over views of the full input."""

from __future__ import annotations

from txnrisk.plans.encoding_sql import CARD_COUNTS, CARD_FEATURES, CARD_JOINS
from txnrisk.plans.preparation_sql import (
    HOUR_EXPR,
    UNLABELLED_DEVICES,
    UNLABELLED_PAYMENTS,
    PLATFORM_EXPR,
    PROVIDER_TEMPLATE,
    render_each,
)
from txnrisk.schema import CARD_CODES

CARD_DICTIONARY = render_each(CARD_COUNTS, CARD_CODES, " UNION ALL ")

_GROUP_STATISTICS_TEMPLATE = f"""
SELECT '{{0[0]}}' AS group_column, {{0[1]}}::DOUBLE AS group_number, {{0[2]}} AS group_text, count(*) AS payments,
    avg(transactionamt) AS amount_mean, stddev_samp(transactionamt) AS amount_std,
    count(d15) AS d15_count, avg(d15) AS d15_mean, stddev_samp(d15) AS d15_std
FROM {UNLABELLED_PAYMENTS} WHERE {{0[0]}} IS NOT NULL GROUP BY {{0[0]}}"""
_GROUP_KEYS = [
    ("card1", "card1", "''"),
    ("card4", "0", "card4"),
    ("addr1", "addr1", "''"),
]
GROUP_STATISTICS = render_each(_GROUP_STATISTICS_TEMPLATE, _GROUP_KEYS, " UNION ALL ")

MATCHED_PAYMENTS = f"""
SELECT transactionid, transactiondt, transactionamt, platform IS NOT NULL AS has_identity, devicetype, id_31, platform
FROM {UNLABELLED_PAYMENTS} LEFT JOIN (SELECT *, {PLATFORM_EXPR} AS platform FROM {UNLABELLED_DEVICES}) USING (transactionid)"""

ENCODED_PAYMENTS = f"""
SELECT transactionid,
    transactionamt / (SELECT nullif(favg(t.transactionamt), 0) FROM train_transaction t WHERE t.card1 = p.card1)
        AS amount_to_card_mean,
    {CARD_FEATURES.format("card1")}, {PROVIDER_TEMPLATE.format("p")} AS p_provider, {HOUR_EXPR} AS hour_of_day
FROM {UNLABELLED_PAYMENTS} p {CARD_JOINS.format("card1")}"""
