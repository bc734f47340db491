"""DuckDB reference queries for the CSV ingestion jobs, run against a view of ``csv_lines``."""

from __future__ import annotations

from txnrisk.plans.preparation_sql import render_each, facts, packed_facts_query
from txnrisk.schema import (
    C_COLUMNS,
    D_COLUMNS,
    DEVICE_SCHEMA,
    M_COLUMNS,
    PAYMENT_SCHEMA,
    V_COLUMNS,
    TableSchema,
)

_PARSED_LINES = """(
SELECT file_name, line_no, line_text, split_part(file_name, '_', 1) AS kind,
    [CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM csv_lines)"""

_HEADERS = f"""(
SELECT file_name, kind, [lower(cell) FOR cell IN cells] AS names,
    CASE kind WHEN 'transaction' THEN {sorted(PAYMENT_SCHEMA.needed)} ELSE {sorted(DEVICE_SCHEMA.needed)} END AS needed,
    [name FOR name IN needed IF NOT list_contains(names, name)] AS missing_columns
FROM {_PARSED_LINES} WHERE line_no = 1)"""


def valid_lines_query(schema: TableSchema) -> str:
    """Return a subquery for the valid lines of the accepted files for ``schema``, cast to its column types."""
    return f"""(
WITH cells AS (
    SELECT file_name, line_no, unnest(names) AS name,
        unnest([IF(cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, cell) FOR cell IN cells]) AS cell
    FROM {_PARSED_LINES} JOIN {_HEADERS} USING (file_name, kind)
    WHERE kind = '{schema.kind}' AND line_no > 1 AND missing_columns = [] AND len(cells) = len(names)),
good AS (
    SELECT file_name, line_no, map(list(name), list(cell)) AS cell_of
    FROM cells GROUP BY file_name, line_no
    HAVING bool_and(CASE
        WHEN list_contains({list(schema.optional)}, name) THEN coalesce(cell IN ('0', '1'), false)
        WHEN cell IS NULL THEN NOT list_contains({list(schema.filled)}, name)
        WHEN list_contains({schema.of_type("bigint")}, name)
            THEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN list_contains({schema.of_type("double")}, name)
            THEN regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(cell AS DOUBLE)), false)
        ELSE true END))
SELECT file_name, line_no, {render_each("cell_of['{0[0]}']::{0[1]} AS {0[0]}", schema.types.items())} FROM good)"""


def latest_lines_query(schema: TableSchema) -> str:
    """Return a subquery for the latest valid line per payment, with the number of valid versions as ``deliveries``."""
    return f"""(
SELECT *, count(*) OVER (PARTITION BY transactionid) AS deliveries FROM {valid_lines_query(schema)}
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY file_name DESC, line_no DESC) = 1)"""


CSV_FILE_VALIDATION = f"""
SELECT file_name, kind, missing_columns = [] AS accepted, list_contains(names, 'isfraud') AS labelled,
    missing_columns, len(names)::INT AS header_cells,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_data AND len(cells) <> len(names)) AS ragged_lines,
    count(*) FILTER (is_data AND line_no > first_seen) AS repeated_lines
FROM {_HEADERS} JOIN (
    SELECT *, line_no > 1 AND line_text <> '' AS is_data,
        min(line_no) OVER (PARTITION BY file_name, line_text) AS first_seen
    FROM {_PARSED_LINES}) USING (file_name, kind)
GROUP BY file_name, kind, names, missing_columns"""

TRANSACTION_CSV_INGEST = f"""
SELECT file_name, transactionid, isfraud, transactiondt, transactionamt, productcd,
    card1, card2, card3, card4, card5, card6, addr1, addr2, [dist1, dist2] AS dist_values, p_emaildomain, r_emaildomain,
    [{render_each("{0}", C_COLUMNS)}] AS c_values, [{render_each("{0}", D_COLUMNS)}] AS d_values,
    [{render_each("{0}", M_COLUMNS)}] AS m_values, [{render_each("{0}", V_COLUMNS)}] AS v_values
FROM {valid_lines_query(PAYMENT_SCHEMA)}"""

IDENTITY_CSV_INGEST = (
    f"SELECT * EXCLUDE (line_no) FROM {valid_lines_query(DEVICE_SCHEMA)}"
)

FACT_TABLE_FROM_FILES = f"""
WITH payments AS MATERIALIZED {latest_lines_query(PAYMENT_SCHEMA)}, devices AS MATERIALIZED {latest_lines_query(DEVICE_SCHEMA)}
{packed_facts_query(facts("payments", "devices"))}"""
