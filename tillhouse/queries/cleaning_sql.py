"""The cleaning queries in DuckDB SQL."""

from __future__ import annotations

from tillhouse.queries.common_sql import (
    CLEAN_CTES,
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    amount,
    day,
    identifier,
    text,
)

_COLUMNS = {"clients": CUSTOMER_COLUMNS, "achats": PURCHASE_COLUMNS}
_PARSERS = {
    "id_client": identifier,
    "id_achat": identifier,
    "montant": amount,
    "date_inscription": day,
    "date_achat": day,
}


def _is_empty(table: str) -> str:
    return f"coalesce({', '.join(text(f'raw.{column}') for column in _COLUMNS[table])}) IS NULL"


def _is_unparseable(column: str) -> str:
    return (
        f"({text(column)} IS NOT NULL AND {_PARSERS.get(column, text)(column)} IS NULL)"
    )


_ROW_OUTCOME_CTES = f"""
    {CLEAN_CTES},
    verdicts AS (
        SELECT 'clients' AS table_name, r.seq, r.date_inscription IS NULL AS undated,
               CASE WHEN {_is_empty("clients")} THEN 'empty'
                    WHEN r.id_client IS NULL THEN 'no_id'
                    WHEN r.email IS NULL THEN 'no_email'
                    WHEN r.seq != by_id.seq THEN 'repeated_id'
                    WHEN r.seq != by_email.seq THEN 'repeated_email' END AS reason,
               CASE reason WHEN 'repeated_id' THEN by_id.seq WHEN 'repeated_email' THEN by_email.seq END AS kept_seq
        FROM customer_rows r JOIN clients_bronze raw USING (seq)
        LEFT JOIN first_per_id by_id ON r.id_client = by_id.id_client
        LEFT JOIN customers by_email ON r.email = by_email.email
        UNION ALL
        SELECT 'achats', seq, r.date_achat IS NULL,
               CASE WHEN {_is_empty("achats")} THEN 'empty' WHEN r.id_achat IS NULL THEN 'no_id' END, NULL
        FROM purchase_rows r JOIN achats_bronze raw USING (seq)
    )
"""

SILVER_CLIENTS = (
    f"WITH {CLEAN_CTES} SELECT * EXCLUDE (seq, delivered_on) FROM customers"
)

SILVER_ACHATS = f"WITH {CLEAN_CTES} SELECT * EXCLUDE (seq, delivered_on) FROM purchases"

SILVER_BUILD = f"""
    WITH {_ROW_OUTCOME_CTES}
    SELECT table_name, count(seq) AS rows_read,
           count(seq) FILTER (reason = 'empty') AS dropped_empty,
           count(seq) FILTER (reason = 'no_id') AS dropped_no_id,
           count(seq) FILTER (reason = 'no_email') AS dropped_no_email,
           count(seq) FILTER (reason = 'repeated_id') AS dropped_repeated_id,
           count(seq) FILTER (reason = 'repeated_email') AS dropped_repeated_email,
           count(seq) FILTER (reason IS NULL) AS rows_written,
           count(seq) FILTER (reason IS NULL AND undated) AS rows_undated
    FROM (VALUES ('clients'), ('achats')) AS names (table_name) LEFT JOIN verdicts USING (table_name)
    GROUP BY table_name
"""

SILVER_REJECTED_ROWS = f"""
    WITH {_ROW_OUTCOME_CTES} SELECT table_name, seq, reason, kept_seq FROM verdicts WHERE reason IS NOT NULL
"""

_REQUIRED_VALUE_FILTERS = {
    "clients": f"{text('id_client')} IS NOT NULL AND {text('email')} IS NOT NULL",
    "achats": f"{text('id_achat')} IS NOT NULL",
}

_UNPARSEABLE_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, seq, '{column}' AS column_name, 'unreadable' AS problem, {column} AS raw_value
    FROM {table}_bronze WHERE {_REQUIRED_VALUE_FILTERS[table]} AND {_is_unparseable(column)}
    """
    for table, columns in _COLUMNS.items()
    for column in columns
    if column in _PARSERS
)

STRICT_TYPE_VIOLATIONS = f"""
    {_UNPARSEABLE_VALUES}
    UNION ALL
    SELECT 'achats', seq, 'id_client', 'missing', NULL
    FROM achats_bronze WHERE {_REQUIRED_VALUE_FILTERS["achats"]} AND {text("id_client")} IS NULL
"""

BRONZE_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, *
    FROM (
        SELECT count(*) AS nb_rows, count(*) - count({text(column)}) AS nb_missing,
               count(*) FILTER ({_is_unparseable(column)}) AS nb_unreadable,
               count(DISTINCT {text(column)}) AS nb_distinct, max(length({text(column)}))::INT AS max_length
        FROM {table}_bronze
    )
    LEFT JOIN (
        SELECT {column} AS top_value, count(*) AS top_count
        FROM {table}_bronze WHERE {text(column)} IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
    ) ON true
    """ for table, columns in _COLUMNS.items() for column in columns)

DELIVERY_DELAYS = f"""
    WITH {CLEAN_CTES},
    delays AS (
        SELECT 'clients' AS table_name, delivered_on, (delivered_on - date_inscription)::INT AS delay
        FROM usable_customers
        UNION ALL SELECT 'achats', delivered_on, (delivered_on - date_achat)::INT FROM purchases
    )
    SELECT table_name, date_trunc('month', delivered_on)::DATE AS mois, count(*) AS nb_rows,
           count(*) - count(delay) AS nb_undated, count(*) FILTER (delay < 0) AS nb_early,
           count(*) FILTER (delay > 7) AS nb_late,
           list(delay ORDER BY delay NULLS LAST)[(count(delay) * 50 + 99) // 100] AS p50_days,
           list(delay ORDER BY delay NULLS LAST)[(count(delay) * 95 + 99) // 100] AS p95_days,
           list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS p99_days
    FROM delays GROUP BY 1, 2
"""
