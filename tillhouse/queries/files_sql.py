"""DuckDB SQL equivalents of the CSV file queries."""

from __future__ import annotations

from tillhouse.queries.common_sql import (
    CLEAN_CTES,
    CSV_RECORDS,
    CSV_TABLES,
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    amount,
    identifier,
    text,
)

_DECLARED_COLUMNS = f"""
    CASE file_name WHEN 'clients.csv' THEN {list(CUSTOMER_COLUMNS)}
                   WHEN 'achats.csv' THEN {list(PURCHASE_COLUMNS)} ELSE [] END
"""

BRONZE_INGEST = f"""
    WITH {CSV_TABLES}
    SELECT drop_id, file_name, record_no, id_client, nom, email, date_inscription, pays,
           id_achat, date_achat, montant, produit, corrupt_record
    FROM (FROM customer_records UNION ALL BY NAME FROM purchase_records)
"""

CSV_SCHEMA_INFERENCE = rf"""
    WITH {CSV_RECORDS},
    header_fields AS (
        SELECT drop_id, file_name, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
        FROM headers
    ),
    cells AS (
        SELECT h.*, r.record_no, {text("r.fields[h.column_no]")} AS cell
        FROM header_fields h LEFT JOIN (FROM records WHERE NOT malformed) r USING (drop_id, file_name)
    )
    SELECT drop_id, file_name, column_no, column_name,
           CASE WHEN count(record_no) = 0 THEN 'string'
                WHEN bool_and(regexp_full_match(coalesce(cell, ''), ' *[+-]?\d{{1,18}} *')) THEN 'bigint'
                WHEN bool_and(cell IS NULL OR regexp_full_match(cell, ' *[+-]?\d+(\.\d*)? *')) THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(record_no) AS nb_records, count(record_no) - count(cell) AS nb_missing,
           list_contains({_DECLARED_COLUMNS}, column_name) AS declared
    FROM cells GROUP BY 1, 2, 3, 4
"""

CSV_TYPED_TABLES = f"""
    WITH {CSV_RECORDS},
    cells AS (
        SELECT drop_id, file_name, record_no, column_no, column_name, inferred_type AS stored_type,
               {text("fields[column_no]")} AS cell
        FROM records JOIN ({CSV_SCHEMA_INFERENCE}) USING (drop_id, file_name) WHERE NOT malformed
    )
    SELECT * EXCLUDE (cell),
           if(stored_type = 'bigint', trim(cell, ' '), NULL)::BIGINT AS value_bigint,
           if(stored_type = 'double', trim(cell, ' '), NULL)::DOUBLE AS value_double,
           if(stored_type = 'string', cell, NULL) AS value_string
    FROM cells QUALIFY count(cell) OVER (PARTITION BY drop_id, file_name, record_no) > 0
"""

CSV_FILE_VALIDATION = f"""
    WITH {CSV_TABLES},
    bad_values AS (
        SELECT drop_id, file_name, record_no, true AS has_bad_value
        FROM (FROM customer_records UNION ALL BY NAME FROM purchase_records)
        WHERE {text("id_client")} IS NOT NULL AND {identifier("id_client")} IS NULL
           OR {text("id_achat")} IS NOT NULL AND {identifier("id_achat")} IS NULL
           OR {text("montant")} IS NOT NULL AND {amount("montant")} IS NULL
           OR {text("id_achat")} IS NOT NULL AND {text("id_client")} IS NULL
    )
    SELECT drop_id, file_name, count(record_no) AS nb_records,
           count(record_no) FILTER (fields IS NULL) AS nb_bad_quoting,
           count(record_no) FILTER (len(fields) > len(h.header)) AS nb_too_long,
           count(record_no) FILTER (len(fields) < len(h.header)) AS nb_too_short,
           count(has_bad_value) AS nb_bad_values,
           coalesce(array_to_string(
               list_filter({_DECLARED_COLUMNS}, lambda name: NOT list_contains(h.header, name)), ','), '') AS missing_columns,
           missing_columns = '' AND nb_bad_quoting = 0 AND nb_too_long = 0 AND nb_bad_values = 0 AS accepted
    FROM headers h
    LEFT JOIN records USING (drop_id, file_name)
    LEFT JOIN bad_values USING (drop_id, file_name, record_no)
    WHERE file_name IN ('clients.csv', 'achats.csv')
    GROUP BY drop_id, file_name, h.header
"""

SILVER_OTHER_FILES = f"""
    WITH {CSV_RECORDS},
    cells AS (
        SELECT *, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
        FROM records WHERE NOT malformed AND file_name NOT IN ('clients.csv', 'achats.csv')
    )
    SELECT drop_id, file_name, record_no, column_no, column_name, {text("fields[column_no]")} AS field_value
    FROM cells QUALIFY count(field_value) OVER (PARTITION BY drop_id, file_name, record_no) > 0
"""


def _format_csv_record(columns: tuple[str, ...]) -> str:
    return " || ',' || ".join(rf"""
        if(regexp_matches({column}::VARCHAR, '[,"\r\n]'),
           '"' || replace({column}::VARCHAR, '"', '""') || '"', coalesce({column}::VARCHAR, ''))
        """ for column in columns)


CSV_EXPORT = f"""
    WITH {CLEAN_CTES}
    SELECT 'clients' AS table_name, {_format_csv_record(CUSTOMER_COLUMNS)} AS record_text FROM customers
    UNION ALL SELECT 'achats', {_format_csv_record(PURCHASE_COLUMNS)} FROM purchases
"""
