"""Shared CTEs and expressions for the DuckDB reference queries.

The SQL runs over the data folder's tables, registered as views under their names. It favours clarity
over scalability and shares no code with the Spark jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

_NULL_TOKENS = """(
    '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
)"""

CUSTOMER_COLUMNS = ("id_client", "nom", "email", "date_inscription", "pays")
PURCHASE_COLUMNS = ("id_achat", "id_client", "date_achat", "montant", "produit")


def text(column: str) -> str:
    """Return SQL for the raw value, with missing-value tokens converted to null."""
    return f"CASE WHEN {column} NOT IN {_NULL_TOKENS} THEN {column} END"


def identifier(column: str) -> str:
    """Return SQL that parses the raw value as an id, or null if invalid."""
    return rf"try_cast(regexp_extract({column}, '^ *([+-]?\d{{1,18}})(\.0*)? *$', 1) AS BIGINT)"


def amount(column: str) -> str:
    """Return SQL that parses an amount rounded to cents, or null. Rounding depends only on the third decimal."""
    digits = rf"regexp_extract({column}, '^ *([+-]?\d{{1,12}}(\.\d{{0,3}})?)', 1)"
    is_parseable = rf"regexp_full_match({column}, ' *[+-]?\d{{1,12}}(\.\d*)? *')"
    return f"CASE WHEN {is_parseable} THEN round(try_cast({digits} AS DECIMAL(18,3)), 2)::DECIMAL(18,2) END"


def day(column: str) -> str:
    """Return SQL that parses the raw value as a date, or null if invalid."""
    pattern = r"^ *(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))? *$"
    year, month, day_of_month, hour, minute, second = (
        f"coalesce(try_cast(regexp_extract({column}, '{pattern}', {group}) AS INT), 0)"
        for group in range(1, 7)
    )
    return f"""
        CASE WHEN {year} BETWEEN 1678 AND 2261 AND {hour} < 24 AND {minute} < 60 AND {second} < 60
             THEN try_cast(concat_ws('-', {year}, {month}, {day_of_month}) AS DATE) END
    """


def double(decimal_expr: str) -> str:
    """Return SQL that casts a decimal to the nearest double."""
    return f"({decimal_expr})::VARCHAR::DOUBLE"


def total(condition: str = "true", column: str = "montant") -> str:
    """Return SQL that sums the amounts matching a condition, defaulting to 0."""
    return double(f"coalesce(sum({column}) FILTER ({condition}), 0)")


REVENUE = f"{total()} AS chiffre_affaires"


def build_clean_ctes(
    customers: str = "clients_bronze", purchases: str = "achats_bronze"
) -> str:
    """Build the ``customer_rows``, ``customers``, ``purchase_rows``, ``purchases`` and ``located`` CTEs."""
    return f"""
    customer_rows AS (
        SELECT seq, delivered_on, {identifier("id_client")} AS id_client, {text("nom")} AS nom,
               {text("email")} AS email, {day("date_inscription")} AS date_inscription,
               {text("pays")} AS pays
        FROM {customers}
    ),
    usable_customers AS (SELECT * FROM customer_rows WHERE id_client IS NOT NULL AND email IS NOT NULL),
    first_per_id AS (SELECT * FROM usable_customers QUALIFY seq = min(seq) OVER (PARTITION BY id_client)),
    customers AS (SELECT * FROM first_per_id QUALIFY seq = min(seq) OVER (PARTITION BY email)),
    purchase_rows AS (
        SELECT seq, delivered_on, {identifier("id_achat")} AS id_achat,
               {identifier("id_client")} AS id_client, {day("date_achat")} AS date_achat,
               {amount("montant")} AS montant, {text("produit")} AS produit
        FROM {purchases}
    ),
    purchases AS (SELECT * FROM purchase_rows WHERE id_achat IS NOT NULL),
    located AS (SELECT p.*, c.pays FROM purchases p LEFT JOIN customers c USING (id_client))
    """


CLEAN_CTES = build_clean_ctes()

_QUOTED = '"(?:[^"]|"")*"'
_FIELD = f'(?:{_QUOTED}|[^",][^,]*|)'

# Defines the CTEs headers (one row per file) and records (each record's fields joined to its file's header).
CSV_RECORDS = f"""
    numbered AS (
        SELECT *, row_number() OVER (PARTITION BY drop_id, file_name ORDER BY line_id) - 1 AS record_no,
               if(record_no = 0 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS line
        FROM source_lines WHERE trim(line_text, ' ') != ''
    ),
    split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_FIELD}(?:,{_FIELD})*') THEN list_transform(
                   regexp_extract_all(line || ',', '({_FIELD}),', 1),
                   lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
        FROM numbered
    ),
    headers AS (
        SELECT drop_id, file_name, coalesce(fields, []) AS header
        FROM (SELECT DISTINCT drop_id, file_name FROM source_lines)
        LEFT JOIN (FROM split_lines WHERE record_no = 0) USING (drop_id, file_name)
    ),
    records AS (
        SELECT *, fields IS NULL OR len(fields) > len(header) AS malformed
        FROM split_lines JOIN headers USING (drop_id, file_name) WHERE record_no > 0
    )
"""


def _file_rows(file_name: str, columns: tuple[str, ...]) -> str:
    select_list = ", ".join(
        f"if(malformed, NULL, nullif(fields[list_position(header, '{name}')], '')) AS {name}"
        for name in columns
    )
    return f"""
        SELECT row_number() OVER (ORDER BY drop_id, record_no) AS seq, NULL::DATE AS delivered_on,
               drop_id, file_name, record_no, {select_list}, if(malformed, line_text, NULL) AS corrupt_record
        FROM records WHERE file_name = '{file_name}'
    """


# Extends CSV_RECORDS with customer_records and purchase_records, matching the bronze table schemas.
CSV_TABLES = f"""
    {CSV_RECORDS},
    customer_records AS ({_file_rows("clients.csv", CUSTOMER_COLUMNS)}),
    purchase_records AS ({_file_rows("achats.csv", PURCHASE_COLUMNS)})
"""


def union_by_name(queries: Mapping[str, str], label_column: str) -> str:
    """Return SQL that unions queries by column name, with each query's key in ``label_column``."""
    return " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS {label_column}, * FROM ({sql})"
        for name, sql in queries.items()
    )
