"""DuckDB SQL that computes the final state of each streaming job as a single batch query."""

from __future__ import annotations

from tillhouse.queries import kpis_sql
from tillhouse.queries.common_sql import CLEAN_CTES, REVENUE, amount, identifier, total
from tillhouse.queries.files_sql import BRONZE_INGEST

STREAM_CSV_INGEST = f"""
    SELECT drop_id, file_name, count(*) AS nb_records, count(corrupt_record) AS nb_malformed,
           count(DISTINCT {identifier("id_client")}) AS nb_distinct_clients,
           {total(column=amount("montant"))} AS total_montant
    FROM ({BRONZE_INGEST}) GROUP BY 1, 2
"""

STREAM_SILVER_ACHATS = (
    f"WITH {CLEAN_CTES} SELECT * EXCLUDE (delivered_on) FROM purchases"
)

STREAM_SILVER_CLIENTS = (
    f"WITH {CLEAN_CTES} SELECT * EXCLUDE (delivered_on) FROM customers"
)

STREAM_CA_BY_DAY_COUNTRY = (
    f"SELECT * REPLACE (jour::VARCHAR AS jour) FROM ({kpis_sql.CA_BY_DAY_COUNTRY})"
)

STREAM_DISTRIBUTION_GLOBAL = kpis_sql.DISTRIBUTION_GLOBAL

STREAM_CA_CLOSED_DAYS = f"""
    WITH {CLEAN_CTES}
    SELECT date_achat AS jour, count(*) FILTER (NOT late) AS nb_achats, {total("NOT late")} AS chiffre_affaires,
           count(*) FILTER (late) AS nb_late, {total("late")} AS ca_late
    FROM (SELECT *, delivered_on > date_achat + 7 AS late FROM purchases WHERE date_achat IS NOT NULL) GROUP BY 1
"""

STREAM_CA_SLIDING_WEEK = f"""
    WITH {CLEAN_CTES},
    sent_once AS (SELECT DISTINCT * EXCLUDE (seq, delivered_on) FROM purchases WHERE date_achat IS NOT NULL)
    SELECT debut, debut + 6 AS fin, count(*) AS nb_achats, {REVENUE}
    FROM (SELECT date_achat - unnest(range(7))::INT AS debut, montant FROM sent_once) GROUP BY 1
"""

STREAM_PURCHASES_AWAIT_CUSTOMER = f"""
    WITH {CLEAN_CTES}
    SELECT p.seq, id_achat, p.id_client, pays,
           CASE WHEN c.seq IS NULL THEN 'expired'
                WHEN c.delivered_on <= p.delivered_on THEN 'ready' ELSE 'waited' END AS status
    FROM purchases p
    LEFT JOIN usable_customers c ON p.id_client = c.id_client AND c.delivered_on <= p.delivered_on + 7
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY c.seq) = 1
"""
