"""DuckDB SQL that computes the result of each incremental job as a full rebuild."""

from __future__ import annotations

from tillhouse.queries import kpis_sql
from tillhouse.queries.common_sql import CLEAN_CTES, CSV_TABLES, build_clean_ctes
from tillhouse.queries.serving_sql import SERVE_KPI_COLLECTIONS


def _union_stored_and_new(stored_table: str, new_table: str) -> str:
    offset_seq_expr = (
        f"seq::HUGEINT + (SELECT coalesce(max(seq), 0) FROM {stored_table})"
    )
    return f"(FROM {stored_table} UNION ALL BY NAME SELECT * REPLACE ({offset_seq_expr} AS seq) FROM {new_table})"


def _before_december(table: str) -> str:
    return f"(FROM {table} WHERE delivered_on < DATE '2025-12-01')"


def _upsert_action_sql(key_column: str) -> str:
    return f"""
        CASE WHEN min(delivered_on) OVER (PARTITION BY {key_column}) >= DATE '2025-10-01' THEN 'inserted'
             WHEN delivered_on >= DATE '2025-10-01' THEN 'updated' ELSE 'kept' END AS action
    """


_WITH_NEW_FILES = build_clean_ctes(
    _union_stored_and_new("clients_bronze", "customer_records"),
    _union_stored_and_new("achats_bronze", "purchase_records"),
)

ELT_LOAD_NEW_DROPS = f"""
    SELECT fresh.*, stored.chiffre_affaires AS ca_before
    FROM (WITH {CSV_TABLES}, {_WITH_NEW_FILES} {kpis_sql.revenue_by_country("month")}) fresh
    LEFT JOIN ({kpis_sql.CA_BY_MONTH_COUNTRY}) stored USING (mois, pays)
"""

_UNTIL_NOVEMBER = build_clean_ctes(
    _before_december("clients_bronze"), _before_december("achats_bronze")
)

GOLD_INCREMENTAL_REFRESH = f"""
    SELECT fresh.*, stored.chiffre_affaires AS ca_before,
           CASE WHEN ca_before IS NULL THEN 'new'
                WHEN ca_before != fresh.chiffre_affaires THEN 'restated' ELSE 'unchanged' END AS status
    FROM ({kpis_sql.CA_BY_DAY_COUNTRY}) fresh
    LEFT JOIN (WITH {_UNTIL_NOVEMBER} {kpis_sql.revenue_by_country("day")}) stored USING (jour, pays)
"""

SILVER_CLIENTS_MERGE = f"""
    WITH {CLEAN_CTES}
    SELECT * EXCLUDE (seq, delivered_on), delivered_on >= DATE '2025-10-01' AS is_new FROM customers
"""

CLIENTS_UPSERT_LATEST = f"""
    WITH {CLEAN_CTES}
    SELECT * EXCLUDE (seq, delivered_on), {_upsert_action_sql("id_client")}
    FROM usable_customers QUALIFY seq = max(seq) OVER (PARTITION BY id_client)
"""

ACHATS_UPSERT_LATEST = f"""
    WITH {CLEAN_CTES}
    SELECT * EXCLUDE (seq, delivered_on), count(*) OVER (PARTITION BY id_achat) AS nb_deliveries,
           {_upsert_action_sql("id_achat")}
    FROM purchases QUALIFY seq = max(seq) OVER (PARTITION BY id_achat)
"""

PUBLISH_UPSERT = f"""
    WITH stored AS (
        SELECT *, doc_id = min(doc_id) OVER (PARTITION BY periode, pays) AS is_first
        FROM ({SERVE_KPI_COLLECTIONS}) WHERE kpi = 'ca_by_day_country'
    )
    SELECT coalesce(fresh.jour::VARCHAR, periode) AS jour, coalesce(fresh.pays, stored.pays) AS pays,
           doc_id AS old_doc_id,
           CASE WHEN doc_id IS NULL THEN 'inserted' WHEN fresh.pays IS NULL THEN 'deleted' ELSE 'updated' END AS action,
           stored.chiffre_affaires AS ca_before, fresh.chiffre_affaires
    FROM ({kpis_sql.CA_BY_DAY_COUNTRY}) fresh
    FULL JOIN stored ON is_first AND fresh.jour::VARCHAR = periode AND fresh.pays = stored.pays
"""
