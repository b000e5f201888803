"""DuckDB SQL equivalents of the serving-layer queries."""

from __future__ import annotations

from tillhouse.queries import kpis_sql, refresh_sql
from tillhouse.queries.common_sql import CLEAN_CTES, REVENUE

# KPI collection name -> (period field, remaining fields).
_COLLECTIONS = {
    "clients_by_year_country": ("annee_inscription", ["pays", "nb_clients"]),
    "clients_growth_by_year": (
        "annee_inscription",
        ["pays", "nb_clients", "taux_croissance"],
    ),
    "ca_by_year_country": ("annee", ["pays", "chiffre_affaires"]),
    "ca_by_month_country": ("mois", ["pays", "chiffre_affaires"]),
    "ca_by_day_country": ("jour", ["pays", "chiffre_affaires"]),
    "ca_growth_by_year": ("annee", ["chiffre_affaires", "taux_croissance"]),
    "distribution_global": (
        None,
        ["total_ventes", "total_chiffre_affaires", "min_depense", "max_depense"],
    ),
}
_KPI_NAMES = str(tuple(_COLLECTIONS))


def _json_string(name: str) -> str:
    return f"CASE WHEN json_type(document, '$.{name}') = 'VARCHAR' THEN document ->> '$.{name}' END"


def _json_integer(name: str) -> str:
    is_integer = f"json_type(document, '$.{name}') IN ('BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {is_integer} THEN try_cast(document ->> '$.{name}' AS BIGINT) END"
    )


def _json_number(name: str) -> str:
    is_number = f"json_type(document, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(document ->> '$.{name}' AS DOUBLE) END"


_LAST_UPDATED = rf"""
    CASE WHEN regexp_full_match({_json_string("last_updated")}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
         THEN try_cast({_json_string("last_updated")} AS TIMESTAMP) END
"""

_FIELD_PARSERS = {
    "pays": _json_string,
    "nb_clients": _json_integer,
    "chiffre_affaires": _json_number,
    "taux_croissance": _json_number,
    "total_ventes": _json_integer,
    "total_chiffre_affaires": _json_number,
    "min_depense": _json_number,
    "max_depense": _json_number,
}


def _kpi_fields(collection_column: str) -> str:
    """Build a select list parsing all KPI fields from ``document``; fields not in the row's collection are null."""
    period_cases = " ".join(
        f"WHEN '{name}' THEN ({(_json_integer if period == 'annee_inscription' else _json_string)(period)})::VARCHAR"
        for name, (period, _) in _COLLECTIONS.items()
        if period
    )
    select_exprs = [f"CASE {collection_column} {period_cases} END AS periode"]
    for field, parser in _FIELD_PARSERS.items():
        collections = [
            name for name, (_, fields) in _COLLECTIONS.items() if field in fields
        ]
        select_exprs.append(
            f"CASE WHEN list_contains({collections}, {collection_column}) THEN {parser(field)} END AS {field}"
        )
    return ", ".join([*select_exprs, f"{_LAST_UPDATED} AS last_updated"])


_DOCUMENTS = "documents AS (SELECT *, if(json_valid(body), body, NULL) AS document FROM served_documents)"

_REQUESTS = """
    requests AS (
        SELECT *, json_extract(if(status_code = 200 AND json_valid(body), body, NULL), '$[*]') AS elements
        FROM (SELECT DISTINCT * FROM api_responses)
    ),
    fetched AS (
        SELECT request_id, requested_at, route, generate_subscripts(elements, 1)::INT AS doc_no,
               unnest(elements) AS document
        FROM requests
    )
"""

SERVE_KPI_COLLECTIONS = f"""
    WITH {_DOCUMENTS} SELECT doc_id, kpi, {_kpi_fields("kpi")} FROM documents WHERE kpi IN {_KPI_NAMES}
"""

SERVE_CA_FOR_COUNTRY = f"""
    SELECT * REPLACE (strftime(annee, '%Y') AS annee) FROM ({kpis_sql.CA_BY_YEAR_COUNTRY}) WHERE pays = 'Portugal'
"""

CUSTOMER_DOCUMENTS = f"""
    WITH {CLEAN_CTES}
    SELECT id_client, email, pays, count(id_achat) AS nb_achats, {REVENUE},
           min(date_achat) AS premier_achat, max(date_achat) AS dernier_achat,
           coalesce(list(id_achat ORDER BY date_achat DESC, p.seq DESC) FILTER (date_achat IS NOT NULL), [])[:5]
               AS derniers_achats
    FROM customers LEFT JOIN purchases p USING (id_client) GROUP BY 1, 2, 3
"""

TABLE_METADATA = f"""
    SELECT table_name, count(doc_id) AS nb_documents, min(periode) AS first_period, max(periode) AS last_period,
           max(last_updated) AS last_updated, count(DISTINCT last_updated) AS nb_stamps
    FROM (SELECT unnest({list(_COLLECTIONS)}) AS table_name)
    LEFT JOIN ({SERVE_KPI_COLLECTIONS}) ON kpi = table_name
    GROUP BY table_name
"""

METADATA_LOOKUP = f"""
    WITH {_DOCUMENTS},
    asked AS (
        SELECT route[10:] AS table_name, count(DISTINCT request_id) AS nb_requests
        FROM api_responses WHERE starts_with(route, 'metadata/') GROUP BY 1
    ),
    described AS (
        SELECT {_json_string("table")} AS table_name, doc_id, {_json_string("libelle")} AS libelle, {_LAST_UPDATED} AS last_updated
        FROM documents WHERE kpi = 'metadata' QUALIFY doc_id = min(doc_id) OVER (PARTITION BY table_name)
    )
    SELECT * FROM asked LEFT JOIN described USING (table_name)
"""

DASHBOARD_TABLES = f"""
    WITH {_REQUESTS}
    SELECT request_id, doc_no, route, doc_id, periode, pays, nb_clients, chiffre_affaires, last_updated
    FROM (SELECT *, {_json_string("_id")} AS doc_id, {_kpi_fields("route")} FROM fetched)
    WHERE route IN ('clients_by_year_country', 'ca_by_year_country', 'ca_by_month_country', 'ca_by_day_country')
"""

DASHBOARD_CA_BY_GRAIN = f"""
    WITH {CLEAN_CTES},
    labelled AS (
        SELECT unnest(['Année', 'Mois', 'Jour']) AS grain,
               unnest([strftime(date_achat, '%Y'), strftime(date_achat, '%Y-%m'), date_achat::VARCHAR]) AS periode,
               pays, montant
        FROM located WHERE date_achat IS NOT NULL AND pays IS NOT NULL
    )
    SELECT *, row_number() OVER (PARTITION BY grain, periode ORDER BY chiffre_affaires DESC, pays)::INT AS rang
    FROM (SELECT grain, periode, pays, {REVENUE} FROM labelled GROUP BY 1, 2, 3)
"""

DASHBOARD_SUMMARY_TILES = f"""
    WITH {_REQUESTS}
    SELECT request_id, coalesce(len(elements) > 0, false) AS available,
           format('{{:,}}', {_json_integer("total_ventes")}) AS ventes,
           format('€{{:,.2f}}', {_json_number("total_chiffre_affaires")}) AS chiffre_affaires,
           format('€{{:.2f}}', {_json_number("min_depense")}) AS panier_minimum,
           format('€{{:.2f}}', {_json_number("max_depense")}) AS panier_maximum
    FROM (SELECT *, elements[1] AS document FROM requests WHERE route = 'distribution_global')
"""

REFRESH_LAG = """
    SELECT attempt_id, kpi, (epoch_us(last_updated) - epoch_us(built_at)) // 1000 AS publish_lag_ms,
           min(requested_at) AS first_read_at,
           (epoch_us(first_read_at) - epoch_us(built_at)) // 1000 AS read_lag_ms
    FROM refresh_log
    LEFT JOIN (FROM api_responses WHERE status_code = 200) ON route = kpi AND requested_at >= last_updated
    GROUP BY attempt_id, kpi, built_at, last_updated
"""

SERVED_STALENESS = f"""
    WITH {_REQUESTS},
    answers AS (
        SELECT request_id, route, requested_at, max({_LAST_UPDATED}) AS served_stamp
        FROM fetched WHERE route IN {_KPI_NAMES} GROUP BY 1, 2, 3 HAVING served_stamp IS NOT NULL
    )
    SELECT request_id, route, served_stamp, (epoch_us(requested_at) - epoch_us(served_stamp)) // 1000 AS age_ms,
           max(built_at) AS latest_build, coalesce(latest_build > served_stamp, false) AS behind
    FROM answers LEFT JOIN refresh_log ON route = kpi AND built_at <= requested_at
    GROUP BY request_id, route, requested_at, served_stamp
"""

API_RESPONSE_TIMES = """
    WITH timed AS (
        SELECT requested_at::DATE AS jour, split_part(route, '/', 1) AS endpoint, count(*) AS nb_requests,
               count(*) FILTER (status_code IS DISTINCT FROM 200) AS nb_failed,
               list(api_ms ORDER BY api_ms) FILTER (status_code = 200 AND api_ms IS NOT NULL) AS times,
               avg(total_ms) FILTER (status_code = 200) AS total_mean_ms
        FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses) GROUP BY 1, 2
    )
    SELECT jour, endpoint, nb_requests, nb_failed, times[(len(times) * 50 + 99) // 100] AS api_p50_ms,
           times[(len(times) * 95 + 99) // 100] AS api_p95_ms, total_mean_ms
    FROM timed
"""

_METRICS = """
    [nb_clients, chiffre_affaires, taux_croissance, total_ventes, total_chiffre_affaires, min_depense, max_depense]
"""

SERVED_DRIFT = f"""
    WITH built AS (
        SELECT kpi, periode, pays, {_METRICS} AS figures FROM ({refresh_sql.PUBLISH_FULL_REFRESH})
    ),
    served AS (
        SELECT kpi, periode, pays, any_value({_METRICS}) AS figures, count(*) AS n, max(last_updated) AS last_updated
        FROM ({SERVE_KPI_COLLECTIONS}) GROUP BY 1, 2, 3
    )
    SELECT coalesce(b.kpi, s.kpi) AS kpi, coalesce(b.periode, s.periode) AS periode, coalesce(b.pays, s.pays) AS pays,
           CASE WHEN s.kpi IS NULL THEN 'unpublished' WHEN b.kpi IS NULL THEN 'obsolete' WHEN n > 1 THEN 'repeated'
                WHEN b.figures IS DISTINCT FROM s.figures THEN 'different' END AS problem,
           coalesce(n, 0) AS nb_documents, last_updated
    FROM built b FULL JOIN served s
      ON b.kpi = s.kpi AND b.periode IS NOT DISTINCT FROM s.periode AND b.pays IS NOT DISTINCT FROM s.pays
    WHERE problem IS NOT NULL
"""
