"""DuckDB SQL equivalents of the full-refresh queries."""

from __future__ import annotations

from collections.abc import Iterable

from tillhouse.queries import kpis_sql
from tillhouse.queries.common_sql import (
    CLEAN_CTES,
    CSV_TABLES,
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
    build_clean_ctes,
    total,
    union_by_name,
)

_PERIOD_LABELS = {
    "year": "strftime({0}, '%Y')",
    "month": "strftime({0}, '%Y-%m')",
    "week": "{0}::VARCHAR || '/' || ({0} + 6)::VARCHAR",
    "day": "{0}::VARCHAR",
}

# KPI table name -> (SQL query, period label expression).
_KPI_TABLES = {
    "clients_by_year_country": (
        kpis_sql.SIGNUPS_BY_COUNTRY,
        "annee_inscription::VARCHAR",
    ),
    "clients_growth_by_year": (kpis_sql.signup_growth(), "annee_inscription::VARCHAR"),
    "distribution_global": (kpis_sql.SUMMARY, "NULL::VARCHAR"),
} | {
    name: (build_query(unit), _PERIOD_LABELS[unit].format(period_column))
    for unit, column in kpis_sql.PERIOD_COLUMNS.items()
    for name, build_query, period_column in (
        (f"clients_by_{unit}", kpis_sql.signups, "date_inscription"),
        (f"ca_by_{unit}", kpis_sql.revenue, column),
        (f"ca_by_{unit}_country", kpis_sql.revenue_by_country, column),
        (f"ca_growth_by_{unit}", kpis_sql.revenue_growth, column),
    )
}

# Served table name -> primary metric column.
_SERVED_METRICS = {
    "clients_by_year_country": "nb_clients",
    "clients_growth_by_year": "nb_clients",
    "ca_by_year_country": "chiffre_affaires",
    "ca_by_month_country": "chiffre_affaires",
    "ca_by_day_country": "chiffre_affaires",
    "ca_growth_by_year": "chiffre_affaires",
    "distribution_global": "total_chiffre_affaires",
}

_CLEAN_CSV_CTES = (
    f"{CSV_TABLES}, {build_clean_ctes('customer_records', 'purchase_records')}"
)
_LAST_UPDATED = "TIMESTAMP '2026-02-01 06:00:00' AS last_updated"


def _kpi_rows(kpi_names: Iterable[str]) -> str:
    queries = {
        name: f"SELECT {_KPI_TABLES[name][1]} AS periode, * FROM ({_KPI_TABLES[name][0]})"
        for name in kpi_names
    }
    return f"""
        SELECT kpi, periode, pays, nb_clients, chiffre_affaires, taux_croissance,
               total_ventes, total_chiffre_affaires, min_depense, max_depense
        FROM ({union_by_name(queries, "kpi")})
    """


GOLD_BUILD = f"WITH {CLEAN_CTES} {_kpi_rows(_KPI_TABLES)}"

PUBLISH_FULL_REFRESH = f"""
    WITH {CLEAN_CTES}
    SELECT *, {_LAST_UPDATED}, sha256(CASE
        WHEN kpi LIKE 'clients%' THEN json_object('collection', kpi, 'annee_inscription', periode::INT, 'pays', pays)
        WHEN kpi = 'ca_by_year_country' THEN json_object('collection', kpi, 'annee', periode, 'pays', pays)
        WHEN kpi = 'ca_by_month_country' THEN json_object('collection', kpi, 'mois', periode, 'pays', pays)
        WHEN kpi = 'ca_by_day_country' THEN json_object('collection', kpi, 'jour', periode, 'pays', pays)
        WHEN kpi = 'ca_growth_by_year' THEN json_object('collection', kpi, 'annee', periode)
        ELSE json_object('collection', kpi) END) AS doc_id
    FROM ({_kpi_rows(_SERVED_METRICS)})
"""

ELT_END_TO_END = f"WITH {_CLEAN_CSV_CTES} SELECT *, {_LAST_UPDATED} FROM ({_kpi_rows(_SERVED_METRICS)})"

_COLUMNS_BY_TABLE = {
    "clients": CUSTOMER_COLUMNS,
    "achats": PURCHASE_COLUMNS,
    "clients_by_year_country": ("annee_inscription", "pays", "nb_clients"),
    "clients_growth_by_year": (
        "annee_inscription",
        "pays",
        "nb_clients",
        "taux_croissance",
    ),
    "ca_by_year_country": ("annee", "pays", "chiffre_affaires"),
    "ca_by_month_country": ("mois", "pays", "chiffre_affaires"),
    "ca_by_day_country": ("jour", "pays", "chiffre_affaires"),
    "ca_growth_by_year": ("annee", "chiffre_affaires", "taux_croissance"),
    "distribution_global": (
        "total_ventes",
        "total_chiffre_affaires",
        "min_depense",
        "max_depense",
    ),
}

_COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{"gold" if table in _SERVED_METRICS else "silver"}' AS layer, '{table}' AS table_name, '{column}' AS column_name,
           lower(typeof(any_value({column}))).replace('varchar', 'string').replace('integer', 'int') AS data_type,
           count(*) AS row_count, count(*) - count({column}) AS nb_null, count(DISTINCT {column}) AS nb_distinct
    FROM {table}
    """ for table, columns in _COLUMNS_BY_TABLE.items() for column in columns)

LAKE_OPEN_TABLES = f"""
    WITH {CLEAN_CTES}, clients AS MATERIALIZED (FROM customers), achats AS MATERIALIZED (FROM purchases),
    {", ".join(f"{name} AS MATERIALIZED ({_KPI_TABLES[name][0]})" for name in _SERVED_METRICS)}
    {_COLUMN_PROFILES}
"""

_SERVED_TOTALS = {
    name: f"SELECT count(*) AS row_count, {total(column=f'{metric}::DECIMAL(38,2)')} AS total FROM ({_KPI_TABLES[name][0]})"
    for name, metric in _SERVED_METRICS.items()
}

ELT_RESUME_AFTER_STOP = f"""
    WITH {_CLEAN_CSV_CTES}, served AS ({union_by_name(_SERVED_TOTALS, "table_name")})
    SELECT 'gold' AS layer, * FROM served
    UNION ALL SELECT 'serving', * FROM served
    UNION ALL SELECT 'bronze', 'clients', count(*), NULL FROM customer_records
    UNION ALL SELECT 'bronze', 'achats', count(*), NULL FROM purchase_records
    UNION ALL SELECT 'silver', 'clients', count(*), NULL FROM customers
    UNION ALL SELECT 'silver', 'achats', count(*), {total()} FROM purchases
"""
