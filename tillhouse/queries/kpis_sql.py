"""DuckDB SQL equivalents of the KPI queries."""

from __future__ import annotations

from tillhouse.queries.common_sql import CLEAN_CTES, REVENUE, double, total

PERIOD_COLUMNS = {"year": "annee", "month": "mois", "week": "semaine", "day": "jour"}

SIGNUPS_BY_COUNTRY = """
    SELECT year(date_inscription)::INT AS annee_inscription, pays, count(DISTINCT id_client) AS nb_clients
    FROM customers WHERE date_inscription IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

SUMMARY = f"""
    SELECT count(*) AS total_ventes, {total()} AS total_chiffre_affaires,
           {double("min(montant)")} AS min_depense, {double("max(montant)")} AS max_depense
    FROM purchases
"""


def signups(unit: str) -> str:
    return f"""
        SELECT date_trunc('{unit}', date_inscription)::DATE AS date_inscription, count(*) AS nb_clients
        FROM customers WHERE date_inscription IS NOT NULL GROUP BY 1 ORDER BY 1
    """


def signup_growth(window_spec: str = "ORDER BY annee_inscription, pays") -> str:
    return f"""
        SELECT *, nb_clients / lag(nb_clients) OVER ({window_spec}) - 1 AS taux_croissance
        FROM ({SIGNUPS_BY_COUNTRY}) ORDER BY 1, 2
    """


def revenue(unit: str) -> str:
    return f"""
        SELECT date_trunc('{unit}', date_achat)::DATE AS {PERIOD_COLUMNS[unit]}, {REVENUE}
        FROM purchases WHERE date_achat IS NOT NULL GROUP BY 1 ORDER BY 1
    """


def revenue_by_country(unit: str) -> str:
    return f"""
        SELECT date_trunc('{unit}', date_achat)::DATE AS {PERIOD_COLUMNS[unit]}, pays, {REVENUE}
        FROM located WHERE date_achat IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
    """


def revenue_growth(unit: str) -> str:
    previous_revenue = f"lag(chiffre_affaires) OVER (ORDER BY {PERIOD_COLUMNS[unit]})"
    return f"""
        SELECT *, chiffre_affaires / nullif({previous_revenue}, 0) - 1 AS taux_croissance
        FROM ({revenue(unit)}) ORDER BY 1
    """


CLIENTS_BY_YEAR_COUNTRY = f"WITH {CLEAN_CTES} {SIGNUPS_BY_COUNTRY}"
CLIENTS_BY_YEAR = f"WITH {CLEAN_CTES} {signups('year')}"
CLIENTS_BY_MONTH = f"WITH {CLEAN_CTES} {signups('month')}"
CLIENTS_BY_WEEK = f"WITH {CLEAN_CTES} {signups('week')}"
CLIENTS_BY_DAY = f"WITH {CLEAN_CTES} {signups('day')}"
CLIENTS_GROWTH_BY_YEAR = f"WITH {CLEAN_CTES} {signup_growth()}"
CLIENTS_GROWTH_BY_YEAR_PER_COUNTRY = (
    f"WITH {CLEAN_CTES} {signup_growth('PARTITION BY pays ORDER BY annee_inscription')}"
)
CA_BY_YEAR = f"WITH {CLEAN_CTES} {revenue('year')}"
CA_BY_MONTH = f"WITH {CLEAN_CTES} {revenue('month')}"
CA_BY_WEEK = f"WITH {CLEAN_CTES} {revenue('week')}"
CA_BY_DAY = f"WITH {CLEAN_CTES} {revenue('day')}"
CA_BY_YEAR_COUNTRY = f"WITH {CLEAN_CTES} {revenue_by_country('year')}"
CA_BY_MONTH_COUNTRY = f"WITH {CLEAN_CTES} {revenue_by_country('month')}"
CA_BY_WEEK_COUNTRY = f"WITH {CLEAN_CTES} {revenue_by_country('week')}"
CA_BY_DAY_COUNTRY = f"WITH {CLEAN_CTES} {revenue_by_country('day')}"
CA_GROWTH_BY_YEAR = f"WITH {CLEAN_CTES} {revenue_growth('year')}"
CA_GROWTH_BY_MONTH = f"WITH {CLEAN_CTES} {revenue_growth('month')}"
CA_GROWTH_BY_WEEK = f"WITH {CLEAN_CTES} {revenue_growth('week')}"
CA_GROWTH_BY_DAY = f"WITH {CLEAN_CTES} {revenue_growth('day')}"
DISTRIBUTION_GLOBAL = f"WITH {CLEAN_CTES} {SUMMARY}"
