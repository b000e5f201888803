"""The customer reports in DuckDB SQL."""

from __future__ import annotations

from tillhouse.queries.common_sql import CLEAN_CTES, REVENUE, double

TOP_CUSTOMERS_BY_COUNTRY = f"""
    WITH {CLEAN_CTES},
    spend AS (
        SELECT date_trunc('year', date_achat)::DATE AS annee, pays, id_client, {REVENUE}, sum(montant) AS exact
        FROM located WHERE date_achat IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2, 3
    )
    SELECT annee, pays,
           row_number() OVER (PARTITION BY annee, pays ORDER BY chiffre_affaires DESC, id_client)::INT AS rang,
           id_client, chiffre_affaires,
           chiffre_affaires / nullif({double("sum(exact) OVER (PARTITION BY annee, pays)")}, 0) AS revenue_share
    FROM spend QUALIFY rang <= 10
"""

SIGNUP_COHORT_RETENTION = f"""
    WITH {CLEAN_CTES},
    members AS (
        SELECT id_client, date_trunc('month', date_inscription)::DATE AS cohorte,
               count(*) OVER (PARTITION BY cohorte) AS nb_clients
        FROM customers WHERE date_inscription IS NOT NULL
    )
    SELECT cohorte, date_diff('month', cohorte, date_trunc('month', date_achat))::INT AS age_mois, nb_clients,
           count(DISTINCT id_client) AS nb_acheteurs, nb_acheteurs / nb_clients AS taux_retention, {REVENUE}
    FROM members JOIN purchases USING (id_client) WHERE date_achat IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMER_RFM_SCORES = f"""
    WITH {CLEAN_CTES},
    activity AS (
        SELECT id_client, (DATE '2026-01-01' - max(date_achat))::INT AS recence, count(*) AS nb_achats, {REVENUE}
        FROM purchases SEMI JOIN customers USING (id_client) WHERE date_achat < DATE '2026-01-01' GROUP BY 1
    )
    SELECT *, (1 + 5 * (rank() OVER (ORDER BY recence DESC) - 1) // count(*) OVER ())::INT AS score_r,
           (1 + 5 * (rank() OVER (ORDER BY nb_achats) - 1) // count(*) OVER ())::INT AS score_f,
           (1 + 5 * (rank() OVER (ORDER BY chiffre_affaires) - 1) // count(*) OVER ())::INT AS score_m
    FROM activity
"""

CLIENTS_COUNTRY_HISTORY = f"""
    WITH {CLEAN_CTES},
    moves AS (
        SELECT * FROM usable_customers WHERE pays IS NOT NULL
        QUALIFY pays IS DISTINCT FROM lag(pays) OVER (PARTITION BY id_client ORDER BY seq)
    )
    SELECT id_client, (row_number() OVER in_order)::INT AS version_no, pays, delivered_on AS valid_from,
           lead(delivered_on) OVER in_order AS valid_to
    FROM moves WINDOW in_order AS (PARTITION BY id_client ORDER BY seq)
"""

CA_BY_COUNTRY_AT_PURCHASE = f"""
    WITH {CLEAN_CTES},
    credited AS (
        SELECT date_achat, montant,
               coalesce(arg_max(pays, c.seq) FILTER (c.delivered_on <= date_achat), arg_min(pays, c.seq)) AS pays
        FROM purchases p JOIN usable_customers c USING (id_client)
        WHERE date_achat IS NOT NULL AND c.pays IS NOT NULL GROUP BY p.seq, date_achat, montant
    )
    SELECT date_trunc('month', date_achat)::DATE AS mois, pays, count(*) AS nb_achats, {REVENUE}
    FROM credited GROUP BY 1, 2
"""

_IDENTITY_GROUP_CTES = f"""
    RECURSIVE {CLEAN_CTES},
    emails AS (
        SELECT id_client,
               translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
        FROM customer_rows WHERE id_client IS NOT NULL
    ),
    stars AS (SELECT id_client AS a, min(id_client) OVER (PARTITION BY address) AS b FROM emails WHERE address != ''),
    links AS (SELECT DISTINCT unnest([a, b]) AS source, unnest([b, a]) AS target FROM stars),
    reached (id_client, origin) AS (
        SELECT id_client, id_client FROM emails
        UNION
        SELECT target, origin FROM reached JOIN links ON id_client = source WHERE origin < target
    ),
    grouped AS (SELECT id_client, min(origin) AS id_groupe FROM reached GROUP BY 1)
"""

CUSTOMER_IDENTITY_GROUPS = f"WITH {_IDENTITY_GROUP_CTES} SELECT *, count(*) OVER (PARTITION BY id_groupe) AS nb_ids FROM grouped"

CA_BY_IDENTITY_COUNTRY = f"""
    WITH {_IDENTITY_GROUP_CTES},
    countries AS (
        SELECT id_groupe, arg_min(pays, seq) AS pays
        FROM grouped JOIN customer_rows USING (id_client) WHERE pays IS NOT NULL GROUP BY 1
    )
    SELECT date_trunc('year', date_achat)::DATE AS annee, pays, count(DISTINCT id_groupe) AS nb_acheteurs, {REVENUE}
    FROM purchases JOIN grouped USING (id_client) JOIN countries USING (id_groupe)
    WHERE date_achat IS NOT NULL GROUP BY 1, 2
"""
