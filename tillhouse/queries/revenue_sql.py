"""DuckDB SQL equivalents of the revenue analysis queries."""

from __future__ import annotations

from tillhouse.queries import kpis_sql
from tillhouse.queries.common_sql import CLEAN_CTES, REVENUE, double, total


def _quantile(percentile: int) -> str:
    return f"list(montant ORDER BY montant NULLS LAST)[(count(montant) * {percentile} + 99) // 100]"


PURCHASES_WITH_COUNTRY = (
    f"WITH {CLEAN_CTES} SELECT * EXCLUDE (delivered_on) FROM located"
)

CA_CLEANING_IMPACT = f"""
    WITH {CLEAN_CTES},
    pairs AS (
        SELECT date_achat, pays, montant, true AS is_raw FROM purchase_rows JOIN customer_rows USING (id_client)
        UNION ALL SELECT date_achat, pays, montant, false FROM located
    )
    SELECT date_trunc('year', date_achat)::DATE AS annee, pays,
           {total("is_raw")} AS ca_raw, {total("NOT is_raw")} AS ca_clean,
           {total(column="if(is_raw, montant, -montant)")} AS difference
    FROM pairs WHERE date_achat IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2
"""

REVENUE_RECONCILIATION = f"""
    WITH {CLEAN_CTES}
    SELECT coalesce(strftime(date_achat, '%Y-%m'), 'undated') AS mois, count(*) AS nb_achats,
           {total()} AS ca_total, {total("pays IS NOT NULL")} AS ca_with_country,
           {total("email IS NOT NULL AND pays IS NULL")} AS ca_no_country,
           {total("email IS NULL")} AS ca_unknown_buyer
    FROM purchases LEFT JOIN customers USING (id_client) GROUP BY 1
"""

ORPHAN_PURCHASES = f"""
    WITH {CLEAN_CTES}
    SELECT id_client,
           CASE WHEN id_client IS NULL THEN 'no_id'
                WHEN id_client IN (SELECT id_client FROM usable_customers) THEN 'repeated_email'
                WHEN id_client IN (SELECT id_client FROM customer_rows) THEN 'no_email'
                ELSE 'unknown' END AS cause,
           count(*) AS nb_achats, {REVENUE}, max(date_achat) AS dernier_achat
    FROM purchases ANTI JOIN customers USING (id_client) GROUP BY 1, 2
"""

CA_CUBE_COUNTRY_PRODUCT = f"""
    WITH {CLEAN_CTES}
    SELECT annee, pays, produit, count(*) AS nb_achats, count(DISTINCT id_client) AS nb_acheteurs, {REVENUE}
    FROM (SELECT *, date_trunc('year', date_achat)::DATE AS annee FROM located)
    GROUP BY CUBE (annee, pays, produit)
    HAVING count(*) > 0 AND (annee IS NULL) = (grouping(annee) = 1) AND (pays IS NULL) = (grouping(pays) = 1)
       AND (produit IS NULL) = (grouping(produit) = 1)
"""

CA_RUNNING_BY_COUNTRY = f"""
    WITH {CLEAN_CTES},
    daily AS (SELECT date_achat AS jour, pays, sum(montant) AS montant FROM located GROUP BY 1, 2)
    SELECT d.jour, d.pays, {total("e.jour = d.jour", "e.montant")} AS chiffre_affaires,
           {total("e.jour > d.jour - 7", "e.montant")} AS ca_7_jours,
           {total("year(e.jour) = year(d.jour)", "e.montant")} AS ca_cumul_annee
    FROM daily d JOIN daily e ON d.pays = e.pays AND e.jour BETWEEN d.jour - 366 AND d.jour GROUP BY 1, 2
"""

CA_MONTH_YEAR_OVER_YEAR = f"""
    WITH monthly AS ({kpis_sql.CA_BY_MONTH_COUNTRY})
    SELECT m.*, earlier.chiffre_affaires AS ca_annee_precedente,
           m.chiffre_affaires / nullif(ca_annee_precedente, 0) - 1 AS taux_croissance
    FROM monthly m LEFT JOIN monthly earlier ON m.pays = earlier.pays AND m.mois = earlier.mois + INTERVAL 1 YEAR
"""

DISTRIBUTION_BY_COUNTRY = f"""
    WITH {CLEAN_CTES}
    SELECT pays, count(*) AS total_ventes, {total()} AS total_chiffre_affaires,
           {double("min(montant)")} AS min_depense, {double("max(montant)")} AS max_depense,
           avg(montant)::DOUBLE AS panier_moyen, {double(_quantile(50))} AS mediane, {double(_quantile(95))} AS p95
    FROM located WHERE pays IS NOT NULL GROUP BY pays
"""

AMOUNT_OUTLIERS = f"""
    WITH {CLEAN_CTES},
    quartiles AS (SELECT produit, {_quantile(25)} AS q1, {_quantile(75)} AS q3 FROM purchases GROUP BY produit)
    SELECT seq, id_achat, produit, montant, q1, q3 FROM purchases JOIN quartiles USING (produit)
    WHERE montant NOT BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
"""

CA_RESEND_IMPACT = f"""
    WITH {CLEAN_CTES},
    marked AS (SELECT *, seq = max(seq) OVER (PARTITION BY id_achat) AS is_current FROM purchases)
    SELECT date_trunc('month', date_achat)::DATE AS mois, count(*) AS nb_achats, {REVENUE},
           count(*) FILTER (is_current) AS nb_current, {total("is_current")} AS ca_current,
           {total("NOT is_current")} AS difference
    FROM marked WHERE date_achat IS NOT NULL GROUP BY 1
"""

CA_GROWTH_BRIDGE = f"""
    WITH {CLEAN_CTES},
    years AS (SELECT DISTINCT year(date_achat) AS y FROM purchases),
    buyers AS (
        SELECT y, id_client IS NOT NULL AS known, min(year(date_achat)) = y AS is_new,
               bool_or(year(date_achat) = y) AS buys, bool_or(year(date_achat) = y - 1) AS bought,
               coalesce(sum(montant) FILTER (year(date_achat) = y), 0) AS spends,
               coalesce(sum(montant) FILTER (year(date_achat) = y - 1), 0) AS spent
        FROM purchases JOIN years ON year(date_achat) <= y GROUP BY y, id_client
    )
    SELECT make_date(y, 1, 1) AS annee, {total(column="spent")} AS ca_annee_precedente,
           {total("known AND is_new", "spends")} AS ca_new,
           {total("known AND buys AND NOT bought AND NOT is_new", "spends")} AS ca_returned,
           {total("known AND buys AND bought", "spends - spent")} AS ca_retained,
           {total("known AND bought AND NOT buys", "-spent")} AS ca_lost,
           {total("NOT known", "spends - spent")} AS ca_anonymous, {total(column="spends")} AS chiffre_affaires
    FROM buyers GROUP BY y
"""
