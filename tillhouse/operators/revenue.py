"""Supplementary revenue reports, and checks on the data excluded from the published KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import to_euros, growth_rate, sum_revenue
from tillhouse.functions.periods import Grain
from tillhouse.functions.values import ValueType, has_valid_value
from tillhouse.operators import cleaning, totals
from tillhouse.operators.frames import prevent_filter_pushdown, union_tables
from tillhouse.operators.joins import lookup
from tillhouse.operators.quantiles import with_cumulative_counts, quantile
from tillhouse.runtime import bounded_tasks, materialize
from tillhouse.specs import CUSTOMERS, PURCHASES


def running_revenue_by_country(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily revenue per country, with rolling seven-calendar-day and year-to-date totals."""
    day_number = F.unix_date("date_achat")
    seven_day_window = (
        Window.partitionBy("pays").orderBy(day_number).rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("pays", F.year("date_achat")).orderBy(day_number)
    return totals.country_sales(purchases, customers).select(
        F.col("date_achat").alias("jour"),
        "pays",
        to_euros(F.col("montant")).alias("chiffre_affaires"),
        to_euros(F.sum("montant").over(seven_day_window)).alias("ca_7_jours"),
        to_euros(F.sum("montant").over(ytd_window)).alias("ca_cumul_annee"),
    )


def year_over_year(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare each country's monthly revenue with the same month of the prior year, if it had purchases."""
    monthly = totals.country_sales(purchases, customers, Grain.MONTH).select(
        F.col("date_achat").alias("mois"),
        "pays",
        to_euros(F.col("montant")).alias("chiffre_affaires"),
    )
    yoy_window = (
        Window.partitionBy("pays")
        .orderBy(F.expr("year(mois) * 12 + month(mois)"))
        .rangeBetween(-12, -12)
    )
    return monthly.withColumn(
        "ca_annee_precedente", F.max("chiffre_affaires").over(yoy_window)
    ).withColumn(
        "taux_croissance", growth_rate("chiffre_affaires", "ca_annee_precedente")
    )


def cube(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate purchases, exact distinct buyers and revenue for all grouping sets of year, country and product.

    Null always means "all": a purchase counts in a grouping set only if those dimensions are non-null.
    Each buyer has one country, so distinct buyer counts are additive across countries. Only the four
    grouping sets of year and product are therefore computed per buyer, and country is rolled up on the
    small result. Unlike ``DataFrame.cube``, exploding preserves the join's partitioning by buyer.

    Per-buyer cells outnumber purchases, so the cube is materialized eagerly with bounded task sizes.
    """

    def explode_with_rollup(name: str) -> Column:
        return F.expr(
            f"explode(if({name} IS NULL, array({name}), array({name}, NULL)))"
        )

    dimensions = ["annee", "pays", "produit"]
    sum_exprs = [
        F.expr("sum(nb_achats) AS nb_achats"),
        F.expr("sum(montant) AS montant"),
    ]
    sales_cube = (
        totals.aggregate_sales_by_buyer(purchases, Grain.YEAR, "produit")
        .join(customers.select("id_client", "pays"), "id_client", "left")
        .withColumn("annee", explode_with_rollup("date_achat"))
        .withColumn("produit", explode_with_rollup("produit"))
        .groupBy("id_client", *dimensions)
        .agg(*sum_exprs)
        .groupBy(*dimensions)
        .agg(*sum_exprs, F.expr("count(id_client) AS nb_acheteurs"))
        .withColumn("pays", explode_with_rollup("pays"))
        .groupBy(*dimensions)
        .agg(
            F.expr("sum(nb_achats) AS nb_achats"),
            F.expr("sum(nb_acheteurs) AS nb_acheteurs"),
            sum_revenue().alias("chiffre_affaires"),
        )
    )
    with bounded_tasks(purchases, customers):
        return materialize(sales_cube)


def reconciliation(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Split monthly and undated revenue by buyer status: with a country, without a country, or unknown."""
    country_flags = customers.selectExpr("id_client", "pays IS NOT NULL AS has_country")
    return (
        totals.join_sales_to_buyers(purchases, country_flags, Grain.MONTH, "left")
        .groupBy(
            F.coalesce(Grain.MONTH.label("date_achat"), F.lit("undated")).alias("mois")
        )
        .agg(
            F.expr("sum(nb_achats) AS nb_achats"),
            sum_revenue().alias("ca_total"),
            sum_revenue(F.expr("if(has_country, montant, NULL)")).alias(
                "ca_with_country"
            ),
            sum_revenue(F.expr("if(NOT has_country, montant, NULL)")).alias(
                "ca_no_country"
            ),
            sum_revenue(F.expr("if(has_country IS NULL, montant, NULL)")).alias(
                "ca_unknown_buyer"
            ),
        )
    )


def find_orphan_buyers(purchases: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Return buyers with no matching cleaned customer, along with the cause and the affected revenue."""
    buyer_totals = purchases.groupBy("id_client").agg(
        F.expr("count(*) AS nb_achats"),
        sum_revenue().alias("chiffre_affaires"),
        F.expr("max(date_achat) AS dernier_achat"),
    )
    email_flags = (
        cleaning.typed(raw_customers, CUSTOMERS)
        .groupBy("id_client")
        .agg(F.expr("bool_or(email IS NOT NULL) AS has_email"))
    )
    cause_expr = """
        CASE WHEN id_client IS NULL THEN 'no_id'
             WHEN has_email THEN 'repeated_email'
             WHEN NOT has_email THEN 'no_email'
             ELSE 'unknown' END AS cause
    """
    return (
        buyer_totals.join(
            cleaning.clean(raw_customers, CUSTOMERS), "id_client", "left_anti"
        )
        .join(email_flags, "id_client", "left")
        .selectExpr(
            "id_client", cause_expr, "nb_achats", "chiffre_affaires", "dernier_achat"
        )
    )


def cleaning_impact(raw_purchases: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Compare yearly revenue by country before and after cleaning.

    Joining the raw rows would repeat a purchase for every duplicate of its buyer. To avoid that fan-out,
    each buyer's yearly total is multiplied by their row count in each country.
    """
    buyer_totals = (
        prevent_filter_pushdown(
            cleaning.typed(raw_purchases, PURCHASES), "id_client", "date_achat"
        )
        .filter("date_achat IS NOT NULL")
        .groupBy("id_client", Grain.YEAR.start("date_achat").alias("annee"))
        .agg(
            F.expr("sum(montant) AS raw"),
            F.expr("sum(montant) FILTER (WHERE id_achat IS NOT NULL) AS clean"),
        )
    )
    customers_with_id = raw_customers.filter(has_valid_value("id_client", ValueType.ID))
    row_counts = union_tables(
        [
            cleaning.typed(customers_with_id, CUSTOMERS).selectExpr(
                "id_client", "pays", "1 AS raw_rows"
            ),
            cleaning.clean(customers_with_id, CUSTOMERS).selectExpr(
                "id_client", "pays", "1 AS clean_rows"
            ),
        ]
    )
    return (
        buyer_totals.join(
            totals.merge_totals(
                row_counts.filter("pays IS NOT NULL"), ["id_client", "pays"]
            ),
            "id_client",
        )
        .groupBy("annee", "pays")
        .agg(
            F.expr("coalesce(sum(raw * raw_rows), 0) AS raw"),
            F.expr("coalesce(sum(clean * clean_rows), 0) AS clean"),
        )
        .selectExpr(
            "annee",
            "pays",
            "double(raw) AS ca_raw",
            "double(clean) AS ca_clean",
            "double(raw - clean) AS difference",
        )
    )


def distribution_by_country(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Return sales statistics per country, including the mean and the exact median and 95th percentile."""
    purchases_with_country = totals.with_country(purchases, customers).filter(
        "pays IS NOT NULL"
    )
    histogram = purchases_with_country.groupBy("pays", "montant").count()
    return (
        with_cumulative_counts(histogram, ["pays"], "montant")
        .groupBy("pays")
        .agg(
            F.expr("sum(count) AS total_ventes"),
            sum_revenue(F.expr("montant * count")).alias("total_chiffre_affaires"),
            F.expr("double(min(montant)) AS min_depense"),
            F.expr("double(max(montant)) AS max_depense"),
            F.expr(
                "try_divide(double(sum(montant * count)), max(nb_values)) AS panier_moyen"
            ),
            quantile("montant", 50).cast("double").alias("mediane"),
            quantile("montant", 95).cast("double").alias("p95"),
        )
    )


def outliers(purchases: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return purchases more than ``iqr_multiplier`` interquartile ranges outside their product's quartiles."""
    valid_purchases = prevent_filter_pushdown(purchases, "montant", "produit").dropna(
        subset=["montant", "produit"]
    )
    quartiles = (
        with_cumulative_counts(
            valid_purchases.groupBy("produit", "montant").count(),
            ["produit"],
            "montant",
        )
        .groupBy("produit")
        .agg(quantile("montant", 25).alias("q1"), quantile("montant", 75).alias("q3"))
    )
    return (
        lookup(
            valid_purchases,
            materialize(quartiles),
            ["produit"],
            spread_by="seq",
            how="inner",
        )
        .filter(
            f"montant < q1 - {iqr_multiplier} * (q3 - q1) OR montant > q3 + {iqr_multiplier} * (q3 - q1)"
        )
        .select("seq", "id_achat", "produit", "montant", "q1", "q3")
    )


def resend_impact(purchases: DataFrame) -> DataFrame:
    """Compare monthly purchase counts and revenue as published (duplicates included) and after deduplication.

    Deduplication keeps the row with the highest ``seq``, so a correction can also move a purchase to
    another month or set its date to null.
    """
    latest = purchases.groupBy("id_achat").agg(
        F.expr("max_by(date_achat, seq) AS date_achat"),
        F.expr("max_by(montant, seq) AS montant"),
    )
    daily_totals = union_tables(
        [
            totals.aggregate_sales(purchases, "date_achat"),
            totals.aggregate_sales(latest, "date_achat").selectExpr(
                "date_achat", "nb_achats AS nb_current", "montant AS once"
            ),
        ]
    )
    return (
        prevent_filter_pushdown(daily_totals, "date_achat")
        .filter("date_achat IS NOT NULL")
        .groupBy(Grain.MONTH.start("date_achat").alias("mois"))
        .agg(
            F.expr("sum(nb_achats) AS nb_achats"),
            sum_revenue().alias("chiffre_affaires"),
            F.expr("coalesce(sum(nb_current), 0) AS nb_current"),
            sum_revenue("once").alias("ca_current"),
            sum_revenue(F.expr("coalesce(montant, -once)")).alias("difference"),
        )
    )


def growth_bridge(purchases: DataFrame) -> DataFrame:
    """Break down each year's revenue change from the previous calendar year by buyer segment.

    Buyers are ``new``, ``returned`` after a year or more without a purchase, ``retained`` from the previous
    year, or ``lost`` since then. Purchases without a buyer ID are ``anonymous``. The five components and
    the previous year's revenue sum to the current year's revenue.
    """
    # Each buyer-year contributes twice: as that year's revenue and as the next year's baseline.
    contributions = F.expr("""
        inline(array(
          struct(date_achat AS annee, false AS is_before,
                 CASE WHEN earlier IS NULL THEN 'new'
                      WHEN year(earlier) = year(date_achat) - 1 THEN 'retained' ELSE 'returned' END AS kind),
          struct(add_months(date_achat, 12) AS annee, true AS is_before,
                 if(year(later) = year(date_achat) + 1, 'retained', 'lost') AS kind)))
        """)
    segment_deltas = [
        sum_revenue(
            F.expr(f"if(kind = '{segment}', if(is_before, -montant, montant), NULL)")
        ).alias(f"ca_{segment}")
        for segment in ("new", "returned", "retained", "lost", "anonymous")
    ]
    buyer_window = Window.partitionBy("id_client").orderBy("date_achat")
    return (
        totals.aggregate_sales_by_buyer(purchases, Grain.YEAR)
        .filter("date_achat IS NOT NULL")
        .withColumn("earlier", F.lag("date_achat").over(buyer_window))
        .withColumn("later", F.lead("date_achat").over(buyer_window))
        .select("id_client", "montant", contributions)
        .withColumn("kind", F.expr("if(id_client IS NULL, 'anonymous', kind)"))
        .groupBy("annee")
        .agg(
            F.expr("bool_or(NOT is_before) AS has_sales"),
            sum_revenue(F.expr("if(is_before, montant, NULL)")).alias(
                "ca_annee_precedente"
            ),
            *segment_deltas,
            sum_revenue(F.expr("if(is_before, NULL, montant)")).alias(
                "chiffre_affaires"
            ),
        )
        .filter("has_sales")
        .drop("has_sales")
        .orderBy("annee")
    )
