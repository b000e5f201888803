"""Customer country history, derived from the duplicate rows that cleaning drops.

Both functions take usable customer rows before deduplication, and ignore rows with a null country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_revenue
from tillhouse.functions.periods import Grain
from tillhouse.operators import totals
from tillhouse.operators.frames import block_id_sql, union_tables
from tillhouse.runtime import materialize

# Approximate number of consecutive rows per block. One task compares a customer's rows within a block.
ROWS_PER_BLOCK = 2**16


def build_country_history(
    customer_rows: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Build an SCD Type 2 history of each customer's country, from ``valid_from`` to ``valid_to`` (exclusive).

    A new version starts whenever the country differs from the previous row in arrival order. To support
    any number of rows per customer, changes are detected within blocks of ``seq``, and only one summary
    row per block is then sorted per customer.
    """
    block_keys = ["id_client", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("seq")
    changes = materialize(
        customer_rows.filter("pays IS NOT NULL")
        .selectExpr(
            "id_client",
            block_id_sql(customer_rows, "seq", rows_per_block),
            "seq",
            "pays",
            "delivered_on",
        )
        .withColumn("previous", F.lag("pays").over(block_window))
        .filter("pays IS DISTINCT FROM previous")
        .withColumns(
            {
                "position": F.row_number().over(block_window),
                "until": F.lead("delivered_on").over(block_window),
            }
        )
    )

    # A block's first row does not start a new version if the previous block ended with the same country.
    customer_window_sql = "OVER (PARTITION BY id_client ORDER BY block)"
    blocks = (
        changes.groupBy(*block_keys)
        .agg(
            F.expr("count(*) AS nb_starts"),
            F.expr("min_by(struct(pays, delivered_on, until), seq) AS head"),
            F.expr("max_by(pays, seq) AS last_pays"),
        )
        .selectExpr(
            "*", f"int(head.pays <=> lag(last_pays) {customer_window_sql}) AS continues"
        )
        .selectExpr(
            *block_keys,
            "continues",
            f"sum(nb_starts - continues) {customer_window_sql} - nb_starts AS shift",
            f"lead(if(continues = 1, head.until, head.delivered_on)) IGNORE NULLS {customer_window_sql} AS next_start",
        )
    )
    return (
        changes.join(blocks, block_keys)
        .filter("position > continues")
        .selectExpr(
            "id_client",
            "int(position + shift) AS version_no",
            "pays",
            "delivered_on AS valid_from",
            "coalesce(until, next_start) AS valid_to",
        )
    )


def revenue_by_country_at_purchase(
    purchases: DataFrame, customer_rows: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by the buyer's country as of the purchase date.

    The country comes from the latest customer row delivered on or before that date, falling back to the
    buyer's first row. Most buyers have a single country (``home``), so their purchases are aggregated by
    it directly. For buyers whose country changed, purchases and deliveries are aggregated per buyer and
    day, then unioned and sorted. This avoids a range join and bounds each buyer's window partition by
    the number of days.
    """
    rows = customer_rows.filter("pays IS NOT NULL")
    home_countries = materialize(
        rows.groupBy("id_client").agg(
            F.expr("if(min(pays) = max(pays), min(pays), NULL) AS home")
        )
    )
    sales = (
        totals.join_sales_to_buyers(purchases, home_countries, Grain.DAY)
        .filter("date_achat IS NOT NULL")
        .groupBy(
            "home",
            F.expr("if(home IS NULL, id_client, NULL) AS mover"),
            F.col("date_achat").alias("day"),
        )
        .agg(F.expr("sum(nb_achats) AS nb_achats"), F.expr("sum(montant) AS montant"))
    )
    deliveries = (
        rows.groupBy(
            F.col("id_client").alias("mover"), F.col("delivered_on").alias("day")
        )
        .agg(
            F.expr("max(struct(seq, pays)) AS latest"),
            F.expr("min(struct(seq, pays)) AS earliest"),
        )
        .join(
            home_countries.filter("home IS NULL").selectExpr("id_client AS mover"),
            "mover",
            "left_semi",
        )
    )
    buyer_window = Window.partitionBy("mover", "home")
    effective_row = F.coalesce(
        F.max("latest").over(buyer_window.orderBy("day")),
        F.min("earliest").over(buyer_window),
    )
    return (
        union_tables([deliveries, sales])
        .withColumn("pays", F.coalesce("home", effective_row["pays"]))
        .filter("nb_achats IS NOT NULL")
        .groupBy(Grain.MONTH.start("day").alias("mois"), "pays")
        .agg(
            F.expr("sum(nb_achats) AS nb_achats"),
            sum_revenue().alias("chiffre_affaires"),
        )
    )
