"""Identity resolution: group customer ids that are transitively linked by shared emails."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_revenue
from tillhouse.functions.periods import Grain
from tillhouse.operators import totals
from tillhouse.operators.components import connected_components, relabel
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

# Trim spaces and lowercase ASCII letters only; ``lower`` would also change accented letters.
_NORMALIZED_EMAIL = f"translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}')"


def link_ids_by_email(customer_rows: DataFrame) -> DataFrame:
    """Map each ``id_client`` that shares an email to ``person``, a representative id of its group.

    Each id is linked only to the lowest id for each of its emails, rather than pairwise, so a placeholder
    email adds just one edge per id. Only ids with several shared emails can connect these star graphs,
    so only those connecting edges take part in the connected components search.
    """
    customer_emails = customer_rows.selectExpr(
        "id_client", f"{_NORMALIZED_EMAIL} AS email", "seq"
    ).filter("id_client IS NOT NULL AND email != ''")
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(F.expr("min(id_client) AS anchor"), F.expr("max(id_client) AS highest"))
        .filter("anchor < highest")
    )
    edges = materialize(
        lookup(customer_emails, shared_emails, ["email"], spread_by="seq", how="inner")
        .select("id_client", "anchor")
        .distinct()
    )
    labels = edges.groupBy("id_client").agg(F.expr("min(anchor) AS person"))
    anchor_edges = lookup(edges, labels, ["id_client"], spread_by="anchor").selectExpr(
        "anchor AS a", "person AS b"
    )
    return materialize(
        relabel(labels, "person", connected_components(anchor_edges), "id_client")
    )


def resolve_identities(customer_rows: DataFrame) -> DataFrame:
    """Return every id with the lowest id and size of its group. An unlinked id forms its own group."""
    linked_ids = link_ids_by_email(customer_rows)
    groups = linked_ids.groupBy("person").agg(
        F.expr("min(id_client) AS id_groupe"), F.expr("count(*) AS nb_ids")
    )
    return (
        customer_rows.select("id_client")
        .filter("id_client IS NOT NULL")
        .distinct()
        .join(
            lookup(linked_ids, groups, ["person"], spread_by="id_client"),
            "id_client",
            "left",
        )
        .selectExpr(
            "id_client",
            "coalesce(id_groupe, id_client) AS id_groupe",
            "coalesce(nb_ids, 1) AS nb_ids",
        )
    )


def revenue_by_identity_country(
    purchases: DataFrame, customer_rows: DataFrame
) -> DataFrame:
    """Aggregate yearly revenue and distinct resolved buyers by each person's first recorded country."""
    linked_ids = link_ids_by_email(customer_rows)

    def with_person_id(df: DataFrame) -> DataFrame:
        return df.join(linked_ids, "id_client", "left").withColumn(
            "person", F.coalesce("person", "id_client")
        )

    first_countries = (
        customer_rows.filter("id_client IS NOT NULL AND pays IS NOT NULL")
        .groupBy("id_client")
        .agg(F.expr("min(struct(seq, pays)) AS earliest"))
    )
    person_countries = (
        with_person_id(first_countries)
        .groupBy("person")
        .agg(F.expr("min(earliest).pays AS pays"))
    )
    return (
        with_person_id(
            totals.aggregate_sales_by_buyer(purchases, Grain.YEAR).filter(
                "date_achat IS NOT NULL"
            )
        )
        .groupBy("person", F.col("date_achat").alias("annee"))
        .agg(F.expr("sum(montant) AS montant"))
        .join(person_countries, "person")
        .groupBy("annee", "pays")
        .agg(
            F.expr("count(*) AS nb_acheteurs"), sum_revenue().alias("chiffre_affaires")
        )
    )
