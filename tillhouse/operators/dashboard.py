"""Tables and summary metrics for the dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.document_specs import KPI_COLLECTIONS, get_field_type
from tillhouse.functions import json_text
from tillhouse.functions.money import format_count, format_euros, sum_revenue
from tillhouse.functions.periods import Grain
from tillhouse.operators.api_log import once, deduplicate_wide_responses

# Maps the dashboard's period labels to time grains.
PERIOD_CHOICES = {"Année": Grain.YEAR, "Mois": Grain.MONTH, "Jour": Grain.DAY}

# API routes whose responses are displayed as tables.
TABLE_ROUTES = (
    "clients_by_year_country",
    "ca_by_year_country",
    "ca_by_month_country",
    "ca_by_day_country",
)


def build_revenue_table(
    daily_country_sales: DataFrame, choices: Sequence[str] = tuple(PERIOD_CHOICES)
) -> DataFrame:
    """Aggregate revenue by period and country for each selected grain, ranking countries within each period."""
    unknown_choices = [choice for choice in choices if choice not in PERIOD_CHOICES]
    if unknown_choices or not choices:
        raise ValueError(
            f"unknown period choices {unknown_choices}; choose from {list(PERIOD_CHOICES)}"
        )
    periods = [
        F.struct(
            F.lit(choice).alias("grain"),
            PERIOD_CHOICES[choice].label("date_achat").alias("periode"),
        )
        for choice in dict.fromkeys(choices)
    ]
    revenue_window = Window.partitionBy("grain", "periode").orderBy(
        F.desc("chiffre_affaires"), "pays"
    )
    return (
        daily_country_sales.select(F.inline(F.array(*periods)), "pays", "montant")
        .groupBy("grain", "periode", "pays")
        .agg(sum_revenue().alias("chiffre_affaires"))
        .withColumn("rang", F.row_number().over(revenue_window))
    )


def _field(name: str) -> Column:
    return json_text.field("document", name, get_field_type(name))


def parse_table_responses(responses: DataFrame) -> DataFrame:
    """Parse successful table responses into one typed row per document, using each route's schema."""
    collections = [KPI_COLLECTIONS[route] for route in TABLE_ROUTES]

    def get_route_field(name: str) -> Column:
        routes = [
            collection.name for collection in collections if name in collection.fields
        ]
        return F.when(F.col("route").isin(routes), _field(name))

    ok_responses = deduplicate_wide_responses(
        responses.filter(
            F.expr("status_code = 200") & F.col("route").isin(*TABLE_ROUTES)
        )
    )
    field_names = dict.fromkeys(
        name for collection in collections for name in collection.columns
    )
    documents = F.posexplode(json_text.parse_array("body", field_names)).alias(
        "position", "document"
    )
    return ok_responses.select("request_id", "route", documents).select(
        "request_id",
        F.expr("position + 1 AS doc_no"),
        "route",
        _field("_id").alias("doc_id"),
        F.coalesce(
            *[
                get_route_field(collection.period).cast("string")
                for collection in collections
            ]
        ).alias("periode"),
        *[
            get_route_field(name).alias(name)
            for name in ("pays", "nb_clients", "chiffre_affaires", "last_updated")
        ],
    )


def build_summary_tiles(responses: DataFrame) -> DataFrame:
    """Format the four metrics for each sales summary request. They are null if the summary was unavailable."""
    field_names = KPI_COLLECTIONS["distribution_global"].fields
    documents = F.when(
        F.expr("status_code = 200"), json_text.parse_array("body", field_names)
    )
    return (
        once(responses.filter("route = 'distribution_global'"))
        .select("request_id", documents.alias("documents"))
        .selectExpr(
            "request_id",
            "coalesce(array_size(documents), 0) > 0 AS available",
            "get(documents, 0) AS document",
        )
        .select(
            "request_id",
            "available",
            format_count(_field("total_ventes")).alias("ventes"),
            format_euros(_field("total_chiffre_affaires"), thousands=True).alias(
                "chiffre_affaires"
            ),
            format_euros(_field("min_depense"), thousands=False).alias(
                "panier_minimum"
            ),
            format_euros(_field("max_depense"), thousands=False).alias(
                "panier_maximum"
            ),
        )
    )
