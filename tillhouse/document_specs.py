"""Schemas for the document collections in the serving layer."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_text
from tillhouse.functions.json_text import JsonType

# A field has the same type in every collection. Fields not listed here default to text.
_FIELD_TYPES = {
    "annee_inscription": JsonType.INTEGER,
    "id_client": JsonType.INTEGER,
    "nb_achats": JsonType.INTEGER,
    "nb_clients": JsonType.INTEGER,
    "nb_documents": JsonType.INTEGER,
    "nb_stamps": JsonType.INTEGER,
    "total_ventes": JsonType.INTEGER,
    "chiffre_affaires": JsonType.NUMBER,
    "max_depense": JsonType.NUMBER,
    "min_depense": JsonType.NUMBER,
    "taux_croissance": JsonType.NUMBER,
    "total_chiffre_affaires": JsonType.NUMBER,
    "dernier_achat": JsonType.DAY,
    "premier_achat": JsonType.DAY,
    "derniers_achats": JsonType.INTEGERS,
    "last_updated": JsonType.STAMP,
}


def get_field_type(name: str) -> JsonType:
    """Return the declared type of a document field."""
    return _FIELD_TYPES.get(name, JsonType.TEXT)


@dataclass(frozen=True)
class Collection:
    """The declared schema of a collection. Every document also has ``_id`` and ``last_updated``.

    Attributes:
        key: The fields that form a document's natural key.
        figures: The non-key fields.
        period: The key field that identifies the period, if any.
        trusted: Whether only this library writes the collection, so reads can skip slow per-value type checks.
    """

    name: str
    key: tuple[str, ...]
    figures: tuple[str, ...]
    period: str | None = None
    trusted: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.key, *self.figures, "last_updated")

    @property
    def columns(self) -> dict[str, str]:
        """The SQL type of ``_id`` and of each field."""
        return {name: get_field_type(name).value for name in ("_id", *self.fields)}

    def document_id(self) -> Column:
        """Hash the collection name and key into an id that is stable across refreshes."""
        return F.sha2(
            json_text.to_document(F.lit(self.name).alias("collection"), *self.key), 256
        )

    def parse(self, documents: DataFrame) -> DataFrame:
        """Parse ``_id`` and JSON ``body`` into typed rows. Missing fields and type mismatches become null."""
        if self.trusted:
            schema = ", ".join(
                f"{name} {get_field_type(name).value}" for name in self.fields
            )
            return documents.select(
                "_id", F.inline(F.array(F.from_json("body", schema)))
            )
        fields = [
            json_text.field("parsed", name, get_field_type(name)).alias(name)
            for name in self.fields
        ]
        # A generator expression stops each filter on these fields from re-parsing the body.
        parsed = F.explode(F.array(json_text.parse("body", self.fields)))
        return documents.withColumn("parsed", parsed).select("_id", *fields)


def _make_kpi_collection(name: str, key: tuple[str, ...], *metrics: str) -> Collection:
    return Collection(name, key, metrics, period=key[0] if key else None)


KPI_COLLECTIONS = {
    collection.name: collection
    for collection in (
        _make_kpi_collection(
            "clients_by_year_country", ("annee_inscription", "pays"), "nb_clients"
        ),
        _make_kpi_collection(
            "clients_growth_by_year",
            ("annee_inscription", "pays"),
            "nb_clients",
            "taux_croissance",
        ),
        _make_kpi_collection(
            "ca_by_year_country", ("annee", "pays"), "chiffre_affaires"
        ),
        _make_kpi_collection(
            "ca_by_month_country", ("mois", "pays"), "chiffre_affaires"
        ),
        _make_kpi_collection("ca_by_day_country", ("jour", "pays"), "chiffre_affaires"),
        _make_kpi_collection(
            "ca_growth_by_year", ("annee",), "chiffre_affaires", "taux_croissance"
        ),
        _make_kpi_collection(
            "distribution_global",
            (),
            "total_ventes",
            "total_chiffre_affaires",
            "min_depense",
            "max_depense",
        ),
    )
}

METADATA = Collection(
    "metadata",
    key=("table",),
    figures=("libelle", "nb_documents", "first_period", "last_period", "nb_stamps"),
)

CUSTOMER_PROFILES = Collection(
    "customers",
    key=("id_client",),
    figures=(
        "email",
        "pays",
        "nb_achats",
        "chiffre_affaires",
        "premier_achat",
        "dernier_achat",
        "derniers_achats",
    ),
    trusted=True,
)


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a timestamp to naive UTC, as stored in documents and logs. Naive input is assumed to be UTC."""
    return (
        timestamp.replace(tzinfo=None) - timestamp.utcoffset()
        if timestamp.tzinfo
        else timestamp
    )


def last_updated_column(run_timestamp: datetime) -> Column:
    """Return the run timestamp as a literal for ``last_updated``."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(run_timestamp).isoformat()}'")
