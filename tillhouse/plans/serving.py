"""Queries backing the KPI API, expressed as DataFrames over the published collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.document_specs import KPI_COLLECTIONS, METADATA, get_field_type
from tillhouse.operators.frames import union_tables
from tillhouse.sources.documents import DocumentReader

# The union of fields across all KPI tables, excluding period columns.
KPI_FIELDS = (
    "pays",
    "nb_clients",
    "chiffre_affaires",
    "taux_croissance",
    "total_ventes",
    "total_chiffre_affaires",
    "min_depense",
    "max_depense",
)


def register_views(store: DocumentReader) -> dict[str, DataFrame]:
    """Register the current snapshot of each KPI collection as a temporary view with the same name."""
    views = {
        name: store.read(collection) for name, collection in KPI_COLLECTIONS.items()
    }
    for name, documents in views.items():
        documents.createOrReplaceTempView(name)
    return views


def to_common_schema(
    df: DataFrame, name: str, period_column: str | None, *extra_exprs: str
) -> DataFrame:
    """Project a KPI table onto the common schema: ``kpi``, ``periode`` and ``KPI_FIELDS``."""
    fields = [
        (
            field
            if field in df.columns
            else f"CAST(NULL AS {get_field_type(field).value}) AS {field}"
        )
        for field in KPI_FIELDS
    ]
    return df.selectExpr(
        f"'{name}' AS kpi",
        f"string({period_column or 'NULL'}) AS periode",
        *fields,
        *extra_exprs,
    )


def read_all_kpis(store: DocumentReader) -> DataFrame:
    """Union all KPI collections in the common schema, with ``last_updated`` and ``doc_id``."""
    return union_tables(
        to_common_schema(
            store.read(collection),
            name,
            collection.period,
            "last_updated",
            "_id AS doc_id",
        )
        for name, collection in KPI_COLLECTIONS.items()
    )


def revenue_for_country(store: DocumentReader, country: str) -> DataFrame:
    """Return a country's yearly revenue documents. The name must match exactly; an unknown name returns no rows."""
    return store.read(KPI_COLLECTIONS["ca_by_year_country"]).filter(
        F.col("pays") == country
    )


def metadata(store: DocumentReader) -> DataFrame:
    """Return metadata documents deduplicated by table, keeping the one with the lowest id."""
    documents = store.read(METADATA).filter("table IS NOT NULL")
    return (
        documents.groupBy("table")
        .agg(F.expr("min_by(struct(*), _id) AS document"))
        .select("document.*")
    )


def metadata_for_table(store: DocumentReader, table_name: str) -> DataFrame:
    """Return the table's metadata document, or an empty DataFrame if there is none."""
    return metadata(store).filter(F.col("table") == table_name)


def answer(store: DocumentReader, route: str) -> DataFrame:
    """Return the documents for an API route: a KPI name, ``ca_by_year_country/<pays>`` or ``metadata/<table>``."""
    endpoint, separator, path_param = route.partition("/")
    if separator and endpoint == "ca_by_year_country":
        return revenue_for_country(store, path_param)
    if separator and endpoint == METADATA.name:
        return metadata_for_table(store, path_param)
    if route in KPI_COLLECTIONS:
        return store.read(KPI_COLLECTIONS[route])
    raise LookupError(f"unknown route {route!r}")
