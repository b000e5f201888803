"""Schemas and validation rules for the shop's source files.

Column names follow the source system and are in French: *achat* purchase, *nom* name, *pays* country,
*montant* amount, *produit* product, *inscription* sign-up, *ca* or *chiffre d'affaires* revenue.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from tillhouse.functions.values import ValueType


@dataclass(frozen=True, eq=False)
class FileSpec:
    """The schema and validation rules for one type of source file.

    Attributes:
        name: Table name; its source files are named ``<name>.csv``.
        columns: Declared columns in file order.
        required: Required columns, each mapped to the rejection reason for rows that lack a value.
        unique: Deduplication keys, applied in order and keeping the first row, each mapped to the
            rejection reason for duplicates.
        strictly_required: Additional columns that must be present in a strict load.
    """

    name: str
    columns: Mapping[str, ValueType]
    required: Mapping[str, str]
    unique: Mapping[str, str]
    strictly_required: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    def columns_of(self, *value_types: ValueType) -> list[str]:
        """Return the names of the columns with any of the given types."""
        return [
            name
            for name, value_type in self.columns.items()
            if value_type in value_types
        ]

    def only(self, *names: str) -> FileSpec:
        """Return a copy of the spec restricted to the required columns and the named ones."""
        return replace(
            self,
            columns={name: self.columns[name] for name in (*self.required, *names)},
        )


CUSTOMERS = FileSpec(
    name="clients",
    columns={
        "id_client": ValueType.ID,
        "nom": ValueType.TEXT,
        "email": ValueType.TEXT,
        "date_inscription": ValueType.DATE,
        "pays": ValueType.TEXT,
    },
    required={"id_client": "no_id", "email": "no_email"},
    unique={"id_client": "repeated_id", "email": "repeated_email"},
)

PURCHASES = FileSpec(
    name="achats",
    columns={
        "id_achat": ValueType.ID,
        "id_client": ValueType.ID,
        "date_achat": ValueType.DATE,
        "montant": ValueType.AMOUNT,
        "produit": ValueType.TEXT,
    },
    required={"id_achat": "no_id"},
    unique={},
    strictly_required=("id_client",),
)

SPECS = (CUSTOMERS, PURCHASES)
FILE_NAMES = tuple(spec.file_name for spec in SPECS)

# Ingestion metadata on every raw row: a unique sequence number (lower is earlier) and the delivery date.
ARRIVAL_COLUMNS = {"seq": "BIGINT", "delivered_on": "DATE"}
