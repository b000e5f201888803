"""Gold layer: nineteen KPI tables, of which the seven served ones are materialized.

Each silver table is read once to build a table of daily totals. Every KPI is a small query on one of these,
and later deliveries are applied incrementally by adding their totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame

from tillhouse.document_specs import KPI_COLLECTIONS
from tillhouse.functions.periods import Grain
from tillhouse.operators import kpis, totals
from tillhouse.operators.frames import union_tables
from tillhouse.operators.joins import lookup_in_one_pass
from tillhouse.plans import silver
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.lake import Lake, NotBuiltError, Table, Transaction
from tillhouse.specs import CUSTOMERS, PURCHASES

EXACT_TOTAL = "DECIMAL(38,2)"


@dataclass(frozen=True)
class SilverChange:
    """The changes a delivery made to the silver tables.

    Attributes:
        customers: All customers after the delivery.
        changed_customers: Customers inserted (``sign`` 1) or deleted (``sign`` -1) by the delivery.
        old_purchases: All purchases before the delivery.
        new_purchases: Purchases inserted by the delivery.
    """

    customers: DataFrame
    changed_customers: DataFrame
    old_purchases: DataFrame
    new_purchases: DataFrame


@dataclass(frozen=True, eq=False)
class DailyTotals:
    """A table of additive daily aggregates.

    Attributes:
        keys: The grouping columns.
        in_use: SQL predicate selecting the groups to retain after a delta is applied.
        compute: Computes the full table from all purchases and customers.
        difference: Computes the delta to apply for a silver change.
    """

    table: Table
    keys: tuple[str, ...]
    in_use: str
    compute: Callable[[DataFrame, DataFrame], DataFrame]
    difference: Callable[[SilverChange], DataFrame]

    def read(self, lake: Lake) -> DataFrame:
        lake.require(self.table)
        return lake.read(self.table)


def _compute_signups_delta(change: SilverChange) -> DataFrame:
    return change.changed_customers.selectExpr(
        "date_inscription", "pays", "sign AS nb_clients"
    )


def _compute_sales_delta(change: SilverChange) -> DataFrame:
    """Aggregate new purchases and reattribute changed customers' past purchases between their country and null."""
    changed_df = change.changed_customers.filter("pays IS NOT NULL").select(
        "id_client", "pays", "sign"
    )
    history_df = lookup_in_one_pass(
        change.old_purchases,
        changed_df,
        ["id_client"],
        spread_by="seq",
        how="left_semi",
    )
    adjustments_df = (
        totals.aggregate_sales_by_buyer(history_df, Grain.DAY)
        .join(changed_df, "id_client")
        .selectExpr(
            "date_achat",
            "nb_achats",
            "montant",
            "stack(2, pays, sign, NULL, -sign) AS (pays, sign)",
        )
        .selectExpr(
            "date_achat",
            "pays",
            "nb_achats * sign AS nb_achats",
            "montant * sign AS montant",
        )
    )
    return union_tables(
        [totals.daily_sales(change.new_purchases, change.customers), adjustments_df]
    )


SIGNUPS = DailyTotals(
    Table(
        "state/daily_signups",
        {"date_inscription": "DATE", "pays": "STRING", "nb_clients": "BIGINT"},
    ),
    keys=("date_inscription", "pays"),
    in_use="nb_clients > 0",
    compute=lambda purchases, customers: totals.aggregate_signups(customers),
    difference=_compute_signups_delta,
)

# Min and max are not reattributed when purchases change country, so they are valid only per day across all countries.
SALES = DailyTotals(
    Table(
        "state/daily_sales",
        {
            "date_achat": "DATE",
            "pays": "STRING",
            "nb_achats": "BIGINT",
            "montant": EXACT_TOTAL,
            "min_depense": "DECIMAL(18,2)",
            "max_depense": "DECIMAL(18,2)",
        },
    ),
    keys=("date_achat", "pays"),
    in_use="nb_achats > 0 OR min_depense IS NOT NULL",
    compute=totals.daily_sales,
    difference=_compute_sales_delta,
)

# Distinct buyer counts are not additive across days, but their sketches can be merged.
BUYER_SKETCHES = Table(
    "gold/daily_buyer_sketches",
    {"jour": "DATE", "pays": "STRING", "nb_achats": "BIGINT", "buyers": "BINARY"},
)


@dataclass(frozen=True, eq=False)
class Kpi:
    """A KPI table definition, including its source daily totals, period column and time grain."""

    name: str
    source: DailyTotals
    compute: Callable[[DataFrame], DataFrame]
    columns: dict[str, str]
    period: str | None = None
    grain: Grain | None = None

    @property
    def table(self) -> Table:
        return Table(
            f"gold/{self.name}",
            self.columns,
            split_by=f"year({self.period})" if self.by_period else None,
        )

    @property
    def by_period(self) -> bool:
        """Whether the table is partitioned by year, so a delivery can overwrite only the affected periods.

        The other tables are rebuilt in full: they are small, and growth rates also depend on the previous period.
        """
        return self.source is SALES and "pays" in self.columns

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Replace each period's start date with its label."""
        return (
            rows.withColumn(self.period, self.grain.label(self.period))
            if self.grain
            else rows
        )


def _revenue_by_country(sales: DataFrame, grain: Grain) -> DataFrame:
    attributed_sales_df = sales.filter(
        "date_achat IS NOT NULL AND pays IS NOT NULL AND nb_achats > 0"
    )
    return kpis.revenue_by_period_and_country(attributed_sales_df, grain)


def _define_kpis() -> Iterator[Kpi]:
    country = {"pays": "STRING"}
    growth = {"taux_croissance": "DOUBLE"}
    count = {"nb_clients": "BIGINT"}
    revenue = {"chiffre_affaires": "DOUBLE"}

    year_column = "annee_inscription"
    yearly_schema = {year_column: "INT", **country, **count}
    yield Kpi(
        "clients_by_year_country",
        SIGNUPS,
        kpis.signups_by_year_and_country,
        yearly_schema,
        year_column,
    )
    yield Kpi(
        "clients_growth_by_year",
        SIGNUPS,
        kpis.signup_growth,
        yearly_schema | growth,
        year_column,
    )

    for grain in Grain:
        kpi_templates = (
            (
                "clients_by_{}",
                SIGNUPS,
                kpis.signups_by_period,
                "date_inscription",
                count,
            ),
            ("ca_by_{}", SALES, kpis.revenue_by_period, grain.column, revenue),
            (
                "ca_by_{}_country",
                SALES,
                _revenue_by_country,
                grain.column,
                country | revenue,
            ),
            (
                "ca_growth_by_{}",
                SALES,
                kpis.revenue_growth,
                grain.column,
                revenue | growth,
            ),
        )
        for name, source, compute, period, columns in kpi_templates:
            columns = {period: "DATE", **columns}
            yield Kpi(
                name.format(grain.value),
                source,
                partial(compute, grain=grain),
                columns,
                period,
                grain,
            )

    amount_columns = dict.fromkeys(
        ("total_chiffre_affaires", "min_depense", "max_depense"), "DOUBLE"
    )
    yield Kpi(
        "distribution_global",
        SALES,
        kpis.sales_summary,
        {"total_ventes": "BIGINT", **amount_columns},
    )


KPIS = {kpi.name: kpi for kpi in _define_kpis()}
SERVED = tuple(KPI_COLLECTIONS)


def build(
    lake: Lake, names: Iterable[str] = SERVED, *, at: datetime | None = None
) -> None:
    """Rebuild the named KPI tables and their source daily totals from the stored silver tables.

    ``at`` is recorded as the build timestamp and defaults to the current time.
    """
    with lake.transaction() as transaction:
        build_in_transaction(transaction, [KPIS[name] for name in names], at)


def build_in_transaction(
    transaction: Transaction, selected_kpis: Sequence[Kpi], at: datetime | None = None
) -> None:
    """Rebuild KPI tables like ``build``, but within an existing transaction."""
    sources = dict.fromkeys(kpi.source for kpi in selected_kpis)
    run_concurrently(
        transaction.spark,
        [partial(replace_totals, transaction, source) for source in sources],
    )
    run_concurrently(
        transaction.spark,
        [partial(replace_table, transaction, kpi, at) for kpi in selected_kpis],
    )


def list_stored_kpis(lake: Lake) -> list[Kpi]:
    """Return the KPIs that have a table in the lake."""
    return [kpi for kpi in KPIS.values() if lake.has(kpi.table)]


def replace_totals(transaction: Transaction, source: DailyTotals) -> None:
    """Rebuild one table of daily totals from silver."""
    transaction.require(*silver.TABLES.values())
    purchases, customers = (
        transaction.read(silver.TABLES[spec]) for spec in (PURCHASES, CUSTOMERS)
    )
    transaction.replace(source.table, source.compute(purchases, customers))
    transaction.set_mark(
        _lineage_key(source.table), {"silver": _silver_version(transaction)}
    )


def replace_table(
    transaction: Transaction, kpi: Kpi, at: datetime | None = None
) -> None:
    """Rebuild one KPI table from its daily totals."""
    transaction.replace(kpi.table, kpi.compute(kpi.source.read(transaction)))
    _record_build(transaction, kpi, at)


def _lineage_key(table: Table) -> str:
    return f"origin.{basename(table.name)}"


def _silver_version(lake: Lake) -> list[str]:
    return [lake.version(table) for table in silver.TABLES.values()]


def _record_build(
    transaction: Transaction, kpi: Kpi, at: datetime | None = None
) -> None:
    lineage = transaction.mark(_lineage_key(kpi.source.table))
    transaction.set_mark(
        _lineage_key(kpi.table),
        {**lineage, "built_at": (at or datetime.now(UTC)).isoformat()},
    )


def built_at(lake: Lake, kpi: Kpi) -> datetime | None:
    """Return when the KPI table was last built or refreshed, or None if not recorded."""
    lineage = lake.mark(_lineage_key(kpi.table))
    return lineage and datetime.fromisoformat(lineage["built_at"])


def find_stale_kpis(lake: Lake, selected_kpis: Iterable[Kpi]) -> list[Kpi]:
    """Return the KPIs built from a silver version other than the current one."""
    current = {"silver": _silver_version(lake)}
    return [
        kpi
        for kpi in selected_kpis
        if lake.mark(_lineage_key(kpi.table), current)["silver"] != current["silver"]
    ]


def require_up_to_date(lake: Lake, selected_kpis: Sequence[Kpi]) -> None:
    """Raise unless the KPI tables exist and were built from the current silver version."""
    lake.require(*(kpi.table for kpi in selected_kpis))
    if stale_kpis := find_stale_kpis(lake, selected_kpis):
        raise NotBuiltError(
            f"older than silver, build gold again: {', '.join(kpi.table.name for kpi in stale_kpis)}"
        )


def read(lake: Lake, kpi: Kpi) -> DataFrame:
    """Read a KPI table, or compute it from its daily totals if it is not materialized."""
    return (
        lake.read(kpi.table)
        if lake.has(kpi.table)
        else kpi.compute(kpi.source.read(lake))
    )


def refresh(transaction: Transaction, change: SilverChange) -> None:
    """Incrementally apply a silver change to every stored KPI table."""
    sources = [source for source in (SIGNUPS, SALES) if transaction.has(source.table)]
    run_concurrently(
        transaction.spark,
        [partial(_refresh, transaction, source, change) for source in sources],
    )


def _refresh(
    transaction: Transaction, source: DailyTotals, change: SilverChange
) -> None:
    delta_df = materialize(totals.merge_totals(source.difference(change), source.keys))
    merged_df = totals.merge_totals(
        transaction.read(source.table).unionByName(delta_df), source.keys
    )
    totals_df = transaction.replace(source.table, merged_df.filter(source.in_use))
    transaction.set_mark(
        _lineage_key(source.table), {"silver": _silver_version(transaction)}
    )

    def refresh_kpi(kpi: Kpi) -> None:
        if kpi.by_period:
            periods = delta_df.select(kpi.grain.start("date_achat").alias(kpi.period))
            transaction.overwrite_keys(
                kpi.table,
                periods,
                kpi.compute(totals_df).join(periods, kpi.period, "left_semi"),
            )
            _record_build(transaction, kpi)
        else:
            replace_table(transaction, kpi)

    run_concurrently(
        transaction.spark,
        [
            partial(refresh_kpi, kpi)
            for kpi in list_stored_kpis(transaction)
            if kpi.source is source
        ],
    )
