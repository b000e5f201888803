"""End-to-end ELT pipeline: source directory to bronze, silver, gold and published documents."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.document_specs import KPI_COLLECTIONS
from tillhouse.functions.money import sum_revenue
from tillhouse.operators.frames import union_tables
from tillhouse.plans import bronze, gold, refreshes, silver, validation
from tillhouse.runtime import run_concurrently
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import Upload
from tillhouse.sources.documents import DocumentReader, DocumentStore
from tillhouse.sources.lake import Lake, Table, Transaction
from tillhouse.specs import SPECS, FileSpec

LAYERS = ("bronze", "silver", "gold", "serving")

# Bronze reads from storage with external writers, so a failed load is retried up to twice.
MAX_BRONZE_ATTEMPTS = 3

_CONTROL_TOTAL_COLUMNS = (
    "montant",
    "nb_clients",
    "chiffre_affaires",
    "total_chiffre_affaires",
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Step:
    """A pipeline step that writes one table from its ``inputs`` (upstream tables or a digest of uploads)."""

    layer: str
    table: Table
    write: Callable[[Transaction], None]
    inputs: Sequence[Table | str]
    attempts: int = 1

    @property
    def name(self) -> str:
        return f"{self.layer}/{basename(self.table.name)}"

    @property
    def mark(self) -> str:
        return f"finished.{self.layer}.{basename(self.table.name)}"


@dataclass(frozen=True)
class PipelineRun:
    """A single pipeline run. Documents are timestamped with ``stamp``, which defaults to the publish time.

    Each table is committed with a checkpoint of the run settings and input versions, and is rewritten
    whenever either changes. As a result, re-executing a run resumes where it stopped, running layers out
    of order cannot make a stale table count as finished, and a new ``stamp`` triggers a full rebuild.

    A ``strict`` run aborts before loading anything if a file is missing or fails validation.
    Otherwise, malformed records are quarantined and invalid values are read as null.
    """

    source_dir: str
    lake: Lake
    store: DocumentStore
    stamp: datetime | None = None
    strict: bool = False

    def execute(
        self, layers: Collection[str] = LAYERS, *, stop_after: str | None = None
    ) -> list[str]:
        """Write the pending tables in the selected layers, publish, and return the names of the tables written.

        Each layer reads the stored output of the previous one. ``stop_after`` names the last table to write,
        such as ``gold/ca_by_year_country``. Publishing is logged and refreshes the metadata.
        """
        unknown_layers = set(layers) - set(LAYERS)
        if unknown_layers:
            raise ValueError(
                f"unknown layers {sorted(unknown_layers)}; choose from {LAYERS}"
            )
        uploads = (
            csv_files.find_uploads(self.lake.spark, self.source_dir)
            if "bronze" in layers
            else []
        )
        stages = [stage for stage in self._stages(uploads) if stage[0].layer in layers]
        step_names = [step.name for stage in stages for step in stage]
        step_names += [f"serving/{name}" for name in gold.SERVED if "serving" in layers]
        if stop_after is not None:
            if stop_after not in step_names:
                raise ValueError(
                    f"cannot stop after {stop_after!r}; choose from {step_names}"
                )
            step_names = step_names[: step_names.index(stop_after) + 1]

        written_tables = []
        for stage in stages:
            pending_steps = [
                step
                for step in stage
                if step.name in step_names and not self._is_finished(step)
            ]
            if pending_steps and self.strict and pending_steps[0].layer == "bronze":
                validation.require_valid_uploads(self.lake, uploads)
            run_concurrently(
                self.lake.spark, [partial(self._finish, step) for step in pending_steps]
            )
            written_tables += [step.name for step in pending_steps]
        served_names = [name for name in gold.SERVED if f"serving/{name}" in step_names]
        refreshes.refresh(self.lake, self.store, self.stamp, served_names)
        return written_tables + [f"serving/{name}" for name in served_names]

    def _stages(self, uploads: Sequence[Upload]) -> Iterator[list[_Step]]:
        """Yield stages in dependency order. Steps within a stage are independent of each other."""
        served_kpis = [gold.KPIS[name] for name in gold.SERVED]
        yield [
            self._load_step(spec, bronze.filter_uploads_by_spec(uploads, spec))
            for spec in SPECS
        ]
        yield [
            _Step(
                "silver",
                table,
                partial(silver.replace_table, spec=spec, strict=self.strict),
                [bronze.TABLES[spec]],
            )
            for spec, table in silver.TABLES.items()
        ]
        yield [
            _Step(
                "gold",
                source.table,
                partial(gold.replace_totals, source=source),
                list(silver.TABLES.values()),
            )
            for source in dict.fromkeys(kpi.source for kpi in served_kpis)
        ]
        yield [
            _Step(
                "gold",
                kpi.table,
                partial(gold.replace_table, kpi=kpi),
                [kpi.source.table],
            )
            for kpi in served_kpis
        ]

    def _load_step(self, spec: FileSpec, uploads: Sequence[Upload]) -> _Step:
        delivered_on = (self.stamp or datetime.now(UTC)).date()
        digest = hashlib.sha256(
            repr([(upload.path, upload.stamp) for upload in uploads]).encode()
        ).hexdigest()

        def load(transaction: Transaction) -> None:
            bronze.replace_table(transaction, spec, uploads, delivered_on)

        return _Step("bronze", bronze.TABLES[spec], load, [digest], MAX_BRONZE_ATTEMPTS)

    def _note(self, lake: Lake, step: _Step) -> dict:
        versions = [
            item if isinstance(item, str) else lake.version(item)
            for item in (*step.inputs, step.table)
        ]
        return {
            "stamp": self.stamp and self.stamp.isoformat(),
            "strict": self.strict,
            "versions": versions,
        }

    def _is_finished(self, step: _Step) -> bool:
        checkpoint = self.lake.mark(step.mark)
        return checkpoint is not None and checkpoint == self._note(self.lake, step)

    def _finish(self, step: _Step) -> None:
        for attempt in range(1, step.attempts + 1):
            try:
                with self.lake.transaction() as transaction:
                    step.write(transaction)
                    transaction.set_mark(step.mark, self._note(transaction, step))
                return
            except refreshes.STORAGE_ERRORS as error:
                if attempt == step.attempts:
                    raise
                logger.warning(
                    "attempt %d at %s failed, trying again: %s",
                    attempt,
                    step.name,
                    error,
                )


def build_inventory(lake: Lake, store: DocumentReader) -> DataFrame:
    """Return the ``row_count`` and control ``total`` of every table in the four layers."""
    tables = [
        *bronze.TABLES.values(),
        *silver.TABLES.values(),
        *(kpi.table for kpi in gold.KPIS.values()),
    ]
    dfs_by_table = {table.name: lake.read(table) for table in tables if lake.has(table)}
    dfs_by_table |= {
        f"serving/{name}": store.read(collection)
        for name, collection in KPI_COLLECTIONS.items()
    }

    def summarize_table(name: str, df: DataFrame) -> DataFrame:
        layer, table = name.split("/")
        total_column = next(
            (column for column in _CONTROL_TOTAL_COLUMNS if column in df.columns), None
        )
        decimal_expr = f"CAST({total_column} AS {gold.EXACT_TOTAL})"
        total = (
            sum_revenue(F.expr(decimal_expr))
            if total_column and layer != "bronze"
            else F.expr("double(NULL)")
        )
        summary_df = df.agg(F.expr("count(*) AS row_count"), total.alias("total"))
        return summary_df.selectExpr(
            f"'{layer}' AS layer", f"'{table}' AS table_name", "*"
        )

    return union_tables(summarize_table(name, df) for name, df in dfs_by_table.items())
