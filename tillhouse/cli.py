"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import api_log, csv_records
from tillhouse.operators.quality import StrictLoadError
from tillhouse.plans import (
    audit,
    bronze,
    current_state,
    elt,
    gold,
    incremental,
    publish,
    refreshes,
    reports,
    serving,
    silver,
    typed_tables,
    validation,
)
from tillhouse.queries.catalogue import QUERIES
from tillhouse.runtime import get_session
from tillhouse.sources import csv_files, inputs, synthetic
from tillhouse.sources.documents import STORE_FORMATS, JsonStore, open_store
from tillhouse.sources.lake import Lake, NotBuiltError
from tillhouse.specs import CUSTOMERS, FILE_NAMES, PURCHASES
from tillhouse.streaming import layers, matching, runner, sales

_ARGUMENTS = {
    "sources": {"help": "folder of uploaded CSV files"},
    "lake": {"help": "root folder of the lake"},
    "store": {"help": "folder or connection string of the document store"},
    "source": {"help": "a CSV file, or a folder of them"},
    "destination": {
        "help": "folder to write to; a rerun replaces what the same command wrote there"
    },
    "data_dir": {"help": "folder of exported Parquet tables"},
    "since": {
        "type": date.fromisoformat,
        "help": "first day of delivery to look at; an earlier one does no harm",
    },
    "purchases": {
        "help": "folder in which Parquet files of delivered purchases appear"
    },
    "customers": {
        "help": "folder in which Parquet files of delivered customers appear"
    },
    "table": {"help": "name of a table, such as gold/ca_by_year_country"},
    "route": {"help": "a KPI name, ca_by_year_country/<country> or metadata/<table>"},
    "kpi": {"choices": gold.KPIS, "metavar": "kpi", "help": "one of: %(choices)s"},
    "report": {
        "choices": reports.REPORTS,
        "metavar": "report",
        "help": "one of: %(choices)s",
    },
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--store-format": {
        "choices": STORE_FORMATS,
        "default": "json",
        "help": "kind of store (default: json)",
    },
    "--stamp": {
        "type": datetime.fromisoformat,
        "help": "time to put on the documents (default: the clock's)",
    },
    "--layer": {
        "action": "append",
        "choices": elt.LAYERS,
        "help": "run only this layer; may be repeated",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on faulty input instead of setting it aside",
    },
    "--responses": {
        "help": "Parquet log of the API's responses, to tell when each refresh was first read"
    },
    "--hold-back": {
        "action": "store_true",
        "help": "leave out the files that a strict load would fail on",
    },
    "--interval": {
        "help": "run on, with a batch every such interval; by default, catch up and stop"
    },
    "--count": {
        "type": int,
        "default": 1500,
        "help": "number of customers (default: %(default)s)",
    },
    "--average": {
        "type": int,
        "default": 15,
        "help": "purchases per customer (default: %(default)s)",
    },
    "--seed": {"type": int, "default": 42, "help": "the same seed gives the same rows"},
    "--today": {"type": date.fromisoformat, "help": "the day to take for today"},
    "--output": {
        "help": "write the whole result as Parquet to this new folder, instead of showing it"
    },
    "--rows": {
        "type": int,
        "default": 40,
        "help": "number of rows to show (default: %(default)s)",
    },
}
_OUTPUT_ARGUMENTS = ("--output", "--rows")

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_register_command("generate", "sources", "--count", "--average", "--seed", "--today")
def _generate(spark: SparkSession, args: Namespace) -> None:
    """Write synthetic customers and purchases as CSV files, ready for ingestion."""
    ids = synthetic.customer_ids(spark, args.count)
    tables = {
        CUSTOMERS: synthetic.customers(ids, args.today, args.seed),
        PURCHASES: synthetic.purchases(ids, args.today, args.average, args.seed),
    }
    csv_files.write(tables, args.sources)


@_register_command(
    "run",
    "sources",
    "lake",
    "store",
    "--store-format",
    "--stamp",
    "--layer",
    "--strict",
    *_OUTPUT_ARGUMENTS,
)
def _run(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run the pipeline from source files to published documents, resuming any interrupted run."""
    lake = Lake(spark, args.lake)
    store = open_store(spark, args.store, args.store_format)
    elt.PipelineRun(args.sources, lake, store, args.stamp, args.strict).execute(
        args.layer or elt.LAYERS
    )
    return None if args.layer else elt.build_inventory(lake, store)


@_register_command("bronze", "sources", "lake", "--today", *_OUTPUT_ARGUMENTS)
def _bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite both bronze tables from the source files, and show each file's control totals."""
    lake = Lake(spark, args.lake)
    bronze.ingest(lake, args.sources, args.today)
    return bronze.compute_control_totals(lake)


@_register_command("silver", "lake", "--strict", *_OUTPUT_ARGUMENTS)
def _build_silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild both silver tables and their quarantine, and reconcile row counts with bronze."""
    lake = Lake(spark, args.lake)
    silver.build(lake, strict=args.strict)
    silver.quarantine_rejected_rows(lake)
    return silver.reconcile_row_counts(lake)


@_register_command("gold", "lake")
def _build_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the seven KPI tables used by the serving layer."""
    gold.build(Lake(spark, args.lake))


@_register_command("publish", "lake", "store", "--store-format", "--stamp")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the seven KPI collections with the gold tables, log each attempt and refresh the metadata."""
    refreshes.refresh(
        Lake(spark, args.lake),
        open_store(spark, args.store, args.store_format),
        args.stamp,
    )


@_register_command("retry", "lake", "store", "--store-format", "--stamp")
def _retry(spark: SparkSession, args: Namespace) -> None:
    """Publish the tables whose last logged attempt failed, and list them."""
    for name in refreshes.retry(
        Lake(spark, args.lake),
        open_store(spark, args.store, args.store_format),
        args.stamp,
    ):
        print(name)


@_register_command("publish-customers", "lake", "store", "--store-format", "--stamp")
def _publish_customers(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the customer collection with one document per customer, including totals and latest purchases."""
    lake = Lake(spark, args.lake)
    lake.require(*silver.TABLES.values())
    purchases, customers = (
        lake.read(silver.TABLES[spec]) for spec in (PURCHASES, CUSTOMERS)
    )
    store = open_store(spark, args.store, args.store_format)
    publish.publish_customers(
        purchases, customers, store, args.stamp or datetime.now(UTC)
    )


@_register_command("audit", "lake", "store", "--store-format", *_OUTPUT_ARGUMENTS)
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the periods and countries where the published documents differ from gold."""
    return audit.detect_serving_drift(
        Lake(spark, args.lake), open_store(spark, args.store, args.store_format)
    )


@_register_command("lag", "lake", "--responses", *_OUTPUT_ARGUMENTS)
def _report_refresh_lag(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each logged refresh's latency from its gold table to the store, and to its first read."""
    lake = Lake(spark, args.lake)
    response_spec = inputs.API_RESPONSES
    lake.require(refreshes.LOG)
    responses = (
        spark.read.schema(response_spec.schema).parquet(args.responses)
        if args.responses
        else response_spec.empty(spark)
    )
    return api_log.refresh_lag(lake.read(refreshes.LOG), responses).orderBy(
        "attempt_id", ascending=False
    )


@_register_command("metadata", "store", *_OUTPUT_ARGUMENTS)
def _metadata(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh and show the metadata for each KPI collection in a JSON store."""
    store = JsonStore(spark, args.store)
    publish.refresh_metadata(store)
    return serving.metadata(store)


@_register_command("validate", "sources", "lake", *_OUTPUT_ARGUMENTS)
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which source files a strict load would accept, and quarantine invalid records."""
    return validation.validate_uploads(
        Lake(spark, args.lake), csv_files.find_uploads(spark, args.sources)
    )


@_register_command("schemas", "sources", *_OUTPUT_ARGUMENTS)
def _infer_schemas(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer the schema of every source file to show schema drift between uploads."""
    lines = csv_files.read_numbered_lines(
        spark, csv_files.find_uploads(spark, args.sources)
    )
    return csv_records.infer_schemas(lines).orderBy("file_name", "drop_id", "column_no")


@_register_command("other-files", "sources", "lake", *_OUTPUT_ARGUMENTS)
def _load_undeclared_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the silver table for source files that have no declared schema."""
    undeclared = [
        upload
        for upload in csv_files.find_uploads(spark, args.sources)
        if upload.file_name not in FILE_NAMES
    ]
    return silver.store_other_files(
        Lake(spark, args.lake), csv_files.read_numbered_lines(spark, undeclared)
    )


@_register_command("load", "sources", "lake", "--today", "--hold-back")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new and corrected files into bronze, silver and gold, and list them."""
    lake = Lake(spark, args.lake)
    for upload in incremental.load_new_drops(
        lake, args.sources, args.today, hold_back=args.hold_back
    ):
        print(upload.location)


@_register_command("refresh", "sources", "lake", "store", "--store-format", "--stamp")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load new and corrected files, list them, and publish the tables that changed."""
    lake = Lake(spark, args.lake)
    store = open_store(spark, args.store, args.store_format)
    for upload in incremental.refresh(args.sources, lake, store, args.stamp):
        print(upload.location)


@_register_command("typed-tables", "source", "destination", *_OUTPUT_ARGUMENTS)
def _build_typed_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Convert arbitrary CSV files to Parquet tables with inferred types, and list their columns."""
    return typed_tables.store(args.source, Lake(spark, args.destination)).orderBy(
        "table_name", "column_no"
    )


@_register_command("catch-up", "lake", "since")
def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Update silver and gold with the bronze rows delivered since the given date."""
    incremental.catch_up(Lake(spark, args.lake), args.since)


@_register_command("current", "lake", "since")
def _upsert_current(spark: SparkSession, args: Namespace) -> None:
    """Upsert bronze rows delivered since the given date into the current-state tables (latest row per id)."""
    lake = Lake(spark, args.lake)
    lake.require(*bronze.TABLES.values())
    for state_table in (
        current_state.CURRENT_CUSTOMERS,
        current_state.CURRENT_PURCHASES,
    ):
        bronze_df = lake.read(bronze.TABLES[state_table.spec])
        state_table.upsert(
            lake, bronze_df.filter(bronze_df["delivered_on"] >= args.since)
        )


@_register_command("history", "lake", *_OUTPUT_ARGUMENTS)
def _build_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild each customer's country history from the versions of their record in bronze."""
    return silver.store_country_history(Lake(spark, args.lake))


@_register_command("report", "lake", "report", "--today", *_OUTPUT_ARGUMENTS)
def _build_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute a report or a model's predictions from silver, and store it in the lake under reports/."""
    return reports.build(Lake(spark, args.lake), args.report, args.today)


@_register_command("export", "lake", "destination")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export both silver tables as CSV files in the source layout, one directory per table."""
    lake = Lake(spark, args.lake)
    lake.require(*silver.TABLES.values())
    csv_files.write(
        {spec: lake.read(table) for spec, table in silver.TABLES.items()},
        args.destination,
    )


@_register_command("get", "store", "route", "--store-format", *_OUTPUT_ARGUMENTS)
def _get_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the published documents for an API route."""
    return serving.answer(open_store(spark, args.store, args.store_format), args.route)


@_register_command("kpi", "lake", "kpi", *_OUTPUT_ARGUMENTS)
def _read_kpi(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read any of the lake's nineteen KPI tables, materialized or not, in its defined sort order."""
    kpi = gold.KPIS[args.kpi]
    return kpi.compute(kpi.source.read(Lake(spark, args.lake)))


@_register_command("show", "lake", "table", *_OUTPUT_ARGUMENTS)
def _show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table from the lake."""
    return spark.read.parquet(Lake(spark, args.lake).folder.locate(args.table))


@_register_command("columns", "lake", *_OUTPUT_ARGUMENTS)
def _profile_columns(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile every silver and gold column, reading the tables by path as an external tool would."""
    return audit.profile_tables_by_path(spark, args.lake).orderBy(
        "layer", "table_name", "column_name"
    )


@_register_command("query", "name", "data_dir", *_OUTPUT_ARGUMENTS)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data directory."""
    return QUERIES[args.name](spark, args.data_dir)


@_register_command("stream-uploads", "sources", "lake", "--interval")
def _stream_uploads(spark: SparkSession, args: Namespace) -> None:
    """Append each incoming CSV file to bronze once."""
    layers.ingest_uploads(
        Lake(spark, args.lake), args.sources, interval=args.interval
    ).awaitTermination()


@_register_command("stream-silver", "purchases", "customers", "lake", "--interval")
def _stream_silver(spark: SparkSession, args: Namespace) -> None:
    """Clean the purchase and customer streams into silver, and match purchases to customers."""
    lake = Lake(spark, args.lake)
    purchases = runner.read_delivery_stream(spark, PURCHASES, args.purchases)
    customers = runner.read_delivery_stream(spark, CUSTOMERS, args.customers)
    runner.await_all(
        layers.clean_purchases(purchases, lake, args.interval),
        layers.clean_customers(customers, lake, args.interval),
        matching.match_purchases(purchases, customers, lake, interval=args.interval),
    )


@_register_command("stream-sales", "purchases", "lake", "store", "--interval")
def _stream_sales(spark: SparkSession, args: Namespace) -> None:
    """Stream updates to the sales summary, served daily revenue, finalized daily totals and weekly sliding windows."""
    lake = Lake(spark, args.lake)
    purchases = runner.read_delivery_stream(spark, PURCHASES, args.purchases)
    runner.await_all(
        sales.track_summary(purchases, lake, args.interval),
        sales.serve_daily_revenue(
            purchases, lake, JsonStore(spark, args.store), args.interval
        ),
        sales.track_daily_totals(purchases, lake, interval=args.interval),
        sales.track_sliding_weeks(purchases, lake, args.interval),
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="Customer and purchase analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(function=handler, today=datetime.now(UTC).date())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.function(SparkSession.getActiveSession() or get_session(), args)
    except (
        NotBuiltError,
        StrictLoadError,
        layers.ChangedUploadError,
        refreshes.PublishRejectedError,
    ) as error:
        raise SystemExit(f"tillhouse: {error}") from error
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)
