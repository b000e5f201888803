"""The bronze layer: every delivered record as raw text, with lineage and arrival metadata."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_revenue
from tillhouse.functions.values import ValueType, parse_value
from tillhouse.operators import cleaning, csv_records
from tillhouse.operators.csv_records import FILE_KEY_COLUMNS
from tillhouse.operators.frames import create_literal_df, union_tables
from tillhouse.operators.joins import lookup
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources import csv_files, inputs
from tillhouse.sources.csv_files import Upload
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake, Table, Transaction
from tillhouse.specs import ARRIVAL_COLUMNS, SPECS, FileSpec

LINEAGE = {"drop_id": "BIGINT", "file_name": "STRING", "record_no": "BIGINT"}

TABLES = {
    spec: Table(
        f"bronze/{spec.name}",
        {
            **ARRIVAL_COLUMNS,
            **LINEAGE,
            **dict.fromkeys([*spec.columns, "corrupt_record", "source_path"], "STRING"),
        },
    )
    for spec in SPECS
}

# Malformed records stay flagged in bronze; these quarantine copies allow repairs without a full scan.
MALFORMED = {
    spec: Table(
        f"quarantine/malformed_{spec.name}",
        {**LINEAGE, "corrupt_record": "STRING", "source_path": "STRING"},
    )
    for spec in SPECS
}

# One row per loaded upload: its path relative to the source directory, and its stamp at the last comparison.
LEDGERS = {
    spec: Table(
        f"state/loaded_{spec.name}", {"source_path": "STRING", "stamp": "BIGINT"}
    )
    for spec in SPECS
}

logger = logging.getLogger(__name__)


def ingest(lake: Lake, source_dir: str, delivered_on: date) -> None:
    """Overwrite both bronze tables with the records of all uploads in ``source_dir``."""
    uploads = csv_files.find_uploads(lake.spark, source_dir)
    with lake.transaction() as transaction:
        jobs = [
            partial(replace_table, transaction, spec, uploads, delivered_on)
            for spec in SPECS
        ]
        run_concurrently(lake.spark, jobs)


def replace_table(
    transaction: Transaction,
    spec: FileSpec,
    uploads: Sequence[Upload],
    delivered_on: date,
) -> None:
    """Overwrite one bronze table with the records of the uploads matching the spec's file name."""
    if not filter_uploads_by_spec(uploads, spec):
        logger.warning(
            "no upload is called %s, so %s will be empty",
            spec.file_name,
            TABLES[spec].name,
        )
    _reset_seq_watermark(transaction, spec)
    append(transaction, spec, filter_uploads_by_spec(uploads, spec), delivered_on)


def filter_uploads_by_spec(uploads: Sequence[Upload], spec: FileSpec) -> list[Upload]:
    """Return the uploads matching the spec's file name."""
    return [upload for upload in uploads if upload.file_name == spec.file_name]


def append(
    transaction: Transaction,
    spec: FileSpec,
    uploads: Sequence[Upload],
    delivered_on: date,
) -> DataFrame:
    """Append new uploads to bronze, record them in the ledger, and return the appended rows.

    Rows are assigned ``seq`` values above the current watermark, ordered by drop and record number.
    """
    table, spark = TABLES[spec], transaction.spark
    last_seq = transaction.mark(_seq_watermark_key(spec))
    if last_seq is None:
        last_seq = transaction.highest(table, "seq") or 0

    def load_records() -> DataFrame:
        arrival_cols = {
            "seq": F.col("line_no") + last_seq,
            "delivered_on": F.lit(delivered_on),
        }
        return transaction.append(
            table, _read_upload_records(spark, spec, uploads).withColumns(arrival_cols)
        )

    appended, _ = run_concurrently(
        spark,
        [
            load_records,
            partial(transaction.append, LEDGERS[spec], _uploads_to_df(spark, uploads)),
        ],
    )
    quarantine_malformed = partial(
        transaction.append,
        MALFORMED[spec],
        appended.filter("corrupt_record IS NOT NULL"),
    )
    _, new_last_seq = run_concurrently(
        spark, [quarantine_malformed, partial(_get_max_seq, appended, default=last_seq)]
    )
    transaction.set_mark(_seq_watermark_key(spec), new_last_seq)
    return appended


def compare(
    transaction: Transaction, spec: FileSpec, uploads: Sequence[Upload]
) -> tuple[list[Upload], list[Upload]]:
    """Return the spec's new uploads and those whose records have changed since they were loaded.

    Uploads whose stamp matches the ledger are not read. If an upload was resent unchanged, its ledger
    stamp is updated so that it is compared only once.
    """
    spark, ledger = transaction.spark, LEDGERS[spec]
    uploads_by_path = {
        upload.path: upload for upload in filter_uploads_by_spec(uploads, spec)
    }
    known_stamps = transaction.read(ledger).withColumnRenamed("stamp", "known_stamp")
    candidates = (
        _uploads_to_df(spark, uploads_by_path.values())
        .join(known_stamps, "source_path", "left")
        .filter("NOT stamp <=> known_stamp")
    )
    is_new = dict(
        sorted(candidates.selectExpr("source_path", "known_stamp IS NULL").collect())
    )
    new, resent = (
        [uploads_by_path[path] for path in is_new if is_new[path] is flag]
        for flag in (True, False)
    )
    changed = _changed(transaction, spec, resent) if resent else []
    if unchanged := set(resent) - set(changed):
        ledger_updates = _uploads_to_df(spark, unchanged)
        transaction.overwrite_keys(
            ledger, ledger_updates.select("source_path"), ledger_updates
        )
    return new, changed


def withdraw(
    transaction: Transaction, spec: FileSpec, uploads: Sequence[Upload]
) -> DataFrame:
    """Delete loaded uploads from bronze, quarantine and the ledger, and return the deleted ``seq`` values."""
    paths = _uploads_to_df(transaction.spark, uploads).select("source_path")
    deleted_seqs = _read_stored_records(transaction, spec, uploads).select("seq")
    tables = (TABLES[spec], MALFORMED[spec], LEDGERS[spec])
    delete_jobs = [
        partial(
            transaction.overwrite_keys, table, paths, table.empty(transaction.spark)
        )
        for table in tables
    ]
    run_concurrently(transaction.spark, delete_jobs if uploads else [])
    return deleted_seqs


def resequence_records(transaction: Transaction, spec: FileSpec) -> None:
    """Reassign ``seq`` to match a single full load, ordered by drop, path and record number.

    Rows without a source file keep their ``seq``, and file records are numbered after them.
    """
    table = TABLES[spec]
    line_counts = (
        transaction.read(table)
        .groupBy("drop_id", "source_path")
        .agg(
            F.expr("if(source_path IS NULL, max(seq), max(record_no) + 1) AS nb_lines")
        )
    )
    lines_before = F.sum("nb_lines").over(
        Window.orderBy("drop_id", "source_path")
    ) - F.col("nb_lines")
    offsets = materialize(
        line_counts.select("source_path", lines_before.alias("lines_before"))
    )

    def renumber(rows: DataFrame) -> DataFrame:
        joined = lookup(rows, offsets, ["source_path"], spread_by="seq")
        return joined.withColumn(
            "seq", F.expr("coalesce(lines_before + record_no + 1, seq)")
        )

    transaction.rewrite(table, F.col("source_path").isNotNull(), renumber)
    transaction.set_mark(_seq_watermark_key(spec), None)


def register_external_tables(
    lake: Lake, data_dir: str, specs: Sequence[FileSpec] = SPECS
) -> None:
    """Register the exported bronze tables in ``data_dir`` with the lake, without copying them."""
    with lake.transaction() as transaction:
        for spec in specs:
            location = Folder(
                lake.spark, inputs.location(data_dir, inputs.BRONZE_INPUTS[spec])
            ).location
            inputs.check_columns(lake.spark, location, inputs.BRONZE_INPUTS[spec])
            _reset_seq_watermark(transaction, spec)
            transaction.link(TABLES[spec], location)


def append_rows(
    transaction: Transaction, spec: FileSpec, delivered: DataFrame
) -> DataFrame:
    """Append delivered rows that already have arrival columns, and return the appended rows.

    Rows whose ``seq`` is already stored are skipped. Appended rows have no source file, so their lineage is null.
    """
    table = TABLES[spec]
    new_rows = cleaning.filter_new_rows(
        inputs.BRONZE_INPUTS[spec].conform(delivered), transaction.read(table)
    )
    transaction.set_mark(_seq_watermark_key(spec), None)
    return transaction.append(
        table, union_tables([new_rows, table.empty(transaction.spark)])
    )


def compute_control_totals(lake: Lake) -> DataFrame:
    """Compute control totals per loaded file, for reconciliation with the sender's totals."""
    rows = union_tables(map(lake.read, TABLES.values())).filter("file_name IS NOT NULL")
    return rows.groupBy(*FILE_KEY_COLUMNS).agg(
        F.expr("count(*) AS nb_records"),
        F.expr("count(corrupt_record) AS nb_malformed"),
        F.count_distinct(parse_value("id_client", ValueType.ID)).alias(
            "nb_distinct_clients"
        ),
        sum_revenue(parse_value("montant", ValueType.AMOUNT)).alias("total_montant"),
    )


def _read_upload_records(
    spark: SparkSession, spec: FileSpec, uploads: Sequence[Upload]
) -> DataFrame:
    return csv_records.parse_declared_records(
        csv_files.read_numbered_lines(spark, uploads), spec
    )


def _uploads_to_df(spark: SparkSession, uploads: Iterable[Upload]) -> DataFrame:
    rows = [{"source_path": upload.path, "stamp": upload.stamp} for upload in uploads]
    return create_literal_df(spark, rows, "source_path STRING, stamp BIGINT")


def _read_stored_records(
    lake: Lake, spec: FileSpec, uploads: Sequence[Upload]
) -> DataFrame:
    return lake.read(TABLES[spec]).filter(
        F.col("source_path").isin([upload.path for upload in uploads])
    )


def _changed(lake: Lake, spec: FileSpec, uploads: Sequence[Upload]) -> list[Upload]:
    """Return the loaded uploads whose records no longer match bronze, comparing per-file checksums."""

    def compute_checksums(records: DataFrame) -> dict[str, int]:
        record_json = F.to_json(F.struct("record_no", *spec.columns, "corrupt_record"))
        return dict(
            records.groupBy("source_path")
            .agg(F.bit_xor(F.xxhash64(record_json)))
            .collect()
        )

    datasets = [
        _read_upload_records(lake.spark, spec, uploads),
        _read_stored_records(lake, spec, uploads),
    ]
    incoming, stored = run_concurrently(
        lake.spark, [partial(compute_checksums, records) for records in datasets]
    )
    return [
        upload
        for upload in uploads
        if incoming.get(upload.path) != stored.get(upload.path)
    ]


def _reset_seq_watermark(transaction: Transaction, spec: FileSpec) -> None:
    for table in (TABLES[spec], MALFORMED[spec], LEDGERS[spec]):
        transaction.drop(table)
    if transaction.mark(_seq_watermark_key(spec)) is not None:
        transaction.set_mark(_seq_watermark_key(spec), None)


def _get_max_seq(rows: DataFrame, default: int) -> int:
    return (
        rows.agg(F.expr(f"coalesce(max(seq), {default})")).first()[0]
        if rows.inputFiles()
        else default
    )


def _seq_watermark_key(spec: FileSpec) -> str:
    return f"last_seq.{spec.name}"
