"""Validate uploaded files before ingestion and reject those that would fail a strict load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tillhouse.operators import csv_records
from tillhouse.operators.csv_records import FILE_KEY_COLUMNS
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.quality import StrictLoadError
from tillhouse.plans.bronze import LINEAGE
from tillhouse.runtime import materialize
from tillhouse.sources import csv_files
from tillhouse.sources.csv_files import Upload
from tillhouse.sources.lake import Lake, Table
from tillhouse.specs import FILE_NAMES

INVALID_RECORDS = Table(
    "quarantine/faulty_records", {**LINEAGE, "reason": "STRING", "line_text": "STRING"}
)


def validate(lake: Lake, numbered_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Quarantine the records that would fail a strict load and return a validation result per file."""
    validated_df = materialize(
        csv_records.validate_records(numbered_lines), reader=lake.spark
    )
    lake.replace(INVALID_RECORDS, validated_df.filter("reason IS NOT NULL"))
    return csv_records.summarize_file_validation(validated_df, files)


def validate_uploads(lake: Lake, uploads: Sequence[Upload]) -> DataFrame:
    """Run ``validate`` on the uploads that have a declared schema, before any of them is loaded."""
    declared_uploads = [upload for upload in uploads if upload.file_name in FILE_NAMES]
    files = create_literal_df(
        lake.spark,
        [asdict(upload) for upload in declared_uploads],
        "drop_id BIGINT, file_name STRING",
    )
    return validate(
        lake, csv_files.read_numbered_lines(lake.spark, declared_uploads), files
    )


def filter_valid_uploads(lake: Lake, uploads: Sequence[Upload]) -> list[Upload]:
    """Return uploads that pass ``validate_uploads``. Those sharing a drop id and file name pass or fail together."""
    # Collects at most one row per upload.
    rejected_keys = {
        tuple(row)
        for row in validate_uploads(lake, uploads)
        .filter("NOT accepted")
        .select(*FILE_KEY_COLUMNS)
        .collect()
    }
    return [
        upload
        for upload in uploads
        if (upload.drop_id, upload.file_name) not in rejected_keys
    ]


def require_valid_uploads(lake: Lake, uploads: Sequence[Upload]) -> None:
    """Raise ``StrictLoadError`` unless each spec has an upload and all uploads pass validation."""
    missing_files = set(FILE_NAMES) - {upload.file_name for upload in uploads}
    if missing_files:
        raise StrictLoadError(
            f"the sources folder has no {' and no '.join(sorted(missing_files))}"
        )
    rejected_uploads = set(uploads) - set(filter_valid_uploads(lake, uploads))
    if rejected_uploads:
        locations = ", ".join(sorted(upload.location for upload in rejected_uploads))
        raise StrictLoadError(
            f"columns are lacking, or records are in {INVALID_RECORDS.name}, for {locations}"
        )
