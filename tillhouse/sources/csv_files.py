"""Write, discover, read and export CSV files in a source directory.

An upload is ``<directory>/<drop ID>/clients.csv``. Lower drop IDs are earlier, and the drop
subdirectory is optional if there is only one drop. Hive-style names such as ``drop_id=7`` and
``file_name=clients.csv`` are also supported. A large file may arrive as a directory of the same name,
containing either ordered ``part-*.txt`` files that form one upload, or ``part-*.csv`` files that each
have a header and count as separate uploads.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import split_fields
from tillhouse.operators.csv_records import (
    FILE_KEY_COLUMNS,
    IS_RECORD,
    index_blocks,
    drop_blank_lines,
)
from tillhouse.operators.joins import fits_broadcast
from tillhouse.runtime import run_concurrently, materialize, with_fixed_splits
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake, Table
from tillhouse.specs import FileSpec

# Captures the optional drop ID and the file name from an upload URI.
_UPLOAD_PATH_PATTERN = r"^.*?/(?:(?:drop_id=)?(-?[0-9]+)/)?([^/]+)(?:/part-[^/]*)?$"
_PART_FILE_PATTERN = r"/part-([0-9]+)[^/]*\.txt$"
_URI_PREFIX_PATTERN = r"^[^/]*:(?://[^/]*)?"

# Partition directory from ``write_source_files``: the name is percent-encoded, or Spark's placeholder if empty.
_FILE_NAME_PARTITION_PATTERN = r"^file_name=(?:__HIVE_DEFAULT_PARTITION__$)?"

# Matches one raw CSV record, including any newlines inside quoted fields.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'

# Broadcast threshold multiplier for the split index, since not broadcasting it would shuffle every line.
_INDEX_ALLOWANCE = 4

# Escape quotes by doubling them and preserve whitespace; Spark defaults to backslash escapes and trims on write.
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    # Limit file size because multiline CSV files are not splittable.
    "maxRecordsPerFile": "500000",
}


@dataclass(frozen=True)
class Upload:
    """One delivered CSV file.

    Attributes:
        location: Full location that Spark reads from.
        path: Path relative to the source directory, which identifies the upload in the lake.
        stamp: Hash of its files' names, sizes and modification times. Changes on every re-upload.
    """

    location: str
    path: str
    drop_id: int | None
    file_name: str
    stamp: int


def list_files(spark: SparkSession, source_dir: str) -> list[str]:
    """Recursively list the files in a source directory without reading them."""
    return spark.read.text(str(source_dir), recursiveFileLookup=True).inputFiles()


def find_uploads(spark: SparkSession, source_dir: str) -> list[Upload]:
    """List the uploads in ``source_dir``, which may itself be a single upload. Reads only file metadata."""
    folder = Folder(spark, source_dir)
    files_df = spark.read.load(folder.location, "binaryFile", recursiveFileLookup=True)
    fingerprint = F.expr(
        "bit_xor(xxhash64(_metadata.file_name, length, modificationTime))"
    )
    # Safe to collect: one row per upload is no more than the driver already holds to plan the scan.
    fingerprints = dict(
        files_df.groupBy(_upload_path(F.col("_metadata.file_path")))
        .agg(fingerprint)
        .collect()
    )

    def build_upload(uri: str) -> Upload:
        location, path = unquote(uri), folder.name_of(uri)
        drop_id, name = re.match(_UPLOAD_PATH_PATTERN, location).groups()
        return Upload(
            location,
            basename(location) if path == location else path,
            int(drop_id) if drop_id else None,
            (
                unquote(re.sub(_FILE_NAME_PARTITION_PATTERN, "", name))
                if re.match(_FILE_NAME_PARTITION_PATTERN, name)
                else name
            ),
            fingerprints.get(re.sub(_URI_PREFIX_PATTERN, "", location), 0),
        )

    return [
        build_upload(uri)
        for uri in sorted(
            {re.sub(_PART_FILE_PATTERN, "", uri) for uri in files_df.inputFiles()}
        )
    ]


def _url_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _upload_path(file_uri: Column) -> Column:
    """Return the absolute path, without scheme or authority, of the upload that a file belongs to."""
    return _url_decode(
        F.regexp_replace(file_uri, f"{_URI_PREFIX_PATTERN}|{_PART_FILE_PATTERN}", "")
    )


def write_source_files(lines_df: DataFrame, source_dir: str) -> None:
    """Write a DataFrame of lines to a new source directory, preserving each file's content and line order.

    Lines are range-partitioned, so a large file is written in parallel as multiple part files.
    """
    sort_columns = [*FILE_KEY_COLUMNS, "line_id"]
    # Spark strips a byte order mark (BOM) from the start of a part file, which is only correct for a header's BOM.
    # Protect lines that could lose any other BOM by prepending a blank line, which readers skip.
    line = F.coalesce("line_text", F.lit(""))
    is_first_in_partition = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    may_lose_bom = line.startswith("\ufeff") & (
        is_first_in_partition | line.rlike("^\ufeff(\ufeff| *$)")
    )
    (
        lines_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(
            *FILE_KEY_COLUMNS,
            F.when(may_lose_bom, F.concat(F.lit("\n"), line)).otherwise(line),
        )
        .write.partitionBy(*FILE_KEY_COLUMNS)
        .text(str(source_dir))
    )


def overwrite_source_files(lines_df: DataFrame, source_dir: str) -> None:
    """Write files to a source directory that is in use. Each appears atomically, replacing any of the same name."""
    with Lake(lines_df.sparkSession, source_dir).transaction() as transaction:
        folder = transaction.folder
        staging_dir = transaction.new_folder()
        write_source_files(lines_df, folder.locate(staging_dir))
        for drop_dir in folder.entries(staging_dir):
            for name in folder.entries(f"{staging_dir}/{drop_dir}"):
                transaction.replace_with_files(
                    Table(f"{drop_dir}/{name}", columns={}),
                    f"{staging_dir}/{drop_dir}/{name}",
                )


def read_numbered_lines(spark: SparkSession, uploads: Sequence[Upload]) -> DataFrame:
    """Read uploads as numbered lines (see ``operators.csv_records``), each with its ``source_path``.

    ``line_no`` is a global line number across all uploads, in drop order. Files are split as plain text
    and numbered without sorting, shuffling or caching lines: a first pass counts the lines per split, and
    a line's position is its offset in its split plus the counts of the preceding splits. Splits must
    therefore be identical in every scan, even when lost tasks are retried after the cluster resizes.
    """
    locations = [upload.location for upload in uploads]
    text_df = with_fixed_splits(spark).read.text(
        locations, lineSep="\n", recursiveFileLookup=True
    )
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    lines_df = drop_blank_lines(lines_df).withColumn(
        "line_id", F.monotonically_increasing_id()
    )
    source_root = (
        re.sub(_URI_PREFIX_PATTERN, "", uploads[0].location).removesuffix(
            uploads[0].path
        )
        if uploads
        else ""
    )
    splits_df = materialize(_index_splits(lines_df, source_root), reader=spark)
    if fits_broadcast(splits_df, _INDEX_ALLOWANCE):
        splits_df = F.broadcast(splits_df)
    return (
        lines_df.join(splits_df, ["path", "split_start"])
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "source_path",
            "line_text",
            "header",
            IS_RECORD,
            "lines_before + line_id - first_id AS record_no",
            "all_lines_before + line_id - first_id + 1 AS line_no",
        )
        .withColumn("fields", split_fields("line_text"))
    )


def _index_splits(lines_df: DataFrame, source_root: str) -> DataFrame:
    """Build an index with one row per file split, bounded by the number of splits planned for the scan."""
    upload_path = _upload_path(F.col("path"))
    sort_columns = [
        F.regexp_extract("path", _PART_FILE_PATTERN, 1).try_cast("bigint"),
        "path",
        "split_start",
    ]
    splits_df = index_blocks(
        lines_df,
        ["path", "split_start"],
        Window.partitionBy(upload_path).orderBy(*sort_columns),
    )
    name = F.regexp_extract(upload_path, _UPLOAD_PATH_PATTERN, 2)
    decoded_name = _url_decode(F.regexp_replace(name, _FILE_NAME_PARTITION_PATTERN, ""))
    lineage_columns = {
        "drop_id": F.regexp_extract(upload_path, _UPLOAD_PATH_PATTERN, 1).try_cast(
            "bigint"
        ),
        "file_name": F.when(
            name.rlike(_FILE_NAME_PARTITION_PATTERN), decoded_name
        ).otherwise(name),
        "source_path": F.substr(upload_path, F.lit(len(source_root) + 1)),
    }
    global_window = Window.orderBy("drop_id", "source_path", *sort_columns)
    line_offset = F.sum("nb_lines").over(global_window) - F.col("nb_lines")
    return splits_df.withColumns(lineage_columns).withColumn(
        "all_lines_before", line_offset
    )


def write(tables: Mapping[FileSpec, DataFrame], output_dir: str) -> None:
    """Write each table as UTF-8 CSV part files in declared column order, overwriting ``<output_dir>/<file name>``.

    Values containing newlines are quoted and span multiple lines. The output can be used as a source
    directory only if it has no multiline values, because ingestion treats each line as one record.
    """
    spark = next(iter(tables.values())).sparkSession
    with Lake(spark, output_dir).transaction() as transaction:

        def write_table(spec: FileSpec) -> None:
            df = tables[spec].select(*spec.columns)
            table = Table(
                spec.file_name,
                dict(df.dtypes),
                file_format="csv",
                write_options=_WRITE_OPTIONS,
            )
            transaction.replace(table, df)

        run_concurrently(spark, [partial(write_table, spec) for spec in tables])


def read_written_records(
    spark: SparkSession, spec: FileSpec, output_dir: str
) -> DataFrame:
    """Return the raw ``record_text`` of each record exported by ``write``."""
    files_df = spark.read.text(f"{output_dir}/{spec.file_name}", wholetext=True)
    records = F.posexplode(
        F.regexp_extract_all("value", F.lit(_CSV_RECORD_PATTERN))
    ).alias("record_no", "record_text")
    return files_df.select(records).filter("record_no > 0").select("record_text")
