"""Parse the lines of many CSV files into records, using each file's own header.

Blank lines are skipped. The first non-blank line of a file, with any byte order mark removed, is its
header, and every later line is a record. A record is *malformed* if it has invalid quoting or more
fields than the header. Multiline fields are not supported.

Most functions here take the output of ``number_lines``, which has ``drop_id``, ``file_name``, ``line_text``,
``is_record`` (false for the header line), ``record_no``, the file's ``header`` and the line's ``fields``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import get_field_by_name, split_fields
from tillhouse.functions.values import (
    ValueType,
    any_present,
    matches_pattern,
    is_missing,
    is_malformed,
    parse_value,
)
from tillhouse.operators.frames import block_id_sql, union_tables
from tillhouse.operators.quality import NUMERIC_KINDS
from tillhouse.runtime import materialize
from tillhouse.specs import FILE_NAMES, SPECS, FileSpec

FILE_KEY_COLUMNS = ["drop_id", "file_name"]

# Approximate number of consecutive lines per window partition when numbering lines.
LINES_PER_BLOCK = 2**16

# Evaluated on lines joined to the output of ``index_blocks``.
IS_RECORD = "lines_before > 0 OR line_id > first_id AS is_record"

_WELL_FORMED = "coalesce(array_size(fields) <= size(header), false)"


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines.where("trim(line_text) != ''")


def index_blocks(
    lines: DataFrame, block_keys: Sequence[str], file_window: WindowSpec
) -> DataFrame:
    """Return one metadata row per block of consecutive lines, so blocks can be parsed independently.

    Each row has the file's ``header``, the block's line offset (``lines_before``), and its ``nb_lines``
    and ``first_id``. ``block_keys`` identify a block and ``file_window`` orders the blocks in a file.
    Only these metadata rows are sorted per file, so this scales to files of any size.
    """
    return (
        lines.groupBy(*block_keys)
        .agg(
            F.expr("count(*) AS nb_lines"),
            F.expr("min(line_id) AS first_id"),
            F.expr("min_by(line_text, line_id) AS header"),
        )
        .withColumns(
            {
                "lines_before": F.sum("nb_lines").over(file_window) - F.col("nb_lines"),
                "header": F.regexp_replace(
                    F.first("header").over(file_window), "^\ufeff", ""
                ),
            }
        )
        .withColumn("header", F.coalesce(split_fields("header"), F.array()))
    )


def number_lines(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Number the non-blank lines of each file, split them into fields and attach the file's header.

    ``lines`` must have ``drop_id``, ``file_name``, ``line_id`` and ``line_text``. Lines are shuffled
    by block only if ``record_no`` is used.
    """
    block_keys = [*FILE_KEY_COLUMNS, "block"]
    block_lines = drop_blank_lines(lines).selectExpr(
        "*", block_id_sql(lines, "line_id", lines_per_block)
    )
    blocks = materialize(
        index_blocks(
            block_lines,
            block_keys,
            Window.partitionBy(*FILE_KEY_COLUMNS).orderBy("block"),
        )
    )
    position = F.row_number().over(Window.partitionBy(*block_keys).orderBy("line_id"))
    return (
        block_lines.withColumn("position", position)
        .join(blocks, block_keys)
        .selectExpr(
            *FILE_KEY_COLUMNS,
            "line_text",
            "header",
            IS_RECORD,
            "lines_before + position - 1 AS record_no",
        )
        .withColumn("fields", split_fields("line_text"))
    )


def _map_fields_by_header(names: Sequence[str]) -> dict[str, Column]:
    well_formed = F.expr(_WELL_FORMED)
    return {
        name: F.when(well_formed, get_field_by_name("fields", "header", name))
        for name in names
    }


def is_declared() -> Column:
    """Return a condition that is true when the row's file name has a spec."""
    return F.col("file_name").isin(*FILE_NAMES)


def _declared_columns() -> Column:
    """Return the declared columns for the row's file name, or an empty array if it has no spec."""
    cases = (
        F.when(F.col("file_name") == spec.file_name, F.lit(list(spec.columns)))
        for spec in SPECS
    )
    return F.coalesce(*cases, F.array())


def parse_declared_records(numbered_lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Parse the records of the spec's files into string columns, matched by header name.

    A malformed record has null values and its raw line in ``corrupt_record``.
    """
    corrupt_record = F.expr(f"if({_WELL_FORMED}, NULL, line_text)")
    return (
        numbered_lines.where(f"file_name = '{spec.file_name}' AND is_record")
        .withColumns(
            {
                **_map_fields_by_header(list(spec.columns)),
                "corrupt_record": corrupt_record,
            }
        )
        .drop("line_text", "header", "fields")
    )


def validate_records(numbered_lines: DataFrame) -> DataFrame:
    """Validate the records of the declared files against the strict load rules in a single pass.

    Each invalid record gets its own row, with ``record_no``, ``line_text`` and the first ``reason`` that
    applies: ``bad_quoting``, ``too_long`` or ``bad_values``. All other records, including those with too
    few fields or invalid dates, are only counted.
    """

    def has_bad_value(spec: FileSpec) -> Column:
        has_required_values = ~reduce(or_, map(is_missing, spec.required))
        checks = [
            is_malformed(name, spec.columns[name])
            for name in spec.columns_of(*NUMERIC_KINDS)
        ]
        checks += [
            has_required_values & is_missing(name) for name in spec.strictly_required
        ]
        return (F.col("file_name") == spec.file_name) & reduce(or_, checks)

    reason = (
        F.when(F.expr("NOT is_record"), None)
        .when(F.expr("fields IS NULL"), "bad_quoting")
        .when(F.expr("size(fields) > size(header)"), "too_long")
        .when(reduce(or_, map(has_bad_value, SPECS)), "bad_values")
    )
    error_details = [
        F.expr(f"if(reason IS NULL, NULL, {name}) AS {name}")
        for name in ("record_no", "line_text")
    ]
    return (
        numbered_lines.where(is_declared())
        .withColumns(
            _map_fields_by_header([name for spec in SPECS for name in spec.columns])
        )
        .withColumn("reason", reason)
        .groupBy(*FILE_KEY_COLUMNS, "header", "reason", *error_details)
        .agg(
            F.expr("count_if(is_record) AS nb_records"),
            F.expr(
                "count_if(is_record AND array_size(fields) < size(header)) AS nb_too_short"
            ),
        )
    )


def summarize_file_validation(
    validation_results: DataFrame, files: DataFrame
) -> DataFrame:
    """Summarize ``validate_records`` output per file: record counts, missing columns and acceptance status.

    A file with only blank lines has no validation results, and all its declared columns are reported missing.
    """

    def count_for_reason(reason: str) -> Column:
        return F.expr(
            f"coalesce(sum(nb_records) FILTER (WHERE reason = '{reason}'), 0) AS nb_{reason}"
        )

    missing_columns = F.coalesce(
        F.max(F.array_except(_declared_columns(), "header")), _declared_columns()
    )
    return (
        union_tables(
            [
                validation_results,
                files.where(is_declared()).select(*FILE_KEY_COLUMNS).distinct(),
            ]
        )
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            F.expr("coalesce(sum(nb_records), 0) AS nb_records"),
            count_for_reason("bad_quoting"),
            count_for_reason("too_long"),
            F.expr("coalesce(sum(nb_too_short), 0) AS nb_too_short"),
            count_for_reason("bad_values"),
            F.array_join(missing_columns, ",").alias("missing_columns"),
        )
        .selectExpr(
            "*",
            "missing_columns = '' AND nb_bad_quoting + nb_too_long + nb_bad_values = 0 AS accepted",
        )
    )


def _explode_fields(numbered_lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode lines into one row per header field. ``field_value`` is null if the value is missing."""
    return (
        numbered_lines.selectExpr(
            *FILE_KEY_COLUMNS,
            *extra_cols,
            "fields",
            "posexplode(header) AS (column_no, column_name)",
        )
        .withColumn("field_value", F.expr("get(fields, column_no)"))
        .withColumns(
            {
                "column_no": F.expr("column_no + 1"),
                "field_value": parse_value("field_value", ValueType.TEXT),
            }
        )
        .drop("fields")
    )


def infer_schemas(numbered_lines: DataFrame, *file_keys: str) -> DataFrame:
    """Infer the narrowest type for each column of each file, following pandas conventions.

    Integer columns with missing values and all-null columns are inferred as ``double``. Malformed
    records are ignored. The header line is retained but excluded from the counts, so a file without
    records still lists its columns. ``file_keys`` are additional columns that identify a file.
    """
    is_counted = F.col("counts")
    is_integer = matches_pattern("field_value", r"[+-]?[0-9]{1,18}")
    is_numeric = matches_pattern("field_value", r"[+-]?[0-9]+(?:\.[0-9]*)?")
    inferred_type = """
        CASE WHEN nb_records = 0 THEN 'string'
             WHEN nb_whole = nb_records THEN 'bigint'
             WHEN nb_numeric + nb_missing = nb_records THEN 'double'
             ELSE 'string' END AS inferred_type
    """
    return (
        _explode_fields(
            numbered_lines, *file_keys, f"is_record AND {_WELL_FORMED} AS counts"
        )
        .groupBy(*FILE_KEY_COLUMNS, *file_keys, "column_no", "column_name")
        .agg(
            F.expr("count_if(counts) AS nb_records"),
            F.expr("count_if(counts AND field_value IS NULL) AS nb_missing"),
            F.count_if(is_counted & is_integer).alias("nb_whole"),
            F.count_if(is_counted & is_numeric).alias("nb_numeric"),
        )
        .select(
            *FILE_KEY_COLUMNS,
            *file_keys,
            "column_no",
            "column_name",
            F.expr(inferred_type),
            "nb_records",
            "nb_missing",
            F.array_contains(_declared_columns(), F.col("column_name")).alias(
                "declared"
            ),
        )
    )


def _filter_valid_records(numbered_lines: DataFrame) -> DataFrame:
    return numbered_lines.where(f"is_record AND {_WELL_FORMED}").where(
        any_present("fields")
    )


def unpivot_undeclared_files(numbered_lines: DataFrame) -> DataFrame:
    """Unpivot the files that have no spec into one row per record and header field.

    Long format is used because each file has its own schema. Malformed and empty records are dropped.
    """
    return _explode_fields(
        _filter_valid_records(numbered_lines.where(~is_declared())), "record_no"
    )


def parse_typed_records(
    numbered_lines: DataFrame, column_types: Mapping[str, str], *extra_cols: str
) -> DataFrame:
    """Parse well-formed, non-empty records. ``column_types`` maps column names to SQL types in header order."""
    typed_columns = [
        parse_value(f"get(fields, {index})", ValueType.TEXT)
        .try_cast(sql_type)
        .alias(name)
        for index, (name, sql_type) in enumerate(column_types.items())
    ]
    return _filter_valid_records(numbered_lines).select(*extra_cols, *typed_columns)
