"""The silver layer: typed, deduplicated customers and typed purchases."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.values import ValueType
from tillhouse.operators import cleaning, csv_records, history, quality
from tillhouse.operators.cleaning import keep_first
from tillhouse.operators.frames import union_tables
from tillhouse.operators.joins import lookup, build_pruning_filter
from tillhouse.operators.totals import merge_totals
from tillhouse.plans import bronze
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.sources.lake import Lake, Table, Transaction
from tillhouse.specs import ARRIVAL_COLUMNS, CUSTOMERS, PURCHASES, SPECS, FileSpec

# A row group is read by a single task, so its size sets the minimum input split size.
_ROW_GROUP_BYTES = 8 * 2**20

TABLES = {
    spec: Table(
        f"silver/{spec.name}",
        {
            **ARRIVAL_COLUMNS,
            **{name: value_type.value for name, value_type in spec.columns.items()},
        },
        write_options={"parquet.block.size": str(_ROW_GROUP_BYTES)},
    )
    for spec in SPECS
}

# The first row per customer id, including rows later dropped by email deduplication. Incremental merges
# need those too, since they exclude later rows with the same id from silver. Lookups use each file's
# min/max id range and a Bloom filter on email.
FIRST_ROW_PER_ID = Table(
    "state/first_row_per_id",
    TABLES[CUSTOMERS].columns,
    write_options={
        "parquet.bloom.filter.enabled#email": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
)
_FIRST_ROWS_CLUSTERED_BY_ID = replace(FIRST_ROW_PER_ID, cluster_by="id_client")

REJECTED = {
    spec: Table(
        f"quarantine/rejected_{spec.name}",
        {
            "seq": "BIGINT",
            **dict.fromkeys(spec.columns, "STRING"),
            "reason": "STRING",
            "kept_seq": "BIGINT",
        },
    )
    for spec in SPECS
}

COUNTRY_HISTORY = Table(
    "silver/country_history",
    {
        "id_client": "BIGINT",
        "version_no": "INT",
        "pays": "STRING",
        "valid_from": "DATE",
        "valid_to": "DATE",
    },
)

OTHER_FILES = Table(
    "silver/other_files",
    {
        **bronze.LINEAGE,
        "column_no": "INT",
        "column_name": "STRING",
        "field_value": "STRING",
    },
    split_by="file_name",
)


def build(
    lake: Lake,
    specs: Sequence[FileSpec] = SPECS,
    *,
    strict: bool = False,
    before: date | None = None,
) -> None:
    """Overwrite silver tables with the cleaned rows of their bronze tables; see ``replace_table``."""
    with lake.transaction() as transaction:
        jobs = [
            partial(replace_table, transaction, spec, strict=strict, before=before)
            for spec in specs
        ]
        run_concurrently(lake.spark, jobs)


def replace_table(
    transaction: Transaction,
    spec: FileSpec,
    *,
    strict: bool = False,
    before: date | None = None,
) -> None:
    """Rebuild one silver table from all bronze rows, or only those delivered ``before`` a cutoff date.

    With ``strict``, an unparseable id or amount, or a purchase without a customer id, raises
    ``StrictLoadError`` instead of becoming null.
    """
    transaction.require(bronze.TABLES[spec])
    bronze_df = transaction.read(bronze.TABLES[spec])
    if before:
        bronze_df = bronze_df.filter(F.col("delivered_on") < before)
    if strict:
        quality.require_no_violations(
            quality.find_type_violations(bronze_df, spec, quality.NUMERIC_KINDS)
        )
    rows = cleaning.usable(bronze_df, spec)
    if spec is CUSTOMERS:
        _replace_customers(transaction, rows, FIRST_ROW_PER_ID)
    else:
        transaction.replace(TABLES[spec], rows)


def _replace_customers(
    transaction: Transaction, rows: DataFrame, state_table: Table
) -> DataFrame:
    first_rows_df = transaction.replace(state_table, keep_first(rows, "id_client"))
    return transaction.replace(TABLES[CUSTOMERS], keep_first(first_rows_df, "email"))


def merge_customers(transaction: Transaction, rows: DataFrame) -> DataFrame:
    """Incrementally merge valid customer rows into silver, with the same result as a full rebuild.

    The merge is idempotent and order-independent. A late-arriving row with a lower ``seq`` replaces the
    stored one, which can free that row's email for another customer. Only stored rows that share an
    id or an email with the incoming rows are compared: one scan matches ids and one matches emails, each
    pruning files that cannot contain a match. Only files with deleted rows are rewritten.

    Returns the changes to silver: inserts with ``sign`` 1 and deletes with ``sign`` -1.
    """
    if not transaction.has(TABLES[CUSTOMERS]):
        return _replace_customers(
            transaction, rows, _FIRST_ROWS_CLUSTERED_BY_ID
        ).withColumn("sign", F.lit(1))
    stored = transaction.read(FIRST_ROW_PER_ID)
    id_changes = _compute_id_dedup_changes(
        stored, materialize(keep_first(rows, "id_client"))
    )
    changes, _ = run_concurrently(
        transaction.spark,
        [
            partial(_compute_email_dedup_changes, stored, id_changes),
            partial(
                _apply_changes, transaction, _FIRST_ROWS_CLUSTERED_BY_ID, id_changes
            ),
        ],
    )
    _apply_changes(transaction, TABLES[CUSTOMERS], changes)
    return changes


def _compute_id_dedup_changes(stored: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming rows that are now first for their id (``sign`` 1) and the rows they replace (-1)."""
    existing_df = stored.filter(build_pruning_filter(incoming_df, "id_client")).join(
        incoming_df, "id_client", "left_semi"
    )
    columns = ", ".join(TABLES[CUSTOMERS].columns)
    return materialize(
        incoming_df.selectExpr("id_client", f"struct({columns}, 1 AS sign) AS offered")
        .join(
            existing_df.selectExpr(
                "id_client", f"struct({columns}, -1 AS sign) AS held"
            ),
            "id_client",
            "left",
        )
        .filter("held IS NULL OR offered.seq < held.seq")
        .selectExpr("inline(array_compact(array(offered, held)))")
    )


def _compute_email_dedup_changes(stored: DataFrame, takeovers: DataFrame) -> DataFrame:
    """Return the signed changes to silver from keeping the earliest row for each email in ``takeovers``."""
    emails_df = takeovers.select("email")
    pruned_df = stored.filter(build_pruning_filter(emails_df, "email"))
    existing_df = materialize(
        lookup(pruned_df, emails_df, ["email"], spread_by="seq", how="left_semi")
    )
    retained_df = existing_df.join(takeovers.filter("sign < 0"), "seq", "left_anti")
    candidates_df = retained_df.unionByName(takeovers.filter("sign > 0").drop("sign"))
    return materialize(
        _diff_snapshots(
            keep_first(candidates_df, "email"), keep_first(existing_df, "email")
        )
    )


def _diff_snapshots(after: DataFrame, before: DataFrame) -> DataFrame:
    signed_df = union_tables(
        [after.withColumn("sign", F.lit(1)), before.withColumn("sign", F.lit(-1))]
    )
    return (
        signed_df.groupBy(*TABLES[CUSTOMERS].columns)
        .agg(F.expr("int(sum(sign)) AS sign"))
        .filter("sign != 0")
    )


def _apply_changes(transaction: Transaction, table: Table, changes: DataFrame) -> None:
    """Apply signed inserts and deletes to a table that has one row per customer id."""
    deletes_df = changes.filter("sign < 0").select("id_client")
    inserts_df = table.conform(changes.filter("sign > 0"))

    def merge_changes(rows: DataFrame) -> DataFrame:
        return rows.join(deletes_df, "id_client", "left_anti").unionByName(inserts_df)

    transaction.rewrite(
        table, build_pruning_filter(deletes_df, "id_client"), merge_changes
    )


def reconcile_row_counts(lake: Lake) -> DataFrame:
    """Return per-table counts of bronze rows read, rows dropped by reason, and silver rows written.

    Counts are computed from the stored tables, so retries during the build do not affect them.
    """
    lake.require(*bronze.TABLES.values(), *TABLES.values())

    def count_rows_by_stage(spec: FileSpec) -> list[DataFrame]:
        table_name_expr = f"'{spec.name}' AS table_name"
        (date_column,) = spec.columns_of(ValueType.DATE)
        reasons_df = lake.read(bronze.TABLES[spec]).select(
            quality.rejection_reason(spec).alias("reason")
        )
        dropped_exprs = [
            f"count_if(reason = '{reason}') AS dropped_{reason}"
            for reason in ("empty", "no_id", "no_email")
        ]
        first_rows_df = lake.read(
            TABLES[spec] if spec is PURCHASES else FIRST_ROW_PER_ID
        )
        return [
            reasons_df.selectExpr(
                table_name_expr,
                "count(*) AS rows_read",
                "count_if(reason IS NULL) AS usable",
                *dropped_exprs,
            ),
            first_rows_df.selectExpr(table_name_expr, "count(*) AS first_rows"),
            lake.read(TABLES[spec]).selectExpr(
                table_name_expr,
                "count(*) AS rows_written",
                f"count_if({date_column} IS NULL) AS rows_undated",
            ),
        ]

    count_dfs = [df for spec in SPECS for df in count_rows_by_stage(spec)]
    return merge_totals(union_tables(count_dfs), ["table_name"]).selectExpr(
        "table_name",
        "rows_read",
        "dropped_empty",
        "dropped_no_id",
        "dropped_no_email",
        "usable - first_rows AS dropped_repeated_id",
        "first_rows - rows_written AS dropped_repeated_email",
        "rows_written",
        "rows_undated",
    )


def quarantine_rejected_rows(lake: Lake) -> None:
    """Quarantine every bronze row dropped by cleaning, with its raw values and rejection reason."""
    with lake.transaction() as transaction:

        def write_rejected_rows(spec: FileSpec) -> None:
            transaction.require(bronze.TABLES[spec])
            bronze_df = transaction.read(bronze.TABLES[spec])
            transaction.replace(
                REJECTED[spec], quality.get_rejected_rows(bronze_df, spec)
            )

        run_concurrently(
            lake.spark, [partial(write_rejected_rows, spec) for spec in SPECS]
        )


def store_country_history(lake: Lake) -> DataFrame:
    """Rebuild each customer's country history from all their bronze rows."""
    lake.require(bronze.TABLES[CUSTOMERS])
    rows = cleaning.usable(lake.read(bronze.TABLES[CUSTOMERS]), CUSTOMERS)
    return lake.replace(COUNTRY_HISTORY, history.build_country_history(rows))


def store_other_files(lake: Lake, numbered_lines: DataFrame) -> DataFrame:
    """Overwrite the stored records of files without a spec, writing separate files per source file name."""
    return lake.replace(
        OTHER_FILES, csv_records.unpivot_undeclared_files(numbered_lines)
    )
