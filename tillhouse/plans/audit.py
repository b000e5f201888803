"""Audit consumer-facing data: documents in the serving store and tables read directly by external tools."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_tables
from tillhouse.plans import gold, serving, silver
from tillhouse.runtime import bounded_tasks, run_concurrently, materialize
from tillhouse.sources.documents import DocumentReader
from tillhouse.sources.lake import Lake
from tillhouse.specs import ARRIVAL_COLUMNS

_KPI_KEY = ("kpi", "periode", "pays")
_COLUMN_KEY = ("layer", "table_name", "column_name", "data_type")


def detect_serving_drift(lake: Lake, store: DocumentReader) -> DataFrame:
    """Return one row per KPI, period and country where the store and gold differ; empty after a successful publish.

    ``problem`` is the first match among ``unpublished`` (gold row without a document), ``obsolete``
    (documents without a gold row), ``repeated`` (duplicate documents) and ``different`` (mismatched metrics).
    """
    kpis = [gold.KPIS[name] for name in gold.SERVED]
    lake.require(*(kpi.table for kpi in kpis))
    expected = union_tables(
        serving.to_common_schema(
            kpi.labelled(lake.read(kpi.table)), kpi.name, kpi.period
        )
        for kpi in kpis
    )
    metrics = F.struct(*(name for name in serving.KPI_FIELDS if name not in _KPI_KEY))
    problem_expr = """
        CASE WHEN nb_documents = 0 THEN 'unpublished'
             WHEN NOT in_gold THEN 'obsolete'
             WHEN nb_documents > 1 THEN 'repeated'
             WHEN NOT all_equal THEN 'different' END AS problem
    """
    return (
        union_tables(
            [
                expected.withColumn("in_gold", F.lit(True)),
                serving.read_all_kpis(store).withColumn("in_gold", F.lit(False)),
            ]
        )
        .groupBy(*_KPI_KEY)
        .agg(
            F.expr("count_if(NOT in_gold) AS nb_documents"),
            F.expr("bool_or(in_gold) AS in_gold"),
            F.expr("max(last_updated) AS last_updated"),
            (F.min(metrics) == F.max(metrics)).alias("all_equal"),
        )
        .selectExpr(*_KPI_KEY, problem_expr, "nb_documents", "last_updated")
        .filter("problem IS NOT NULL")
    )


def profile_tables_by_path(spark: SparkSession, root: str) -> DataFrame:
    """Profile each data column of the silver and served gold tables, reading them directly by path.

    Returns ``data_type``, ``row_count``, ``nb_null`` and the exact ``nb_distinct`` per ``layer``,
    ``table_name`` and ``column_name``. Counts are partially aggregated before the shuffle. IDs have high
    cardinality, so the result is materialized eagerly with bounded task sizes.
    """

    def read_unpivoted(name: str) -> DataFrame:
        df = spark.read.parquet(f"{root}/{name}").drop(*ARRIVAL_COLUMNS)
        layer, table = name.split("/")
        labels = {
            column: f"'{layer}', '{table}', '{column}', '{dtype}'"
            for column, dtype in df.dtypes
        }

        def build_stack_expr(value_template: str) -> str:
            stack_args = ", ".join(
                f"{label}, {value_template.format(column)}"
                for column, label in labels.items()
            )
            return f"stack({len(labels)}, {stack_args}) AS ({', '.join(_COLUMN_KEY)}, value, weight)"

        # Zero-weight placeholder rows keep the columns of an empty table in the result.
        placeholders = spark.sql(f"SELECT {build_stack_expr('string(NULL), 0')}")
        return df.selectExpr(build_stack_expr("string({}), 1")).union(placeholders)

    tables = [*silver.TABLES.values(), *(gold.KPIS[name].table for name in gold.SERVED)]
    unpivoted = union_tables(
        run_concurrently(
            spark, [partial(read_unpivoted, table.name) for table in tables]
        )
    )
    column_stats = (
        unpivoted.groupBy(*_COLUMN_KEY, "value")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.expr("sum(weight) AS row_count"),
            F.expr("sum(weight) FILTER (WHERE value IS NULL) AS nb_null"),
            F.expr("count(value) AS nb_distinct"),
        )
    )
    with bounded_tasks(unpivoted):
        return materialize(column_stats)
