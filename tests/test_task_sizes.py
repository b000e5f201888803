"""Test that jobs holding rows in memory scale their task count with input size, regardless of the session default."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, create_raw_df, collect_rows
from tillhouse.operators import cleaning, quality, revenue
from tillhouse.plans import audit, gold, silver
from tillhouse.plans.current_state import CURRENT_PURCHASES
from tillhouse.runtime import materialize, session_settings, estimate_size_in_bytes
from tillhouse.specs import PURCHASES

TASKS = 40


@pytest.fixture
def purchases(spark, monkeypatch) -> DataFrame:
    """Return 600 synthetic raw purchases by 200 customers, lowering the partition size to require ``TASKS`` tasks."""
    rows = [(str(i), str(i % 200), "2024-05-01", "2.50", "Lampe") for i in range(600)]
    materialized_df = materialize(create_raw_df(spark, PURCHASES, rows).coalesce(1))
    monkeypatch.setattr(
        "tillhouse.runtime._INPUT_BYTES_PER_PARTITION",
        estimate_size_in_bytes(materialized_df) // TASKS,
    )
    return materialized_df


def run_and_count_tasks(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[tuple], int]:
    """Return the job's rows and maximum task count per stage, asserting that the session config is unchanged."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            rows = collect_rows(job())
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert spark.conf.getAll == original_conf
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = (
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    )
    return rows, max(
        info.numTasks for info in map(tracker.getStageInfo, stages) if info
    )


def test_cube_task_count_scales_with_input_size(spark, purchases):
    customers = spark.range(200, numPartitions=1).selectExpr(
        "id AS id_client", "'France' AS pays"
    )
    rows, num_tasks = run_and_count_tasks(
        spark, lambda: revenue.cube(cleaning.clean(purchases, PURCHASES), customers)
    )
    assert_same_rows([row[3:] for row in rows], [(600, 200, 1500.0)] * 8)
    assert num_tasks >= TASKS


def test_column_profile_task_count_scales_with_input_size(spark, purchases):
    rows, num_tasks = run_and_count_tasks(
        spark,
        lambda: quality.profile_columns(purchases, PURCHASES).select(
            "column_name", "nb_distinct", "top_count"
        ),
    )
    constant_column_profiles = [
        (name, 1, 600) for name in ("date_achat", "montant", "produit")
    ]
    assert_same_rows(
        rows, [("id_achat", 600, 1), ("id_client", 200, 3), *constant_column_profiles]
    )
    assert num_tasks >= TASKS


def test_upsert_task_count_scales_with_input_size(spark, purchases, lake):
    def upsert_and_read() -> DataFrame:
        CURRENT_PURCHASES.upsert(lake, purchases)
        return lake.read(CURRENT_PURCHASES.table).select("id_achat", "nb_deliveries")

    CURRENT_PURCHASES.upsert(lake, purchases.filter("seq <= 300"))
    rows, num_tasks = run_and_count_tasks(spark, upsert_and_read)
    assert_same_rows(rows, [(purchase_id, 1) for purchase_id in range(600)])
    assert num_tasks >= TASKS


def test_table_profile_task_count_scales_with_input_size(spark, purchases, tmp_path):
    for table in (
        *silver.TABLES.values(),
        *(gold.KPIS[name].table for name in gold.SERVED),
    ):
        df = purchases if table is silver.TABLES[PURCHASES] else table.empty(spark)
        df.write.parquet(str(tmp_path / table.name))
    rows, num_tasks = run_and_count_tasks(
        spark, lambda: audit.profile_tables_by_path(spark, str(tmp_path))
    )
    assert ("silver", "achats", "id_client", "string", 600, 0, 200) in rows
    assert num_tasks >= TASKS


def test_large_silver_file_has_multiple_row_groups_for_parallel_reads(
    spark, lake, tmp_path
):
    table = silver.TABLES[PURCHASES]
    df = spark.range(120_000, numPartitions=1).selectExpr(
        "id AS seq", "sha2(string(id), 512) AS produit"
    )
    lake.replace(table, df.unionByName(table.empty(spark), allowMissingColumns=True))
    (file,) = tmp_path.rglob("part-*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 1
