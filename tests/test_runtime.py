from __future__ import annotations

from types import SimpleNamespace

import pytest

from tillhouse.runtime import (
    run_concurrently,
    materialize,
    session_settings,
    get_shared_folder,
    short_lived_tables,
)
from tillhouse.sources.folder import Folder


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_short_lived_tables_deletes_only_tables_written_in_scope(spark):
    def exists(df) -> bool:
        return Folder(spark, get_shared_folder(spark)).exists(df.inputFiles()[0])

    outer_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
        assert exists(scoped_df)
    assert exists(outer_df)
    assert not exists(scoped_df)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_session_settings_restores_original_config(spark):
    original_conf = spark.conf.getAll
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.minPartitionNum": "2"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "data")
    try:
        assert run_concurrently(
            spark, [spark.range(5).count, lambda: sc.getLocalProperty("team")]
        ) == [5, "data"]
    finally:
        sc.setLocalProperty("team", None)
