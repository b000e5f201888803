"""End-to-end tests that chain CLI commands as a user would. All customers are synthetic."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, create_raw_df, collect_rows
from tillhouse.cli import main
from tillhouse.plans import silver
from tillhouse.sources.lake import Lake
from tillhouse.specs import CUSTOMERS, PURCHASES


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a path under ``tmp_path`` and returns captured stdout."""

    def run_command(command: str) -> str:
        main(
            [
                str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_generated_files_round_trip_through_all_layers(spark, tmp_path, run):
    run("generate @in --count 40 --average 2 --today 2026-02-01")
    assert "false" not in run("validate @in @lake")
    assert "distribution_global" in run(
        "run @in @lake @store --stamp 2026-02-01T06:00:00"
    )
    assert "2026-02-01 06:00:00" in run("metadata @store")
    assert "ca_by_day_country" in run("lag @lake")
    assert "decimal(18,2)" in run("columns @lake")
    assert (
        run("load @in @lake")
        == run("refresh @in @lake @store")
        == run("retry @lake @store")
        == ""
    )

    run("get @store clients_by_year_country --output @answer")
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "answer")).selectExpr("sum(nb_clients)")
    ) == [(40,)]

    run("export @lake @exported")
    assert "bigint" in run("typed-tables @exported @typed")
    run("bronze @exported @second")
    run("silver @second")
    original_df, reloaded_df = (
        Lake(spark, str(tmp_path / name)).read(silver.TABLES[PURCHASES])
        for name in ("lake", "second")
    )
    assert_same_rows(
        original_df.select(*PURCHASES.columns), reloaded_df.select(*PURCHASES.columns)
    )

    run("gold @second")
    assert "semaine" in run("kpi @second ca_growth_by_week")
    run("publish @second @tables --store-format parquet")
    assert "total_ventes" in run(
        "get @tables distribution_global --store-format parquet"
    )


def test_streams_share_a_lake(spark, tmp_path, run):
    customer = ("7", "Ana", "made-up@example.test", "2024-01-01", "France")
    create_raw_df(spark, CUSTOMERS, [customer]).write.parquet(
        str(tmp_path / "customers")
    )
    create_raw_df(
        spark, PURCHASES, [("1", "7", "2024-12-30", "12.5", "Lamp")]
    ).write.parquet(str(tmp_path / "purchases"))
    run("stream-silver @purchases @customers @lake")
    run("stream-sales @purchases @lake @store")
    assert "12.5" in run("show @lake live/distribution_global")
    assert "France" in run("get @store ca_by_day_country")


def test_runs_query_by_name(small_data, run):
    assert "chiffre_affaires" in run(f"query ca_by_year {small_data}")
    with pytest.raises(SystemExit):
        run(f"query no_such_query {small_data}")
