"""End-to-end tests from CSV files to documents, using synthetic customers and hand-calculated results."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, create_df, collect_rows, write_file
from tillhouse.document_specs import KPI_COLLECTIONS
from tillhouse.operators import kpis
from tillhouse.operators.quality import StrictLoadError
from tillhouse.plans import audit, bronze, elt, gold, serving, silver
from tillhouse.sources.documents import JsonStore
from tillhouse.sources.lake import Lake, Table
from tillhouse.specs import CUSTOMERS, PURCHASES

CLIENTS_CSV = """id_client,nom,email,date_inscription,pays
1,Ana,a@example.com,2023-01-15,France
2,Ben,b@example.com,2023-06-30,France
3,Cam,c@example.com,2023-12-31,Spain
,,,,
,Dee,d@example.com,2023-03-01,Spain
4,Eli,,2023-04-01,UK
4,Eli,e@example.com,2024-02-29,France
1,Ana2,f@example.com,2024-05-01,Spain
5,Fay,f@example.com,2024-07-01,Spain
6,Gus,b@example.com,2024-08-01,UK
7,Hal,h@example.com,2024-12-30,Spain
8,Ida,i@example.com,not-a-date,UK
9,Jo,j@example.com,2024-09-01,NA
"""

ACHATS_CSV = """id_achat,id_client,date_achat,montant,produit
1,1,2023-12-31 23:59:59,100.00,Laptop
2,3,2024-01-01 00:00:00,50.00,Mouse
3,2,2024-12-29 12:00:00,25.50,Phone
4,5,2024-12-30 08:00:00,24.50,Tablet
4,5,2024-12-30 08:00:00,24.50,Tablet
5,99,2024-06-01 10:00:00,75.50,Webcam
6,7,2025-01-05 09:00:00,,Monitor
7,9,2026-03-01 10:00:00,40.00,Speaker
8,1,2024-02-30 10:00:00,10.00,Charger
,2,2024-03-01 10:00:00,999.00,Keyboard
,,,,
"""

STAMP = datetime(2026, 4, 1, 6)
Y2023, Y2024, Y2025, Y2026 = (date(year, 1, 1) for year in range(2023, 2027))


def create_run(spark, base_dir) -> elt.PipelineRun:
    write_file(base_dir / "in/clients.csv", CLIENTS_CSV)
    write_file(base_dir / "in/achats.csv", ACHATS_CSV)
    lake = Lake(spark, str(base_dir / "lake"))
    store = JsonStore(spark, str(base_dir / "store"))
    return elt.PipelineRun(str(base_dir / "in"), lake, store, STAMP)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> elt.PipelineRun:
    run = create_run(spark, tmp_path_factory.mktemp("run"))
    run.execute()
    return run


def test_cleaning_steps_apply_in_order(finished):
    names_df = (
        finished.lake.read(silver.TABLES[CUSTOMERS]).orderBy("id_client").select("nom")
    )
    assert [name for (name,) in collect_rows(names_df)] == [
        "Ana",
        "Ben",
        "Cam",
        "Eli",
        "Fay",
        "Hal",
        "Ida",
        "Jo",
    ]
    expected_counts = [
        ("clients", 13, 1, 1, 1, 1, 1, 8, 1),
        ("achats", 11, 1, 1, 0, 0, 0, 9, 1),
    ]
    assert_same_rows(silver.reconcile_row_counts(finished.lake), expected_counts)


def test_quarantine_preserves_raw_values(finished):
    silver.quarantine_rejected_rows(finished.lake)
    rejected_df = (
        finished.lake.read(silver.REJECTED[CUSTOMERS])
        .orderBy("seq")
        .select("id_client", "nom", "reason")
    )
    assert collect_rows(rejected_df) == [
        (None, None, "empty"),
        (None, "Dee", "no_id"),
        ("4", "Eli", "no_email"),
        ("1", "Ana2", "repeated_id"),
        ("6", "Gus", "repeated_email"),
    ]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("distribution_global", [(9, 350.0, 10.0, 100.0)]),
        ("clients_by_year", [(Y2023, 3), (Y2024, 4)]),
        (
            "clients_growth_by_year",
            [
                (2023, "France", 2, None),
                (2023, "Spain", 1, -0.5),
                (2024, "France", 1, 0.0),
                (2024, "Spain", 2, 1.0),
            ],
        ),
        (
            "ca_growth_by_year",
            [
                (Y2023, 100.0, None),
                (Y2024, 200.0, 1.0),
                (Y2025, 0.0, -1.0),
                (Y2026, 40.0, None),
            ],
        ),
        (
            "ca_by_year_country",
            [
                (Y2023, "France", 100.0),
                (Y2024, "Spain", 99.0),
                (Y2024, "France", 25.5),
                (Y2025, "Spain", 0.0),
            ],
        ),
    ],
)
def test_kpis_match_expected_values_and_order(finished, name, expected):
    kpi = gold.KPIS[name]
    assert collect_rows(kpi.compute(finished.lake.read(kpi.source.table))) == expected
    assert_same_rows(gold.read(finished.lake, kpi), expected)


def test_signup_growth_per_country(finished):
    growth_df = kpis.signup_growth(
        finished.lake.read(gold.SIGNUPS.table), per_country=True
    )
    assert [row[-1] for row in collect_rows(growth_df)] == [None, None, -0.5, 1.0]


def test_documents_include_period_labels_and_run_timestamp(finished):
    france_df = serving.answer(finished.store, "ca_by_year_country/France").drop("_id")
    assert_same_rows(
        france_df, [("2023", "France", 100.0, STAMP), ("2024", "France", 25.5, STAMP)]
    )
    assert serving.answer(finished.store, "ca_by_year_country/france").isEmpty()
    with pytest.raises(LookupError):
        serving.answer(finished.store, "ca_by_week")


def test_audit_passes_after_run_and_detects_each_drift_type(finished, store):
    lake = finished.lake
    assert collect_rows(audit.detect_serving_drift(lake, finished.store)) == []

    spec = KPI_COLLECTIONS["ca_by_year_country"]
    drifted_rows = [
        ("a", "2023", "France", 100.0, STAMP),
        ("b", "2023", "France", 100.0, STAMP),
        ("c", "2024", "France", None, STAMP),
        ("d", "2024", "Spain", 99.0, STAMP),
        ("e", "2019", "Spain", 1.0, STAMP),
    ]
    store.replace(
        spec, create_df(lake.spark, drifted_rows, Table(spec.name, spec.columns).schema)
    )
    actual = (
        audit.detect_serving_drift(lake, store)
        .filter(f"kpi = '{spec.name}'")
        .select("periode", "pays", "problem")
    )
    expected = [
        ("2023", "France", "repeated"),
        ("2024", "France", "different"),
        ("2025", "Spain", "unpublished"),
        ("2019", "Spain", "obsolete"),
    ]
    assert_same_rows(actual, expected)


def test_collections_can_be_queried_by_name(spark, finished):
    serving.register_views(finished.store)
    assert collect_rows(spark.sql("SELECT total_ventes FROM distribution_global")) == [
        (9,)
    ]


def test_completed_run_is_noop_and_new_run_rebuilds_selected_layer(finished):
    assert finished.execute(["bronze", "silver", "gold"]) == []
    assert replace(finished, stamp=datetime(2026, 4, 2)).execute(["silver"]) == [
        "silver/clients",
        "silver/achats",
    ]


def test_layer_requires_upstream_layer(spark, tmp_path):
    with pytest.raises(LookupError, match="silver/"):
        create_run(spark, tmp_path).execute(["gold"])


def test_run_resumes_after_gold_failure_with_same_result(
    spark, finished, tmp_path, monkeypatch
):
    original_replace_table = gold.replace_table

    def crash_after_writing(transaction, kpi):
        original_replace_table(transaction, kpi)
        if kpi.name == "ca_by_month_country":
            raise InterruptedError

    run = create_run(spark, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "replace_table", crash_after_writing)
        run.execute()

    resumed_run = replace(run, lake=Lake(spark, run.lake.folder.location))
    assert not resumed_run.lake.has(gold.KPIS["ca_by_month_country"].table)
    assert resumed_run.execute() == [
        "gold/ca_by_month_country",
        *(f"serving/{name}" for name in gold.SERVED),
    ]
    assert_same_rows(
        serving.read_all_kpis(resumed_run.store), serving.read_all_kpis(finished.store)
    )


@pytest.mark.parametrize("failures", [2, 3])
def test_bronze_load_retries_up_to_three_attempts(
    spark, tmp_path, monkeypatch, failures
):
    original_replace_table = bronze.replace_table
    attempts = []

    def flaky_replace_table(transaction, spec, *args):
        if spec is PURCHASES:
            attempts.append(spec)
            if len(attempts) <= failures:
                raise ConnectionError
        original_replace_table(transaction, spec, *args)

    monkeypatch.setattr(bronze, "replace_table", flaky_replace_table)
    run = create_run(spark, tmp_path)
    if failures == 3:
        with pytest.raises(ConnectionError):
            run.execute(["bronze"])
    else:
        run.execute(["bronze"])
        assert run.lake.read(bronze.TABLES[PURCHASES]).count() == 11
    assert len(attempts) == 3


def test_strict_silver_allows_invalid_dates_but_fails_on_invalid_amount(
    spark, tmp_path
):
    run = create_run(spark, tmp_path)
    write_file(tmp_path / "in/achats.csv", ACHATS_CSV + "9,1,2024-01-01,12 €,Mouse\n")
    run.execute(["bronze"])
    with pytest.raises(StrictLoadError, match="achats.montant is unreadable"):
        replace(run, strict=True).execute(["silver"])
    lake = run.lake
    assert lake.has(silver.TABLES[CUSTOMERS])
    assert not lake.has(silver.TABLES[PURCHASES])


def test_strict_run_loads_nothing_when_file_is_missing_or_malformed(spark, tmp_path):
    run = replace(
        create_run(spark, tmp_path), source_dir=str(tmp_path / "other"), strict=True
    )
    write_file(tmp_path / "other/clients.csv", CLIENTS_CSV)
    with pytest.raises(StrictLoadError, match="has no achats.csv"):
        run.execute()

    write_file(tmp_path / "other/achats.csv", ACHATS_CSV + "9,1,,,,surplus\n")
    with pytest.raises(StrictLoadError, match="other/achats.csv$"):
        run.execute()
    assert not run.lake.has(bronze.TABLES[CUSTOMERS])

    write_file(tmp_path / "other/achats.csv", ACHATS_CSV)
    assert run.execute(["bronze"]) == ["bronze/clients", "bronze/achats"]
