"""Tests for corrected uploads, the refresh attempt log and serving metadata, using synthetic files."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from tests.support import assert_same_rows, collect_rows, write_file
from tillhouse.operators import api_log
from tillhouse.plans import (
    audit,
    bronze,
    elt,
    gold,
    incremental,
    refreshes,
    serving,
    silver,
)
from tillhouse.sources import inputs
from tillhouse.specs import CUSTOMERS, PURCHASES

STAMP = datetime(2026, 4, 1, 6)
LATER = datetime(2026, 4, 2, 6)
PEOPLE = "id_client,email,pays\n"
SALES = "id_achat,id_client,date_achat,montant\n"


@pytest.fixture
def run(lake, store, tmp_path) -> elt.PipelineRun:
    write_file(tmp_path / "in/1/clients.csv", f"{PEOPLE}1,a,France\n")
    write_file(tmp_path / "in/3/clients.csv", f"{PEOPLE}2,a,Spain\n3,c,Italy\n")
    write_file(tmp_path / "in/1/achats.csv", f'{SALES}1,1,2023-05-01,10\n"broken\n')
    write_file(
        tmp_path / "in/3/achats.csv", f"{SALES}2,2,2024-05-01,7\n3,3,2024-05-01,5\n"
    )
    run = elt.PipelineRun(str(tmp_path / "in"), lake, store, STAMP)
    run.execute()
    return run


def get_served_revenue(store) -> list[tuple]:
    return sorted(
        collect_rows(
            serving.answer(store, "ca_by_year_country").drop("_id", "last_updated")
        )
    )


def test_corrected_files_replace_their_records_in_every_layer(
    run, lake, store, tmp_path, monkeypatch
):
    def refresh() -> list[str]:
        return [
            upload.path
            for upload in incremental.refresh(run.source_dir, lake, store, LATER)
        ]

    def raise_interrupted(*_):
        raise InterruptedError

    assert get_served_revenue(store) == [
        ("2023", "France", 10.0),
        ("2024", "Italy", 5.0),
    ]
    write_file(tmp_path / "in/1/clients.csv", f"{PEOPLE}3,b,Greece\n")
    write_file(tmp_path / "in/1/achats.csv", f"{SALES}1,3,2024-05-01,1\n")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refreshes, "refresh", raise_interrupted)
        refresh()
    assert refresh() == []

    assert get_served_revenue(store) == [
        ("2024", "Greece", 6.0),
        ("2024", "Spain", 7.0),
    ]
    assert collect_rows(serving.answer(store, "distribution_global").drop("_id")) == [
        (3, 13.0, 1.0, 7.0, LATER)
    ]
    assert lake.read(bronze.MALFORMED[PURCHASES]).isEmpty()

    tables = [*bronze.TABLES.values(), *silver.TABLES.values(), refreshes.LOG]
    versions = list(map(lake.version, tables))
    write_file(tmp_path / "in/1/clients.csv", f"{PEOPLE}3,b,Greece\n")
    assert refresh() == []
    assert list(map(lake.version, tables)) == versions

    write_file(tmp_path / "in/2/clients.csv", f"{PEOPLE}2,d,Malta\n")
    assert refresh() == ["2/clients.csv"]
    assert_same_rows(
        lake.read(silver.TABLES[CUSTOMERS]).select("id_client", "pays"),
        [(2, "Malta"), (3, "Greece")],
    )


def test_running_layers_out_of_order_does_not_publish_stale_gold(
    run, lake, store, tmp_path
):
    write_file(tmp_path / "in/1/achats.csv", f"{SALES}1,1,2023-05-01,30\n")
    rerun = replace(run, stamp=LATER)
    for layer in ("gold", "silver", "bronze", "silver"):
        rerun.execute([layer])
    with pytest.raises(LookupError, match="older than silver"):
        rerun.execute(["serving"])

    assert not [
        name for name in rerun.execute() if name.startswith(("bronze", "silver"))
    ]
    assert get_served_revenue(store) == [
        ("2023", "France", 30.0),
        ("2024", "Italy", 5.0),
    ]
    assert audit.detect_serving_drift(lake, store).isEmpty()


def test_publish_attempts_are_logged_and_rejected_ones_retried(
    spark, run, lake, store, monkeypatch
):
    def get_last_updated_by_table() -> dict[str, datetime]:
        return dict(
            collect_rows(serving.metadata(store).select("table", "last_updated"))
        )

    original_replace = store.replace
    rejected_kpi = "ca_by_day_country"

    def replace_or_reject(collection, documents):
        if collection.name == rejected_kpi:
            raise PermissionError
        original_replace(collection, documents)

    assert get_last_updated_by_table() == dict.fromkeys(gold.SERVED, STAMP)
    with monkeypatch.context() as patch, pytest.raises(
        refreshes.PublishRejectedError, match=rejected_kpi
    ):
        patch.setattr(store, "replace", replace_or_reject)
        refreshes.refresh(lake, store, LATER)
    assert get_last_updated_by_table() == {
        **dict.fromkeys(gold.SERVED, LATER),
        rejected_kpi: STAMP,
    }

    before_retry = datetime.now(UTC).replace(tzinfo=None)
    assert refreshes.retry(lake, store) == [rejected_kpi]
    assert refreshes.retry(lake, store) == []
    assert get_last_updated_by_table()[rejected_kpi] >= before_retry

    lags = sorted(
        api_log.refresh_lag(
            lake.read(refreshes.LOG), inputs.API_RESPONSES.empty(spark)
        ).collect()
    )
    assert [row.attempt_id for row in lags] == list(range(1, 16))
    assert [row.kpi for row in lags if row.publish_lag_ms is None] == [rejected_kpi]
    assert lags[-1].publish_lag_ms > 0
