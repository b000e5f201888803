"""Test that each stream reaches the same final state after a mid-batch failure and restart.

All test rows are synthetic.
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    create_raw_df,
    create_df,
    collect_rows,
    write_file,
)
from tillhouse.plans import bronze, silver
from tillhouse.queries.catalogue import QUERIES
from tillhouse.runtime import session_settings
from tillhouse.sources import inputs
from tillhouse.sources.lake import Lake
from tillhouse.specs import CUSTOMERS, PURCHASES
from tillhouse.streaming import layers, matching, runner, sales


class CrashingLake(Lake):
    """Lake that injects failures just before or after a commit, consuming one ``faults`` entry per transaction."""

    def __init__(self, lake: Lake, faults: list[str | None]):
        super().__init__(lake.spark, lake.folder.location)
        self._faults = faults

    @contextmanager
    def transaction(self):
        fault = self._faults.pop(0) if self._faults else None
        with super().transaction() as transaction:
            yield transaction
            if fault == "before commit":
                raise InterruptedError(fault)
        if fault == "after commit":
            raise InterruptedError(fault)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_data, monkeypatch, name
):
    original_start = runner.start
    faults = defaultdict(lambda: [None, "before commit", "after commit"])

    def run_with_restarts(stream, lake, stream_name, *args, **kwargs):
        while True:
            query = original_start(
                stream,
                CrashingLake(lake, faults[stream_name]),
                stream_name,
                *args,
                **kwargs,
            )
            try:
                query.awaitTermination()
            except StreamingQueryException as error:
                assert "InterruptedError" in str(error)
            else:
                return query

    monkeypatch.setattr(runner, "start", run_with_restarts)
    assert_matches_reference_sql(
        QUERIES[name](spark, odd_data, batches=4), name, odd_data
    )
    assert faults and not any(faults.values())


@pytest.fixture
def stream_weeks(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")

    def run_and_count_shuffled_rows(rows, interval=None) -> list[int]:
        """Stream additional rows and return the input row counts of the preliminary and final deduplication stages."""
        create_raw_df(spark, PURCHASES, rows).coalesce(1).write.parquet(
            input_dir, "append"
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            query = sales.track_sliding_weeks(
                runner.read_delivery_stream(spark, PURCHASES, input_dir), lake, interval
            )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        (batch,) = (
            progress for progress in query.recentProgress if progress.numInputRows
        )
        state_operators = reversed(batch.stateOperators)
        return [
            op.numRowsUpdated + op.customMetrics["numDroppedDuplicateRows"]
            for op in state_operators
        ]

    return run_and_count_shuffled_rows


LAMP = ("1", "7", "2024-05-01", "10", "Lamp")
BLANK = ("2", None, "2024-05-01", None, None)


def test_sliding_weeks_deduplicate_purchases_and_shuffle_only_hot_keys_twice(
    lake, stream_weeks
):
    invalid_rows = [
        (None, "7", "2024-05-01", "1", "Lamp"),
        ("3", "7", None, "1", "Lamp"),
    ]
    assert stream_weeks([LAMP, BLANK, BLANK, *invalid_rows]) == [0, 3]

    duplicate = ("01", "7", "2024-05-01 12:00:00", "10.0", "Lamp")
    corrected = ("1", "7", "2024-05-01", "12", "Lamp")
    first_stage_count, final_stage_count = stream_weeks(
        [*[duplicate] * 3000, ("4", "7", "2024-05-01", "-1", "Lamp")]
    )
    assert first_stage_count == 3000 and final_stage_count < 300

    assert stream_weeks([corrected, BLANK], interval="100 milliseconds") == [2, 2]
    assert_same_rows(
        sales.sliding_weeks(lake).select("nb_achats", "chiffre_affaires"),
        [(4, 21.0)] * 7,
    )


def test_sliding_weeks_started_with_interval_trigger_resume_in_catch_up_mode(
    lake, stream_weeks
):
    assert stream_weeks([LAMP], interval="100 milliseconds") == [1, 1]
    stream_weeks([BLANK, LAMP])
    assert_same_rows(
        sales.sliding_weeks(lake).select("nb_achats", "chiffre_affaires"),
        [(2, 10.0)] * 7,
    )


def test_rejected_and_late_purchases_are_written_to_side_tables(spark, lake, tmp_path):
    input_dir = str(tmp_path / "inbox")
    rows = [
        ("1", "7", "2024-12-25", "1", "Lamp"),
        ("2", "7", "2024-12-24", "2", "Lamp"),
        ("x", "7", None, "3", None),
    ]
    create_raw_df(spark, PURCHASES, rows).write.parquet(input_dir)
    stream = runner.read_delivery_stream(spark, PURCHASES, input_dir)
    runner.await_all(
        layers.clean_purchases(stream, lake), sales.track_daily_totals(stream, lake)
    )

    rejected = lake.read(silver.REJECTED[PURCHASES]).select(
        "id_achat", "montant", "reason"
    )
    assert collect_rows(rejected) == [("x", "3", "no_id")]
    assert collect_rows(lake.read(sales.LATE_PURCHASES).select("id_achat")) == [(2,)]


def test_running_stream_ingests_new_file(lake, tmp_path):
    write_file(tmp_path / "in/1/clients.csv", "id_client\n1\n")
    write_file(tmp_path / "uploading/clients.csv", "email,id_client\na,2\n")
    query = layers.ingest_uploads(lake, tmp_path / "in", interval="100 milliseconds")
    try:
        query.processAllAvailable()
        (tmp_path / "uploading").rename(tmp_path / "in/2")
        query.processAllAvailable()
    finally:
        query.stop()
    bronze_df = (
        lake.read(bronze.TABLES[CUSTOMERS])
        .orderBy("seq")
        .select("drop_id", "id_client", "email")
    )
    assert collect_rows(bronze_df) == [(1, "1", None), (2, "2", "a")]


def test_late_part_file_is_ingested_once_and_modified_file_raises(lake, tmp_path):
    for part in range(2):
        write_file(tmp_path / f"in/1/achats.csv/part-{part}.csv", f"id_achat\n{part}\n")
        layers.ingest_uploads(lake, tmp_path / "in").awaitTermination()
    assert_same_rows(
        lake.read(bronze.TABLES[PURCHASES]).select("id_achat"), [("0",), ("1",)]
    )

    write_file(tmp_path / "in/1/achats.csv/part-0.csv", "id_achat\n7\n")
    with pytest.raises(layers.ChangedUploadError, match="1/achats.csv/part-0.csv"):
        layers.ingest_uploads(lake, tmp_path / "in")


def test_purchase_is_buffered_until_customer_stream_passes_its_deadline(
    spark, lake, tmp_path
):
    def ingest_and_match(purchases, customers):
        streams = []
        for spec, rows in ((PURCHASES, purchases), (CUSTOMERS, customers)):
            create_df(spark, rows, inputs.BRONZE_INPUTS[spec].schema).write.parquet(
                str(tmp_path / spec.name), "append"
            )
            streams.append(
                runner.read_delivery_stream(spark, spec, tmp_path / spec.name)
            )
        matching.match_purchases(*streams, lake).awaitTermination()
        return lake.read(matching.MATCHED_PURCHASES).select(
            "id_client", "pays", "status"
        )

    def make_purchase(customer_id, day):
        return (
            customer_id,
            date(2025, 1, day),
            "1",
            str(customer_id),
            None,
            None,
            None,
        )

    def make_customer(customer_id, day):
        return (
            customer_id,
            date(2025, 1, day),
            str(customer_id),
            None,
            "made-up@example.test",
            None,
            "France",
        )

    assert_same_rows(
        ingest_and_match(
            [make_purchase(1, 1), make_purchase(2, 1), make_purchase(3, 1)],
            [make_customer(1, 8)],
        ),
        [],
    )
    finalized_rows = [
        (1, "France", "waited"),
        (2, "France", "waited"),
        (3, None, "expired"),
    ]
    assert_same_rows(
        ingest_and_match(
            [make_purchase(4, 9)],
            [make_customer(2, 8), make_customer(3, 9), make_customer(4, 9)],
        ),
        finalized_rows,
    )

    for _ in range(2):
        matching.flush_waiting_purchases(lake)
    matched = lake.read(matching.MATCHED_PURCHASES).select(
        "id_client", "pays", "status"
    )
    assert_same_rows(matched, [*finalized_rows, (4, "France", "ready")])

    ingest_and_match([], [(99, *make_customer(1, 10)[1:])])
    assert_same_rows(
        lake.read(matching.CANDIDATE_CUSTOMERS).select("seq"), [(1,), (2,), (3,), (4,)]
    )
