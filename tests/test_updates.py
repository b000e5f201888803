"""Test that incremental jobs are idempotent and match a full rebuild. All test rows are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    assert_matches_reference_sql,
    assert_same_rows,
    create_raw_df,
    get_executed_plan,
    create_df,
    collect_rows,
    count_scanned_rows,
    write_file,
)
from tillhouse.operators import cleaning, joins
from tillhouse.operators.joins import build_pruning_filter
from tillhouse.plans import bronze, gold, incremental, silver
from tillhouse.plans.current_state import CURRENT_PURCHASES
from tillhouse.runtime import session_settings
from tillhouse.sources import inputs
from tillhouse.sources.lake import Transaction
from tillhouse.specs import CUSTOMERS, PURCHASES

TODAY = date(2026, 2, 1)
DAILY = gold.KPIS["ca_by_day_country"]


def append_to_bronze(lake, spec, rows, first_seq=1):
    with lake.transaction() as transaction:
        bronze.append_rows(
            transaction, spec, create_raw_df(lake.spark, spec, rows, first_seq)
        )


def build_daily_revenue(lake):
    silver.build(lake)
    gold.build(lake, [DAILY.name])


def make_customer_row(customer_id: int, email: str, country: str = "France") -> tuple:
    return (str(customer_id), "Ana", email, "2023-01-01", country)


def test_out_of_order_row_reassigns_email_to_next_customer(spark, lake):
    def merge(rows, first_seq):
        with lake.transaction() as transaction:
            valid_df = cleaning.usable(
                create_raw_df(spark, CUSTOMERS, rows, first_seq), CUSTOMERS
            )
            return collect_rows(
                silver.merge_customers(transaction, valid_df).select(
                    "id_client", "email", "sign"
                )
            )

    assert_same_rows(
        merge([make_customer_row(1, "a"), make_customer_row(2, "a")], 10), [(1, "a", 1)]
    )
    assert_same_rows(merge([make_customer_row(2, "new")], 20), [])
    assert_same_rows(
        merge([make_customer_row(1, "b")], 5), [(1, "a", -1), (1, "b", 1), (2, "a", 1)]
    )
    assert_same_rows(merge([make_customer_row(1, "b")], 5), [])
    assert_same_rows(
        lake.read(silver.TABLES[CUSTOMERS]).select("id_client", "email"),
        [(1, "b"), (2, "a")],
    )


def test_served_tables_match_full_rebuild_after_replayed_deliveries(lake, odd_data):
    bronze.register_external_tables(lake, odd_data)
    silver.build(lake, before=date(2025, 10, 1))
    gold.build(lake)
    for since in (date(2025, 10, 1), date(2025, 9, 1)):
        incremental.catch_up(lake, since)
    for name in gold.SERVED:
        assert_matches_reference_sql(lake.read(gold.KPIS[name].table), name, odd_data)


def test_late_arriving_customer_rewrites_only_affected_periods(lake):
    sales = [
        ("1", "2023-05-01", "10"),
        ("1", "2024-05-01", "20"),
        ("2", "2024-05-01", "5"),
    ]
    for _ in range(2):
        append_to_bronze(lake, PURCHASES, [("1", *sale, "Lamp") for sale in sales])
    append_to_bronze(lake, CUSTOMERS, [make_customer_row(1, "a")])
    build_daily_revenue(lake)
    files_before = set(lake.read(DAILY.table).inputFiles())

    append_to_bronze(lake, CUSTOMERS, [make_customer_row(2, "b")], first_seq=2)
    incremental.catch_up(lake, date(2025, 1, 1))

    updated_df = lake.read(DAILY.table)
    assert_same_rows(
        updated_df,
        [(date(2023, 5, 1), "France", 10.0), (date(2024, 5, 1), "France", 25.0)],
    )
    (unchanged_file,) = files_before & set(updated_df.inputFiles())
    assert "part-2023" in unchanged_file


def test_new_drops_are_loaded_exactly_once_after_interruption(
    lake, tmp_path, monkeypatch
):
    append_to_bronze(lake, CUSTOMERS, [make_customer_row(1, "a")], first_seq=1000)
    append_to_bronze(lake, PURCHASES, [])
    build_daily_revenue(lake)
    source_dir = tmp_path / "in"
    write_file(
        source_dir / "1/clients.csv", "email,id_client,pays\nb,1,Spain\nc,2,Italy\n"
    )
    write_file(
        source_dir / "1/achats.csv",
        'id_achat,id_client,date_achat,montant\n1,1,2024-05-01,10\n"2\n',
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "refresh", raise_interrupted)
        incremental.load_new_drops(lake, source_dir, TODAY)
    assert len(incremental.load_new_drops(lake, source_dir, TODAY)) == 2

    paths_after_load = sorted((tmp_path / "the lake").rglob("*"))
    assert incremental.load_new_drops(lake, source_dir, TODAY) == []
    assert sorted((tmp_path / "the lake").rglob("*")) == paths_after_load

    write_file(
        source_dir / "2/achats.csv",
        "id_achat,id_client,date_achat,montant,produit\n1,2,2024-05-01,7\n",
    )
    write_file(
        source_dir / "3/achats.csv",
        "id_achat,id_client,date_achat,montant,produit\n1,2,2024-05-01,seven\n",
    )
    assert [
        upload.drop_id
        for upload in incremental.load_new_drops(
            lake, source_dir, TODAY, hold_back=True
        )
    ] == [2]

    assert_same_rows(
        lake.read(DAILY.table),
        [(date(2024, 5, 1), "France", 10.0), (date(2024, 5, 1), "Italy", 7.0)],
    )
    assert collect_rows(lake.read(bronze.MALFORMED[PURCHASES])) == [
        (1, "achats.csv", 2, '"2', "1/achats.csv")
    ]
    assert lake.read(bronze.TABLES[PURCHASES]).select("seq").distinct().count() == 3


def test_load_joins_existing_purchases_to_new_customers_in_one_pass(
    spark, lake, tmp_path, monkeypatch
):
    append_to_bronze(lake, CUSTOMERS, [make_customer_row(1, "a")], first_seq=1000)
    append_to_bronze(
        lake,
        PURCHASES,
        [
            ("1", customer_id, "2024-05-01", "5", "Lamp")
            for customer_id in ("1", "2", "2", "3", None)
        ],
    )
    build_daily_revenue(lake)
    write_file(
        tmp_path / "in/1/clients.csv",
        "id_client,email,pays\n1,b,Spain\n2,c,Italy\n2,c,Italy\n3,d,\n",
    )

    scanned_files = []
    original_frequent_values = joins.frequent_values

    def spy_frequent_values(df, *args):
        scanned_files.extend(df.inputFiles())
        return original_frequent_values(df, *args)

    monkeypatch.setattr(joins, "frequent_values", spy_frequent_values)
    with session_settings(spark, NO_BROADCAST):
        incremental.load_new_drops(lake, tmp_path / "in", TODAY)
    assert not any(silver.TABLES[PURCHASES].name in file for file in scanned_files)
    assert_same_rows(
        lake.read(DAILY.table),
        [(date(2024, 5, 1), "France", 5.0), (date(2024, 5, 1), "Italy", 10.0)],
    )


def test_files_are_identified_by_full_path(lake, tmp_path):
    append_to_bronze(lake, CUSTOMERS, [make_customer_row(1, "a")])
    append_to_bronze(lake, PURCHASES, [])
    build_daily_revenue(lake)
    for path in ("2024/01/achats.csv", "2025/01/achats.csv"):
        write_file(
            tmp_path / "in" / path,
            "id_achat,id_client,date_achat,montant\n1,1,2024-05-01,10\n",
        )
        assert [
            upload.path
            for upload in incremental.load_new_drops(lake, tmp_path / "in", TODAY)
        ] == [path]
    assert collect_rows(lake.read(DAILY.table)) == [(date(2024, 5, 1), "France", 20.0)]


def test_small_merge_prunes_scan_of_existing_customers(spark, lake):
    def make_customers(start: int, end: int):
        value_exprs = [
            "id AS seq",
            "id AS id_client",
            "md5(string(id)) AS email",
            "'Ana' AS nom",
            "'France' AS pays",
        ]
        date_exprs = [
            "DATE '2025-01-01' AS delivered_on",
            "date(NULL) AS date_inscription",
        ]
        return spark.range(start, end).selectExpr(*value_exprs, *date_exprs)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with lake.transaction() as transaction:
            silver.merge_customers(transaction, make_customers(0, 80_000))
    for column in ("id_client", "email"):
        assert (
            0
            < count_scanned_rows(
                lake.read(silver.FIRST_ROW_PER_ID).filter(
                    build_pruning_filter(make_customers(5, 25), column)
                )
            )
            < 20_000
        )

    files_before = set(lake.read(silver.TABLES[CUSTOMERS]).inputFiles())
    with lake.transaction() as transaction:
        assert (
            silver.merge_customers(transaction, make_customers(79_990, 80_010)).count()
            == 10
        )
    assert files_before < set(lake.read(silver.TABLES[CUSTOMERS]).inputFiles())


def test_replayed_and_overlapping_upserts_do_not_double_count(spark, lake):
    rows = [("1", "7", "2024-01-01", amount, "Lamp") for amount in ("10", "10", "12")]
    CURRENT_PURCHASES.upsert(
        lake, create_raw_df(spark, PURCHASES, rows[1:], first_seq=2)
    )
    for _ in range(2):
        CURRENT_PURCHASES.upsert(lake, create_raw_df(spark, PURCHASES, rows))
    current_df = lake.read(CURRENT_PURCHASES.table).select(
        "id_achat", "montant", "nb_deliveries"
    )
    assert collect_rows(current_df) == [(1, Decimal("12.00"), 3)]


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the last DataFrame appended to each table, keyed by table name."""
    appended_by_table = {}
    original_append = Transaction.append

    def spy_append(transaction, table, df):
        appended_by_table[table.name] = df
        return original_append(transaction, table, df)

    monkeypatch.setattr(Transaction, "append", spy_append)
    return appended_by_table


def test_upsert_shuffles_once_and_writes_files_with_disjoint_key_ranges(
    spark, lake, written
):
    rows = [(str(i * 7 % 400), "7", "2024-01-01", "1", "Lamp") for i in range(600)]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        CURRENT_PURCHASES.upsert(lake, create_raw_df(spark, PURCHASES, rows))
    plan = get_executed_plan(written[CURRENT_PURCHASES.table.name])
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
    assert CURRENT_PURCHASES.table.cluster_by is None

    current_df = lake.read(CURRENT_PURCHASES.table)
    files_before = set(current_df.inputFiles())
    file_bounds_df = current_df.groupBy("_metadata.file_path").agg(
        F.min("id_achat"), F.max("id_achat")
    )
    key_ranges = sorted(row[1:] for row in collect_rows(file_bounds_df))
    assert len(key_ranges) > 1 and all(
        lower[1] < upper[0] for lower, upper in pairwise(key_ranges)
    )

    CURRENT_PURCHASES.upsert(
        lake, create_raw_df(spark, PURCHASES, rows[:1], first_seq=601)
    )
    assert len(files_before - set(lake.read(CURRENT_PURCHASES.table).inputFiles())) == 1


def test_upsert_preaggregates_hot_key_before_range_partitioning(
    spark, lake, monkeypatch
):
    rows = [
        (str(0 if i % 3 == 0 else i), "7", "2024-01-01", str(i), "Lamp")
        for i in range(6000)
    ]
    purchases = create_raw_df(spark, PURCHASES, rows)
    hot_key_counts = []
    original_repartition_by_range = type(purchases).repartitionByRange

    def spy_repartition_by_range(df, *keys):
        hot_key_counts.append(df.filter("id_achat = 0").count())
        return original_repartition_by_range(df, *keys)

    monkeypatch.setattr(type(purchases), "repartitionByRange", spy_repartition_by_range)
    CURRENT_PURCHASES.upsert(lake, purchases)
    assert hot_key_counts == [1]
    current_df = lake.read(CURRENT_PURCHASES.table).select(
        "id_achat", "montant", "nb_deliveries"
    )
    assert_same_rows(
        current_df, [(0, 5997, 2000), *((i, i, 1) for i in range(6000) if i % 3)]
    )


def test_upsert_handles_nulls_duplicates_and_empty_batches(spark, lake):
    first_date = date(2025, 1, 1)
    second_date = date(2025, 11, 1)
    first_batch = [
        (1, first_date, "1", "7", "2024-01-01", "10", "Lamp"),
        (2, first_date, None, "7", None, "3", None),
    ]
    duplicates = [(3, first_date, "2", None, "soon", "5", "")] * 2
    second_batch = [
        (4, second_date, "001", None, None, None, None),
        (5, second_date, "x", "7", None, None, None),
    ]
    for rows in ([], first_batch + duplicates, [], second_batch):
        CURRENT_PURCHASES.upsert(
            lake, create_df(spark, rows, inputs.BRONZE_INPUTS[PURCHASES].schema)
        )
    changes_df = CURRENT_PURCHASES.changes_since(lake, second_date).select(
        *PURCHASES.columns, "nb_deliveries", "action"
    )
    assert_same_rows(
        changes_df,
        [
            (1, None, None, None, None, 2, "updated"),
            (2, None, None, 5, None, 2, "kept"),
        ],
    )
