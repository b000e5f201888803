"""Test CSV file discovery, parsing, record numbering and export. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_rows,
    write_file,
)
from tillhouse.functions.csv_text import split_fields
from tillhouse.operators import cleaning, csv_records
from tillhouse.operators.frames import block_id_sql
from tillhouse.plans import bronze, typed_tables, validation
from tillhouse.queries import common
from tillhouse.runtime import session_settings
from tillhouse.sources import csv_files, inputs
from tillhouse.specs import CUSTOMERS, PURCHASES

TODAY = date(2026, 2, 1)
PURCHASE_HEADER = "id_achat,id_client,date_achat,montant,produit"


def parse_strict_csv_line(line: str) -> list[str] | None:
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('",a \\', min_size=1, max_size=8), min_size=100, max_size=200))
def test_split_fields_matches_strict_csv_reader(spark, lines):
    fields_df = create_df(spark, [(line,) for line in lines], "line STRING").select(
        split_fields("line")
    )
    assert [fields for (fields,) in collect_rows(fields_df)] == [
        parse_strict_csv_line(line) for line in lines
    ]


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a", ' * 100_000
    line = '1,"' + text.replace('"', '""') + '"'
    assert collect_rows(
        create_df(spark, [(line,)], "line STRING").select(split_fields("line"))
    ) == [(["1", text],)]


def test_find_uploads_supports_all_directory_layouts(spark, tmp_path):
    paths = [
        "clients.csv",
        "7/achats.csv",
        "drop_id=8/file_name=achats.csv/part-0.txt",
        "9/clients.csv/part-1.csv",
    ]
    for path in paths:
        write_file(tmp_path / "my files" / path, "a\n")
    actual = {
        (upload.drop_id, upload.file_name)
        for upload in csv_files.find_uploads(spark, tmp_path / "my files")
    }
    assert actual == {
        (None, "clients.csv"),
        (7, "achats.csv"),
        (8, "achats.csv"),
        (9, "clients.csv"),
    }


def test_ingest_preserves_record_order_across_splits_and_drops(spark, lake, tmp_path):
    for drop_id in (9, 10):
        records = [f"{n},{drop_id},2024-01-01,1.00,Lamp\r\n\r\n" for n in range(1, 601)]
        write_file(
            tmp_path / f"in/{drop_id}/achats.csv",
            " \n" * 3000 + f"{PURCHASE_HEADER}\r\n" + "".join(records),
        )

    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "4096", **NO_BROADCAST}
    ):
        bronze.ingest(lake, tmp_path / "in", TODAY)

    bronze_df = (
        lake.read(bronze.TABLES[PURCHASES])
        .orderBy("seq")
        .select("drop_id", "record_no", "id_achat", "produit")
    )
    assert collect_rows(bronze_df) == [
        (drop_id, n, str(n), "Lamp") for drop_id in (9, 10) for n in range(1, 601)
    ]


@pytest.mark.parametrize(
    "setting",
    ["spark.sql.files.maxPartitionBytes", "spark.sql.leafNodeDefaultParallelism"],
)
def test_record_numbers_are_stable_when_partition_config_changes_after_counting(
    spark, tmp_path, setting
):
    write_file(
        tmp_path / "in/achats.csv",
        "id_achat\n" + "".join(f"{n}\n" for n in range(1, 3000)),
    )
    uploads = csv_files.find_uploads(spark, tmp_path / "in")

    with session_settings(
        spark, {"spark.sql.files.openCostInBytes": "500", setting: "1000"}
    ):
        lines_df = csv_files.read_numbered_lines(spark, uploads)
        spark.conf.set(setting, "3000" if setting.endswith("Bytes") else "2")
        records_df = lines_df.filter("is_record").select("record_no", "line_text")

        assert_same_rows(records_df, [(n, str(n)) for n in range(1, 3000)])
        assert not re.search(
            "InMemoryTableScan|hashpartitioning", get_executed_plan(records_df)
        )


def test_large_source_file_is_written_unchanged_as_multiple_part_files(spark, tmp_path):
    lines = [f' "line", {n} ' for n in range(2000)]
    lines_df = create_df(
        spark,
        [(n, 1, "achats.csv", line) for n, line in enumerate(lines)][::-1],
        inputs.SOURCE_LINES.schema,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        csv_files.write_source_files(lines_df, tmp_path / "in")

    part_files = sorted((tmp_path / "in").rglob("part-*"))
    assert len(part_files) > 1
    assert (
        "".join(part_file.read_text() for part_file in part_files).splitlines() == lines
    )


def test_first_record_of_part_file_keeps_byte_order_mark(spark, lake, tmp_path):
    lines = [PURCHASE_HEADER, *["\ufeff1"] * 200]
    lines_df = create_df(
        spark,
        [(n, 1, "achats.csv", line) for n, line in enumerate(lines)],
        inputs.SOURCE_LINES.schema,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        csv_files.write_source_files(lines_df, tmp_path / "in")
    bronze.ingest(lake, tmp_path / "in", TODAY)
    assert (
        collect_rows(lake.read(bronze.TABLES[PURCHASES]).select("id_achat"))
        == [("\ufeff1",)] * 200
    )


def test_line_numbers_are_independent_of_block_size(spark, odd_data):
    lines_df = common.source_lines(spark, odd_data)
    assert_same_rows(
        csv_records.number_lines(lines_df, 1000),
        csv_records.number_lines(lines_df, 10**12),
    )


def test_blocks_keep_target_size_with_sparse_ids(spark):
    lines_df = spark.range(1000).selectExpr("id * 1000000007 AS line_id")
    sizes = [
        size
        for _, size in collect_rows(
            lines_df.selectExpr(block_id_sql(lines_df, "line_id", 100))
            .groupBy("block")
            .count()
        )
    ]
    assert max(sizes) == 100 and len(sizes) <= 11


def test_reingest_overwrites_bronze(lake, tmp_path):
    write_file(tmp_path / "in/achats.csv", f'{PURCHASE_HEADER}\n1,N/A\n2,"open\n')
    for _ in range(2):
        bronze.ingest(lake, tmp_path / "in", TODAY)

    columns = ["record_no", "id_achat", "id_client", "montant", "corrupt_record"]
    bronze_df = lake.read(bronze.TABLES[PURCHASES]).select(columns)
    assert_same_rows(
        bronze_df, [(1, "1", "N/A", None, None), (2, None, None, None, '2,"open')]
    )
    assert collect_rows(lake.read(bronze.MALFORMED[PURCHASES])) == [
        (None, "achats.csv", 2, '2,"open', "achats.csv")
    ]


def test_validation_quarantines_invalid_records_and_rejects_their_files(
    spark, lake, tmp_path
):
    write_file(tmp_path / "in/1/achats.csv", f"{PURCHASE_HEADER}\n1,2,bad date\n")
    write_file(
        tmp_path / "in/2/achats.csv", f'{PURCHASE_HEADER}\n"1\n1,2,,,,\n1,\n1,2,,x\n'
    )
    write_file(tmp_path / "in/3/achats.csv", "\n \n")

    valid_uploads = validation.filter_valid_uploads(
        lake, csv_files.find_uploads(spark, tmp_path / "in")
    )

    assert [upload.drop_id for upload in valid_uploads] == [1]
    invalid_df = lake.read(validation.INVALID_RECORDS).select(
        "drop_id", "record_no", "reason"
    )
    assert_same_rows(
        invalid_df,
        [
            (2, 1, "bad_quoting"),
            (2, 2, "too_long"),
            (2, 3, "bad_values"),
            (2, 4, "bad_values"),
        ],
    )


def test_validation_returns_no_results_when_no_file_has_a_spec(spark, lake, tmp_path):
    write_file(tmp_path / "in/retours.csv", '"broken\n')
    assert validation.validate_uploads(
        lake, csv_files.find_uploads(spark, tmp_path / "in")
    ).isEmpty()


def test_file_without_spec_is_stored_with_inferred_types(spark, lake, tmp_path):
    write_file(tmp_path / "earlier/stock.csv", "produit\nLamp\n")
    write_file(
        tmp_path / "in/retours.csv",
        'id,frais,le motif,ID,\n1,2,"a,b",7\n 2 ,N/A,None,8\n3,1,x,,,surplus\n',
    )
    typed_tables.store(tmp_path / "earlier", lake)
    columns = (
        typed_tables.store(tmp_path / "in/retours.csv", lake)
        .orderBy("column_no")
        .collect()
    )

    assert [column.column_name for column in columns] == [
        "id",
        "frais",
        "le motif",
        "ID",
        "",
    ]
    (table_dir,) = (tmp_path / "the lake/typed").iterdir()
    typed_df = spark.read.parquet(str(table_dir)).select(
        [column.stored_name for column in columns]
    )
    assert [sql_type for _, sql_type in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "bigint",
        "double",
    ]
    assert_same_rows(typed_df, [(1, 2.0, "a,b", 7, None), (2, None, None, 8, None)])


def test_csv_export_round_trips(spark, tmp_path, odd_data):
    customers_df = common.clean_customers(spark, odd_data).select(*CUSTOMERS.columns)
    export_dir = tmp_path / "export"
    for _ in range(2):
        csv_files.write({CUSTOMERS: customers_df.coalesce(1)}, export_dir)

    (part_file,) = export_dir.rglob("part-*")
    assert part_file.parent == export_dir / "clients.csv"
    text = part_file.read_bytes().decode()
    header, *records = csv.reader(io.StringIO(text, newline=""), strict=True)
    assert header == list(CUSTOMERS.columns)
    reloaded_df = create_df(
        spark,
        [(n, TODAY, *record) for n, record in enumerate(records)],
        inputs.BRONZE_INPUTS[CUSTOMERS].schema,
    )
    assert_same_rows(
        cleaning.clean(reloaded_df, CUSTOMERS).select(*CUSTOMERS.columns), customers_df
    )

    written_records = [
        record
        for (record,) in collect_rows(
            csv_files.read_written_records(spark, CUSTOMERS, export_dir)
        )
    ]
    assert text == "".join(f"{line}\n" for line in [",".join(header), *written_records])
