from __future__ import annotations

import shutil
from pathlib import Path

import duckdb
import pytest

from tests.support import assert_same_rows, create_df, collect_rows, write_file
from tillhouse.sources import lake as lake_module
from tillhouse.sources.folder import Folder
from tillhouse.sources.lake import Lake, Table

PRICES = Table("test/prices", {"id": "BIGINT", "price": "INT"}, split_by="id DIV 10")
OTHER_TABLE = Table("test/other", PRICES.columns)


@pytest.fixture
def prices(spark):
    return lambda *rows: create_df(spark, rows, PRICES.schema)


def get_lake_root(lake: Lake) -> Path:
    return Path(lake.folder.location.removeprefix("file:"))


def read_parquet_rows(directory: Path) -> list[tuple]:
    """Recursively read all Parquet rows in a directory, bypassing the lake API as an external reader would."""
    return duckdb.read_parquet(
        [str(file) for file in directory.rglob("*.parquet")]
    ).fetchall()


def test_unwritten_table_reads_as_empty_but_fails_require(lake):
    assert lake.read(PRICES).dtypes == [("id", "bigint"), ("price", "int")]
    assert lake.read(PRICES).isEmpty()
    with pytest.raises(LookupError, match="test/prices"):
        lake.require(PRICES)


@pytest.mark.parametrize("table", [PRICES, OTHER_TABLE], ids=["split", "whole"])
@pytest.mark.parametrize("latest", [[(2, 6), (12, 6)], []])
def test_replace_preserves_table_path_and_leaves_no_stale_data(
    spark, lake, prices, table, latest
):
    lake.replace(table, prices((1, 5), (21, 5)))
    lake.replace(table, prices(*latest))

    parquet_df = spark.read.parquet(str(get_lake_root(lake) / table.name))
    assert parquet_df.columns == ["id", "price"]
    assert_same_rows(parquet_df, latest)
    assert_same_rows(read_parquet_rows(get_lake_root(lake)), latest)


def test_replace_archives_files_from_previous_application(lake, prices, monkeypatch):
    lake.replace(OTHER_TABLE, prices((1, 5)))
    monkeypatch.setattr(lake_module, "_own_files", set())
    lake.replace(OTHER_TABLE, prices((2, 6)))
    assert read_parquet_rows(get_lake_root(lake) / OTHER_TABLE.name) == [(2, 6)]
    assert read_parquet_rows(get_lake_root(lake) / "_retired") == [(1, 5)]


def test_replace_rejects_directory_with_unmanaged_files(lake, prices):
    write_file(get_lake_root(lake) / OTHER_TABLE.name / "notes.txt", "mine")
    with pytest.raises(FileExistsError, match="test/other"):
        lake.replace(OTHER_TABLE, prices((1, 5)))
    assert [file.name for file in get_lake_root(lake).rglob("*") if file.is_file()] == [
        "notes.txt"
    ]


def test_failed_transaction_rolls_back(lake, prices):
    lake.replace(PRICES, prices((1, 5)))
    with pytest.raises(InterruptedError), lake.transaction() as transaction:
        transaction.append(PRICES, prices((2, 6)))
        transaction.replace(OTHER_TABLE, prices((3, 7)))
        transaction.set_mark("progress", 1)
        raise InterruptedError

    assert read_parquet_rows(get_lake_root(lake)) == [(1, 5)]
    assert not lake.has(OTHER_TABLE)
    assert lake.mark("progress") is None


@pytest.mark.parametrize("renames_done", range(9))
def test_commit_is_atomic_when_interrupted_at_any_rename(
    spark, lake, prices, monkeypatch, renames_done
):
    def commit(price: int) -> None:
        with lake.transaction() as transaction:
            transaction.overwrite_keys(
                PRICES, prices((1, 0)).select("id"), prices((1, price))
            )
            transaction.replace(OTHER_TABLE, prices((2, price)))
            transaction.set_mark("price", price)

    commit(5)
    original_rename = Folder.rename
    allowed_renames = iter(range(renames_done))

    def rename_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_rename(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_or_fail)
        commit(6)

    # The first rename stages the partitioned table's file; the second commits the log of pending renames.
    reopened_lake = Lake(spark, lake.folder.location)
    price = 6 if renames_done >= 2 else 5
    assert reopened_lake.mark("price") == price
    assert_same_rows(
        read_parquet_rows(get_lake_root(lake) / "test"), [(1, price), (2, price)]
    )


def test_upsert_rewrites_only_files_with_matching_keys(lake, prices):
    original_files = set(
        lake.replace(
            PRICES, prices((1, 5), (2, 5), (11, 5), (21, 5)).coalesce(1)
        ).inputFiles()
    )
    updates_df = prices((1, 9), (31, 9))
    with lake.transaction() as transaction:
        transaction.overwrite_keys(PRICES, updates_df.select("id"), updates_df)

    assert_same_rows(lake.read(PRICES), [(1, 9), (2, 5), (11, 5), (21, 5), (31, 9)])
    assert len(original_files - set(lake.read(PRICES).inputFiles())) == 1


def test_transaction_overwrites_staged_rows_and_reports_pending_version(lake, prices):
    with lake.transaction() as transaction:
        transaction.replace(PRICES, prices((1, 5), (11, 5)))
        first_version = transaction.version(PRICES)
        transaction.overwrite_keys(PRICES, prices((1, 9)).select("id"), prices((1, 9)))
        final_version = transaction.version(PRICES)
    assert_same_rows(read_parquet_rows(get_lake_root(lake)), [(1, 9), (11, 5)])
    assert lake.version(PRICES) == final_version != first_version


def test_max_value_is_read_from_parquet_footer(lake, prices):
    lake.replace(OTHER_TABLE, prices((3, 5), (41, 5), (None, 5)).coalesce(1))
    # Deliberately corrupt the data pages so that only the footer is readable.
    (file,) = get_lake_root(lake).rglob("part-*.parquet")
    data = file.read_bytes()
    footer_size = int.from_bytes(data[-8:-4], "little") + 8
    lake.folder.write(
        f"{PRICES.name}/{file.name}",
        data[:4].ljust(len(data) - footer_size) + data[-footer_size:],
    )
    assert lake.highest(PRICES, "id") == 41


def test_max_value_handles_empty_null_staged_and_linked_files(lake, prices, tmp_path):
    assert lake.highest(OTHER_TABLE, "id") is None
    with lake.transaction() as transaction:
        for rows, expected_max in (
            ([], None),
            ([(-2, 5), (-2, 5)], -2),
            ([(None, 5)], -2),
        ):
            transaction.append(OTHER_TABLE, prices(*rows))
            assert transaction.highest(OTHER_TABLE, "id") == expected_max
        prices((7, 5)).selectExpr("99L AS extra", "price", "id").write.parquet(
            str(tmp_path / "outside")
        )
        transaction.link(OTHER_TABLE, (tmp_path / "outside").as_uri())
    assert lake.highest(OTHER_TABLE, "id") == 7


def test_concurrent_writes_to_different_tables_succeed(spark, lake, prices):
    with lake.transaction() as transaction:
        transaction.replace(PRICES, prices((1, 5)))
        Lake(spark, lake.folder.location).replace(OTHER_TABLE, prices((2, 6)))
    assert (collect_rows(lake.read(PRICES)), collect_rows(lake.read(OTHER_TABLE))) == (
        [(1, 5)],
        [(2, 6)],
    )


def test_copied_lake_reads_from_new_location(spark, tmp_path, prices):
    lake = Lake(spark, str(tmp_path / "first"))
    lake.replace(PRICES, prices((1, 5), (11, 5)))
    with lake.transaction() as transaction:
        transaction.overwrite_keys(PRICES, prices((1, 9)).select("id"), prices((1, 9)))
    shutil.copytree(tmp_path / "first", tmp_path / "second")

    copied_df = Lake(spark, str(tmp_path / "second")).read(PRICES)
    assert_same_rows(copied_df, [(1, 9), (11, 5)])
    assert all("/second/" in file for file in copied_df.inputFiles())
