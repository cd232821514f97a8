"""Test that date-partitioned tables lose no rows when a write is interrupted."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from gondola.sources.database import Database
from gondola.sources.html_folder import describe_files, read_folder
from gondola.sources.json_lines import export_json, read_export
from gondola.sources.tables import DatePartitionedTable
from tests.building import day, make_dataframe, make_product, make_raw_store, store
from tests.comparing import Stopped, assert_same_rows, get_parquet_mtimes, collect_rows


@pytest.fixture
def table(spark, warehouse):
    warehouse.prod_products.overwrite(
        make_dataframe(
            spark, "prod_products", [make_product("a", on=1), make_product("b", on=2)]
        )
    )
    return warehouse.prod_products


def names(table):
    return sorted(row.name for row in table.read().collect())


def renamed(stored):
    return stored.withColumn("name", concat("name", lit("+")))


def test_missing_table_reads_as_empty(warehouse):
    assert warehouse.prod_products.read().collect() == []
    assert warehouse.prod_products.max_id() is None


def test_update_preserves_other_partitions_and_removes_pending_files(table):
    mtimes_before = get_parquet_mtimes(f"{table.folder.path}/extracted_date={day(1)}")
    table.update([day(2)], renamed)
    assert names(table) == ["a", "b+"]
    assert (
        get_parquet_mtimes(f"{table.folder.path}/extracted_date={day(1)}")
        == mtimes_before
    )
    assert not get_parquet_mtimes(f"{table.folder.path}/_pending")


def test_update_can_delete_all_rows_in_partition(table):
    table.update([day(2)], lambda stored: stored.where("name = 'other'"))
    assert names(table) == ["a"]
    assert (table.max_id(), table.max_id([day(2)])) == (1, None)


def test_failed_update_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="made-up failure"):
        table.update(
            [day(2)],
            lambda stored: stored.withColumn(
                "name", raise_error(lit("made-up failure"))
            ),
        )
    table.recover()
    assert names(table) == ["a", "b"]


@pytest.fixture
def half_replaced(spark, table, monkeypatch):
    """Return a table whose update failed between deleting a partition's old files and adding the new ones."""

    def delete_partition_and_fail(self, pending):
        shutil.rmtree(f"{self.folder.path}/extracted_date={day(2)}")
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(DatePartitionedTable, "_apply", delete_partition_and_fail)
        table.update([day(2)], renamed)
    assert spark.read.parquet(table.folder.path).count() == 1
    return table


def test_readers_see_all_rows_after_interrupted_update(half_replaced):
    assert names(half_replaced) == ["a", "b+"]
    assert (half_replaced.dates(), half_replaced.max_id()) == ([day(1), day(2)], 2)


def test_interrupted_update_is_recovered_exactly_once(half_replaced):
    half_replaced.update([day(2)], renamed)
    half_replaced.recover()
    assert names(half_replaced) == ["a", "b++"]


def test_recovery_preserves_rows_appended_after_interrupted_update(
    spark, half_replaced
):
    half_replaced.append(
        make_dataframe(spark, "prod_products", [make_product("c", on=2)])
    )
    half_replaced.recover()
    assert names(half_replaced) == ["a", "b+", "c"]


def test_add_unseen_skips_duplicates_and_existing_rows(spark, table):
    df = make_dataframe(
        spark,
        "prod_products",
        [make_product("a", on=1), *[make_product("c", on=3, id=3)] * 2],
    )
    assert [table.add_unseen(df, "id") for _ in range(2)] == [[day(1), day(3)]] * 2
    assert names(table) == ["a", "b", "c"]


def test_replace_snapshots_overwrites_only_reloaded_snapshots(spark, warehouse):
    def make_stores_df(*rows):
        return make_dataframe(spark, "raw_stores", rows).withColumns(
            {"document_id": lit(1), "pos": lit(0)}
        )

    raw_table = warehouse.raw("xml_stores")
    special_char_name = "Día/Noche"
    initial_df = make_stores_df(
        make_raw_store("old"),
        make_raw_store("gone", supermarket=special_char_name),
        make_raw_store("kept", supermarket="otro"),
    )
    raw_table.replace_snapshots(initial_df, initial_df)
    raw_table.replace_snapshots(
        make_stores_df(
            make_raw_store(""), make_raw_store("", supermarket=special_char_name)
        ),
        make_stores_df(make_raw_store("new")),
    )
    landed_df = raw_table.read().select("supermarket", "store_id", "pos")
    assert sorted(landed_df.collect()) == [("otro", "kept", "0"), ("sur", "new", "0")]


def test_read_folder_ignores_subfolders(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "missing"))
    assert read_folder(spark, str(tmp_path)).isEmpty()

    (tmp_path / "errors").mkdir()
    # c.html deliberately contains invalid UTF-8.
    for name, body in {
        "a b%.html": "ñ\r\n".encode(),
        "c.html": b"\xff",
        "d.dat": b"x",
        "errors/e.html": b"x",
    }.items():
        (tmp_path / name).write_bytes(body)
    file_stats_df = describe_files(read_folder(spark, str(tmp_path)))
    assert sorted(file_stats_df.collect()) == [
        ("a b%.html", 4, True, 3),
        ("c.html", 1, False, None),
    ]


def test_read_folder_handles_special_file_names_and_partition_like_subfolders(
    spark, tmp_path
):
    file_names = [".c.html", "_b.html", "a.html", "http:__h_x.html"]
    (tmp_path / "page=2").mkdir()
    (tmp_path / "folder.html").mkdir()
    for name in [*file_names, "page=2/sub.html"]:
        (tmp_path / name).write_text(name)
    for path in (str(tmp_path), tmp_path.as_uri()):
        assert sorted(read_folder(spark, path).collect()) == [
            (name, name.encode()) for name in file_names
        ]


def test_export_json_writes_explicit_nulls_and_overwrites_previous_export(
    spark, tmp_path
):
    df = make_dataframe(spark, "prod_products", [make_product("Piña", url=None)])
    path = str(tmp_path / "export")
    for _ in range(2):
        export_json(df, path)
    (line,) = "".join(
        file.read_text("utf-8") for file in Path(path).glob("*.json")
    ).splitlines()
    assert (
        '"price":1.00' in line
        and '"url":null' in line
        and '"2025-03-30T00:00:00.000001Z"' in line
    )
    assert collect_rows(read_export(spark, path, df.schema)) == collect_rows(df)
    with pytest.raises(FileExistsError):
        export_json(df, str(tmp_path))


def test_replace_table_overwrites_existing_rows(spark):
    database = Database.from_session(spark)
    for num_rows in (30, 20):
        df = make_dataframe(
            spark,
            "prod_stores",
            [store(f"tienda {i} ", holidays=None) for i in range(num_rows)],
        )
        database.replace_table(df, "stores_under_test")
    assert_same_rows(
        collect_rows(database.read_table(spark, "stores_under_test")), collect_rows(df)
    )
