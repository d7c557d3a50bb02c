"""Tests for input readers, CSV I/O, the result store and the database."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stocksieve.operators.ordering import last_per_key
from stocksieve.plans import ingest
from stocksieve.sources.csv import read_csv, write_csv
from stocksieve.sources.keyed import KeyedTable, append_new_rows
from stocksieve.sources.store import Output, Store
from stocksieve.sources.tables import MissingColumnsError, read_table
from tests.awkward import EDGE_CASE_TEXTS
from tests.support import (
    add_file,
    make_arrow_table,
    stopping_at_commit,
    collect_sorted_tuples,
)

COLUMNS = {"id": "bigint", "code": "string"}


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="catalog_rows.parquet"):
        read_table(spark, str(tmp_path), "catalog_rows")


def test_missing_columns_error_includes_column_names(spark, tmp_path):
    add_file(
        tmp_path,
        "catalog_rows",
        make_arrow_table("catalog_rows", []).drop(["grupo", "tipo"]),
    )
    with pytest.raises(MissingColumnsError, match="grupo, tipo"):
        read_table(spark, str(tmp_path), "catalog_rows")


def test_csv_round_trips_edge_case_strings_with_spark_and_stdlib_readers(
    spark, out_dir
):
    rows = list(enumerate([*EDGE_CASE_TEXTS, "007.0", "x" * 40_000]))
    write_csv(
        spark.createDataFrame(rows, "id bigint, code string").coalesce(1), out_dir
    )

    assert (
        collect_sorted_tuples(read_csv(spark, out_dir, COLUMNS, keep_empty=True))
        == rows
    )
    assert collect_sorted_tuples(read_csv(spark, out_dir, COLUMNS)) == [
        (n, code or None) for n, code in rows
    ]
    [path] = Path(out_dir).glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["code"] for row in csv.DictReader(csv_file)] == [
            code or "" for _, code in rows
        ]


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "export [1].csv"
    path.write_bytes("code,Cod. extra,id\r\n007,x,1\r\n".encode("utf-8-sig"))
    assert collect_sorted_tuples(read_csv(spark, str(path), COLUMNS)) == [(1, "007")]
    extended_schema = {**COLUMNS, "name": "string"}
    assert collect_sorted_tuples(
        read_csv(spark, str(path), extended_schema, required=COLUMNS)
    ) == [(1, "007", None)]
    with pytest.raises(MissingColumnsError, match="name"):
        read_csv(spark, str(path), extended_schema)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv"), COLUMNS)


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id,code\nuno,007\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "rows.csv"), COLUMNS).collect()


def test_csv_import_maps_free_form_headers_to_catalog_schema(spark, tmp_path, out_dir):
    export_path = tmp_path / "planta.csv"
    export_path.write_text(
        "Producto,Código,DESC. CORTA,,Descripción Larga,Producto\n"
        'x,007,Tubo,,"Tubo,\nlargo: 2",10 - Tubo\n'
        ",008\n"
    )
    catalog_df = ingest.csv_import(spark, out_dir, str(export_path))
    actual_df = catalog_df.select(
        "row_id", "catalog_name", "material_id", "desc_larga", "codigo", "tipo"
    )
    assert collect_sorted_tuples(actual_df) == [
        (1, "planta.csv", "007", "Tubo,\nlargo: 2", "10", None),
        (2, "planta.csv", "008", None, None, None),
    ]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        ingest.csv_import(spark, out_dir, str(export_path))


@pytest.mark.parametrize("content", ["Producto,Notas\n1,2\n", ""])
def test_csv_import_fails_without_description_columns(
    spark, tmp_path, out_dir, content
):
    (tmp_path / "planta.csv").write_text(content)
    with pytest.raises(MissingColumnsError, match="desc_larga, .*desc_corta"):
        ingest.csv_import(spark, out_dir, str(tmp_path / "planta.csv"))


def test_commits_append_and_replace(spark, tmp_path):
    store_dir = str(tmp_path / "results [new] 100%")
    for n in range(5):
        df = spark.range(n, n + 1)
        store = Store(spark, store_dir)
        store.commit(replace={"last": df}, append={"all": df}, step="s", number=n)
    store = Store(spark, store_dir)
    assert store.tables() == ["all", "last"]
    assert (
        collect_sorted_tuples(store.read("last"))
        == collect_sorted_tuples(store.last_written("all"))
        == [(4,)]
    )
    assert store.read("all").count() == 5
    assert store.done("s", 4) and not store.done("s", 5) and not store.done("other")


def test_failed_commit_leaves_all_tables_unchanged(spark, out_dir):
    Store(spark, out_dir).commit(append={"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(
        F.raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(Exception, match="disk full"):
        Store(spark, out_dir).commit(
            append={"a": spark.range(9), "b": failing_df}, step="load"
        )
    store = Store(spark, out_dir)
    assert (store.read("a").count(), store.read("b").count(), store.done("load")) == (
        1,
        1,
        False,
    )


def test_stale_store_reads_its_snapshot_and_rejects_writes(spark, out_dir):
    Store(spark, out_dir).save("a", spark.range(1))
    stale_store = Store(spark, out_dir)
    Store(spark, out_dir).save("a", spark.range(2))
    assert stale_store.read("a").count() == 1
    with pytest.raises(FileExistsError):
        stale_store.save("a", spark.range(3))
    assert Store(spark, out_dir).read("a").count() == 2


def test_store_reads_only_requested_partition(spark, out_dir):
    store = Store(spark, out_dir)
    for start in (0, 2):
        df = spark.range(start, start + 2).withColumn(
            "side", F.expr("if(id = 0, 'x', 'y')")
        )
        store.commit(append={"a": Output(df, section="side")})
    assert collect_sorted_tuples(store.read("a", "y")) == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(store.read("a", "z")) == []
    assert store.read("a").count() == 4


def test_append_to_working_copy_does_not_modify_source(spark, tiny_dir, out_dir):
    store = Store(spark, out_dir)
    [codes_df] = store.working_copies(tiny_dir, "unspsc_codes")
    n_original = codes_df.count()
    store.commit(append={"unspsc_codes": codes_df.limit(2)})
    assert (
        Store(spark, out_dir).working_copies(tiny_dir, "unspsc_codes")[0].count()
        == n_original + 2
    )
    assert read_table(spark, tiny_dir, "unspsc_codes").count() == n_original


def test_append_new_rows_skips_duplicates(spark, out_dir):
    def append_rows(*rows):
        df = spark.createDataFrame(rows, "id bigint, code string")
        return collect_sorted_tuples(append_new_rows(Store(spark, out_dir), "list", df))

    assert append_rows((1, None), (1, None)) == [(1, None)]
    folders = Store(spark, out_dir).folders("list")
    assert append_rows() == append_rows((1, None)) == [(1, None)]
    with stopping_at_commit(1):
        append_rows((2, "x"))
    assert Store(spark, out_dir).folders("list") == folders
    assert append_rows((1, None), (2, "x")) == [(1, None), (2, "x")]


def test_compaction_preserves_keyed_table_contents(spark, out_dir):
    table = KeyedTable(
        "latest", lambda df: last_per_key(df, ["id"], "load"), max_parts=2
    )
    store = Store(spark, out_dir)
    for load_id, n_parts in enumerate([1, 2, 1, 2]):
        store.commit(
            append=table.load(
                spark.range(load_id, load_id + 2).withColumn("load", F.lit(load_id))
            )
        )
        table.compact(store)
        assert len(store.folders("latest")) == n_parts
        assert collect_sorted_tuples(table.read(store)) == [
            (n, min(n, load_id)) for n in range(load_id + 2)
        ]


def test_compacting_small_loads_does_not_rewrite_large_part(spark, out_dir):
    table = KeyedTable("seen", lambda df: df.distinct(), max_parts=2)
    store = Store(spark, out_dir)
    store.commit(append=table.load(spark.range(100_000)))
    [large_part] = store.folders("seen")
    for load_id in range(3):
        store.commit(append=table.load(spark.range(-load_id - 1, 1)))
        table.compact(store)
        assert (
            store.folders("seen")[0] == large_part and len(store.folders("seen")) == 2
        )
    assert table.read(store).count() == 100_003
