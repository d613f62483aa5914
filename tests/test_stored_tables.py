"""Tests for ingestion, export and upserts, including interrupted runs and reruns. All dump lines are synthetic."""

import gzip
import json
import logging

import pytest
from pyspark.sql import functions as F

from starsift.plans import ingest, shop_sql, tables
from starsift.plans.shop import Shop
from starsift.sources import files, versioned
from starsift.sources.tables import save_named_table, write_csv, write_parquet
from tests.support import create_df, run_sql, to_sorted_tuples


class SimulatedInterrupt(Exception):
    """Raised to simulate an interrupted run."""


def stop(*_, **__):
    raise SimulatedInterrupt


def write_dump(path, *records):
    path.parent.mkdir(exist_ok=True)
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))


def read_stored_lines(directory):
    return sorted(
        line
        for part in directory.glob("part-*")
        for line in part.read_bytes().decode().split("\n")[:-1]
    )


@pytest.fixture
def dumps(tmp_path):
    reviews = [
        {"parent_asin": "A", "user_id": "u", "rating": rating}
        for rating in (5, "4.0", "five")
    ]
    write_dump(
        tmp_path / "reviews.jsonl.gz",
        *reviews,
        {"rating": 1},
        '{"parent_asin": "cut',
        " a\rb ",
        "",
    )
    write_dump(
        tmp_path / "catalogue" / "1.jsonl.gz",
        '{"parent_asin": "A"',
        {"parent_asin": "A", "title": "first"},
    )
    later_products = (
        {"parent_asin": asin, "title": "later" * 99, "price": "$10,000,000"}
        for asin in "AAB"
    )
    write_dump(tmp_path / "catalogue" / "2.jsonl.gz", *later_products)
    return {
        "review_dump": str(tmp_path / "reviews.jsonl.gz"),
        "product_dump": str(tmp_path / "catalogue"),
    }


def test_ingest_keeps_first_valid_record_across_files_and_quarantines_malformed_lines(
    spark, dumps, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "starsift"):
        products_df = ingest.ingest_product_dump(
            spark, **dumps, out_dir=str(tmp_path / "out")
        )
    assert to_sorted_tuples(products_df) == [
        ("A", "first", [], "", None, "", None, None)
    ]
    assert read_stored_lines(tmp_path / "out" / "reviews_rejected") == [
        "",
        " a\rb ",
        '{"parent_asin": "cut',
    ]
    assert read_stored_lines(tmp_path / "out" / "products_rejected") == [
        '{"parent_asin": "A"'
    ]
    assert "read=5, malformed=1, reviewed=3, kept=1" in caplog.text


def test_rebuild_resumes_after_interrupt_and_restarts_on_new_dump(
    spark, dumps, tmp_path, monkeypatch
):
    out_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(ingest.cleaning, "clean_products", stop)
        ingest.rebuild_all_tables(spark, **dumps, out_dir=str(out_dir))
    completed_files = set((out_dir / "reviews_clean").iterdir())
    (out_dir / "products_clean").mkdir()
    (out_dir / "products_clean" / "part-0.parquet").write_text("half written")

    assert to_sorted_tuples(
        ingest.rebuild_all_tables(spark, **dumps, out_dir=str(out_dir))
    ) == [
        ("product_features", 1, 2, 4.5),
        ("products_clean", 1, None, None),
        ("reviews_clean", 3, 2, 4.5),
        ("user_features", 1, 2, 4.5),
    ]
    assert set((out_dir / "reviews_clean").iterdir()) == completed_files

    write_dump(tmp_path / "reviews.jsonl.gz", {"parent_asin": "B", "rating": 2})
    assert ("product_features", 1, 1, 2.0) in to_sorted_tuples(
        ingest.rebuild_all_tables(spark, **dumps, out_dir=str(out_dir))
    )


def test_exported_documents_round_trip_and_respect_per_file_limit(
    spark, odd_shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "DOCUMENTS_PER_FILE", {"reviews": 100, "products": 20})
    exported = tables.export_documents(spark, odd_shop, str(tmp_path)).collect()
    for collection, query in {
        "reviews": shop_sql.CLEAN_REVIEWS,
        "products": shop_sql.CLEAN_PRODUCTS,
    }.items():
        expected_by_line = {
            row["line_no"]: row for row in run_sql(odd_shop, query).to_pylist()
        }
        for row in (row for row in exported if row.collection == collection):
            expected = expected_by_line.pop(row.line_no)
            if expected.get("ts"):
                expected["ts"] = f"{expected['ts']:%Y-%m-%d %H:%M:%S.%f}"[:-3]
            assert json.loads(row.document) == expected
            assert row[2:5] == (
                expected["parent_asin"],
                expected.get("ts"),
                list(expected.values()).count(None),
            )
        line_counts = [
            part.read_bytes().count(b"\n")
            for part in (tmp_path / "documents" / collection).glob("part-*")
        ]
        assert (
            not expected_by_line
            and max(line_counts) == tables.DOCUMENTS_PER_FILE[collection]
        )


def test_query_tables_are_overwritten_and_handle_missing_user_id_column(
    spark, odd_shop, tmp_path, caplog
):
    shop = Shop(spark, odd_shop)
    for _ in range(2):
        written_tables = tables.write_query_tables(
            shop.reviews.drop("user_id"), shop.products, str(tmp_path)
        )
    assert (
        set(written_tables) == {"reviews", "products"} and "no user_id" in caplog.text
    )
    assert spark.sql("SELECT * FROM reviews").count() == shop.reviews.count()


@pytest.mark.parametrize("write", [write_parquet, write_csv, save_named_table])
def test_overwrite_applies_only_on_success_and_backs_up_previous_table(
    spark, tmp_path, write
):
    original_df = write(spark.range(3), str(tmp_path), "numbers")
    original_files = {file.name for file in (tmp_path / "numbers").iterdir()}
    with pytest.raises(Exception, match="broken on purpose"):
        write(
            original_df.withColumn(
                "id", F.raise_error("broken on purpose").cast("bigint")
            ),
            str(tmp_path),
            "numbers",
        )
    assert to_sorted_tuples(original_df) == [(0,), (1,), (2,)]

    assert to_sorted_tuples(
        write(original_df.where("id > 0"), str(tmp_path), "numbers")
    ) == [(1,), (2,)]
    backups = [
        {file.name for file in folder.iterdir()}
        for folder in (tmp_path / files.REPLACED_FOLDER).iterdir()
    ]
    assert original_files in backups


def test_existing_managed_table_with_same_name_is_backed_up(spark, tmp_path):
    spark.range(2).write.saveAsTable("owned")
    assert to_sorted_tuples(
        save_named_table(spark.range(7, 8), str(tmp_path), "owned")
    ) == [(7,)]
    (backup_table,) = spark.catalog.listTables(pattern="owned_replaced_*")
    assert to_sorted_tuples(spark.table(backup_table.name)) == [(0,), (1,)]


def test_subset_limit_counts_dropped_rows_and_keeps_only_referenced_products(
    spark, odd_shop, tmp_path
):
    subset = tables.first_reviews_subset(
        spark, odd_shop, str(tmp_path), n_reviews=40
    ).toPandas()
    expected = (
        run_sql(
            odd_shop,
            "SELECT line_no, parent_asin FROM reviews ORDER BY line_no LIMIT 40",
        )
        .to_pandas()
        .dropna()
    )
    assert sorted(zip(subset.position, subset.line_no)) == list(
        zip(expected.index + 1, expected.line_no)
    )
    products = spark.read.parquet(str(tmp_path / "products_clean")).toPandas()
    assert set(products.line_no) == set(subset.listing_line_no.dropna())


def test_versioned_table_ignores_incomplete_and_replayed_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "SNAPSHOT_EVERY", 3)
    table = versioned.VersionedTable(
        spark, str(tmp_path), ("key",), "value int, key string"
    )
    assert to_sorted_tuples(table.read()) == []
    for version, keys in enumerate(["ab", "b", "bc", "", "a"]):
        assert table.upsert(
            create_df(spark, [(version, key) for key in keys], table.schema), version
        )
    (tmp_path / "v00000005").mkdir()
    (tmp_path / "v00000005" / "part-0.parquet").write_text("half written")
    updates_df = create_df(spark, [(9, "c")], table.schema)

    assert not table.upsert(updates_df, 4)
    assert to_sorted_tuples(table.read()) == [(2, "b"), (2, "c"), (4, "a")]
    assert to_sorted_tuples(table.read(before=2)) == [(0, "a"), (1, "b")]
    with pytest.raises(ValueError, match="expects update 5"):
        table.upsert(updates_df, 7)
    assert table.upsert(updates_df, 5) and (9, "c") in to_sorted_tuples(table.read())
