"""End-to-end CLI tests using CSV files of synthetic marketplace data."""

import csv
import os
import re
import shutil
import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from patronage import Namespace
from patronage.cli import EXIT_CHECKS_FAILED, main
from patronage.columns import CUSTOMER_UNIQUE_ID, ZIP_PREFIX
from patronage.sources.schemas import LOOKUP_SOURCE, LOOKUP_SCHEMA, RAW_SCHEMAS
from patronage.sources.tables import Partitioning
from tests.comparing import assert_same_rows
from tests.extracts import make_purchase, make_valid_tables


@pytest.fixture
def run(spark):
    return lambda *argv: main(list(map(str, argv)), spark)


@pytest.fixture
def raw_folder(tmp_path):
    """Write raw CSV files in which the second order has no customer_unique_id and so fails a check."""
    tables = make_valid_tables(
        make_purchase(
            "o1",
            "A",
            "2024-06-01 10:00:00.000250",
            "10",
            customer_zip_code_prefix="01037",
            review_score="4",
        ),
        make_purchase("o2", None, "2024-06-02 10:00", "20"),
    )
    for source, schema in {**RAW_SCHEMAS, LOOKUP_SOURCE: LOOKUP_SCHEMA}.items():
        with open(tmp_path / f"{source}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, schema.names, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(tables[source])
    return tmp_path


def test_refresh_records_failures_builds_all_models_and_can_be_documented(
    run, raw_folder, namespace, capsys
):
    (raw_folder / "products.csv").write_text("product_id,product_weight_g\nmug,heavy\n")
    assert (
        run(
            "refresh",
            raw_folder,
            "--namespace",
            namespace.name,
            "--run-time",
            "2024-07-01",
        )
        == 0
    )
    assert re.search(
        r"products +1 records invalid\n48 of 55 checks passed", capsys.readouterr().out
    )
    customers_df = namespace.read("dim_customers").select(
        CUSTOMER_UNIQUE_ID, ZIP_PREFIX, "lifetime_spend", "last_order_date"
    )
    assert_same_rows(
        customers_df,
        [
            ("A", "01037", 10, datetime(2024, 6, 1, 10, 0, 0, 250)),
            (None, None, 20, datetime(2024, 6, 2, 10)),
        ],
    )

    assert (
        run(
            "document", "--namespace", f"{namespace.name}_reopened={namespace.location}"
        )
        == 0
    )
    dictionary_df = namespace.table("data_dictionary").read()
    assert (
        dictionary_df.select("model").distinct().count() == 18
        and dictionary_df.filter("meaning IS NULL").isEmpty()
    )
    entry_df = dictionary_df.filter("model = 'customer_rfm' AND position = 0").drop(
        "model", "model_description"
    )
    upstream_models = "customer_orders, order_payments_summary"
    checks = "not_null, relationships, unique"
    assert_same_rows(
        entry_df,
        [
            (
                upstream_models,
                0,
                CUSTOMER_UNIQUE_ID,
                "The person behind one or more checkouts.",
                "string",
                checks,
                2,
                1,
            )
        ],
    )


def test_refresh_landed_accepts_external_lookup_file(
    run, raw_folder, namespace, tmp_path_factory, capsys
):
    landing_folder = tmp_path_factory.mktemp("landed")
    for source in ("customers", "orders", "order_items", "products"):
        shutil.copy(raw_folder / f"{source}.csv", landing_folder)
    (landing_folder / "sellers.csv").write_text(
        "seller_id,seller_state\npotter,XA\npotter,XB\n,XC\n"
    )
    with pytest.raises(FileNotFoundError, match=LOOKUP_SOURCE):
        run("refresh-landed", landing_folder, "--namespace", namespace.name)
    for lookup_args in (["--lookup", raw_folder / f"{LOOKUP_SOURCE}.csv"], []):
        assert (
            run(
                "refresh-landed",
                landing_folder,
                "--namespace",
                namespace.name,
                *lookup_args,
            )
            == 0
        )
        assert re.search("sellers +3 records set aside", capsys.readouterr().out)
        items_df = namespace.read("order_items_enriched").select(
            "product_category_name_english", "seller_state"
        )
        assert_same_rows(items_df, [("kitchen", None)] * 2)


def test_erased_customer_is_absent_from_all_files_after_refresh(
    spark, run, raw_folder, namespace, tmp_path_factory
):
    target_folder = tmp_path_factory.mktemp("erased")
    target_namespace = f"{namespace.name}_erased={target_folder}"
    assert run("refresh", raw_folder, "--namespace", namespace.name) == 0
    assert (
        run(
            "erase",
            "--source",
            namespace.name,
            "--namespace",
            target_namespace,
            "--inactive-since",
            "2025-01-01",
        )
        == 0
    )
    assert run("refresh", raw_folder, "--namespace", target_namespace) == 0
    stored_values = {
        str(value)
        for file in target_folder.rglob("*.parquet")
        for column in pq.read_table(file)
        for value in column
    }
    assert "o2" in stored_values and not stored_values & {"A", "o1", "checkout-o1"}

    diff_namespace = Namespace.scratch(spark, "findings")
    assert (
        run(
            "compare",
            namespace.name,
            target_namespace,
            "--namespace",
            diff_namespace.name,
        )
        == 0
    )
    diff_df = diff_namespace.read("dim_customers_differences").select(
        CUSTOMER_UNIQUE_ID, "change", "before.lifetime_spend"
    )
    assert_same_rows(diff_df, [("A", "removed", 10)])


def test_gated_build_passes_after_invalid_rows_are_quarantined(
    spark, run, raw_folder, namespace, tmp_path_factory
):
    clean_namespace = f"{namespace.name}_clean={tmp_path_factory.mktemp('clean')}"
    gate_args = ("--checks", "gate", "--models", "customer_orders")
    assert run("load", raw_folder, "--namespace", namespace.name) == 0
    assert run("build", "--namespace", namespace.name, *gate_args) == EXIT_CHECKS_FAILED
    assert (
        run(
            "build",
            "--source",
            namespace.name,
            "--namespace",
            clean_namespace,
            "--quarantine",
            *gate_args,
        )
        == 0
    )
    assert_same_rows(
        spark.sql(f"SELECT order_id FROM {namespace.name}_clean.customer_orders"),
        [("o1",)],
    )


def test_missing_source_fails_refresh_before_any_write(run, tmp_path, namespace):
    (tmp_path / "sellers.csv").write_text("seller_id\npotter\n")
    with pytest.raises(FileNotFoundError, match="order_items"):
        run("refresh", tmp_path, "--namespace", namespace.name)
    assert not namespace.table("bronze_sellers").exists()


def test_duplicate_category_fails_lookup_checks(run, tmp_path, namespace):
    file = tmp_path / "names.csv"
    file.write_text(
        "\ufeffproduct_category_name,product_category_name_english\ncama,bed\ncama,"
    )
    assert run("lookup", file, "--namespace", namespace.name) == EXIT_CHECKS_FAILED
    assert_same_rows(namespace.source(LOOKUP_SOURCE), [("cama", "bed"), ("cama", None)])


def test_ingest_after_load_processes_each_file_once_regardless_of_age(
    run, tmp_path, namespace
):
    (tmp_path / "sellers").mkdir()
    for index, command in enumerate(["load", "ingest", "ingest"]):
        file = tmp_path / "sellers" / f"drop {index}.csv"
        file.write_text("seller_id\npotter\n")
        os.utime(file, (0, time.time() - index * 90 * 86400))
        assert run(command, tmp_path, "--namespace", namespace.name) == 0
    loaded_df = namespace.source("sellers").select("file_path")
    assert_same_rows(loaded_df, [(f"sellers/drop {index}.csv",) for index in range(3)])


def test_only_superseded_folders_are_listed_as_unused(run, namespace, frame, capsys):
    table = namespace.partitioned_table("things", Partitioning("part", "month"))
    table.overwrite(frame("month string", ["jan"], ["feb"]))
    table.replace_partitions(frame("month string", ["jan"]), ["jan"])
    assert run("unused", "--namespace", namespace.name) == 0
    (folder,) = capsys.readouterr().out.split()
    assert folder.endswith("part=jan")
    assert not any(
        folder.removeprefix("file:") in file for file in table.read().inputFiles()
    )


def test_query_exports_result_to_parquet(spark, run, sample, tmp_path):
    assert run("query", "snapshot_date", sample, "--output", tmp_path / "result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 1
