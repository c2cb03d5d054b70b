"""Bucketing, key pushdown and the search index affect scans and shuffles, but not results."""

import re

import pytest
from pyspark.sql.functions import lit, lpad

from quarterbook.operators.pruning import MAX_PUSHDOWN_KEYS, KeySummary
from quarterbook.plans import upkeep
from quarterbook.plans.load import run_append_expenses
from quarterbook.plans.sql import APPEND_EXPENSES_SQL
from quarterbook.reports import profiles, search
from quarterbook.rules.totals import operator_totals
from quarterbook.sources.tables import read_table
from quarterbook.storage.files import Location
from quarterbook.storage.journal import read_latest_metrics
from quarterbook.storage.warehouse import Warehouse
from tests.awkward_data import EMOJI, NAMES
from tests.helpers import (
    assert_same_rows,
    executed_plans,
    query_duckdb,
    count_scanned_rows,
    settings,
    write_tables,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("large_table_plans")
def test_bucketed_store_aggregates_and_joins_without_shuffle(
    spark, awkward_dir, output
):
    listing_df = upkeep.run_bucket_store(spark, awkward_dir, output.path, buckets=4)
    rows_before = sorted(listing_df.collect(), key=str)
    appended_df = run_append_expenses(spark, awkward_dir, output.path)
    assert_same_rows(appended_df, query_duckdb(awkward_dir, APPEND_EXPENSES_SQL))
    assert sorted(listing_df.select("*").collect(), key=str) == rows_before

    warehouse = Warehouse(output)
    spark.sql("CREATE DATABASE bucketed")
    warehouse.register("bucketed")
    expenses_df = read_table(spark, output.path, "stored_expenses")
    joined_df = spark.sql(
        "SELECT * FROM bucketed.expenses LEFT JOIN bucketed.operators USING (cnpj)"
    )
    report_df = profiles.run_formatted_operator_report(spark, output.path)
    for df in (operator_totals(expenses_df), joined_df, report_df):
        assert "Exchange" not in get_executed_plan(df)
    unbucketed_df = warehouse.expenses.read(ano=range(2000, 2101))
    assert "Exchange" in get_executed_plan(operator_totals(unbucketed_df))
    assert sorted(operator_totals(expenses_df).collect()) == sorted(
        operator_totals(unbucketed_df).collect()
    )
    registered_df = unbucketed_df.join(
        read_table(spark, awkward_dir, "stored_operators"), "cnpj"
    )
    assert joined_df.dropna(subset="registro_ans").count() == registered_df.count()
    assert "BucketsCount: 1 out of 4" in get_executed_plan(
        operator_totals(expenses_df.filter("cnpj = '7'"))
    )


def test_skewed_tax_id_prevents_bucketing(spark, awkward_dir, output, monkeypatch):
    monkeypatch.setattr(upkeep, "ROWS_PER_BUCKET", 50)
    upkeep.run_bucket_store(spark, awkward_dir, output.path)
    assert Warehouse(output).expenses.buckets() == 0
    upkeep.run_repair_expense_store(spark, awkward_dir, output.path)
    upkeep.run_bucket_store(spark, awkward_dir, output.path)
    num_buckets = read_latest_metrics(output, "bucket_store")["buckets"]
    assert (
        Warehouse(output).expenses.buckets()
        == Warehouse(output).operators.buckets()
        == num_buckets
    )
    assert num_buckets > 0


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(Location(spark, tmp_path_factory.mktemp("large_store")))
    columns = ["id", "lpad(id * 7919 % 1000000, 14, 0) AS cnpj", "'A' AS razao_social"]
    columns += ["1 AS trimestre", "2024 AS ano", "1 AS valor_despesas"]
    warehouse.expenses.replace(spark.range(0, 1_000_000, 1, 2).selectExpr(*columns))
    return warehouse


def test_sparse_key_filter_scans_small_fraction_of_store(spark, large_store):
    sparse_keys_df = spark.range(0, 1_000_000, 999_999).select(
        lpad("id", 14, "0").alias("cnpj")
    )
    contiguous_keys_df = spark.range(500_000, 500_020).select(lpad("id", 14, "0"))
    df = large_store.expenses.read().filter(
        KeySummary.of(sparse_keys_df.union(contiguous_keys_df), "cnpj").admits()
    )
    assert len(df.collect()) == 22
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 150_000


@pytest.mark.parametrize("buckets", [0, 2])
def test_skips_files_missing_tax_id_within_min_max_range(spark, output, buckets):
    # Each quarter has every fourth tax ID, simulating operators that file in only some quarters.
    columns = [
        "id",
        "lpad(id, 14, 0) AS cnpj",
        "'A' AS razao_social",
        "id % 4 + 1 AS trimestre",
    ]
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        *columns, "2024 AS ano", "1 AS valor_despesas"
    )
    table = Warehouse(output).expenses
    table.rebucket(buckets)
    table.append(df)
    keys_df = df.filter("id IN (400, 20000, 39000)")
    matched_df = table.read().filter(KeySummary.of(keys_df, "cnpj").admits())
    assert 0 < count_scanned_rows(matched_df) <= 10_000
    assert sorted(row.id for row in matched_df.collect()) == [400, 20_000, 39_000]


def test_lookup_request_keys_are_pushed_down_to_scans(spark, large_store):
    requests = [
        {"request_id": request_id, "kind": kind, "cnpj": cnpj}
        for request_id, cnpj in enumerate(["7.919", "0", None, "9" * 20])
        for kind in ("history", "detail")
    ]
    data_dir = write_tables(
        large_store.root.path, lookup_requests=requests, stored_operators=[]
    )
    for job in (profiles.run_operator_history, profiles.run_operator_details):
        full_metadata = settings(spark, {"spark.sql.maxMetadataStringLength": "10000"})
        with full_metadata, executed_plans(spark) as plans:
            assert {int(row.cnpj) for row in job(spark, data_dir).collect()} == {
                0,
                7_919,
            }
        scans = re.findall("FileScan.*stored_expenses.*", "".join(plans))
        assert scans and all(f"EqualTo(cnpj,{7_919:014d})" in scan for scan in scans)


@pytest.mark.parametrize("count", [0, MAX_PUSHDOWN_KEYS, MAX_PUSHDOWN_KEYS + 1, 5_000])
def test_key_selection_is_exact_for_any_key_count(spark, count):
    keys_df = spark.range(0, 3 * count, 3)
    summary = KeySummary.of(keys_df.union(keys_df), "id")
    assert (summary.listed is None) == (count > MAX_PUSHDOWN_KEYS)
    assert (
        sorted(summary.select(spark.range(-5, 20_000), keys_df).collect())
        == keys_df.collect()
    )


def test_search_index_matches_full_scan_and_is_invalidated_on_write(
    spark, awkward_dir, output
):
    table = Warehouse(output).expenses
    table.replace(read_table(spark, awkward_dir, "stored_expenses"))
    terms = [
        "a",
        "de",
        "%",
        "7",
        "79.19",
        "1 s",
        "saúde ltda",
        "ltda saúde",
        "zzz",
        EMOJI,
    ]
    terms += ["0" * 14, *(name for name in NAMES if name is not None)]
    expected = sorted(search.run_search_operators(spark, output.path, terms).collect())
    search.run_index_operator_search(spark, output.path, output.path)

    full_metadata = settings(spark, {"spark.sql.maxMetadataStringLength": "10000"})
    with full_metadata, executed_plans(spark) as plans:
        assert (
            sorted(search.run_search_operators(spark, output.path, terms).collect())
            == expected
        )
        search.run_index_operator_search(
            spark, output.path, output.path, ["odonto"]
        ).collect()
    assert "valor_despesas" not in "".join(plans) and "EqualTo(run,nodo)" in "".join(
        plans
    )

    new_operator = {"id": lit(10**6), "cnpj": lit("5"), "razao_social": lit("ZZZ")}
    table.append(table.read().limit(1).withColumns(new_operator))
    assert search.run_search_operators(spark, output.path, ["zzz"]).count() == 1
    assert (
        search.run_index_operator_search(
            spark, output.path, output.path, ["zzz"]
        ).count()
        == 1
    )
