"""Test properties that only matter on a cluster: query plan shape and recovery from task failures."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from quarterbook.cli import find_jobs
from quarterbook.operators.ordering import with_row_number
from quarterbook.reports import profiles
from quarterbook.reports.growth import top_growth
from quarterbook.rules.ledger import claims_lines
from quarterbook.rules.quarters import filter_latest_filings
from quarterbook.rules.screening import filter_accepted, screen_expenses, screen_summary
from quarterbook.schemas import EXPENSES
from quarterbook.sinks.zip_writer import ZippedLines
from quarterbook.sinks.zipped import publish_zipped_csv, read_zipped_csv
from quarterbook.sources.handoff import EXPENSES_CSV
from quarterbook.sources.tables import read_table
from quarterbook.storage.warehouse import Warehouse
from tests.helpers import executed_plans, read_rows, settings

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|BatchEvalPython|Sort .*\n.*Exchange SinglePartition"
)


def get_executed_plan(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    "job",
    [
        "missing_archives",
        "read_ledger_files",
        "enrich_expenses",
        "consolidation_funnel",
        "claims_by_state_as_of",
        "account_rollup_check",
        "search_request_matches",
        "suggest_cnpj_repairs",
        "similar_operator_names",
        "market_concentration",
    ],
)
def test_large_tables_avoid_cross_join_broadcast_udf_and_single_partition(
    spark, awkward_dir, job
):
    with executed_plans(spark) as intermediate_plans:
        plan = get_executed_plan(find_jobs()[job](spark, awkward_dir))
    assert not re.findall(
        "Cartesian|Broadcast|Python|Arrow|Pandas|SinglePartition", plan
    )
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, "".join(intermediate_plans))


# Pair each main job with one of its inputs, identified by a column unique to that table.
@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    ("job", "column"),
    [
        ("consolidate_archives", "zip_bytes"),
        ("consolidate_ledger", "vl_saldo_final"),
        ("summarize_expenses", "valor_despesas:string"),
        ("load_warehouse", "valor_despesas:string"),
        ("read_ledger_files", "file_bytes"),
        ("read_registry_files", "file_bytes"),
        ("operator_page", "valor_despesas"),
        ("top_states", "valor_total"),
    ],
)
def test_main_job_plans_are_scalable_and_scan_input_once(
    spark, awkward_dir, job, column
):
    untruncated_plans = settings(spark, {"spark.sql.maxMetadataStringLength": "10000"})
    with untruncated_plans, executed_plans(spark) as plans:
        find_jobs()[job](spark, awkward_dir).collect()
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, "".join(plans))
    scans = re.findall(
        f"FileScan.*{re.escape(awkward_dir)}.*ReadSchema.*{column}", "".join(plans)
    )
    assert len(scans) == 1


@pytest.mark.usefixtures("large_table_plans")
def test_search_does_not_shuffle_full_name_with_exploded_substrings(spark, awkward_dir):
    plan = get_executed_plan(find_jobs()["search_request_matches"](spark, awkward_dir))
    passthrough_columns = re.findall(r"Generate explode\(.*\), \[(.*?)\], false", plan)
    assert passthrough_columns and not any(
        "name#" in columns for columns in passthrough_columns
    )


def test_top_n_per_group_is_limited_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(find_jobs()["top_growth_by_state"](spark, awkward_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_claims_scan_pushes_down_filters_and_prunes_description_column(
    spark, awkward_dir
):
    claims_df = claims_lines(
        filter_latest_filings(read_table(spark, awkward_dir, "ledger_lines"))
    )
    plan = get_executed_plan(claims_df.select("reg_ans", "valor_despesas"))
    assert "StringContains(cd_conta_contabil,41)" in plan
    assert "StringContains(archive_path,2T2025.)" in plan
    assert "descricao" not in plan


@pytest.mark.parametrize(
    ("table", "screen"),
    [("expense_imports", screen_expenses), ("summary_imports", screen_summary)],
)
def test_screening_codegen_fits_jit_method_size_limit(
    spark, awkward_dir, capsys, table, screen
):
    filter_accepted(screen(read_table(spark, awkward_dir, table))).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert method_sizes and all(0 < int(size) <= 8_000 for size in method_sizes)


@pytest.mark.parametrize("job", ["load_warehouse", "load_summary", "append_expenses"])
def test_load_runs_without_codegen_fallback(spark, awkward_dir, job):
    with settings(spark, {"spark.sql.codegen.fallback": "false"}):
        assert find_jobs()[job](spark, awkward_dir).collect()


def test_growth_report_prunes_partitions_to_first_and_last_quarter(
    spark, awkward_dir, output
):
    table = Warehouse(output).expenses
    table.replace(read_table(spark, awkward_dir, "stored_expenses"))
    plan = get_executed_plan(top_growth(table.read()))
    assert re.search(r"PartitionFilters: \[.* IN \(20221,20244\)", plan)


def test_stored_files_are_sorted_by_tax_id_and_lookup_is_pushed_down(
    spark, awkward_dir, output
):
    table = Warehouse(output).expenses
    table.replace(read_table(spark, awkward_dir, "stored_expenses"))
    for file in Path(output.path).rglob("*.parquet"):
        tax_ids = [row["cnpj"] for row in read_rows(file)]
        assert tax_ids == sorted(tax_ids)
    assert "EqualTo(cnpj,7)" in get_executed_plan(
        table.read().where(col("cnpj") == "7")
    )


@pytest.fixture
def expenses(spark, awkward_dir):
    df = read_table(spark, awkward_dir, "stored_expenses")
    return df.where((col("cnpj") != "") & (col("razao_social") != "")).repartition(
        3, "id"
    )


def test_range_numbering_applies_only_to_long_histories_with_same_result(
    expenses, monkeypatch
):
    max_history_rows = expenses.groupBy("cnpj").count().agg(F.max("count")).first()[0]
    monkeypatch.setattr(profiles, "SHORT_HISTORY", max_history_rows)
    baseline_df = profiles.numbered_history(expenses)
    monkeypatch.setattr(profiles, "SHORT_HISTORY", max_history_rows - 1)
    ranged_df = profiles.numbered_history(expenses)
    assert "_range" in get_executed_plan(
        ranged_df
    ) and "_range" not in get_executed_plan(baseline_df)
    assert baseline_df.dtypes == ranged_df.dtypes
    assert sorted(baseline_df.collect()) == sorted(ranged_df.collect())


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted all of them."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_retried_tasks_leave_no_partial_or_extra_archive(expenses, output):
    manifest_df = publish_zipped_csv(fail_first_attempt(expenses), output, EXPENSES_CSV)
    files = [
        path
        for path in Path(output.path).rglob("*")
        if path.suffix in (".zip", ".partial")
    ]
    assert sorted(path.name for path in files) == sorted(dict(manifest_df.collect()))
    unzipped_df = read_zipped_csv(output, EXPENSES_CSV)
    assert Counter(unzipped_df.collect()) == Counter(
        expenses.select(*EXPENSES).collect()
    )


def test_aborted_export_leaves_no_archive_and_completed_export_rejects_append(
    spark, tmp_path
):
    def export(line_expr):
        df = spark.range(0, 40, 1, 4).select(line_expr.cast("binary"))
        df.write.save(
            str(tmp_path), ZippedLines.name(), "append", member="a.csv", header="id"
        )

    spark.dataSource.register(ZippedLines)
    with pytest.raises(Exception, match="lost on purpose"):
        export(when(col("id") < 39, "x\n").otherwise(raise_error("lost on purpose")))
    assert not [*tmp_path.glob("archives"), *tmp_path.glob("manifest")]
    export(lit("x\n"))
    assert [row["row_count"] for row in read_rows(tmp_path / "manifest")] == [10] * 4
    with pytest.raises(Exception, match="already holds an export"):
        export(lit("x\n"))


def test_retried_tasks_write_count_and_number_rows_exactly_once(expenses, output):
    table = Warehouse(output).expenses
    assert table.replace(fail_first_attempt(expenses)) == expenses.count()
    assert sorted(table.read().collect()) == sorted(expenses.collect())
    numbered = sorted(
        with_row_number(fail_first_attempt(expenses), ["id"], "serial").collect()
    )
    assert [row.serial for row in numbered] == list(range(1, expenses.count() + 1))
