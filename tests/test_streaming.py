"""Test that each streaming job matches its batch result, regardless of arrival order or restarts."""

import shutil
from pathlib import Path
from unittest import mock

import pytest

from quarterbook.cli import find_jobs
from quarterbook.storage.journal import read_latest_metrics
from quarterbook.storage.table import Table
from quarterbook.streaming import filings, sql
from quarterbook.streaming.store import run_stream_registry_upsert, unusable_editions
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    executed_plans,
    query_duckdb,
    read_rows,
    fail_before_publishing,
    write_tables,
)

# Maps each job to its source table and the last table it writes in a micro-batch.
STREAMS = {
    "stream_archive_ingest": ("filing_archives", "archive_log"),
    "stream_consolidate_ledger": ("ledger_lines", "consolidated"),
    "stream_filing_arrivals": ("ledger_lines", "daily_filers"),
    "stream_load_expenses": ("expense_imports", "quarantine"),
    "stream_registry_upsert": ("registry_editions", "unusable_editions"),
    "stream_expense_summary": ("stored_expenses", "current_summary"),
    "stream_requested_operators": ("lookup_requests", "counted_requests"),
}


def ingested(archive):
    members = brute_force.read_text_members(archive["zip_bytes"])
    status = "corrupt" if members is None else "loaded"
    if brute_force.quarter(archive["archive_path"]) == (0, 0):
        status, members = "no_quarter", None
    contents = (content for _, content in members or [])
    records = (
        record
        for content in contents
        for record in brute_force.expense_records(content)
    )
    amounts = [
        record["valor_despesas"] for record in records if record["valor_despesas"] > 0
    ]
    metrics = {"record_count": len(amounts), "valor_total": sum(amounts)}
    return {"archive_id": archive["archive_id"], "status": status} | metrics


def expected_rows(job, data_dir):
    if job == "stream_archive_ingest":
        return list(map(ingested, read_rows(data_dir, "filing_archives")))
    return query_duckdb(data_dir, getattr(sql, f"{job.upper()}_SQL"))


def test_archive_ingest(spark, sample_dir):
    job = "stream_archive_ingest"
    assert_same_rows(
        find_jobs()[job](spark, sample_dir), expected_rows(job, sample_dir)
    )


@pytest.mark.parametrize("job", STREAMS)
def test_rows_are_processed_exactly_once_after_mid_batch_failure(
    spark, tmp_path, output, job
):
    source_table, last_table = STREAMS[job]
    tables = generate_edge_case_tables()
    rows = tables.pop(source_table)
    data_dir = write_tables(tmp_path / "data", **tables)

    def append_and_run(*batches):
        for batch in batches:
            write_tables(data_dir, **{source_table: batch})
        return find_jobs()[job](spark, data_dir, output.path, files_per_batch=1)

    midpoint = len(rows) // 2
    with fail_before_publishing(last_table, after=1), pytest.raises(
        Exception, match="Stopped"
    ):
        append_and_run(rows[:midpoint], rows[midpoint:-3])
    assert_same_rows(append_and_run([], rows[-3:]), expected_rows(job, data_dir))


def test_replayed_batch_is_not_double_counted(spark, awkward_dir, output, monkeypatch):
    job = "stream_expense_summary"
    original_replace = Table.replace

    def replace_then_fail(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise RuntimeError("stopped before Spark could record the batch")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Table, "replace", replace_then_fail)
        find_jobs()[job](spark, awkward_dir, output.path)
    resumed_df = find_jobs()[job](spark, awkward_dir, output.path)
    assert_same_rows(resumed_df, expected_rows(job, awkward_dir))


def test_registry_stream_reports_each_data_quality_issue_once(spark, tmp_path, output):
    tables = generate_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", **tables)
    run_stream_registry_upsert(spark, data_dir, output.path)
    write_tables(data_dir, registry_editions=tables["registry_editions"][:20])
    operators_df = run_stream_registry_upsert(spark, data_dir, output.path)
    assert_same_rows(operators_df, expected_rows("stream_registry_upsert", data_dir))

    invalid_rows = unusable_editions(output).read().collect()
    assert {row.reason for row in invalid_rows} == {
        "undated",
        "bad_cnpj",
        "bad_registration",
    }
    assert len({row.row_id for row in invalid_rows}) == len(invalid_rows)
    shared_count = (
        operators_df.groupBy("registro_ans").count().filter("count > 1").count()
    )
    assert read_latest_metrics(output, "stream_registry_upsert") == {
        "shared_registrations": shared_count
    }


def test_table_rejects_batches_from_different_checkpoint(spark, awkward_dir, tmp_path):
    job = find_jobs()["stream_load_expenses"]
    job(spark, awkward_dir, str(tmp_path / "first"))
    shutil.copytree(
        tmp_path / "first", tmp_path / "copy", ignore=lambda *_: ["_checkpoints"]
    )
    with pytest.raises(Exception, match="another checkpoint"):
        job(spark, awkward_dir, str(tmp_path / "copy"))


@pytest.mark.parametrize(
    ("job", "state"),
    [
        ("stream_expense_summary", "current_summary"),
        ("stream_registry_upsert", "current_operators"),
        ("stream_consolidate_ledger", "consolidated"),
    ],
)
def test_small_batch_avoids_state_scan_and_rewrite(
    spark, sample_dir, tmp_path, output, job, state
):
    source_table = STREAMS[job][0]
    rows = read_rows(sample_dir, source_table)
    step = len(rows) // 50
    late_rows = rows[::step]
    del rows[::step]
    lookups = {
        name: read_rows(sample_dir, name)
        for name in ("stored_operators", "registry_rows")
    }
    data_dir = write_tables(tmp_path / "data", **lookups, **{source_table: rows})
    find_jobs()[job](spark, data_dir, output.path)
    existing_files = set(Path(output.path, state).rglob("*.parquet"))

    write_tables(data_dir, **{source_table: late_rows})
    with executed_plans(spark) as plans:
        result_df = find_jobs()[job](spark, data_dir, output.path)
    new_files = set(Path(output.path, state).rglob("*.parquet")) - existing_files
    assert 0 < sum(len(read_rows(file)) for file in new_files) <= len(late_rows)
    # Only stored tables have load_id. Exclude the registry's final report, which scans its table.
    scans = [plan for plan in plans if "load_id#" in plan and "cnpj_count" not in plan]
    assert plans and not scans
    assert_same_rows(result_df, expected_rows(job, data_dir))


def test_filing_arrivals_reads_only_day_partitions_in_batch(spark, tmp_path, output):
    lines = [
        line
        for line in generate_edge_case_tables()["ledger_lines"]
        if line.get("received_at")
    ]
    data_dir = write_tables(tmp_path / "data", ledger_lines=lines)
    filings.run_stream_filing_arrivals(spark, data_dir, output.path)
    write_tables(
        data_dir, ledger_lines=[lines[0] | {"archive_path": "2025/1T2025.zip"}]
    )
    read_files = []
    original_touched_rows = filings.touched_rows

    def record_input_files(*args):
        df = original_touched_rows(*args)
        read_files.extend(df.inputFiles())
        return df

    with mock.patch.object(filings, "touched_rows", record_input_files):
        filings.run_stream_filing_arrivals(spark, data_dir, output.path)
    all_files = Table(output, filings.DAILY_FILERS).read().inputFiles()
    days, all_days = (
        {file.split("/")[-2] for file in files} for files in (read_files, all_files)
    )
    assert len(days) == 1 < len(all_days) and days.pop().startswith("received_day=")
