"""Tests for concurrent Spark actions and for publishing loads only after all writes succeed."""

import time
from threading import Barrier

import pytest
from pyspark.sql.functions import lit

from quarterbook.errors import ConstraintError
from quarterbook.operators.concurrency import run_concurrently
from quarterbook.plans import load
from quarterbook.rules.screening import screen_summary
from quarterbook.storage.warehouse import Warehouse


def test_steps_run_concurrently_and_inherit_job_tags(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=60)

    def count_rows(num_rows):
        start_barrier.wait()
        return spark.range(num_rows).count(), "nightly" in sc.getJobTags()

    sc.addJobTag("nightly")
    try:
        assert run_concurrently(
            spark, lambda: count_rows(5), lambda: count_rows(3)
        ) == [(5, True), (3, True)]
    finally:
        sc.removeJobTag("nightly")


def test_exception_is_raised_after_other_steps_complete(spark):
    completed = []

    def run_slow_step():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_step)
    assert completed == ["slow"]


def test_publishes_nothing_if_last_table_violates_constraint(
    spark, awkward_dir, output, monkeypatch
):
    def with_negative_totals(imports_df):
        return screen_summary(imports_df).withColumn("valor_total", lit(-1))

    monkeypatch.setattr(load, "screen_summary", with_negative_totals)
    with pytest.raises(ConstraintError, match="valor_total range"):
        load.run_load_warehouse(spark, awkward_dir, output.path)
    warehouse = Warehouse(output)
    assert not any(
        table.exists()
        for table in (warehouse.operators, warehouse.expenses, warehouse.summary)
    )
