"""Test key uniqueness across loads, and the repair and replay jobs that depend on it."""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quarterbook.errors import ConstraintError
from quarterbook.operators.pruning import MAX_PUSHDOWN_KEYS
from quarterbook.plans import upkeep
from quarterbook.schemas import STORED_EXPENSES
from quarterbook.storage.constraints import require_new_keys, unique
from quarterbook.storage.journal import Journal, read_latest_metrics
from quarterbook.storage.table import Table, TableSpec
from quarterbook.storage.warehouse import Warehouse
from tests.helpers import (
    Stopped,
    assert_same_rows,
    executed_plans,
    read_rows,
    collect_rows,
    count_scanned_rows,
    fail_before_publishing,
    write_tables,
)

SPEC = TableSpec(
    "facts",
    {"id": "bigint", "code": "string", "ano": "int"},
    partition_by=("ano",),
    constraints=(unique("id"), unique("code")),
)


@pytest.fixture
def facts(spark):
    def make_facts(start, stop, step=1, ano=2024, code="NULL"):
        return spark.range(start, stop, step, 1).selectExpr(
            "id", f"{code} code", f"{ano} ano"
        )

    return make_facts


def test_existing_key_is_rejected_without_side_effects(output, facts):
    table = Table(output, SPEC)
    table.replace(facts(0, 2_000, 2, code="'é' || id"))
    for df, violation in (
        (facts(9, 11), r"id unique \(1 rows are stored already, such as 10\)"),
        (facts(1_998, 2_000 + 3 * MAX_PUSHDOWN_KEYS, ano=2025), "id unique"),
        (facts(1, 2, code="'é4'"), "code unique"),
    ):
        with pytest.raises(ConstraintError, match=violation):
            table.append(df)
    with pytest.raises(ConstraintError, match="id unique"):
        table.replace_partitions(facts(4, 5, ano=2025))
    assert (table.version(), table.superseded()) == (1, [])

    assert table.append(facts(1, 2_000, 2)) == 1_000
    assert table.replace_partitions(facts(0, 5, code="'é' || id")) == 5
    assert table.append(facts(10, 11, ano=2025)) == 1


def test_uniqueness_check_prunes_loads_by_key_range(output, facts):
    table = Table(output, SPEC)
    table.append(facts(0, 100))
    table.append(facts(200, 300))
    # Corrupt both loads so that any attempt to read them fails.
    for file in table.read().inputFiles():
        Path(urlparse(file).path).write_bytes(b"unreadable")
    table.append(facts(100, 200))
    assert table.append(facts(-1, 302, 302)) == 2
    assert table.append(facts(1_000, 5_000)) == 4_000
    with pytest.raises(ConstraintError, match="such as 150"):
        table.append(facts(150, 901, 750))


def test_single_duplicate_in_large_load_is_detected_without_full_scan(
    spark, output, facts
):
    table = Table(output, SPEC)
    # Every page in all 20 files spans nearly the full id range, so min/max pruning cannot skip any.
    scattered_exprs = ("id * 7919 % 400000 AS id", "NULL AS code", "2024 AS ano")
    table.replace(spark.range(0, 400_000, 1, 20).selectExpr(*scattered_exprs))
    spy = mock.patch(
        "quarterbook.storage.table.require_new_keys", wraps=require_new_keys
    )
    with spy as key_check, pytest.raises(
        ConstraintError, match="1 rows .* such as 123456"
    ):
        table.append(facts(400_000, 450_000).union(facts(123_456, 123_457)))
    assert count_scanned_rows(key_check.call_args.args[1]) == 20_000


def test_sequential_ids_are_appended_without_scanning_existing_data(
    spark, output, facts
):
    table = Table(output, SPEC)
    table.replace(facts(0, 100, code="'a' || id"))
    with executed_plans(spark) as plans:
        table.append(facts(100, 200))
    assert (
        sum("FileScan" in plan for plan in plans) == 1
    ), "only the load's own keys are read"


def test_table_without_key_ranges_falls_back_to_full_scan(output, facts):
    table = Table(output, SPEC)
    table.replace(facts(0, 10))
    versions = Journal(output / "facts/_versions")
    versions.record({key: versions.latest()[1][key] for key in ("folders", "marks")})
    table.append(facts(10, 20))
    with pytest.raises(ConstraintError, match="such as 3"):
        table.append(facts(3, 4))


def test_repair_keeps_first_positive_row_or_falls_back_to_first_row(spark, tmp_path):
    rows = [
        (1, "A", 0),
        (5, "A", 7),
        (9, "A", 2),
        (3, "B", 0),
        (2, "B", 0),
        (4, "b", 1),
    ]
    quarter = {"ano": 2024, "trimestre": 1}
    stored = [
        {"id": n, "cnpj": c, "valor_despesas": Decimal(v), **quarter}
        for n, c, v in rows
    ]
    report_df = upkeep.run_repair_expense_store(
        spark, write_tables(tmp_path, stored_expenses=stored)
    )
    actual = report_df.select(
        "id", "valor_despesas", "removed_rows", "removed_total"
    ).collect()
    assert sorted(actual) == [(2, 0, 1, 0), (4, 1, 0, 0), (5, 7, 2, 2)]


def test_interrupted_repair_loses_no_rows_and_rerun_is_idempotent(
    spark, awkward_dir, output
):
    table = Warehouse(output).expenses
    removed = Table(output, upkeep.REMOVED_EXPENSES)
    original_rows = read_rows(awkward_dir, "stored_expenses")
    with fail_before_publishing("stored_expenses", after=1), pytest.raises(Stopped):
        upkeep.run_repair_expense_store(spark, awkward_dir, output.path)
    assert_same_rows(table.read(), original_rows)

    upkeep.run_repair_expense_store(spark, awkward_dir, output.path)
    rerun_df = upkeep.run_repair_expense_store(spark, awkward_dir, output.path)
    assert rerun_df.agg(F.max("removed_rows"), F.max("removed_total")).first() == (0, 0)
    assert read_latest_metrics(output, "repair_expense_store") == {
        "rows_removed": 0,
        "quarters": [],
    }
    assert_same_rows(
        table.read().union(removed.read().select(*STORED_EXPENSES)), original_rows
    )
    kept_keys = {
        (row.id, row.cnpj, row.ano, row.trimestre) for row in table.read().collect()
    }
    assert {
        (r.kept_id, r.cnpj, r.ano, r.trimestre) for r in removed.read().collect()
    } <= kept_keys
    with pytest.raises(ConstraintError, match="id unique"):
        table.append(table.read().filter(col("id") == min(kept_keys)[0]))


def make_edition_row(row_id, load_day, operator_id, registration, name=None):
    published_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=load_day)
    keys = {"cnpj": f"{operator_id:014d}", "registro_ans": registration}
    return {
        "row_id": row_id,
        "published_at": published_at,
        "razao_social": name,
        **keys,
    }


def reference_upsert(stored, editions):
    """Upsert valid rows into a dict, one load at a time; return the outcomes and final table."""
    table = {row["cnpj"]: (row["registro_ans"], None) for row in stored}
    outcomes = []
    for published_at in sorted({row["published_at"] for row in editions}):
        owners = {values[0]: cnpj for cnpj, values in table.items()}
        seen = set()
        claimed = set()
        for row in (row for row in editions if row["published_at"] == published_at):
            cnpj, values = row["cnpj"], (row["registro_ans"], row["razao_social"])
            if cnpj in seen or values[0] in claimed:
                outcome = ("repeated", None)
            elif owners.get(values[0], cnpj) != cnpj:
                outcome = ("refused", owners[values[0]])
            else:
                change_type = "unchanged" if table.get(cnpj) == values else "updated"
                outcome, table[cnpj] = (
                    change_type if cnpj in table else "inserted",
                    None,
                ), values
            claimed |= set() if cnpj in seen else {values[0]}
            seen.add(cnpj)
            outcomes.append((row["row_id"], cnpj, *outcome))
    return sorted(outcomes), sorted((cnpj, *values) for cnpj, values in table.items())


@pytest.mark.parametrize("stored_count", [0, 9])
def test_replay_resolves_conflicts_like_sequential_upserts(
    spark, tmp_path, output, stored_count
):
    rng = random.Random(stored_count)
    stored = [
        {"cnpj": f"{n:014d}", "registro_ans": str(n)} for n in range(stored_count)
    ]
    editions = [
        make_edition_row(
            n, *map(rng.randrange, (8, 14)), str(rng.randrange(16)), rng.choice("AAB")
        )
        for n in range(120)
    ]
    data_dir = write_tables(
        tmp_path, stored_operators=stored, registry_editions=editions * 2
    )
    expected_outcomes, expected_operators = reference_upsert(stored, editions)
    assert {"refused", "repeated", "inserted", "updated"} <= {
        row[2] for row in expected_outcomes
    }
    outcomes_df = upkeep.run_replay_registry_loads(spark, data_dir, output.path)
    assert sorted(outcomes_df.collect()) == expected_outcomes
    operators_df = (
        Warehouse(output)
        .operators.read()
        .select("cnpj", "registro_ans", "razao_social")
    )
    assert sorted(operators_df.collect()) == expected_operators


def test_replay_handles_failures_reruns_and_late_arriving_rows(spark, tmp_path, output):
    def replay():
        outcomes_df = upkeep.run_replay_registry_loads(
            spark, str(tmp_path), output.path
        )
        return [row.outcome for row in sorted(outcomes_df.collect())]

    stored = [{"cnpj": f"{1:014d}", "registro_ans": "A"}]
    # Operator 1 releases registration A in the first load, so only later loads can reuse it.
    editions = [
        make_edition_row(1, 1, 1, "B"),
        make_edition_row(2, 1, 2, " A"),
        make_edition_row(3, 5, 3, "A"),
    ]
    editions += [
        make_edition_row(4, 5, 4, " "),
        make_edition_row(5, 0, 5, "C") | {"published_at": None},
    ]
    write_tables(tmp_path, stored_operators=stored, registry_editions=editions)
    table = Warehouse(output).operators
    with fail_before_publishing("stored_operators"), pytest.raises(Stopped):
        replay()
    assert not table.exists()
    assert (
        replay()
        == replay()
        == ["updated", "refused", "inserted", "unusable", "unusable"]
    )
    outcomes = {
        row["row_id"]: row
        for row in collect_rows(Table(output, upkeep.EDITION_OUTCOMES).read())
    }
    assert (outcomes[2]["raw"]["registro_ans"], outcomes[2]["held_by"]) == (
        " A",
        f"{1:014d}",
    )
    assert (outcomes[4]["reason"], outcomes[5]["reason"]) == (
        "bad_registration",
        "undated",
    )

    write_tables(tmp_path, registry_editions=[make_edition_row(6, 3, 2, "A")])
    assert replay() == [
        "updated",
        "refused",
        "refused",
        "unusable",
        "unusable",
        "inserted",
    ]
    assert {int(row.cnpj): row.registro_ans for row in table.read().collect()} == {
        1: "B",
        2: "A",
    }
    for column, violation in (
        ("cnpj", "registro_ans unique"),
        ("registro_ans", "cnpj unique"),
    ):
        with pytest.raises(ConstraintError, match=violation):
            table.append(
                table.read().filter("registro_ans = 'A'").withColumn(column, lit("9"))
            )
