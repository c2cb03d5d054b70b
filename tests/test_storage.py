"""Test that table and output directory writes are atomic and preserve files from earlier runs."""

import re
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, raise_error, repeat, when

from quarterbook.errors import ConcurrentWriteError, ConstraintError, QuarterbookError
from quarterbook.operators.sizing import fits_broadcast
from quarterbook.plans.load import run_load_warehouse
from quarterbook.sinks.folders import publish_parquet
from quarterbook.storage import workspace
from quarterbook.storage.constraints import fits_width, in_range, required, unique
from quarterbook.storage.files import Location
from quarterbook.storage.journal import Journal, StageTracker
from quarterbook.storage.table import Table, TableSpec
from tests.helpers import executed_plans, read_rows, settings

SPEC = TableSpec(
    "facts",
    {"id": "int", "uf": "string", "ano": "smallint"},
    partition_by=("ano",),
    constraints=(
        required("id"),
        unique("id"),
        fits_width("uf"),
        in_range("ano", 2000, 2100),
    ),
)


@pytest.fixture
def facts(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id int, uf string, ano int")


@pytest.fixture
def table(output, facts):
    table = Table(output, SPEC)
    assert not table.exists()
    table.replace(facts((1, "SP", 2023), (2, "RJ", 2024)), source="first")
    return table


def inject_task_failure(df):
    return df.withColumn(
        "uf", when(col("id") == 9, raise_error("lost")).otherwise("SP")
    )


def test_append_and_replace_partitions(table, facts):
    snapshot_df = table.read()
    assert table.append(facts((3, "MG", 2024)), batch_id=0) == 1
    assert table.replace_partitions(facts((4, None, 2023), (5, "BA", 2025))) == 2
    assert table.replace_partitions(facts()) == 0
    assert sorted(row.id for row in table.read().collect()) == [2, 3, 4, 5]
    assert sorted(row.id for row in table.read(ano=[2024, 2030]).collect()) == [2, 3]
    assert table.marks() == {"source": "first", "batch_id": 0}
    assert sorted(row.id for row in snapshot_df.collect()) == [1, 2]


def test_table_can_be_replaced_by_query_on_itself(table):
    table.replace(table.read().filter("id = 2"))
    assert table.read().collect() == [(2, "RJ", 2024)]
    assert table.marks() == {}
    (superseded,) = table.superseded()
    assert len(read_rows(superseded)) == 2


def test_compaction_preserves_rows_and_commit_metadata(table, facts):
    table.append(facts((3, "MG", 2024)), batch_id=4)
    original_rows = sorted(table.read().collect())
    assert table.compact() == 3
    assert sorted(table.read().collect()) == original_rows
    assert len(table.read().inputFiles()) == 2
    assert table.marks() == {"source": "first", "batch_id": 4}


def test_constraint_violations_abort_write(table, facts):
    with pytest.raises(
        ConstraintError, match="id required.*id unique.*uf width.*ano range"
    ):
        table.replace(facts((None, "SP", 2023), (7, "SPX", 2023), (7, "SP", 2101)))
    assert table.read().count() == 2
    assert table.superseded() == []


def test_each_constraint_violation_is_detected_independently(table, facts):
    for rows, violation in (
        ([(None, "SP", 2023)], "id required"),
        ([(7, "SP", 2023), (7, "SP", 2024)], "id unique"),
        ([(7, "SPX", 2023)], "uf width"),
        ([(7, "SP", 1999), (8, "SP", None)], "ano range"),
    ):
        with pytest.raises(
            ConstraintError, match=rf"constraints: {violation} \(1 rows\)$"
        ):
            table.append(facts(*rows))
    assert (table.version(), table.superseded()) == (1, [])


def test_load_is_evaluated_once_for_validation_and_write(spark, table, facts):
    evaluated_rows = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            evaluated_rows.add(len(batch))
            yield batch

    df = facts((3, "MG", 2024), (4, "BA", 2025))
    assert (
        table.append(df.mapInArrow(count_rows, df.schema)) == evaluated_rows.value == 2
    )


def test_staged_load_reports_exact_total_before_publish(spark, output):
    table = Table(
        output, TableSpec("amounts", {"valor": "decimal(18,2)"}, amount="valor")
    )
    max_value = Decimal("9" * 16 + ".99")
    for count in (0, 3):
        staged = table.stage_replacement(
            spark.range(count).select(lit(max_value).alias("valor"))
        )
        assert (staged.figures.row_count, staged.figures.total) == (
            count,
            count * max_value,
        )
    assert not table.exists()
    assert staged.publish() == table.read().count() == 3


def test_warehouse_load_checkpoints_once_and_reads_back_only_keys(
    spark, awkward_dir, output
):
    untruncated_plans = settings(spark, {"spark.sql.maxMetadataStringLength": "10000"})
    df_class = type(spark.range(0))
    spy = mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    )
    with untruncated_plans, spy as checkpoint, executed_plans(spark) as plans:
        run_load_warehouse(spark, awkward_dir, output.path).collect()
    schemas = re.findall(
        r"FileScan.*/stored_\w+/data.*ReadSchema: struct<(.*)>", "".join(plans)
    )
    assert sorted(schemas) == [
        "cnpj:string,registro_ans:string",
        "id:bigint",
        "id:bigint",
    ]
    assert checkpoint.call_count == 2, "once for each of the two numbered tables"


def test_failed_write_publishes_nothing(output, facts):
    table = Table(output, TableSpec("unchecked", SPEC.schema, SPEC.partition_by))
    table.replace(facts((1, "SP", 2023)))
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(
            inject_task_failure(facts((8, "", 2023), (9, "", 2023)))
        )
    assert table.read().collect() == [(1, "SP", 2023)]


def test_sql_reads_only_current_version(spark, table, facts):
    table.append(facts((3, "MG", 2024)))
    table.replace_partitions(facts((4, "BA", 2023)))
    for _ in range(2):
        table.register("registered_facts")
    assert sorted(spark.sql("SELECT id FROM registered_facts").collect()) == [
        (2,),
        (3,),
        (4,),
    ]


def test_register_does_not_drop_managed_table(spark, table):
    spark.range(3).write.saveAsTable("managed_facts")
    with pytest.raises(QuarterbookError, match="left alone"):
        table.register("managed_facts")
    assert spark.table("managed_facts").count() == 3


def test_published_directory_is_replaced_atomically(output, facts):
    target = output / "export"
    publish_parquet(facts((1, "SP", 2023)), target)
    with pytest.raises(Exception, match="lost"):
        publish_parquet(
            inject_task_failure(facts((8, "", 2023), (9, "", 2023))), target
        )
    assert [path.name for path in Path(output.path).iterdir()] == ["export"]
    assert [row["id"] for row in read_rows(target)] == [1]

    assert publish_parquet(facts((2, "RJ", 2024)), target).collect() == [
        (2, "RJ", 2024)
    ]
    (backup_dir,) = Path(output.path).glob("_replaced/*")
    assert [row["id"] for row in read_rows(backup_dir)] == [1]


def test_publish_does_not_overwrite_unmanaged_directory(output, facts):
    (output / "notes.txt").write_text("mine")
    with pytest.raises(QuarterbookError, match="left alone"):
        publish_parquet(facts(), output)
    assert (output / "notes.txt").read_text() == "mine"


def test_journal_returns_latest_entry_and_rejects_stale_writer(output):
    journal = Journal(output)
    for version in range(1, 12):
        journal.record({"number": version})
        assert journal.latest() == (version, {"number": version})
    with pytest.raises(ConcurrentWriteError):
        journal.record({}, after=10)


def test_stages_rerun_when_signature_changes(output):
    runs = []
    for signature in ("a", "a", "b", "a"):
        StageTracker(output, "job", signature).run(
            "only", lambda name=signature: runs.append(name)
        )
    assert runs == ["a", "b", "a"]


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(QuarterbookError, match="spark.checkpoint.dir"):
        workspace.shared_folder(spark)


def test_intermediate_tables_are_deleted_after_result_is_materialized(spark):
    source_df = workspace.materialized(spark.range(5))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(workspace.materialized(source_df.filter("id > 1")))
        return intermediate_dfs[0].filter("id < 4")

    result_df = workspace.materialize_with_cleanup(build)
    workspace.discard(source_df)
    files = [file for df in (source_df, *intermediate_dfs) for file in df.inputFiles()]
    assert files and not any(Location(spark, file).exists() for file in files)
    assert sorted(result_df.collect()) == [(2,), (3,)]
    with pytest.raises(KeyError):
        workspace.discard(spark.read.parquet(*result_df.inputFiles()))


def test_broadcast_check_uses_uncompressed_size(spark):
    compressible_df = spark.range(5_000).select(repeat(lit("x"), 10_000).alias("text"))
    stored_df = workspace.materialized(compressible_df)
    assert not fits_broadcast(stored_df) and fits_broadcast(stored_df.limit(100))
