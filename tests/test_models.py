"""Test the models against exact solutions, held-out rows and injected anomalies."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegressionModel

from quarterbook.models import anomalies, forecast
from quarterbook.models.account_codes import AccountModel, run_recover_account_codes
from quarterbook.models.anomalies import run_score_filing_anomalies
from quarterbook.models.categories import (
    build_category_examples,
    run_classify_operator_category,
)
from quarterbook.models.imputation import run_impute_missing_quarters
from quarterbook.models.token_classifier import TokenClassifier
from quarterbook.operators import sizing
from quarterbook.rules.sql import QUARTER_TOTALS
from quarterbook.rules.totals import latest_quarter_index, quarter_totals
from quarterbook.sources.tables import read_table
from quarterbook.storage.journal import read_latest_metrics
from tests.brute_force import trim
from tests.helpers import assert_same_rows, query_duckdb, read_rows, write_tables


def write_stored_expenses(folder, histories):
    """Write stored_expenses from each operator's amounts by quarter index (0 is 2020 Q1)."""
    amounts = [
        (cnpj, *entry)
        for cnpj, history in histories.items()
        for entry in history.items()
    ]
    rows = [
        {
            "id": row_id,
            "cnpj": cnpj,
            "ano": 2020 + quarter // 4,
            "trimestre": quarter % 4 + 1,
        }
        | {"valor_despesas": Decimal(amount)}
        for row_id, (cnpj, quarter, amount) in enumerate(amounts)
    ]
    return write_tables(folder, stored_expenses=rows)


def observed_totals(data_dir):
    histories = defaultdict(dict)
    for row in query_duckdb(data_dir, f"FROM {QUARTER_TOTALS} WHERE valor_total > 0"):
        histories[row["cnpj"]][row["quarter_no"]] = float(row["valor_total"])
    return histories


def test_imputation_matches_dense_least_squares_fit(spark, data_dir):
    histories = observed_totals(data_dir)
    cells = [
        (cnpj, quarter) for cnpj, history in histories.items() for quarter in history
    ]
    column_index = {
        key: i for i, key in enumerate({key for cell in cells for key in cell})
    }
    design = np.zeros((len(cells), len(column_index)))
    for row, cell in enumerate(cells):
        design[row, [column_index[key] for key in cell]] = 1
    solution = np.linalg.lstsq(
        design, np.log([histories[cnpj][quarter] for cnpj, quarter in cells])
    )[0]
    effects = dict(zip(column_index, solution))
    expected = [
        {"cnpj": cnpj, "ano": quarter // 4, "trimestre": quarter % 4 + 1}
        | {
            "estimate": (
                math.exp(effects[cnpj] + effects[quarter])
                if quarter in effects
                else None
            )
        }
        for cnpj, history in histories.items()
        for quarter in range(min(history), max(history))
        if quarter not in history
    ]
    assert_same_rows(run_impute_missing_quarters(spark, data_dir), expected)


def test_imputation_requires_operator_and_quarter_in_same_connected_component(
    spark, tmp_path
):
    histories = {
        "a": {0: 10, 1: 0, 4: 10},
        "b": {1: 6, 5: 2},
        "c": {4: 1, 5: 1},
        "apart": {2: 7},
    }
    estimates = run_impute_missing_quarters(
        spark, write_stored_expenses(tmp_path, histories)
    )
    actual = dict(
        estimates.filter("cnpj = 'a'").select("trimestre", "estimate").collect()
    )
    assert actual == {2: pytest.approx(30), 3: None, 4: None}


def test_forecast_beats_naive_baseline_and_saved_model_matches(
    spark, sample_dir, output
):
    rows = forecast.run_forecast_expenses(spark, sample_dir, output.path).collect()
    test_rows = [row for row in rows if row.actual_total]
    model_error, naive_error = (
        np.mean(
            [
                abs(math.log(float(row[column]) / float(row.actual_total)))
                for row in test_rows
            ]
        )
        for column in ("forecast", "previous_total")
    )
    assert len(test_rows) >= 200 and model_error <= 0.95 * naive_error
    assert read_latest_metrics(output, "forecast_expenses") == pytest.approx(
        {
            "operators_tested": len(test_rows),
            "model_error": model_error,
            "previous_total_error": naive_error,
        }
    )

    expenses = read_table(spark, sample_dir, "stored_expenses")
    examples = forecast.build_forecast_examples(quarter_totals(expenses))
    model = LinearRegressionModel.load((output / "forecast_model").path)
    scored = forecast.with_forecast(
        examples.filter(f"index = {latest_quarter_index(expenses) - 1}"), model
    )
    forecasts = {row.cnpj: row.forecast for row in rows}
    assert dict(scored.select("cnpj", "forecast").collect()) == forecasts


def test_forecast_has_no_target_leakage(spark, awkward_dir, tmp_path):
    modified_rows = read_rows(awkward_dir, "stored_expenses")
    for row in modified_rows:
        if (row["ano"], row["trimestre"]) == (2024, 2):
            row["valor_despesas"] *= 3
    forecasts = []
    versions = {
        "before": read_rows(awkward_dir, "stored_expenses"),
        "after": modified_rows,
    }
    for name, rows in versions.items():
        rows_through_target = [
            row for row in rows if (row["ano"], row["trimestre"]) <= (2024, 2)
        ]
        data_dir = write_tables(tmp_path / name, stored_expenses=rows_through_target)
        result_df = forecast.run_forecast_expenses(spark, data_dir)
        forecasts.append(sorted(result_df.drop("actual_total").collect()))
    assert forecasts[0] == forecasts[1]
    assert forecasts[0] and all(0 < row.forecast < math.inf for row in forecasts[0])


def test_forecast_falls_back_to_previous_total_without_history(spark, tmp_path):
    data_dir = write_stored_expenses(
        tmp_path, {"a": {0: 10, 1: 12}, "b": {0: 7}, "c": {0: 0, 1: 3}}
    )
    rows = sorted(forecast.run_forecast_expenses(spark, data_dir).collect())
    assert rows == [("a", 10, 12, 10.0), ("b", 7, None, 7.0)]


def test_category_model_beats_majority_baseline_and_saved_model_matches(
    spark, sample_dir, output
):
    rows = run_classify_operator_category(spark, sample_dir, output.path).collect()
    train_counts = Counter(row.modalidade for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean([row.predicted == row.modalidade for row in test_rows])
    baseline = np.mean(
        [row.modalidade == train_counts.most_common(1)[0][0] for row in test_rows]
    )
    assert len(test_rows) >= 50 and accuracy >= baseline + 0.2
    assert read_latest_metrics(output, "classify_operator_category") == pytest.approx(
        {
            "operators_tested": len(test_rows),
            "accuracy": accuracy,
            "commonest_accuracy": baseline,
        }
    )

    table_names = ("stored_operators", "stored_expenses")
    tables = (read_table(spark, sample_dir, name) for name in table_names)
    model = TokenClassifier.load(output / "category_model")
    assert Counter(
        model.predict(build_category_examples(*tables)).collect()
    ) == Counter(rows)


def test_category_model_fits_on_training_rows_only(spark, tmp_path):
    held_out = {"cnpj": "99999990", "registro_ans": "1", "modalidade": "secret"}
    unlabelled = {"cnpj": "99999991", "registro_ans": "2", "modalidade": " \xa0"}
    data_dir = write_tables(
        tmp_path, stored_operators=[held_out, unlabelled], stored_expenses=[]
    )
    untrained_predictions = run_classify_operator_category(spark, data_dir)
    assert {row.predicted for row in untrained_predictions.collect()} == {None}

    labelled = {"cnpj": "9", "registro_ans": "3", "modalidade": " x"}
    write_tables(tmp_path, stored_operators=[labelled])
    assert sorted(run_classify_operator_category(spark, data_dir).collect()) == [
        ("9", "train", "x", "x"),
        ("99999990", "test", "secret", "x"),
        ("99999991", "unlabelled", None, "x"),
    ]


def test_token_classifier_handles_high_cardinality_labels_and_tokens(spark):
    examples = [
        ([f"word{n}", f"group{n % 100}"], f"label{n % 1200}", 1) for n in range(9600)
    ]
    df = spark.createDataFrame(
        examples, "tokens array<string>, label string, weight int"
    )
    predictions = TokenClassifier.fit(df).predict(df).collect()
    assert len(predictions) == 9600 and all(
        row.predicted == row.label for row in predictions
    )


def test_account_model_is_as_accurate_as_per_description_baseline(
    spark, data_dir, output
):
    descriptions = {}
    counts = defaultdict(Counter)
    expected = []
    for line in read_rows(data_dir, "ledger_lines"):
        account = trim(line["cd_conta_contabil"]) or None
        description = line["descricao"]
        descriptions[line["line_id"]] = description
        if account and line["line_id"] % 10:
            for key in {description, None}:
                counts[key][account] += 1
        else:
            expected.append(
                (line["line_id"], "test" if account else "unlabelled", account)
            )
    modes = {
        key: max(sorted(counter), key=counter.get) for key, counter in counts.items()
    }

    rows = sorted(run_recover_account_codes(spark, data_dir, output.path).collect())
    assert [row[:3] for row in rows] == sorted(expected)
    predictions = {(descriptions[row.line_id], row.predicted) for row in rows}
    assert len(predictions) == len(dict(predictions))
    assert {row.predicted for row in rows} <= counts[None].keys()
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean([row.predicted == row.account for row in test_rows])
    baseline_correct = [
        modes.get(descriptions[row.line_id], modes[None]) == row.account
        for row in test_rows
    ]
    assert accuracy >= np.mean(baseline_correct) - 0.02
    assert read_latest_metrics(output, "recover_account_codes")[
        "accuracy"
    ] == pytest.approx(accuracy)

    model = AccountModel.load(output / "account_model")
    assert predictions <= set(
        model.predict(read_table(spark, data_dir, "ledger_lines")).collect()
    )


def test_injected_anomalies_rank_first_regardless_of_filer_size(spark, tmp_path):
    rng = random.Random(5)
    shares = {"1": 0.5, "2": 0.3, "31": 1.0, "41": 0.8, "46": 0.1}
    multipliers = {("7", "41"): 100, ("23", "2"): -1}
    lines = []
    for filer in map(str, range(80)):
        size = 10 ** rng.uniform(4, 9)
        for account, share in shares.items():
            closing = (
                size
                * share
                * rng.uniform(0.9, 1.1)
                * multipliers.get((filer, account), 1)
            )
            line = {
                "line_id": len(lines),
                "archive_path": "2025/1T2025.zip",
                "reg_ans": filer,
            }
            lines.append(
                line
                | {"cd_conta_contabil": account, "vl_saldo_final": f"{closing:.2f}"}
            )
    data_dir = write_tables(tmp_path, ledger_lines=lines, registry_rows=[])
    ranked = sorted(run_score_filing_anomalies(spark, data_dir).collect())
    assert {(row.reg_ans, row.top_account) for row in ranked[:2]} == multipliers.keys()
    assert ranked[1].score > 10 * ranked[2].score


def test_unparseable_incomplete_and_inflated_filings_rank_first(spark, tmp_path):
    rng = random.Random(7)
    shares = {"1": 0.5, "2": 0.3, "31": 1.0, "41": 0.8, "46": 0.1}
    unparseable = ("3", 1)
    incomplete = ("14", 2)
    inflated = ("25", 3)
    missing_codes = ("36", 1)
    lines = []
    for filer in map(str, range(60)):
        size = 10 ** rng.uniform(4, 9)
        for quarter, (account, share) in product((1, 2, 3), shares.items()):
            filing = (filer, quarter)
            closing = (
                size
                * share
                * rng.uniform(0.9, 1.1)
                * (1000 if filing == inflated else 1)
            )
            if filing != incomplete or account == "1":
                line = {
                    "line_id": len(lines),
                    "archive_path": f"2025/{quarter}T2025.zip",
                }
                line["cd_conta_contabil"] = " " if filing == missing_codes else account
                line["vl_saldo_final"] = (
                    "n/d" if filing == unparseable else f"{closing:.2f}"
                )
                lines.append(line | {"reg_ans": filer})
    data_dir = write_tables(tmp_path, ledger_lines=lines, registry_rows=[])
    ranked = sorted(run_score_filing_anomalies(spark, data_dir).collect())
    assert len(ranked) == 180
    assert {(row.reg_ans, row.trimestre): row.top_measure for row in ranked[:4]} == {
        unparseable: "unreadable",
        incomplete: "missing",
        inflated: "size_jump",
        missing_codes: "missing",
    }


def test_large_negative_balance_has_finite_anomaly_score(spark, tmp_path):
    line = {
        "archive_path": "2025/1T2025.zip",
        "cd_conta_contabil": "41",
        "vl_saldo_inicial": "5",
    }
    lines = [
        line | {"line_id": line_id, "reg_ans": closing, "vl_saldo_final": closing}
        for line_id, closing in enumerate(["7", "8", "9", "10", "-9e15"])
    ]
    data_dir = write_tables(tmp_path, ledger_lines=lines, registry_rows=[])
    top_anomaly = min(run_score_filing_anomalies(spark, data_dir).collect())
    assert top_anomaly.reg_ans == "-9e15" and math.isfinite(top_anomaly.score)


def test_every_filing_has_one_finite_anomaly_score(spark, awkward_dir):
    ranked = sorted(run_score_filing_anomalies(spark, awkward_dir).collect())
    assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
    assert (
        len({(row.reg_ans, row.ano, row.trimestre) for row in ranked})
        == len(ranked)
        > 100
    )
    scores = [row.score for row in ranked]
    assert scores == sorted(scores, reverse=True) and all(map(math.isfinite, scores))


@pytest.mark.usefixtures("large_table_plans")
def test_large_ledger_uses_more_partitions_without_changing_scores(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(3)
    lines = [
        {"line_id": line_id, "archive_path": "2025/1T2025.zip", "reg_ans": str(filer)}
        | {
            "cd_conta_contabil": str(account % 19),
            "vl_saldo_final": str(rng.randrange(10**6)),
        }
        for line_id, (filer, account) in enumerate(product(range(1, 151), range(20)))
    ]
    data_dir = write_tables(tmp_path, ledger_lines=lines, registry_rows=[])
    expected = sorted(run_score_filing_anomalies(spark, data_dir).collect())

    monkeypatch.setattr(sizing, "TASK_ROWS", 150)
    tables = (
        read_table(spark, data_dir, name) for name in ("ledger_lines", "registry_rows")
    )
    measures = anomalies.compute_filing_measures(*tables)
    rows_per_partition = Counter(measures.selectExpr("spark_partition_id()").collect())
    assert max(rows_per_partition.values()) < 400
    scores = anomalies.score_filings(measures, anomalies.fit_baselines(measures))
    assert sorted(scores.collect()) == expected
