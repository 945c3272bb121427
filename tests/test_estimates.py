"""Tests for approximate aggregates against exact results, and for models against holdout data."""

import math
from collections import defaultdict
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from erario import Warehouse
from erario.model import STAGING_TABLES
from erario.operators import classification, clustering, forecast, peers
from erario.queries import analysis, staging
from tests.brute_force.values import trim
from tests.support import make_df, records, rows_of

REVENUE_SCHEMA = "municipio_id long, exercicio int, codigo string, subitem string, previsao long, arrecadacao long"
PAYMENTS_SCHEMA = (
    "municipio_id long, exercicio int, funcao string, valor_pago decimal(18,2)"
)
LINES_SCHEMA = "municipio_id long, exercicio int, entidade string, orgao string, unidade string, funcao string"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def make_payments_df(spark, *rows):
    df = make_df(
        spark,
        PAYMENTS_SCHEMA,
        *((*row[:3], row[3] and Decimal(row[3])) for row in rows),
    )
    return df.selectExpr(
        "*", "valor_pago AS valor_empenhado", "valor_pago AS valor_liquidado"
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    amounts_by_group = defaultdict(list)
    for row in records(folder, "fato_despesa"):
        if row["valor_pago"] is not None:
            amounts_by_group[row["exercicio"], row["funcao"]].append(row["valor_pago"])
    result = rows_of(analysis.approx_payment_quantiles(spark, folder))
    assert len(result) == len(amounts_by_group)
    for year, function, count, *estimates in result:
        amounts = sorted(amounts_by_group[year, function])
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [rank for rank, value in enumerate(amounts, 1) if value == estimate]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_quantiles_preserve_decimal_precision(spark):
    amount = Decimal("-1234567890123456.78")
    assert rows_of(
        peers.approx_payment_quantiles(make_payments_df(spark, (1, 2024, None, amount)))
    ) == [(2024, None, 1, *[amount] * 3)]


def test_staging_profile_is_exact_except_for_distinct_counts(spark, folder):
    result = rows_of(staging.approx_staging_profile(spark, folder))
    assert len(result) == sum(
        len(records(folder, table)[0]) - 2 for table in STAGING_TABLES
    )
    for table, column, *exact_stats, approx_distinct in result:
        values = [row[column] for row in records(folder, table)]
        texts = [value for value in values if value is not None]
        assert exact_stats == [
            len(values),
            values.count(None),
            sum(not trim(text) for text in texts),
            max(map(len, texts)),
        ]
        assert approx_distinct == pytest.approx(len(set(texts)), rel=0.05, abs=2)


def test_forecast_outperforms_official_forecast_on_holdout_year(spark, sample_dir):
    rows = [
        row
        for row in analysis.forecast_revenue(spark, sample_dir).collect()
        if min(row.previsao, row.arrecadacao) > 0
    ]
    median_errors = [
        median(abs(float(row[column]) / float(row.arrecadacao) - 1) for row in rows)
        for column in ("estimativa", "previsao")
    ]
    assert len(rows) >= 200 and median_errors[0] <= 0.8 * median_errors[1]


def test_forecast_has_no_target_leakage(spark, awkward_dir):
    fact_df = Warehouse(spark, awkward_dir).read("fato_receita")
    perturbed_df = fact_df.withColumn(
        "arrecadacao", expr("if(exercicio >= 2025, 7, arrecadacao)")
    ).repartition(5)
    baseline, perturbed = (
        rows_of(forecast.forecast_revenue(df, 2025).drop("arrecadacao"))
        for df in (fact_df, perturbed_df)
    )
    assert baseline == perturbed and all(0 <= row[-1] < math.inf for row in baseline)


def test_forecast_handles_missing_history_or_official_forecast(spark):
    history = [
        (1, year, "11", None, 100, collected)
        for year, collected in [(2022, 200), (2023, 200), (2024, 9000)]
    ]
    latest = [
        (1, 2025, " 11", "", 10, 0),
        (1, 2025, "12", None, 10, 0),
        (2, 2025, "11", None, 10, None),
    ]
    no_forecast = [
        (3, 2024, "11", None, 0, 5),
        (3, 2025, "11", None, None, 1),
        (4, 2025, "11", None, -3, 1),
    ]
    ignored = [(1, 2025, "11", "Renúncia", 9, 9), (1, 2025, " ", None, 9, 9)]
    result = forecast.forecast_revenue(
        make_df(spark, REVENUE_SCHEMA, *history, *latest, *no_forecast, *ignored), 2025
    )
    assert [row[-1] for row in rows_of(result)] == pytest.approx([20, 20, 10, 5, 0])


def test_classifier_meets_accuracy_threshold_on_holdout_year(spark, sample_dir):
    rows = analysis.classify_missing_function(spark, sample_dir).collect()
    is_correct = [
        row.funcao == row.funcao_prevista for row in rows if row.funcao is not None
    ]
    assert len(is_correct) >= 200 and sum(is_correct) >= 0.8 * len(is_correct)


def test_classifier_predicts_unlabeled_and_holdout_lines_without_label_leakage(
    spark, awkward_dir
):
    fact_df = Warehouse(spark, awkward_dir).read("fato_despesa")
    perturbed_df = fact_df.withColumn(
        "funcao", expr("if(exercicio >= 2025, concat('x', funcao), funcao)")
    ).repartition(5)
    baseline, perturbed = (
        rows_of(classification.classify_missing_function(df, 2025))
        for df in (fact_df, perturbed_df)
    )
    budget_lines = rows_of(
        fact_df.select(
            "municipio_id", "exercicio", *classification.NAMES, "funcao"
        ).distinct()
    )
    assert [row[:6] for row in baseline] == [
        line for line in budget_lines if line[5] is None or line[1] == 2025
    ]
    assert [row[6:] for row in baseline] == [row[6:] for row in perturbed]
    assert all(row[6] is not None and 0 <= row[7] <= 1 for row in baseline)
    assert len({row[2:5] for row in baseline}) == len(
        {row[2:5] + row[6:] for row in baseline}
    )


def test_classifier_predicts_majority_class_for_unseen_names_and_null_if_untrained(
    spark,
):
    labeled = [(1, 2024, "P", "S", f"Escola {n}", "Ensino") for n in range(5)] + [
        (1, 2024, "P", "S", "Posto", "Saúde")
    ] * 4
    unlabeled = [(1, 2024, "P", "S", "POSTO 7", None), (2, 2024, "q", "r", "s", None)]
    predictions_df = classification.classify_missing_function(
        make_df(spark, LINES_SCHEMA, *labeled, *unlabeled), 2025
    )
    assert [row[6] for row in rows_of(predictions_df)] == ["Saúde", "Ensino"]
    untrained_df = classification.classify_missing_function(
        make_df(spark, LINES_SCHEMA, *unlabeled), 2025
    )
    assert [row[6:] for row in rows_of(untrained_df)] == [(None, None)] * 2


def test_clusters_are_compact_converged_and_deterministic(spark, folder):
    spending = defaultdict(lambda: defaultdict(Decimal))
    for row in records(folder, "fato_despesa"):
        if row["funcao"] is not None and (row["valor_pago"] or 0) > 0:
            spending[row["municipio_id"], row["exercicio"]][row["funcao"]] += row[
                "valor_pago"
            ]
    result = rows_of(analysis.cluster_spending_profiles(spark, folder))
    assert [row[:3] for row in result] == sorted(
        (*key, sum(amounts.values())) for key, amounts in spending.items()
    )

    functions = sorted({name for amounts in spending.values() for name in amounts})
    profiles = np.array(
        [
            [float(spending[row[:2]][name] / row[2]) for name in functions]
            for row in result
        ]
    )
    labels, distances = (np.array([row[index] for row in result]) for index in (3, 4))
    assert set(labels) == {0, 1, 2, 3}
    centroid_distances = np.array(
        [
            np.linalg.norm(profiles - profiles[labels == n].mean(axis=0), axis=1)
            for n in range(4)
        ]
    )
    assert distances == pytest.approx(
        centroid_distances[labels, range(len(labels))], abs=1e-6
    )
    assert (centroid_distances.argmin(axis=0) == labels).mean() >= 0.98
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    repartitioned_df = Warehouse(spark, folder).read("fato_despesa").repartition(7)
    assert rows_of(clustering.cluster_spending_profiles(repartitioned_df)) == result


def test_cluster_count_is_limited_by_distinct_profiles(spark):
    same_profile = [
        (1, 2024, "a", 1),
        (1, 2024, "b", 2),
        (2, 2024, "a", 7),
        (2, 2024, "b", 14),
    ]
    ignored = [(4, 2024, None, 5), (4, 2024, "a", -5), (4, 2024, "a", None)]
    result = rows_of(
        clustering.cluster_spending_profiles(
            make_payments_df(spark, *same_profile, (3, 2024, "b", 1), *ignored)
        )
    )
    assert result[0][3] == result[1][3] != result[2][3] and [
        row[4] for row in result
    ] == pytest.approx([0] * 3, abs=1e-9)
    assert (
        rows_of(clustering.cluster_spending_profiles(make_payments_df(spark, *ignored)))
        == []
    )


def test_no_empty_clusters_with_enough_distinct_profiles(spark):
    rows = [
        (municipality, 2024, name, amount)
        for municipality in range(1, 7)
        for name, amount in [("a", municipality), ("b", 3)]
    ]
    assert {
        row[3]
        for row in rows_of(
            clustering.cluster_spending_profiles(make_payments_df(spark, *rows), 3)
        )
    } == {0, 1, 2}


def test_clustering_handles_high_cardinality_labels(spark):
    unique_label_rows = [
        (municipality, 2024, f"{municipality}/{label}", 1)
        for municipality in range(1000)
        for label in range(20)
    ]
    shared_label_rows = [
        (municipality, 2024, "ab"[municipality % 2], 100)
        for municipality in range(1000)
    ]
    result = rows_of(
        clustering.cluster_spending_profiles(
            make_payments_df(spark, *unique_label_rows, *shared_label_rows), 2
        )
    )
    assert len(result) == 1000 and {(row[0] + row[3]) % 2 for row in result} in (
        {0},
        {1},
    )
