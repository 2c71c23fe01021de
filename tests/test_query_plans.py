"""Regression tests for the physical plan properties that let jobs scale."""

import re

import pytest

from tallyfit.plans import evaluation, exploration, features, modelling, serving
from tests.support import get_executed_plan


def parse_exchanges(plan: str) -> list[str]:
    return re.findall(r"- Exchange (\w+)", plan)


def parse_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan \w+ \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_top_n_prunes_columns_and_avoids_global_sort(spark, small_dir):
    plan = get_executed_plan(exploration.top_divorced_occupations(spark, small_dir))
    assert parse_scanned_columns(plan) == [{"occupation", "marital_status"}]
    assert parse_exchanges(plan) == ["hashpartitioning"]
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        exploration.high_income_by_every_category,
        exploration.column_profile,
        exploration.approx_quartiles,
        evaluation.class_rates,
        serving.score_saved_logistic,
        serving.score_saved_forest,
    ],
)
def test_single_scan_with_partial_aggregation_and_at_most_one_shuffle(
    spark, small_dir, job
):
    plan = get_executed_plan(job(spark, small_dir))
    assert len(parse_scanned_columns(plan)) == 1
    assert len(parse_exchanges(plan)) <= 1 and "partial_" in plan
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        features.random_split,
        features.keyed_split,
        features.build_feature_table,
        features.index_many_categories,
        evaluation.base_rate_predictions,
        modelling.lr_predict,
    ],
)
def test_rows_are_not_shuffled(spark, small_dir, job):
    assert parse_exchanges(get_executed_plan(job(spark, small_dir))) == []


@pytest.mark.parametrize(
    "job",
    [
        evaluation.metrics_report,
        evaluation.roc_pr_curves,
        evaluation.f_measure_curve,
        evaluation.binned_f_measure_curve,
        evaluation.best_threshold,
        evaluation.compare_thresholds,
        evaluation.metrics_by_occupation,
        evaluation.weekly_model_ranking,
    ],
)
def test_curves_scan_once_and_sort_scores_within_slices(spark, small_dir, job):
    plan = get_executed_plan(job(spark, small_dir))
    assert len(parse_scanned_columns(plan)) == 1
    assert "PushedFilters: [IsNotNull(score), In(label" in plan
    sorts_by_score = [
        line for line in plan.splitlines() if re.search(r"Sort \[.*score#", line)
    ]
    assert sorts_by_score and all("_slice#" in line for line in sorts_by_score)
