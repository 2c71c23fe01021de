"""Check that every model clearly beats an education-level-only baseline on the sample data."""

import pytest

from tallyfit.plans import modelling, selection, serving
from tests.plain_models import income_arrays, solve_logistic
from tests.support import log_loss, result_of, reference_roc_auc, run_sql


def slow_param(*values):
    return pytest.param(*values, marks=pytest.mark.slow)


def test_logistic_loss_is_near_optimal_after_ten_iterations(spark, medium_dir):
    train, _ = income_arrays(medium_dir)
    intercept, *weights = (
        result_of(spark, medium_dir, modelling.lr_train).sort_values("idx").weight
    )
    *_, optimal_loss = solve_logistic(train.x, train.y, 1e-9)
    assert log_loss(train.y, intercept + train.x @ weights) <= 1.03 * optimal_loss


@pytest.mark.parametrize(
    ("job", "lead"),
    [
        (modelling.lr_predict, 0.08),
        (modelling.gbt_predict, 0.08),
        (modelling.rf_predict, 0.04),
    ],
)
def test_holdout_auc_beats_baseline(spark, medium_dir, job, lead):
    _, test = income_arrays(medium_dir)
    scored_pdf = result_of(spark, medium_dir, job)
    assert (
        reference_roc_auc(test.y, scored_pdf.probability) >= test.schooling_area + lead
    )


def test_forest_is_calibrated_on_average(spark, medium_dir):
    train, _ = income_arrays(medium_dir)
    scored_pdf = result_of(spark, medium_dir, modelling.rf_predict)
    assert scored_pdf.probability.mean() == pytest.approx(train.y.mean(), abs=0.02)


@pytest.mark.parametrize(
    ("job", "lead"),
    [(selection.lr_tune_evaluate, 0.08), slow_param(selection.gbt_tune_evaluate, 0.09)],
)
def test_tuned_models_beat_baseline(spark, medium_dir, job, lead):
    _, test = income_arrays(medium_dir)
    assert (
        result_of(spark, medium_dir, job).auc_roc.item() >= test.schooling_area + lead
    )


@pytest.mark.parametrize(
    ("job", "pick", "lead"),
    [
        (selection.lr_grid_scores, max, 0.08),
        slow_param(selection.gbt_grid_scores, min, 0.07),
    ],
)
def test_validation_auc_beats_baseline(spark, medium_dir, job, pick, lead):
    train, _ = income_arrays(medium_dir)
    assert (
        pick(result_of(spark, medium_dir, job).mean_auc) >= train.schooling_area + lead
    )


@pytest.mark.parametrize(
    ("job", "factor"),
    [(modelling.rf_importances, 5), slow_param(selection.gbt_importances, 2)],
)
def test_label_correlated_features_have_higher_importance(
    spark, medium_dir, job, factor
):
    train, _ = income_arrays(medium_dir)
    importances = (
        result_of(spark, medium_dir, job)
        .sort_values("idx")
        .feature_importance.to_numpy()
    )
    assert (
        importances[train.signals].mean() >= factor * importances[~train.signals].mean()
    )


def test_boosting_reduces_holdout_loss_by_25_percent(spark, medium_dir):
    train, test = income_arrays(medium_dir)
    first_loss, *_, final_loss = result_of(
        spark, medium_dir, modelling.gbt_loss_by_round
    ).test_loss
    assert final_loss < first_loss and final_loss <= 0.75 * log_loss(
        test.y, train.base_log_odds
    )


def test_saved_models_beat_baseline_on_new_records(spark, medium_dir):
    labels_pdf = run_sql(
        "SELECT DISTINCT record_id, education_num, income = ' >50K' AS high FROM census_arrivals "
        "WHERE income IN (' >50K', ' <=50K')",
        medium_dir,
    ).to_pandas()

    def compute_auc_gain(scored_pdf) -> float:
        rows = scored_pdf.merge(labels_pdf)
        return reference_roc_auc(rows.high, rows.probability) - reference_roc_auc(
            rows.high, rows.education_num
        )

    assert (
        compute_auc_gain(result_of(spark, medium_dir, serving.train_save_score_new))
        >= 0.05
    )
    retrained_pdf = result_of(spark, medium_dir, serving.retrain_saved_models)
    scores_by_model = dict(list(retrained_pdf.groupby(["model_id", "kind"])))
    assert list(scores_by_model) == [(1, "logistic"), (2, "boosted"), (3, "forest")]
    assert min(map(compute_auc_gain, scores_by_model.values())) >= 0.04
