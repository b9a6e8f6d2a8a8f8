"""Tests for the points model: accuracy with default settings, and pipeline integration with a small number of trees."""

import json

import numpy as np
import pytest

from formcast.jobs import ingest
from formcast.operators.features import MODEL_INPUTS
from formcast.plans import forecasts
from formcast.session import run_concurrently
from formcast.sources.schemas import PLAYER_MATCH_KEY
from tests.compare import to_sorted_tuples


def rmse(pdf, prediction_column):
    return np.sqrt(np.mean((pdf[prediction_column] - pdf["total_points"]) ** 2))


@pytest.fixture(scope="module")
def default_results(spark, sample_dir):
    """Run the model queries concurrently with default settings and return the results keyed by query."""
    queries = [
        forecasts.train_points_model,
        forecasts.predict_upcoming_points,
        forecasts.predict_points_point_in_time,
        forecasts.walk_forward_backtest,
        forecasts.tune_points_model,
        forecasts.feature_importance,
        forecasts.missing_input_fit,
    ]
    results = run_concurrently(
        spark, *[lambda query=query: query(spark, sample_dir) for query in queries]
    )
    return dict(zip(queries, results))


def test_saved_model_fits_all_training_rows(spark, sample_dir, default_results):
    fitted_pdf = default_results[forecasts.train_points_model].toPandas()
    assert len(fitted_pdf) == ingest.build_facts_from_export(spark, sample_dir).count()
    assert rmse(fitted_pdf, "fitted_points") <= 0.75 * fitted_pdf.total_points.std()
    assert abs(fitted_pdf.fitted_points.mean() - fitted_pdf.total_points.mean()) <= 0.1


def test_model_beats_mean_baseline_on_held_out_gameweeks(default_results):
    backtest_pdf = default_results[forecasts.walk_forward_backtest].toPandas()
    assert set(backtest_pdf.fold) == {0, 1, 2}
    assert rmse(backtest_pdf, "predicted_points") < rmse(
        backtest_pdf, "baseline_points"
    )

    trials = (
        default_results[forecasts.tune_points_model]
        .orderBy("rmse", "trees", "max_depth")
        .collect()
    )
    assert {row[:2] for row in trials} == {
        (depth, num_trees) for depth in (3, 5) for num_trees in (20, 50, 100)
    }
    assert [row.is_best for row in trials] == [True, *[False] * 5]
    assert (trials[0].rmse < trials[0].baseline_rmse, trials[0].test_rows) == (
        True,
        (backtest_pdf.fold == 0).sum(),
    )


def test_feature_importances_sum_to_one_and_reveal_target_leakage(default_results):
    rows = (
        default_results[forecasts.feature_importance]
        .orderBy("input_position")
        .collect()
    )
    assert [row.feature for row in rows] == MODEL_INPUTS
    assert sum(row.importance for row in rows) == pytest.approx(1)
    ranked_rows = sorted(rows, key=lambda row: -row.importance)
    assert [row.importance_rank for row in ranked_rows] == list(range(1, 59))
    assert any(row.feature.startswith("total_points") for row in ranked_rows[:3])
