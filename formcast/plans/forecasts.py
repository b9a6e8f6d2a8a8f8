"""Queries that train, apply and evaluate the points model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, size

from formcast.jobs import advice, forecast, ingest, weekly
from formcast.model.evaluation import importance_table, missing_value_fit
from formcast.model.points import (
    DEFAULT_SETTINGS,
    ModelSettings,
    PointsModel,
    fit_model,
)
from formcast.model.replay import Seasons, replay_season
from formcast.operators.facts import deduplicate_histories
from formcast.operators.features import get_latest_snapshot, build_scoring_set
from formcast.plans.features import training_set, training_set_point_in_time
from formcast.session import checkpointed, create_scratch_dir, run_concurrently
from formcast.sources.schemas import (
    FIXTURES,
    PLAYER_MATCH_KEY,
    PLAYER_SNAPSHOTS,
    PLAYERS,
)
from formcast.sources.store import StoredTable
from formcast.sources.tables import create_literal_df, read_tables

_RELOAD_COLUMNS = {
    **dict.fromkeys(PLAYER_MATCH_KEY, "bigint"),
    "was_home": "boolean",
    "lost_values": "bigint",
    **dict.fromkeys(["original_points", "reloaded_points", "reduced_points"], "double"),
}


def prepare_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch directory with the facts, players and fixtures that the train and predict jobs read."""
    work_dir = create_scratch_dir(spark)
    copy_exports = partial(
        ingest.store_exports, spark, data_dir, work_dir, [PLAYERS, FIXTURES]
    )
    run_concurrently(
        spark, partial(ingest.build_facts, spark, data_dir, work_dir), copy_exports
    )
    return work_dir


def train_points_model(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train, save and reload the model, then return each training row's label and prediction."""
    work_dir = create_scratch_dir(spark)
    ingest.build_facts(spark, data_dir, work_dir)
    return forecast.train_and_score(spark, work_dir, work_dir, settings)


def early_stopping_curve(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the training and validation loss after each tree, and the point where early stopping ended training."""
    work_dir = create_scratch_dir(spark)
    ingest.build_facts(spark, data_dir, work_dir)
    forecast.train(spark, work_dir, work_dir, settings, stop_early=True)
    return StoredTable(spark, work_dir, forecast.LOSS_CURVE).read()


def predict_upcoming_points(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict points for each player's upcoming fixtures."""
    work_dir = prepare_model_dir(spark, data_dir)
    if forecast.train(spark, work_dir, work_dir, settings)[0] is None:
        return forecast.empty_predictions(spark)
    return forecast.predict(spark, work_dir, work_dir, work_dir)


def predict_points_point_in_time(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict upcoming points with a model trained without target leakage, using the upcoming opponent's form."""
    work_dir = prepare_model_dir(spark, data_dir)
    if (
        forecast.train(spark, work_dir, work_dir, settings, point_in_time=True)[0]
        is None
    ):
        return forecast.empty_predictions(spark)
    return forecast.predict(spark, work_dir, work_dir, work_dir)


def score_with_missing_inputs(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score upcoming fixtures three ways to show how a saved model handles input schema changes.

    The fitted model scores with all features. The reloaded model scores with the columns in reverse order,
    and then without the expected-goals columns, which older feeds lack.
    """
    work_dir = create_scratch_dir(spark)
    ingest.build_facts(spark, data_dir, work_dir)
    model, _ = forecast.train(spark, work_dir, work_dir, settings)
    if model is None:
        return create_literal_df(spark, _RELOAD_COLUMNS)
    reloaded_model = PointsModel.load(spark, work_dir)
    snapshot_df = get_latest_snapshot(
        StoredTable(spark, work_dir, ingest.FEATURES).read()
    )
    scoring_df = build_scoring_set(
        snapshot_df, *read_tables(spark, data_dir, PLAYERS, FIXTURES)
    )
    dropped_columns = [name for name in model.inputs if name.startswith("expected_")]
    scoring_df = scoring_df.withColumn(
        "lost_values", size(array_compact(array(*dropped_columns))).cast("bigint")
    )
    scoring_df = model.score(scoring_df, "original_points")
    scoring_df = reloaded_model.score(
        scoring_df.selectExpr(*reversed(scoring_df.columns)), "reloaded_points"
    )
    return reloaded_model.score(
        scoring_df.drop(*dropped_columns), "reduced_points"
    ).select(*_RELOAD_COLUMNS)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each feature's importance as its share of the model's total split gain."""
    training_df = checkpointed(training_set(spark, data_dir))
    return importance_table(fit_model(training_df, settings), training_df)


def missing_input_fit(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each feature, compare the saved model's fit on training rows where it is missing and where it is zero."""
    work_dir = create_scratch_dir(spark)
    ingest.build_facts(spark, data_dir, work_dir)
    model, training_df = forecast.train(spark, work_dir, work_dir, settings)
    return missing_value_fit(model and PointsModel.load(spark, work_dir), training_df)


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest each league's last three gameweeks against a baseline, predicting each from earlier gameweeks only."""
    return forecast.backtest(
        training_set_point_in_time(spark, data_dir), create_scratch_dir(spark), settings
    )


def tune_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation error for each combination of tree depth and number of trees."""
    return forecast.tune(
        training_set_point_in_time(spark, data_dir), create_scratch_dir(spark)
    )


def season_replay_backtest(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate the points one squad per league would have scored by following the weekly advice all season."""
    histories_df, *other_dfs = read_tables(
        spark, data_dir, *ingest.FACT_SOURCES, PLAYER_SNAPSHOTS
    )
    return replay_season(
        Seasons(deduplicate_histories(histories_df), *other_dfs),
        create_scratch_dir(spark),
        settings=settings,
    )


def weekly_run_fresh_squads(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the weekly pipeline on the exported tables and landed payloads, and return each league's best new squad."""
    work_dir = create_scratch_dir(spark)
    ingest.store_exports(spark, data_dir, work_dir)
    return weekly.weekly_run(
        spark, data_dir, work_dir, work_dir, work_dir, settings=settings
    )


def weekly_run_manager_transfers(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the weekly pipeline and return each manager's best transfers."""
    work_dir = create_scratch_dir(spark)
    ingest.store_exports(spark, data_dir, work_dir)
    return weekly.weekly_run(
        spark,
        data_dir,
        work_dir,
        work_dir,
        work_dir,
        live_squads=True,
        settings=settings,
    )


def weekly_run_manager_sheets(
    spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the weekly pipeline and return each manager's stored team sheet: names, prices, captaincy and transfers."""
    work_dir = create_scratch_dir(spark)
    ingest.store_exports(spark, data_dir, work_dir)
    weekly.weekly_run(
        spark,
        data_dir,
        work_dir,
        work_dir,
        work_dir,
        live_squads=True,
        settings=settings,
    )
    return StoredTable(spark, work_dir, advice.RECOMMENDED_SHEETS).read()
