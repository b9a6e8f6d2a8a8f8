"""Jobs that train the points model and write its predictions."""

from pyspark.sql import DataFrame, SparkSession

from formcast.jobs.ingest import rebuild_features, read_features_if_current
from formcast.model import evaluation
from formcast.model.early_stopping import fit_stopping_early, loss_curve
from formcast.model.points import (
    DEFAULT_SETTINGS,
    ModelSettings,
    PointsModel,
    fit_model,
)
from formcast.operators.features import (
    LABEL,
    get_latest_snapshot,
    build_match_features,
    build_scoring_set,
    build_current_form_scoring_set,
    build_training_set,
)
from formcast.operators.fixtures import filter_upcoming_fixtures
from formcast.operators.pool import get_latest_forecasts
from formcast.session import (
    checkpointed,
    materialize_scratch_table,
    wide_row_codegen_scope,
)
from formcast.sources import paths
from formcast.sources.schemas import (
    FACTS,
    FIXTURES,
    FORECASTS,
    PLAYER_MATCH_KEY,
    PLAYERS,
    PREDICTIONS,
)
from formcast.sources.store import StoredTable
from formcast.sources.tables import MissingTableError, create_literal_df, read_table

BACKTEST_ERRORS = "backtest_errors"
LOSS_CURVE = "loss_curve"

PREDICTION_COLUMNS = {
    "league_id": "bigint",
    "player_id": "bigint",
    "player_name": "string",
    "gameweek": "bigint",
    "fixture_id": "bigint",
    "was_home": "boolean",
    "opponent_team": "bigint",
    "predicted_points": "double",
}
_FITTED_COLUMNS = {
    **dict.fromkeys([*PLAYER_MATCH_KEY, LABEL], "bigint"),
    "fitted_points": "double",
}


def train(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    point_in_time: bool = False,
    stop_early: bool = False,
) -> tuple[PointsModel | None, DataFrame]:
    """Fit the model on the stored facts and save it. Return the model and its training set.

    If the training set is empty, the model is None and is not saved. Standard features are persisted, unless
    already current, for reuse in scoring and later weeks; point-in-time features are not, as scoring cannot use them.
    With ``stop_early``, trees are added only while validation loss improves, and the loss curve is also written.
    """
    if point_in_time:
        with wide_row_codegen_scope(spark):
            train_df = materialize_scratch_table(
                build_training_set(
                    build_match_features(
                        read_table(spark, data_dir, FACTS), point_in_time
                    )
                )
            )
    else:
        train_df = build_training_set(
            read_features_if_current(spark, data_dir)
            or rebuild_features(spark, data_dir)
        )
    if stop_early:
        fit_result = fit_stopping_early(train_df, settings, point_in_time=point_in_time)
        StoredTable(spark, model_dir, LOSS_CURVE).overwrite(
            loss_curve(spark, fit_result, settings.trees)
        )
        model = fit_result and fit_result.model
    else:
        model = fit_model(train_df, settings, point_in_time=point_in_time)
    if model:
        model.save(spark, model_dir)
    return model, train_df


def train_and_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train, reload the saved model, and return the fitted value and label for each training row."""
    model, train_df = train(spark, data_dir, model_dir, settings)
    if model is None:
        return create_literal_df(spark, _FITTED_COLUMNS)
    return (
        PointsModel.load(spark, model_dir)
        .score(train_df, "fitted_points")
        .select(*_FITTED_COLUMNS)
    )


def predict(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score every player's upcoming fixtures with the saved model and overwrite the predictions table.

    The model's ``point_in_time`` flag determines which features are used. If there are no upcoming fixtures,
    the result is empty and nothing is written.
    """
    model = PointsModel.load(spark, model_dir)
    fixtures = read_table(spark, data_dir, FIXTURES)
    if filter_upcoming_fixtures(fixtures).isEmpty():
        return empty_predictions(spark)
    facts = read_table(spark, data_dir, FACTS)
    players = read_table(spark, data_dir, PLAYERS)
    if model.point_in_time:
        scoring_df = build_current_form_scoring_set(facts, players, fixtures)
    else:
        features = read_features_if_current(spark, data_dir) or build_match_features(
            facts
        )
        scoring_df = build_scoring_set(get_latest_snapshot(features), players, fixtures)
    return StoredTable(spark, output_dir, PREDICTIONS.name).overwrite(
        model.score(scoring_df).select(*PREDICTION_COLUMNS)
    )


def empty_predictions(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the predictions schema."""
    return create_literal_df(spark, PREDICTION_COLUMNS)


def read_predictions(
    spark: SparkSession, forecast_dir: str, data_dir: str
) -> DataFrame:
    """Read the predictions table, falling back to an external provider's latest forecasts."""
    if paths.exists(spark, paths.table_path(forecast_dir, PREDICTIONS.name)):
        return read_table(spark, forecast_dir, PREDICTIONS)
    if paths.exists(spark, paths.table_path(forecast_dir, FORECASTS.name)):
        return get_latest_forecasts(
            read_table(spark, forecast_dir, FORECASTS),
            read_table(spark, data_dir, FIXTURES),
        )
    raise MissingTableError(
        f"{forecast_dir} holds neither {PREDICTIONS.name} nor {FORECASTS.name}; run the predict job or land forecasts."
    )


def backtest(
    train_df: DataFrame, output_dir: str, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run walk-forward validation, write each fold's error metrics, and return the scored rows."""
    scored = checkpointed(evaluation.walk_forward(train_df, settings=settings))
    evaluation.fold_errors(scored).write.mode("overwrite").parquet(
        paths.table_path(output_dir, BACKTEST_ERRORS)
    )
    return scored


def tune(train_df: DataFrame, model_dir: str, **param_grid) -> DataFrame:
    """Tune hyperparameters on held-out gameweeks of point-in-time data, save the best model, and return the trials."""
    trials, best_model = evaluation.tune(train_df, **param_grid)
    if best_model:
        best_model.save(train_df.sparkSession, model_dir)
    return trials
