"""Model features for played matches (training) and upcoming matches (scoring)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from formcast.operators import club_form
from formcast.operators.fixtures import fixture_difficulty, get_upcoming_sides
from formcast.operators.player_form import PLAYER_FORM, PLAYER_VENUE_FORM
from formcast.operators.versions import keep_latest_per_key
from formcast.session import get_num_task_slots
from formcast.sources.schemas import CLUB_KEY, PLAYER_KEY, PLAYER_MATCH_KEY

LABEL = "total_points"
FORM_FEATURES = [
    *PLAYER_FORM.names,
    *PLAYER_VENUE_FORM.names,
    *club_form.OWN_CLUB_FEATURES,
    *club_form.OPPONENT_FEATURES,
]
CONTEXT_FEATURES = [
    "chance_of_playing_next_round",
    "value",
    "selected_by_percent",
    "fixture_difficulty",
]
MODEL_INPUTS = ["was_home", "element_type", *FORM_FEATURES, *CONTEXT_FEATURES]

_ID_COLUMNS = [*PLAYER_MATCH_KEY, "team_id", "gameweek", "opponent_team"]
_PLAYER_VENUE_KEY = [*PLAYER_KEY, "was_home"]
_CLUB_VENUE_KEY = [*CLUB_KEY, "was_home"]

REQUIRED_FACT_COLUMNS = [
    *_ID_COLUMNS,
    "team_code",
    "was_home",
    "element_type",
    *dict.fromkeys([*PLAYER_FORM.statistics, *club_form.CLUB_STATISTICS]),
    "chance_of_playing_next_round",
    "value",
    "selected_by_percent",
    "team_h_difficulty",
    "team_a_difficulty",
]


def build_match_features(facts_df: DataFrame, point_in_time: bool = False) -> DataFrame:
    """Build exactly one row per fact, with player, club and opponent form, context features and the label.

    By default the rolling means include the current match, which leaks the label. With ``point_in_time``
    they cover the five preceding gameweeks; always use that mode to evaluate accuracy.
    """
    features_df = club_form.with_match_day_form(
        facts_df.selectExpr(*REQUIRED_FACT_COLUMNS), point_in_time
    )
    features_df = PLAYER_VENUE_FORM.add_to(
        PLAYER_FORM.add_to(features_df, point_in_time), point_in_time
    )
    match_cols = [
        *PLAYER_MATCH_KEY,
        "team_id",
        "gameweek",
        "was_home",
        "element_type",
        "opponent_team",
    ]
    return features_df.withColumn(
        "fixture_difficulty", fixture_difficulty()
    ).selectExpr(*match_cols, *FORM_FEATURES, *CONTEXT_FEATURES, LABEL)


def build_training_set(features_df: DataFrame) -> DataFrame:
    """Select the ID columns, label and model inputs of rows with at least one non-null form feature."""
    return features_df.filter(coalesce(*FORM_FEATURES).isNotNull()).selectExpr(
        *_ID_COLUMNS, LABEL, *MODEL_INPUTS
    )


def get_latest_snapshot(features_df: DataFrame) -> DataFrame:
    """Return each player's features from their latest home match and their latest away match."""
    latest_df = keep_latest_per_key(
        features_df, _PLAYER_VENUE_KEY, ["gameweek", "fixture_id"]
    )
    return latest_df.selectExpr(
        *_PLAYER_VENUE_KEY, "fixture_id", "element_type", *FORM_FEATURES
    )


def expand_player_venues(players_df: DataFrame) -> DataFrame:
    """Explode each player into a home row and an away row, with their non-form features."""
    return players_df.selectExpr(
        *PLAYER_KEY,
        "player_name",
        "team AS team_id",
        "element_type",
        "chance_of_playing_next_round",
        "now_cost AS value",
        "selected_by_percent",
        "explode(array(true, false)) AS was_home",
    )


def join_player_fixtures(player_venues_df: DataFrame, sides_df: DataFrame) -> DataFrame:
    """Join ``expand_player_venues`` output to fixture sides, giving one row per player and upcoming club fixture.

    The join fans out, so form features are added to its inputs rather than its output. The explicit repartition keeps
    the small players table from determining its parallelism.
    """
    return player_venues_df.repartition(
        get_num_task_slots(player_venues_df.sparkSession), *_CLUB_VENUE_KEY
    ).join(sides_df, _CLUB_VENUE_KEY)


def build_scoring_set(
    snapshot_df: DataFrame, players_df: DataFrame, fixtures_df: DataFrame
) -> DataFrame:
    """Build model inputs for upcoming fixtures from each player's ``get_latest_snapshot`` row for the same venue.

    The opponent features therefore describe that past match's opponent. Form features are null for a
    player who has not played at the venue.
    """
    player_venues_df = expand_player_venues(players_df).join(
        snapshot_df.selectExpr(*_PLAYER_VENUE_KEY, *FORM_FEATURES),
        _PLAYER_VENUE_KEY,
        "left",
    )
    return join_player_fixtures(
        player_venues_df, get_upcoming_sides(fixtures_df)
    ).selectExpr(*_ID_COLUMNS, "player_name", *MODEL_INPUTS)


def build_current_form_scoring_set(
    facts_df: DataFrame, players_df: DataFrame, fixtures_df: DataFrame
) -> DataFrame:
    """Build model inputs for upcoming fixtures from the latest form of the player, club and upcoming opponent.

    This is the scoring counterpart of the point-in-time training set.
    """
    player_venues_df = expand_player_venues(players_df)
    for form in (PLAYER_FORM, PLAYER_VENUE_FORM):
        player_venues_df = player_venues_df.join(
            form.at_present(facts_df).drop("gameweek", "matches"),
            list(form.groups),
            "left",
        )
    player_fixtures_df = join_player_fixtures(
        player_venues_df,
        club_form.with_latest_split_form(get_upcoming_sides(fixtures_df), facts_df),
    )
    return club_form.unpack_splits(player_fixtures_df).selectExpr(
        *_ID_COLUMNS, "player_name", *MODEL_INPUTS
    )
