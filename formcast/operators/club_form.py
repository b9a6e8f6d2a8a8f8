"""Compute club totals and rolling form, and join the form features to player rows.

Club form is tracked for several splits: overall, by venue and by position. All splits are computed
with one aggregation and one window and then packed into a small map, so each player row needs only
one lookup for its own club and one for the opponent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_element_at

from formcast.functions.numbers import sum_or_zero
from formcast.operators.leagues import (
    collect_as_map,
    repartition_by_league,
    repartition_by_league_for_reuse,
)
from formcast.operators.rolling import RollingMeans
from formcast.sources.schemas import CLUB_KEY

# Per-gameweek totals used to compute club form.
CLUB_STATISTICS = (
    "expected_goals",
    "expected_goals_conceded",
    "goals_scored",
    "goals_conceded",
)

CLUB_FORM = RollingMeans(CLUB_KEY, CLUB_STATISTICS, suffix="team_overall")
CLUB_VENUE_FORM = RollingMeans(
    [*CLUB_KEY, "was_home"], CLUB_STATISTICS, suffix="team_home_away"
)
CLUB_POSITION_FORM = RollingMeans(
    [*CLUB_KEY, "element_type"], CLUB_STATISTICS, suffix="team_position"
)
_SPLIT_FORM = RollingMeans([*CLUB_KEY, "split"], CLUB_STATISTICS)

# SQL expressions for a row's split keys, used for both grouping and map lookups.
_OVERALL_SPLIT_EXPR = "'overall'"
_VENUE_SPLIT_EXPR = "IF(was_home, 'home', 'away')"
_OPPONENT_VENUE_SPLIT_EXPR = "IF(was_home, 'away', 'home')"
_POSITION_SPLIT_EXPR = "CAST(element_type AS string)"


def _opponent_column_name(name: str) -> str:
    """Return the opponent column name, shortening the longest to fit the 63-character database identifier limit."""
    return (
        name.replace(
            "expected_goals_conceded_rolling_previous",
            "expected_goals_conceded_rolling",
        )
        + "_opponent"
    )


OWN_CLUB_FEATURES = [*CLUB_FORM.names, *CLUB_VENUE_FORM.names]
OPPONENT_FEATURES = [
    _opponent_column_name(name)
    for name in (*OWN_CLUB_FEATURES, *CLUB_POSITION_FORM.names)
]

# Fact columns required by ``with_match_day_form``.
CLUB_FACT_COLUMNS = [
    *CLUB_KEY,
    "team_code",
    "gameweek",
    "opponent_team",
    "was_home",
    "element_type",
    *CLUB_STATISTICS,
]


def aggregate_club_totals(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate goals and expected goals, for and against, by club, gameweek, venue and any extra ``by`` columns.

    Scoring stats are summed over players. Conceded stats are shared by teammates, so the maximum is used.
    """
    return facts.groupBy(*CLUB_KEY, "gameweek", "was_home", *by).agg(
        F.min("team_code").alias("team_code"),
        sum_or_zero("goals_scored").alias("goals_scored"),
        sum_or_zero("expected_goals").alias("expected_goals"),
        F.max("goals_conceded").alias("goals_conceded"),
        F.max("expected_goals_conceded").alias("expected_goals_conceded"),
    )


def with_match_day_form(facts: DataFrame, point_in_time: bool = False) -> DataFrame:
    """Add form features for the player's club and the opponent as of each fact row's gameweek.

    The facts are scanned once and repartitioned by league, so pass only the required columns.
    """
    facts = repartition_by_league_for_reuse(facts)
    club_form = _pack_splits(
        _SPLIT_FORM.by_gameweek(_aggregate_split_totals(facts), point_in_time),
        [*CLUB_KEY, "gameweek"],
    )
    club_form = club_form.groupBy(*CLUB_KEY).agg(
        collect_as_map("gameweek", "splits").alias("season")
    )
    league_lookup = club_form.groupBy("league_id").agg(
        collect_as_map("team_id", "season").alias("clubs")
    )
    split_columns = {
        side: try_element_at(
            try_element_at("clubs", club_id_col)["season"], "gameweek"
        )["splits"]
        for side, club_id_col in (("own", "team_id"), ("opposing", "opponent_team"))
    }
    return unpack_splits(
        facts.join(league_lookup, "league_id").withColumns(split_columns).drop("clubs")
    )


def with_latest_split_form(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the latest form for each row's ``team_id`` and ``opponent_team``, as of each split's own last gameweek.

    Adds the map columns ``own`` and ``opposing``. Expand them with ``unpack_splits`` once the rows have a position.
    """
    club_form = _pack_splits(
        _SPLIT_FORM.at_present(_aggregate_split_totals(facts)), CLUB_KEY
    )
    own_form = club_form.toDF(*CLUB_KEY, "own")
    opponent_form = club_form.toDF("league_id", "opponent_team", "opposing")
    return df.join(own_form, CLUB_KEY, "left").join(
        opponent_form, ["league_id", "opponent_team"], "left"
    )


def _aggregate_split_totals(facts: DataFrame) -> DataFrame:
    """Aggregate club totals per split. Facts are pre-aggregated, and later steps reuse one partitioning by league."""
    split_key = expr(
        f"explode(array({_OVERALL_SPLIT_EXPR}, {_VENUE_SPLIT_EXPR}, {_POSITION_SPLIT_EXPR}))"
    )
    return aggregate_club_totals(
        repartition_by_league(
            aggregate_club_totals(facts, by=["element_type"])
        ).withColumn("split", split_key),
        by=["split"],
    )


def _pack_splits(split_form: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return split_form.groupBy(*group_keys).agg(
        collect_as_map("split", *_SPLIT_FORM.names).alias("splits")
    )


def unpack_splits(df: DataFrame) -> DataFrame:
    """Expand the ``own`` and ``opposing`` maps into feature columns.

    Selects the overall and venue splits for the player's club, and the overall, opposite-venue and position
    splits for the opponent.
    """
    splits_by_side = {
        "own": [_OVERALL_SPLIT_EXPR, _VENUE_SPLIT_EXPR],
        "opposing": [
            _OVERALL_SPLIT_EXPR,
            _OPPONENT_VENUE_SPLIT_EXPR,
            _POSITION_SPLIT_EXPR,
        ],
    }
    lookup_exprs = [
        f"try_element_at({side}, {split})"
        for side in splits_by_side
        for split in splits_by_side[side]
    ]
    feature_columns = [
        expr(f"{lookup}.{name}")
        for lookup in lookup_exprs
        for name in _SPLIT_FORM.names
    ]
    return df.withColumns(
        dict(
            zip([*OWN_CLUB_FEATURES, *OPPONENT_FEATURES], feature_columns, strict=True)
        )
    ).drop(*splits_by_side)
