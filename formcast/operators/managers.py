"""Managers' current squads: building states from picks, formatting team sheets and validating against the rules."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from formcast.functions.numbers import tenths_to_millions
from formcast.functions.picks import (
    estimated_free_transfers,
    first_flagged_player_id,
    picked_ids,
)
from formcast.functions.squads import (
    meets_position_quotas,
    is_valid_formation,
    count_occurrences,
    position_label,
)
from formcast.operators.pruning import apply_bloom_filter
from formcast.operators.skew import salted_join
from formcast.operators.versions import keep_latest_per_key
from formcast.rules import STANDARD_RULES, Rules
from formcast.session import checkpointed
from formcast.sources.schemas import GAMEWEEK_KEY, LEAGUE_KEY, MANAGER_KEY

STATUS_OK = "ok"
STATUS_INVALID = "invalid_input"

# Players missing from the league's player list sort after all known positions.
_UNKNOWN_POSITION_SORT_ORDER = 9

# Caps the size of the current-gameweek broadcast. Collisions modulo this value only cause extra partitions to be read.
_MAX_DISTINCT_GAMEWEEKS = 1024


def get_current_gameweeks(calendars_df: DataFrame) -> DataFrame:
    """Return each league's first gameweek flagged as current, with status ``no_current_gameweek`` if there is none."""
    gameweek = get(F.filter("events", lambda event: event["is_current"]), 0)["id"]
    status = when(isnull("gameweek"), "no_current_gameweek").otherwise(STATUS_OK)
    return calendars_df.select("league_id", gameweek.alias("gameweek")).withColumn(
        "status", status
    )


def prune_to_current_gameweeks(
    picks_df: DataFrame, calendars_df: DataFrame
) -> DataFrame:
    """Prune picks partitioned by gameweek to the gameweeks that are current in at least one league.

    This relies on dynamic partition pruning from the broadcast side of a join. That side must be a filter on
    materialised data, or Spark plans it twice and skips the pruning.
    """
    gameweek_bucket = pmod("gameweek", lit(_MAX_DISTINCT_GAMEWEEKS))
    current_buckets_df = (
        filter_valid(checkpointed(get_current_gameweeks(calendars_df)))
        .select(gameweek_bucket.alias("week"))
        .distinct()
    )
    return picks_df.join(
        broadcast(current_buckets_df), gameweek_bucket == col("week"), "left_semi"
    )


def get_current_fetches(picks_df: DataFrame, calendars_df: DataFrame) -> DataFrame:
    """Return each manager's latest fetch for their league's current gameweek, with no fallback to other gameweeks.

    Nearly all picks belong to other gameweeks, so a Bloom filter drops them before the shuffle.
    """
    current_gameweeks_df = get_current_gameweeks(calendars_df).select(*GAMEWEEK_KEY)
    return keep_latest_per_key(
        apply_bloom_filter(picks_df, current_gameweeks_df).join(
            current_gameweeks_df, GAMEWEEK_KEY, "left_semi"
        ),
        MANAGER_KEY,
        ["fetched_at"],
    )


def flatten_picks(fetches_df: DataFrame) -> DataFrame:
    """Explode each fetch's picks into one row per squad slot."""
    return fetches_df.select(
        "*", posexplode("picks").alias("place", "pick")
    ).selectExpr(
        *MANAGER_KEY,
        "place + 1L AS slot",
        "gameweek",
        "pick.element AS player_id",
        "pick.is_captain IS TRUE AS is_captain",
        "pick.is_vice_captain IS TRUE AS is_vice_captain",
        "entry_history.*",
    )


def build_manager_states(fetches_df: DataFrame) -> DataFrame:
    """Convert each fetch into a manager state: squad, captaincy, bank, free transfers, status and ``fetched_at``.

    A state with a null captain, vice-captain or bank is marked ``invalid_input``.
    """
    has_required_fields = (
        isnotnull("captain_id") & isnotnull("vice_captain_id") & isnotnull("bank")
    )
    return fetches_df.select(
        *MANAGER_KEY,
        "gameweek",
        "fetched_at",
        picked_ids(col("picks")).alias("squad_ids"),
        first_flagged_player_id(col("picks"), "is_captain").alias("captain_id"),
        first_flagged_player_id(col("picks"), "is_vice_captain").alias(
            "vice_captain_id"
        ),
        col("entry_history.bank").alias("bank"),
        estimated_free_transfers(col("entry_history.event_transfers")).alias(
            "free_transfers"
        ),
    ).withColumn(
        "status", when(has_required_fields, STATUS_OK).otherwise(STATUS_INVALID)
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the states or requests that passed validation."""
    return df.filter(col("status") == STATUS_OK)


def filter_invalid(df: DataFrame) -> DataFrame:
    """Return the states or requests that failed validation."""
    return df.filter(col("status") == STATUS_INVALID)


def with_squad_details(
    states_df: DataFrame, players_df: DataFrame, details: Column
) -> DataFrame:
    """Add a ``squad`` array with the ``details`` of each player in ``squad_ids``, or null for unknown players.

    Each league's few hundred players are aggregated into one lookup map that is joined to the manager's row.
    This shuffles each manager once, instead of exploding, joining and regrouping fifteen picks.
    """
    roster_map = map_from_entries(collect_list(struct("player_id", details)))
    rosters_df = players_df.groupBy("league_id").agg(roster_map.alias("roster"))
    squad = transform(
        "squad_ids", lambda player_id: try_element_at("roster", player_id)
    )
    return (
        salted_join(states_df, rosters_df, LEAGUE_KEY, ["entry_id"])
        .withColumn("squad", squad)
        .drop("roster")
    )


def build_team_sheets(states_df: DataFrame, players_df: DataFrame) -> DataFrame:
    """Return one row per pick of each valid state, numbered by position and then pick order, unknown players last."""

    def to_sortable_pick(player: Column, pick_index: Column) -> Column:
        position = coalesce(player["element_type"], lit(_UNKNOWN_POSITION_SORT_ORDER))
        return struct(
            position.alias("element_type"),
            pick_index.alias("place"),
            player.alias("player"),
        )

    squads_df = with_squad_details(
        filter_valid(states_df),
        players_df,
        struct("element_type", "player_name", "now_cost"),
    )
    picks_df = squads_df.select(
        "*",
        posexplode(sort_array(transform("squad", to_sortable_pick))).alias(
            "index", "pick"
        ),
    )
    player_id = col("squad_ids")[col("pick.place")]
    return picks_df.select(
        *MANAGER_KEY,
        (col("index") + 1).cast("bigint").alias("line"),
        player_id.alias("player_id"),
        position_label(col("pick.element_type")).alias("position"),
        coalesce(
            "pick.player.player_name", concat(lit("ID:"), player_id.cast("string"))
        ).alias("player_name"),
        tenths_to_millions(coalesce("pick.player.now_cost", lit(0))).alias("price"),
        (player_id == col("captain_id")).alias("is_captain"),
        (player_id == col("vice_captain_id")).alias("is_vice_captain"),
        tenths_to_millions(col("bank")).alias("bank_millions"),
        "free_transfers",
    )


def audit_squads(
    states_df: DataFrame, players_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Validate each state against the squad, club, lineup and captaincy rules, with one boolean column per check."""
    squads_df = with_squad_details(
        states_df, players_df, struct("player_id", "element_type", "team")
    ).withColumns(
        {
            "known": array_distinct(array_compact("squad")),
            "known_starters": array_distinct(
                array_compact(F.slice("squad", 1, rules.starters))
            ),
        }
    )
    club_ids = col("known.team")
    captain_ids = array("captain_id", "vice_captain_id")
    checks = {
        "size_ok": (size("squad_ids") == rules.squad_size)
        & (size(array_distinct("squad_ids")) == rules.squad_size),
        "known_ok": forall("squad", isnotnull),
        "quota_ok": meets_position_quotas(col("known.element_type"), rules),
        "club_cap_ok": forall(
            club_ids,
            lambda club_id: count_occurrences(club_ids, club_id) <= rules.club_cap,
        ),
        "lineup_ok": is_valid_formation(col("known_starters.element_type"), rules),
        "armband_ok": size(
            array_intersect(captain_ids, F.slice("squad_ids", 1, rules.starters))
        )
        == 2,
    }
    check_results_df = squads_df.select(
        *MANAGER_KEY, *[check.alias(name) for name, check in checks.items()]
    )
    return check_results_df.withColumn("is_legal", reduce(and_, map(col, checks)))
