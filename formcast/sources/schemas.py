"""Table schema definitions. Player, club, fixture and manager ids are unique only within a ``league_id``."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """A table's name and schema, as a mapping of column names to SQL types.

    In the provider's raw export, ``text_decimals`` columns are strings and there are extra ``export_only``
    columns that no job uses. A landed table may be partitioned by the ``split_by`` column.
    """

    name: str
    columns: Mapping[str, str]
    text_decimals: tuple[str, ...] = ()
    export_only: Mapping[str, str] = field(default_factory=dict)
    split_by: str = ""

    @property
    def export_columns(self) -> dict[str, str]:
        return {
            **self.columns,
            **dict.fromkeys(self.text_decimals, "string"),
            **self.export_only,
        }


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )


LEAGUE_KEY = ["league_id"]
PLAYER_KEY = ["league_id", "player_id"]
CLUB_KEY = ["league_id", "team_id"]
FIXTURE_KEY = ["league_id", "fixture_id"]
PLAYER_MATCH_KEY = ["league_id", "player_id", "fixture_id"]
GAMEWEEK_KEY = ["league_id", "gameweek"]
MANAGER_KEY = ["league_id", "entry_id"]

TEAMS = Table(
    "teams",
    {
        "league_id": "bigint",
        "team_id": "bigint",
        "team_code": "bigint",
        "team_name": "string",
        "team_name_short": "string",
        "strength": "bigint",
    },
)

PLAYERS = Table(
    "players",
    {
        "league_id": "bigint",
        "player_id": "bigint",
        "player_name": "string",
        "first_name": "string",
        "second_name": "string",
        "element_type": "bigint",
        "team": "bigint",
        "team_code": "bigint",
        "now_cost": "bigint",
        "selected_by_percent": "double",
        "chance_of_playing_next_round": "bigint",
        "chance_of_playing_this_round": "bigint",
        "status": "string",
        "news": "string",
    },
    text_decimals=("selected_by_percent",),
    export_only={
        "news_added": "timestamp",
        "transfers_in": "bigint",
        "transfers_out": "bigint",
    },
)

PLAYER_SNAPSHOTS = Table(
    "player_snapshots",
    {
        "gameweek": "bigint",
        **{
            name: dtype
            for name, dtype in PLAYERS.columns.items()
            if name not in ("status", "news")
        },
    },
    text_decimals=PLAYERS.text_decimals,
)

FIXTURES = Table(
    "fixtures",
    {
        "league_id": "bigint",
        "fixture_id": "bigint",
        "gameweek": "bigint",
        "finished": "boolean",
        "kickoff_time": "timestamp",
        "team_h": "bigint",
        "team_a": "bigint",
        "team_h_difficulty": "bigint",
        "team_a_difficulty": "bigint",
    },
)

HISTORIES = Table(
    "player_histories",
    {
        "league_id": "bigint",
        "player_id": "bigint",
        "fixture_id": "bigint",
        "opponent_team": "bigint",
        "total_points": "bigint",
        "was_home": "boolean",
        "kickoff_time": "timestamp",
        "team_h_score": "bigint",
        "team_a_score": "bigint",
        "gameweek": "bigint",
        "minutes": "bigint",
        "goals_scored": "bigint",
        "assists": "bigint",
        "clean_sheets": "bigint",
        "goals_conceded": "bigint",
        "own_goals": "bigint",
        "penalties_saved": "bigint",
        "penalties_missed": "bigint",
        "yellow_cards": "bigint",
        "red_cards": "bigint",
        "saves": "bigint",
        "bonus": "bigint",
        "bps": "bigint",
        "influence": "double",
        "creativity": "double",
        "threat": "double",
        "ict_index": "double",
        "starts": "bigint",
        "expected_goals": "double",
        "expected_assists": "double",
        "expected_goal_involvements": "double",
        "expected_goals_conceded": "double",
        "value": "bigint",
        "transfers_balance": "bigint",
        "selected": "bigint",
        "transfers_in": "bigint",
        "transfers_out": "bigint",
        "fetched_at": "timestamp",
    },
    text_decimals=(
        "influence",
        "creativity",
        "threat",
        "ict_index",
        "expected_goals",
        "expected_assists",
        "expected_goal_involvements",
        "expected_goals_conceded",
    ),
)

CALENDARS = Table(
    "calendars",
    {
        "league_id": "bigint",
        "events": "array<struct<id:bigint,deadline_time:timestamp,finished:boolean,is_current:boolean>>",
    },
)

PICKS = Table(
    "manager_picks",
    {
        "league_id": "bigint",
        "entry_id": "bigint",
        "gameweek": "bigint",
        "fetched_at": "timestamp",
        "picks": "array<struct<element:bigint,is_captain:boolean,is_vice_captain:boolean>>",
        "entry_history": "struct<event_transfers:bigint,event_transfers_cost:bigint,bank:bigint>",
    },
    split_by="gameweek",
)

REQUESTS = Table(
    "squad_requests",
    {
        "request_id": "bigint",
        "league_id": "bigint",
        "entry_id": "bigint",
        "requested_at": "timestamp",
        "use_my_team": "boolean",
        "squad": "string",
        "free_transfers": "bigint",
        "bank": "bigint",
        "budget": "bigint",
        "horizon": "bigint",
        "discount": "double",
    },
)

FORECASTS = Table(
    "outside_forecasts",
    {
        "league_id": "bigint",
        "player_id": "bigint",
        "fixture_id": "bigint",
        "issued_at": "timestamp",
        "forecast_points": "double",
    },
)

PAYLOADS = Table(
    "feed_payloads",
    {
        "payload_id": "bigint",
        "league_id": "bigint",
        "feed": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)

# Columns that squad selection requires, whether the predictions come from the model or from a provider.
PREDICTIONS = Table(
    "predictions",
    {
        "league_id": "bigint",
        "player_id": "bigint",
        "fixture_id": "bigint",
        "gameweek": "bigint",
        "predicted_points": "double",
    },
)

# Columns that each source table contributes to the player-match fact table, in output order.
FACT_PLAYER_COLUMNS = [
    "chance_of_playing_next_round",
    "chance_of_playing_this_round",
    "element_type",
    "first_name",
    "second_name",
    "player_id",
    "now_cost",
    "selected_by_percent",
    "team_code",
    "player_name",
]
FACT_MATCH_COLUMNS = [
    name
    for name in HISTORIES.columns
    if name not in (*PLAYER_MATCH_KEY, "starts", "fetched_at")
]
FACT_CLUB_COLUMNS = ["team_id", "team_name", "team_name_short"]
FACT_FIXTURE_COLUMNS = ["team_h", "team_a", "team_h_difficulty", "team_a_difficulty"]

FACTS = Table(
    "match_facts",
    {
        name: table.columns[name]
        for table, column_names in (
            (PLAYERS, [*LEAGUE_KEY, *FACT_PLAYER_COLUMNS]),
            (HISTORIES, [*FACT_MATCH_COLUMNS, "fixture_id"]),
            (TEAMS, FACT_CLUB_COLUMNS),
            (FIXTURES, FACT_FIXTURE_COLUMNS),
        )
        for name in column_names
    },
)
