"""Builders for small test tables. Each row is a dict of the values under test; other columns get defaults."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formcast.sources import schemas
from formcast.sources.schemas import Table
from formcast.sources.tables import conform_to_schema


def season_time(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of the season."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


_PLAYER_DEFAULTS = {
    "player_id": 1,
    "player_name": "Player",
    "element_type": 3,
    "team": 1,
    "team_code": 101,
    "now_cost": 50,
}

_TABLE_SPECS = {
    "teams": (schemas.TEAMS, {"team_id": 1, "team_code": 101, "team_name": "Club"}),
    "players": (schemas.PLAYERS, _PLAYER_DEFAULTS),
    "snapshots": (schemas.PLAYER_SNAPSHOTS, {"gameweek": 1, **_PLAYER_DEFAULTS}),
    "fixtures": (
        schemas.FIXTURES,
        {"fixture_id": 1, "gameweek": 1, "finished": True, "team_h": 1, "team_a": 2},
    ),
    "histories": (
        schemas.HISTORIES,
        {
            "player_id": 1,
            "fixture_id": 1,
            "gameweek": 1,
            "opponent_team": 2,
            "total_points": 0,
            "was_home": True,
        },
    ),
    "calendars": (schemas.CALENDARS, {"events": [{"id": 1, "is_current": True}]}),
    "picks": (
        schemas.PICKS,
        {
            "entry_id": 1,
            "gameweek": 1,
            "entry_history": {"event_transfers": 1, "bank": 0},
        },
    ),
    "requests": (schemas.REQUESTS, {"requested_at": season_time(0)}),
    "forecasts": (
        schemas.FORECASTS,
        {"player_id": 1, "fixture_id": 1, "issued_at": season_time(0)},
    ),
    "payloads": (schemas.PAYLOADS, {}),
}


def make_export_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table in the provider's export schema. Payload and request IDs default to the zero-based row index."""
    defaults = next(
        defaults
        for spec_table, defaults in _TABLE_SPECS.values()
        if spec_table is table
    )
    rows_with_defaults = [
        {
            "league_id": 1,
            "fetched_at": season_time(0),
            "payload_id": i,
            "request_id": i,
            **defaults,
            **row,
        }
        for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        rows_with_defaults,
        to_arrow_schema(StructType.fromDDL(schemas.to_ddl(table.export_columns))),
    )


def make_input_df(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    """Build a DataFrame conformed to the table's schema, as the library would read it."""
    return conform_to_schema(
        spark.createDataFrame(make_export_table(table, rows)), table
    )


def write_input_tables(directory: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all input tables to a directory as Parquet. Unspecified tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, (table, _) in _TABLE_SPECS.items():
        pq.write_table(
            make_export_table(table, rows_by_table.pop(name, [])),
            directory / f"{table.name}.parquet",
        )
    assert not rows_by_table
    return str(directory)


def make_picks(
    player_ids: Sequence[int | None],
    captain_id: int | None = None,
    vice_captain_id: int | None = None,
) -> list[dict]:
    """Build a picks array. The captain and vice-captain default to the first two players."""
    captain_id, vice_captain_id = (
        captain_id or player_ids[0],
        vice_captain_id or player_ids[1],
    )
    return [
        {
            "element": id_,
            "is_captain": id_ == captain_id,
            "is_vice_captain": id_ == vice_captain_id,
        }
        for id_ in player_ids
    ]


def make_payload(feed: str, *records: dict, **columns) -> dict:
    """Build a raw payload row, filling in defaults for each record's required fields."""
    defaults = {
        "players": {
            "id": 1,
            "web_name": "Player",
            "element_type": 3,
            "team": 1,
            "team_code": 101,
            "now_cost": 50,
        },
        "teams": {"id": 1, "code": 101, "name": "Club"},
        "fixtures": {"id": 1, "event": 1, "finished": True, "team_h": 1, "team_a": 2},
        "summary": {
            "element": 1,
            "fixture": 1,
            "round": 1,
            "was_home": True,
            "opponent_team": 2,
            "total_points": 0,
        },
    }[feed]
    records_with_defaults = [{**defaults, **record} for record in records]
    return {
        "feed": feed,
        "body": json.dumps(
            {"history": records_with_defaults}
            if feed == "summary"
            else records_with_defaults
        ),
        **columns,
    }
