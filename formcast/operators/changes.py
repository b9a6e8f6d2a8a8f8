"""Change detection between newly fetched and stored rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from formcast.sources.schemas import HISTORIES, PLAYER_KEY, PLAYER_MATCH_KEY

# Player columns tracked for changes, keyed by their name in the change log.
_TRACKED_COLUMNS = {
    "team": "team",
    "cost": "now_cost",
    "chance": "chance_of_playing_next_round",
}


def diff_player_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return players that were added, removed, or changed club, price or availability between two snapshots."""

    def select_tracked_columns(players: DataFrame, side: str) -> DataFrame:
        return players.select(
            *PLAYER_KEY, struct(*_TRACKED_COLUMNS.values()).alias(side)
        )

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    value_columns = [
        col(side)[column].alias(f"{side}_{name}")
        for name, column in _TRACKED_COLUMNS.items()
        for side in ("old", "new")
    ]
    joined = select_tracked_columns(old, "old").join(
        select_tracked_columns(new, "new"), PLAYER_KEY, "full"
    )
    return joined.filter("old IS DISTINCT FROM new").select(
        *PLAYER_KEY, change_type.alias("change"), *value_columns
    )


def detect_history_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming match records that an upsert would insert, or that would change a stored value.

    A refetch that only updates ``fetched_at`` is not a change. Each row includes its source ``payload_id``.
    """
    value_struct = struct(
        *[
            name
            for name in HISTORIES.columns
            if name not in (*PLAYER_MATCH_KEY, "fetched_at")
        ]
    )
    old = stored.select(
        *PLAYER_MATCH_KEY,
        col("fetched_at").alias("stored_at"),
        value_struct.alias("old"),
    )
    new = incoming.select(
        *PLAYER_MATCH_KEY, "payload_id", "fetched_at", value_struct.alias("new")
    )
    return (
        new.join(old, PLAYER_MATCH_KEY, "left")
        .filter("old IS NULL OR (fetched_at >= stored_at AND new IS DISTINCT FROM old)")
        .selectExpr(
            *PLAYER_MATCH_KEY,
            "payload_id",
            "IF(old IS NULL, 'inserted', 'updated') AS action",
        )
    )
