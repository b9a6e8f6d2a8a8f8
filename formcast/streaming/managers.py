"""Streaming queries over manager picks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from formcast.operators.managers import build_manager_states
from formcast.operators.ownership import ownership_of_states
from formcast.operators.pruning import apply_bloom_filter
from formcast.operators.versions import keep_latest_per_key
from formcast.session import checkpointed
from formcast.sources.schemas import MANAGER_KEY, PICKS
from formcast.streaming.runner import Stream

MANAGER_STATES_TABLE = "manager_states"
OWNERSHIP_TABLE = "player_ownership"

_VERSION_COLUMNS = ["gameweek", "fetched_at"]


def start_manager_states_query(stream: Stream) -> StreamingQuery:
    """Start a query that upserts each manager's latest state: the most recent fetch of their highest gameweek."""
    return stream.start(
        MANAGER_STATES_TABLE,
        stream.read(PICKS),
        lambda batch_df, _: _upsert_states(stream, batch_df),
    )


def start_ownership_query(stream: Stream) -> StreamingQuery:
    """Start a query that maintains per-player ownership and captaincy counts from the latest manager states.

    Counts are fully recomputed for the leagues in each micro-batch. Unlike applying deltas, this is idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        leagues_df = _upsert_states(stream, batch_df).select("league_id").distinct()
        ownership_df = ownership_of_states(
            stream.table(MANAGER_STATES_TABLE).read_matching(leagues_df)
        )
        stream.table(OWNERSHIP_TABLE).replace(ownership_df, leagues_df)

    return stream.start(OWNERSHIP_TABLE, stream.read(PICKS), process_batch)


def _upsert_states(stream: Stream, batch_df: DataFrame) -> DataFrame:
    # Deduplication sorts everything a task emits, so shrink its input: prune each manager's earlier gameweeks at the
    # scan and convert the remaining picks to states first, which are a third of the size.
    latest_gameweeks_df = batch_df.groupBy(*MANAGER_KEY).agg(
        F.max("gameweek").alias("gameweek")
    )
    states_df = checkpointed(
        keep_latest_per_key(
            build_manager_states(apply_bloom_filter(batch_df, latest_gameweeks_df)),
            MANAGER_KEY,
            _VERSION_COLUMNS,
        )
    )
    stream.table(MANAGER_STATES_TABLE).upsert(states_df, MANAGER_KEY, _VERSION_COLUMNS)
    return states_df
