"""Streaming queries over match records. Players, clubs and fixtures are read from ``data_dir`` at job startup."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from formcast.functions.numbers import floor_to_multiple
from formcast.jobs.advice import read_latest_picks
from formcast.operators.facts import deduplicate_histories, with_match_context
from formcast.operators.ownership import lineups_of
from formcast.operators.player_form import PLAYER_FORM
from formcast.operators.pruning import make_league_filter
from formcast.operators.standings import gameweek_scores
from formcast.session import checkpointed, create_scratch_dir
from formcast.sources.schemas import (
    FACTS,
    FIXTURES,
    HISTORIES,
    PLAYER_KEY,
    PLAYER_MATCH_KEY,
    PLAYERS,
    TEAMS,
)
from formcast.sources.store import TableLayout, StoredTable
from formcast.sources.tables import read_tables
from formcast.streaming.runner import Stream

PLAYER_FORMS = "player_form"
LIVE_SCORES = "live_scores"
FEED_LATENESS = "feed_lateness"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3600 * _MICROS_PER_SECOND


def start_facts_query(stream: Stream, data_dir: str) -> StreamingQuery:
    """Start a query that upserts into the fact table. ``fetched_at`` is also stored, so stale records are ignored."""
    upsert_facts = _make_fact_upserter(
        stream, data_dir, FACTS.name, list(FACTS.columns)
    )
    return stream.start(
        FACTS.name, stream.read(HISTORIES), lambda batch_df, _: upsert_facts(batch_df)
    )


def start_player_form_query(stream: Stream, data_dir: str) -> StreamingQuery:
    """Start a query that maintains current player form, recomputing it only for the players in each micro-batch."""
    matches_table_name = "form_matches"
    form_table = stream.table(PLAYER_FORMS)
    upsert_facts = _make_fact_upserter(
        stream,
        data_dir,
        matches_table_name,
        [*PLAYER_MATCH_KEY, "gameweek", *PLAYER_FORM.statistics],
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert_facts(batch_df)
        players_df = checkpointed(batch_df.select(*PLAYER_KEY).distinct())
        form_table.upsert(
            PLAYER_FORM.at_present(
                stream.table(matches_table_name).read_matching(players_df)
            ),
            PLAYER_KEY,
        )

    return stream.start(PLAYER_FORMS, stream.read(HISTORIES), process_batch)


def start_live_scores_query(stream: Stream, data_dir: str) -> StreamingQuery:
    """Start a query that maintains each manager's score for the current gameweek.

    The first micro-batch scores all managers; later ones rescore only the leagues they contain. Points are
    stored for all gameweeks, because a correction can move a match into or out of the current one.
    """
    spark = stream.spark
    points_table_name = "match_points"
    scores_table = stream.table(LIVE_SCORES)
    upsert_facts = _make_fact_upserter(
        stream,
        data_dir,
        points_table_name,
        [*PLAYER_MATCH_KEY, "gameweek", "total_points"],
    )
    lineups_table = StoredTable(
        spark, create_scratch_dir(spark), "lineups", TableLayout.FOLDERS
    )
    lineups_table.overwrite(lineups_of(read_latest_picks(spark, data_dir)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_facts(batch_df)
        leagues_df = checkpointed(batch_df.select("league_id").distinct())
        facts_df = stream.table(points_table_name).read_matching(leagues_df)
        if batch_id == 0:
            scores_table.overwrite(gameweek_scores(lineups_table.read(), facts_df))
        else:
            scores_table.replace(
                gameweek_scores(lineups_table.read_matching(leagues_df), facts_df),
                leagues_df,
            )

    return stream.start(LIVE_SCORES, stream.read(HISTORIES), process_batch)


def start_feed_lateness_query(
    stream: Stream, late_after_hours: int = 72
) -> StreamingQuery:
    """Start a query that maintains daily counts of all match record fetches and of late ones, relative to kickoff.

    Fetches are deduplicated against a stored table rather than in-memory state, and the days affected by each
    micro-batch are recomputed from it. A record is therefore counted once, however late or often it arrives.
    """
    day_key = ["league_id", "day_start"]
    fetch_key = [*PLAYER_MATCH_KEY, "fetched_at"]
    fetched_micros = unix_micros("fetched_at")
    seen_fetches_table = stream.table("seen_fetches", TableLayout.PLAIN)
    lateness_table = stream.table(FEED_LATENESS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        delay_micros = fetched_micros - unix_micros("kickoff_time")
        day_start = timestamp_micros(
            floor_to_multiple(fetched_micros, 24 * _MICROS_PER_HOUR)
        )
        fetches_df = checkpointed(
            batch_df.select(
                *fetch_key, delay_micros.alias("delay"), day_start.alias("day_start")
            ).distinct()
        )
        seen_fetches_table.insert_new(fetches_df, fetch_key)
        affected_days_df = fetches_df.select(*day_key).distinct()
        daily_counts_df = (
            seen_fetches_table.read_matching(affected_days_df)
            .groupBy(*day_key)
            .agg(
                count("*").alias("fetches"),
                count_if(col("delay") > late_after_hours * _MICROS_PER_HOUR).alias(
                    "late_fetches"
                ),
                call_function(
                    "div",
                    floor_to_multiple(F.max("delay"), _MICROS_PER_SECOND),
                    lit(_MICROS_PER_SECOND),
                ).alias("max_delay_seconds"),
            )
        )
        lateness_table.upsert(daily_counts_df, day_key)

    return stream.start(FEED_LATENESS, stream.read(HISTORIES), process_batch)


def _make_fact_upserter(
    stream: Stream, data_dir: str, table_name: str, columns: Sequence[str]
) -> Callable[[DataFrame], None]:
    """Return a function that builds facts from a micro-batch and upserts the given columns into a table."""
    dimension_dfs = read_tables(stream.spark, data_dir, PLAYERS, TEAMS, FIXTURES)

    def upsert_facts(batch_df: DataFrame) -> None:
        enriched_df = with_match_context(
            deduplicate_histories(batch_df),
            *map(make_league_filter(batch_df), dimension_dfs),
        )
        facts_df = enriched_df.selectExpr(*columns, "fetched_at")
        stream.table(table_name, TableLayout.BUCKETED).upsert(
            facts_df, PLAYER_MATCH_KEY, ["fetched_at"]
        )

    return upsert_facts
