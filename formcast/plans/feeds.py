"""Queries that ingest landed JSON payloads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formcast.jobs import archive, ingest
from formcast.jobs.landing import Landing
from formcast.session import create_scratch_dir, run_concurrently
from formcast.sources.feeds import (
    FIXTURES_FEED,
    PLAYERS_FEED,
    SUMMARY_FEED,
    TEAMS_FEED,
    Feed,
)
from formcast.sources.schemas import HISTORIES, PAYLOADS, PLAYERS
from formcast.sources.tables import read_table


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's validation status and record count, and quarantine invalid payloads."""
    landing = Landing(read_table(spark, data_dir, PAYLOADS), wanted=())
    landing.quarantine(create_scratch_dir(spark))
    return landing.checked.select(
        "payload_id", "league_id", "feed", "status", "records"
    )


def ingest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed player records from each league's latest valid players payload."""
    return _ingest_feed(spark, data_dir, PLAYERS_FEED)


def ingest_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed club records from each league's latest valid teams payload."""
    return _ingest_feed(spark, data_dir, TEAMS_FEED)


def ingest_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed fixture records from each league's latest valid fixtures payload."""
    return _ingest_feed(spark, data_dir, FIXTURES_FEED)


def ingest_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest typed match record per player and fixture from the summaries, for listed players only."""
    return _ingest_feed(spark, data_dir, SUMMARY_FEED, PLAYERS_FEED)


def fetch_feeds_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetch job to build the fact table from the landed payloads alone."""
    return ingest.fetch(spark, data_dir, create_scratch_dir(spark))


def upsert_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed records into the stored histories and return every row with its merge action."""
    work_dir = create_scratch_dir(spark)
    ingest.store_exports(spark, data_dir, work_dir, [HISTORIES])
    return ingest.merge_histories(spark, data_dir, work_dir)


def merge_player_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest player snapshots and return additions, removals and club, price or availability changes."""
    work_dir = create_scratch_dir(spark)
    ingest.store_exports(spark, data_dir, work_dir, [PLAYERS])
    return ingest.merge_players(spark, data_dir, work_dir)


def refresh_match_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed payloads into the exported tables and return the refreshed fact table."""
    work_dir = create_scratch_dir(spark)
    ingest.load_exports(spark, data_dir, work_dir)
    return ingest.refresh(spark, data_dir, work_dir)


def archive_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all feed records and profile their fields per league and feed: JSON types and when each was seen."""
    return archive.profile_fields(
        archive.archive_records(spark, data_dir, create_scratch_dir(spark))
    )


def _ingest_feed(
    spark: SparkSession, data_dir: str, feed: Feed, *dependencies: Feed
) -> DataFrame:
    landing = Landing.of_feeds(
        read_table(spark, data_dir, PAYLOADS), feed, *dependencies
    )
    work_dir = create_scratch_dir(spark)
    return run_concurrently(
        spark,
        partial(ingest.store_feed, landing, feed, work_dir),
        partial(landing.quarantine, work_dir),
    )[0]
