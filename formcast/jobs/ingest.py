"""Full and incremental loads of a data directory's players, teams, fixtures, histories and facts."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, timestamp_seconds

from formcast.jobs.intake import Intake, forget_payloads
from formcast.jobs.landing import Landing
from formcast.operators.changes import detect_history_changes, diff_player_snapshots
from formcast.operators.facts import (
    deduplicate_histories,
    match_facts,
    filter_listed_players,
)
from formcast.operators.features import build_match_features
from formcast.operators.pruning import make_league_filter
from formcast.operators.versions import keep_latest_per_key
from formcast.session import (
    checkpointed,
    scratch_scope,
    run_concurrently,
    wide_row_codegen_scope,
)
from formcast.sources.csv_exchange import read_csv, read_csv_by_name, write_csv
from formcast.sources.feeds import (
    FEEDS,
    OTHER_FIELDS_COLUMN,
    PAYLOAD_VERSION_COLUMNS,
    PLAYERS_FEED,
    RECORD_VERSION_COLUMNS,
    SNAPSHOT_FEEDS,
    SUMMARY_FEED,
    Feed,
)
from formcast.sources.new_fields import with_field_columns
from formcast.sources.schemas import (
    FACTS,
    FIXTURES,
    HISTORIES,
    PAYLOADS,
    PLAYER_KEY,
    PLAYER_MATCH_KEY,
    PLAYERS,
    TEAMS,
    Table,
)
from formcast.sources.store import TableLayout, StoredTable
from formcast.sources.tables import (
    conform_to_schema,
    read_export,
    read_table,
    read_tables,
)

FEATURES = "match_features"
PENDING_RECORDS = "pending_records"
PLAYER_CHANGES = "player_changes"
HISTORY_CHANGES = "history_changes"
CORRUPT_LINES = "quarantined_lines"

# Source tables for the facts, in the argument order of ``match_facts``.
FACT_SOURCES = (HISTORIES, PLAYERS, TEAMS, FIXTURES)


def get_league_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Return a table with a bounded row count per league. These share a bucketing scheme, so joins avoid a shuffle."""
    return StoredTable(spark, data_dir, name, TableLayout.BUCKETED)


def fetch(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Rebuild the four source tables and the facts from landed payloads only. Return the facts."""
    payloads = read_table(spark, input_dir, PAYLOADS)
    with scratch_scope(spark):
        landing = Landing(payloads)
        forget_payloads(spark, data_dir)
        unmatched_records = landing.winners(SUMMARY_FEED).join(
            landing.winners(PLAYERS_FEED), PLAYER_KEY, "left_anti"
        )

        def write_tables() -> DataFrame:
            run_concurrently(
                spark, *[partial(store_feed, landing, feed, data_dir) for feed in FEEDS]
            )
            return rebuild_facts(spark, data_dir)

        side_writes = partial(landing.quarantine, data_dir), partial(
            _get_pending_table(spark, data_dir).overwrite, unmatched_records
        )
        facts, *_ = run_concurrently(spark, write_tables, *side_writes, landing.leagues)
        Intake(payloads, data_dir).finish(landing)
    return facts


def store_feed(landing: Landing, feed: Feed, data_dir: str) -> DataFrame:
    """Overwrite one feed's table, adding a column for each undeclared field, and return its declared columns."""
    df = with_field_columns(landing.table(feed, OTHER_FIELDS_COLUMN, "payload_id"), {})
    return conform_to_schema(
        get_league_table(landing.spark, data_dir, feed.table.name).overwrite(df),
        feed.table,
    )


def store_exports(
    spark: SparkSession,
    input_dir: str,
    data_dir: str,
    tables: Sequence[Table] = FACT_SOURCES,
) -> None:
    """Overwrite a data directory's tables with exported ones, keeping only the latest version of each match record."""
    _overwrite_tables(spark, data_dir, tables, read_tables(spark, input_dir, *tables))


def load_exports(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Initialize a data directory from the four exported Parquet tables. Return the facts."""
    store_exports(spark, input_dir, data_dir)
    return rebuild_facts(spark, data_dir)


def load_csv(
    spark: SparkSession, csv_dir: str, data_dir: str, league_id: int | None = None
) -> DataFrame:
    """Initialize a data directory from four CSV tables, allowing extra or reordered columns. Return the facts.

    Feed field names are accepted as column aliases, and corrupt lines are quarantined. Single-league files may omit
    the ``league_id`` column if that id is passed in. Match records without ``fetched_at`` are treated as older than
    any landed record.
    """
    defaults = {"fetched_at": timestamp_seconds(lit(0))} | (
        {} if league_id is None else {"league_id": league_id}
    )
    column_aliases = {feed.table.name: feed.sent_as for feed in FEEDS}

    def read_source(table: Table) -> tuple[DataFrame, DataFrame]:
        return read_csv_by_name(
            spark, csv_dir, table, defaults, column_aliases[table.name]
        )

    with scratch_scope(spark):
        valid_dfs, corrupt_dfs = zip(
            *run_concurrently(
                spark, *[partial(read_source, table) for table in FACT_SOURCES]
            )
        )
        StoredTable(spark, data_dir, CORRUPT_LINES).overwrite(
            reduce(DataFrame.union, corrupt_dfs)
        )
        _overwrite_tables(spark, data_dir, FACT_SOURCES, valid_dfs)
    return rebuild_facts(spark, data_dir)


def build_facts_from_export(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build facts from the four exported tables, deduplicating history records that have multiple versions."""
    histories, *dimensions = read_tables(spark, input_dir, *FACT_SOURCES)
    return match_facts(deduplicate_histories(histories), *dimensions)


def build_facts(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Overwrite the fact table with facts built from exported tables, and return the stored result."""
    return _write_facts(build_facts_from_export(spark, input_dir), data_dir)


def rebuild_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the data directory's four source tables, and return the stored result."""
    return _write_facts(
        match_facts(*read_tables(spark, data_dir, *FACT_SOURCES)), data_dir
    )


def rebuild_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table, shared by training and scoring, from the stored facts."""
    facts_version = StoredTable(spark, data_dir, FACTS.name).version()
    features = build_match_features(read_table(spark, data_dir, FACTS))
    with wide_row_codegen_scope(spark):
        return get_league_table(spark, data_dir, FEATURES).overwrite(
            features, facts_version
        )


def read_features_if_current(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the feature table, or return None if it is missing or was not built from the current facts."""
    features = StoredTable(spark, data_dir, FEATURES)
    return (
        features.read()
        if features.is_built_from(StoredTable(spark, data_dir, FACTS.name))
        else None
    )


def refresh(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Incrementally merge newly landed payloads into a data directory and return its facts.

    Only the bodies of unprocessed payloads are read. A league's snapshot replaces its rows unless a newer snapshot
    has already landed, and match records are upserted. Facts, and features if stored, are then rebuilt for the
    affected leagues. A league is the smallest unit of recomputation because a new player list updates all of its
    facts. Regardless of how payloads are batched across runs, the facts match a single run over all of them.

    A summary is held in ``pending_records`` until its player appears in a landed player list.
    """
    facts = get_league_table(spark, data_dir, FACTS.name)
    with scratch_scope(spark):
        intake = Intake(read_table(spark, input_dir, PAYLOADS), data_dir)
        if facts.exists() and intake.is_empty():
            return facts.read()
        landing = Landing(intake.new_payloads())
        leagues = landing.leagues()

        def merge_feed(feed: Feed) -> None:
            _replace_snapshots(
                landing, feed, intake.superseded_leagues(landing, feed), data_dir
            )
            if feed is PLAYERS_FEED:
                _merge_summaries(
                    landing, intake.supplied_leagues(landing, feed), data_dir
                )

        run_concurrently(
            spark,
            partial(landing.quarantine, data_dir),
            *[partial(merge_feed, feed) for feed in SNAPSHOT_FEEDS]
        )
        if facts.exists():
            _rebuild_leagues(leagues, data_dir)
        else:
            rebuild_facts(spark, data_dir)
        intake.finish(landing)
    return facts.read()


def _replace_snapshots(
    landing: Landing, feed: Feed, leagues: DataFrame, data_dir: str
) -> None:
    table = get_league_table(landing.spark, data_dir, feed.table.name)
    snapshots = landing.table(feed, OTHER_FIELDS_COLUMN, "payload_id").join(
        leagues, "league_id", "left_semi"
    )
    table.replace(with_field_columns(snapshots, table.columns()), leagues)


def _merge_summaries(
    landing: Landing, leagues_with_player_list: DataFrame, data_dir: str
) -> None:
    """Upsert listed players' records into the histories, and only then remove them from the pending table."""
    spark = landing.spark
    leagues = landing.leagues()
    records = landing.winners(SUMMARY_FEED)
    pending = _get_pending_table(spark, data_dir)
    if pending.exists():
        records = keep_latest_per_key(
            records.unionByName(pending.read_matching(leagues)),
            PLAYER_MATCH_KEY,
            RECORD_VERSION_COLUMNS,
        )
    records = checkpointed(records)
    listed_players = get_league_table(spark, data_dir, PLAYERS.name).read_matching(
        leagues_with_player_list
    )
    _upsert_histories(filter_listed_players(records, listed_players), data_dir)
    pending.replace(records.join(listed_players, PLAYER_KEY, "left_anti"), leagues)


def _upsert_histories(records: DataFrame, data_dir: str) -> None:
    histories = get_league_table(records.sparkSession, data_dir, HISTORIES.name)
    histories.upsert(
        with_field_columns(records.drop("place"), histories.columns()),
        PLAYER_MATCH_KEY,
        PAYLOAD_VERSION_COLUMNS,
    )


def _rebuild_leagues(leagues: DataFrame, data_dir: str) -> None:
    spark = leagues.sparkSession
    filter_leagues = make_league_filter(leagues)
    facts = get_league_table(spark, data_dir, FACTS.name)
    features = get_league_table(spark, data_dir, FEATURES)
    features_were_current = features.is_built_from(facts)
    facts.replace(
        match_facts(*map(filter_leagues, read_tables(spark, data_dir, *FACT_SOURCES))),
        leagues,
    )
    if features_were_current:
        with wide_row_codegen_scope(spark):
            features.replace(
                build_match_features(filter_leagues(facts.read())),
                leagues,
                facts.version(),
            )
    elif features.is_begun():
        rebuild_features(spark, data_dir)


def merge_players(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Apply each league's latest player snapshot and return the resulting changes.

    The change log is written first and keyed by payload, so a rerun neither loses nor duplicates entries.
    """
    landing = Landing.of_feeds(read_table(spark, input_dir, PAYLOADS), PLAYERS_FEED)
    players = StoredTable(spark, data_dir, PLAYERS.name)
    change_log = StoredTable(spark, data_dir, PLAYER_CHANGES)
    applied_payloads = landing.versions(PLAYERS_FEED).select("league_id", "payload_id")
    incoming = landing.table(PLAYERS_FEED)
    existing = (
        players.read_matching(applied_payloads.select("league_id"))
        if players.exists()
        else incoming.limit(0)
    )
    changes = diff_player_snapshots(existing, incoming).join(
        applied_payloads, "league_id"
    )
    log_key = [*PLAYER_KEY, "payload_id"]
    run_concurrently(
        spark,
        partial(landing.quarantine, data_dir),
        partial(change_log.insert_new, changes, log_key),
    )
    _replace_snapshots(
        landing, PLAYERS_FEED, applied_payloads.select("league_id"), data_dir
    )
    return change_log.read_matching(applied_payloads).drop("payload_id")


def merge_histories(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Upsert landed match records and return the full table with the ``action`` applied to each row.

    The actions are logged first and keyed by payload, so a rerun reports the same actions.
    """
    landing = Landing.of_feeds(
        read_table(spark, input_dir, PAYLOADS), PLAYERS_FEED, SUMMARY_FEED
    )
    histories = StoredTable(spark, data_dir, HISTORIES.name)
    change_log = StoredTable(spark, data_dir, HISTORY_CHANGES)
    incoming = checkpointed(landing.listed_histories())
    log_key = [*PLAYER_MATCH_KEY, "payload_id"]
    existing = (
        histories.read_matching(incoming.select(*PLAYER_MATCH_KEY))
        if histories.exists()
        else incoming.limit(0)
    )
    changes = detect_history_changes(existing, incoming)
    run_concurrently(
        spark,
        partial(landing.quarantine, data_dir),
        partial(change_log.insert_new, changes, log_key),
    )
    _upsert_histories(incoming, data_dir)
    actions = change_log.read_matching(incoming.select(*log_key)).drop("payload_id")
    merged = conform_to_schema(histories.read(), HISTORIES).join(
        actions, PLAYER_MATCH_KEY, "left"
    )
    return merged.withColumn("action", coalesce("action", lit("unchanged")))


def export_csv(spark: SparkSession, input_dir: str, csv_dir: str) -> None:
    """Write the four exported tables as CSV directories with headers."""

    def export_table(table: Table) -> None:
        write_csv(read_export(spark, input_dir, table), csv_dir, table)

    run_concurrently(spark, *[partial(export_table, table) for table in FACT_SOURCES])


def build_facts_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Build facts from the four CSV source tables."""
    histories, *dimensions = (
        conform_to_schema(read_csv(spark, csv_dir, table), table)
        for table in FACT_SOURCES
    )
    return match_facts(deduplicate_histories(histories), *dimensions)


def _write_facts(facts: DataFrame, data_dir: str) -> DataFrame:
    """Overwrite the fact table, and rebuild the feature table if the directory has one."""
    spark = facts.sparkSession
    stored_facts = get_league_table(spark, data_dir, FACTS.name).overwrite(facts)
    if StoredTable(spark, data_dir, FEATURES).is_begun():
        rebuild_features(spark, data_dir)
    return stored_facts


def _overwrite_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table],
    contents: Sequence[DataFrame],
) -> None:
    def overwrite_table(table: Table, df: DataFrame) -> None:
        get_league_table(spark, data_dir, table.name).overwrite(
            deduplicate_histories(df) if table is HISTORIES else df
        )

    forget_payloads(spark, data_dir)
    _get_pending_table(spark, data_dir).clear()
    run_concurrently(
        spark,
        *[partial(overwrite_table, table, df) for table, df in zip(tables, contents)]
    )


def _get_pending_table(spark: SparkSession, data_dir: str) -> StoredTable:
    return StoredTable(spark, data_dir, PENDING_RECORDS, TableLayout.FOLDERS)
