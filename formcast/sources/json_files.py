"""Load input tables from responses saved as one JSON file each.

A response does not include its own ids or fetch time, so the ids come from the partition directories and
``fetched_at`` from the file's modification time. Each response needs a unique file name::

    feeds/league_id=1/feed=players/*.json
    calendars/league_id=1/*.json
    picks/league_id=1/entry_id=7/gameweek=3/*.json
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, xxhash64

from formcast.operators.versions import keep_latest_per_key
from formcast.sources.schemas import (
    CALENDARS,
    LEAGUE_KEY,
    MANAGER_KEY,
    PAYLOADS,
    PICKS,
    Table,
    to_ddl,
)

FETCH_KEY = [*MANAGER_KEY, "gameweek", "fetched_at"]
FILE_VERSION_COLUMNS = ["fetched_at", "file"]

# Partition columns and their types for each kind of response.
ID_COLUMNS_BY_KIND = {
    "feeds": {"league_id": "bigint", "feed": "string"},
    "picks": dict.fromkeys([*MANAGER_KEY, "gameweek"], "bigint"),
    "calendars": {"league_id": "bigint"},
}

_MAX_FILES_PER_TRIGGER = 200_000
# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(spark: SparkSession, files_dir: str, kind: str) -> DataFrame:
    """Stream saved responses of the given kind, with their id columns, ``body``, ``file`` and ``fetched_at``."""
    reader = spark.readStream.schema(
        to_ddl({"body": "string", **ID_COLUMNS_BY_KIND[kind]})
    )
    reader = reader.options(
        maxFilesPerTrigger=_MAX_FILES_PER_TRIGGER, maxFileAge=_MAX_FILE_AGE
    )
    files = reader.text(f"{files_dir}/{kind}", wholetext=True)
    return files.selectExpr(
        "*",
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS fetched_at",
    )


def to_payloads(files: DataFrame) -> DataFrame:
    """Build the payloads table with raw bodies. ``payload_id`` is a hash of the file path and modification time."""
    return files.withColumn("payload_id", xxhash64("file", "fetched_at")).select(
        *PAYLOADS.columns
    )


def parse_calendars(files: DataFrame) -> DataFrame:
    """Build the calendars table, plus ``FILE_VERSION_COLUMNS``, from each league's latest file with an events array."""
    calendars = _parse_json_body(files, CALENDARS, ["events"]).filter(
        "events IS NOT NULL"
    )
    return keep_latest_per_key(calendars, LEAGUE_KEY, FILE_VERSION_COLUMNS).select(
        *CALENDARS.columns, *FILE_VERSION_COLUMNS
    )


def parse_picks(files: DataFrame) -> DataFrame:
    """Build the picks table. A malformed file yields a row with no picks, which results in an invalid manager state."""
    return keep_latest_per_key(
        _parse_json_body(files, PICKS, ["picks", "entry_history"]), FETCH_KEY, ["file"]
    ).select(*PICKS.columns)


def _parse_json_body(files: DataFrame, table: Table, fields: list[str]) -> DataFrame:
    parsed_body = from_json(
        "body", to_ddl({name: table.columns[name] for name in fields})
    )
    return files.select("*", inline(array(parsed_body))).drop("body")
