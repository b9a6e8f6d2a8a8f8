"""Validate landed JSON payloads and parse their records into typed rows.

All parsing runs in the JVM. Invalid payloads and records are tagged with a reason instead of failing the job.
"""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    exists,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    map_filter,
    posexplode,
    size,
    struct,
    to_json,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from formcast.functions.json_values import (
    cast_json_field,
    json_type,
    json_read_type,
    parse_json_strict,
)
from formcast.operators.versions import keep_latest_per_key
from formcast.session import setting
from formcast.sources import schemas
from formcast.sources.schemas import Table


@dataclass(frozen=True)
class Feed:
    """Mapping from a feed's records to a target table.

    ``sent_as`` maps column names to JSON field names where they differ. A record missing a value for
    any ``required`` column is rejected.
    """

    name: str
    table: Table
    key: list[str]
    sent_as: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def fields(self) -> dict[str, str]:
        """The JSON field name of each record-level column. The remaining columns come from payload metadata."""
        return {
            name: self.sent_as.get(name, name)
            for name in self.table.columns
            if name not in _PAYLOAD_COLUMNS
        }


PLAYERS_FEED = Feed(
    "players",
    schemas.PLAYERS,
    schemas.PLAYER_KEY,
    sent_as={"player_id": "id", "player_name": "web_name"},
    required=(
        "player_id",
        "player_name",
        "element_type",
        "team",
        "team_code",
        "now_cost",
    ),
)
TEAMS_FEED = Feed(
    "teams",
    schemas.TEAMS,
    schemas.CLUB_KEY,
    sent_as={
        "team_id": "id",
        "team_code": "code",
        "team_name": "name",
        "team_name_short": "short_name",
    },
    required=("team_id", "team_code", "team_name"),
)
FIXTURES_FEED = Feed(
    "fixtures",
    schemas.FIXTURES,
    schemas.FIXTURE_KEY,
    sent_as={"fixture_id": "id", "gameweek": "event"},
    required=("fixture_id", "finished", "team_h", "team_a"),
)
SUMMARY_FEED = Feed(
    "summary",
    schemas.HISTORIES,
    schemas.PLAYER_MATCH_KEY,
    sent_as={"player_id": "element", "fixture_id": "fixture", "gameweek": "round"},
    required=(
        "player_id",
        "fixture_id",
        "gameweek",
        "was_home",
        "opponent_team",
        "total_points",
    ),
)

# A snapshot payload contains a league's full table; a summary payload contains one player's season to date.
SNAPSHOT_FEEDS = (PLAYERS_FEED, TEAMS_FEED, FIXTURES_FEED)
FEEDS = (*SNAPSHOT_FEEDS, SUMMARY_FEED)

STATUS_READABLE = "readable"
OTHER_FIELDS_COLUMN = "other_fields"
PAYLOAD_VERSION_COLUMNS = ["fetched_at", "payload_id"]
RECORD_VERSION_COLUMNS = [*PAYLOAD_VERSION_COLUMNS, "place"]
_PAYLOAD_COLUMNS = ["payload_id", "league_id", "feed", "fetched_at"]


def allow_duplicate_keys(spark: SparkSession) -> AbstractContextManager:
    """Return a context that allows duplicate JSON keys, keeping the last value.

    Evaluate this module's DataFrames inside this context.
    """
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Validate payloads, adding a ``status`` column and, for readable payloads, a ``records`` count."""
    document = col("document")
    objects = col("objects")
    history = try_variant_get(document, "$.history", "variant")
    status = (
        when(~col("feed").isin([feed.name for feed in FEEDS]), "unknown_feed")
        .when(col("body").isNull() | ~col("body").rlike(r"\S"), "empty")
        .when(document.isNull(), "malformed")
        .when(objects.isNull() | exists(objects, isnull), "wrong_shape")
        .otherwise(STATUS_READABLE)
    )
    return (
        # Exploding a single-element array blocks predicate pushdown, which would otherwise repeat the parse.
        payloads.withColumn("document", explode(array(parse_json_strict(col("body")))))
        .withColumn(
            "items", when(col("feed") == SUMMARY_FEED.name, history).otherwise(document)
        )
        # The struct schema is arbitrary: the cast returns null exactly for non-arrays and non-object elements.
        .withColumn(
            "objects", try_variant_get("items", "$", "array<struct<id:boolean>>")
        )
        .withColumn("status", status)
        .withColumn(
            "records",
            when(col("status") == STATUS_READABLE, size(objects).cast("bigint")),
        )
        .select(*_PAYLOAD_COLUMNS, "body", "status", "records")
    )


def filter_unreadable_payloads(checked_payloads: DataFrame) -> DataFrame:
    """Return the payloads that failed validation, with their status and body."""
    return checked_payloads.filter(col("status") != STATUS_READABLE).select(
        *_PAYLOAD_COLUMNS, "status", "body"
    )


def filter_readable_payloads(checked_payloads: DataFrame) -> DataFrame:
    """Return the payloads that passed validation."""
    return checked_payloads.filter(col("status") == STATUS_READABLE)


def select_effective_payloads(checked_payloads: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest readable payload per league for a snapshot feed, or all readable payloads for summaries."""
    readable_df = filter_readable_payloads(checked_payloads).filter(
        col("feed") == feed.name
    )
    return (
        keep_latest_per_key(readable_df, schemas.LEAGUE_KEY, PAYLOAD_VERSION_COLUMNS)
        if feed in SNAPSHOT_FEEDS
        else readable_df
    )


def parse_typed_records(payloads: DataFrame, feed: Feed) -> DataFrame:
    """Explode readable payloads into one row per record, with typed columns and the array index as ``place``.

    Fields that the feed does not declare are kept as JSON strings in the ``other_fields`` map. A rejected
    record has a ``reason`` and its JSON string in ``record``; both are null otherwise.
    """
    field_types = {
        json_name: json_read_type(feed.table.columns[name])
        for name, json_name in feed.fields.items()
    }
    records_schema = f"array<struct<{schemas.to_ddl(field_types)}>>"
    if feed is SUMMARY_FEED:
        json_path = "$.history"
        items = from_json("body", f"history {records_schema}")["history"]
    else:
        json_path = "$"
        items = from_json("body", records_schema)
    typed_columns = {
        name: cast_json_field(col("read.item")[json_name], feed.table.columns[name])
        for name, json_name in feed.fields.items()
    }
    rejection_reason = coalesce(
        *[when(isnull(name), f"missing_{name}") for name in feed.required]
    )
    undeclared_fields = map_filter(
        "read.sent", lambda name, _: ~name.isin(list(field_types))
    )
    parsed_and_raw = arrays_zip(
        items.alias("item"), _extract_raw_fields(json_path).alias("sent")
    )
    return (
        payloads.select(
            *_PAYLOAD_COLUMNS, "body", posexplode(parsed_and_raw).alias("place", "read")
        )
        .withColumns(
            typed_columns
            | {
                OTHER_FIELDS_COLUMN: transform_values(
                    undeclared_fields, lambda _, value: to_json(value)
                )
            }
        )
        .withColumn("reason", rejection_reason)
        .withColumn(
            "record",
            expr(
                f"IF(reason IS NULL, NULL, get_json_object(body, '{json_path}[' || place || ']'))"
            ),
        )
        .drop("body", "read")
    )


def parse_raw_records(payloads: DataFrame) -> DataFrame:
    """Explode readable payloads of any feed into one row per record, with its index (``place``) and raw ``fields``."""

    def describe_field(_: Column, value: Column) -> Column:
        return struct(json_type(value).alias("json_type"), to_json(value).alias("json"))

    records = when(
        col("feed") == SUMMARY_FEED.name, _extract_raw_fields("$.history")
    ).otherwise(_extract_raw_fields("$"))
    exploded_df = payloads.select(
        *_PAYLOAD_COLUMNS, posexplode(records).alias("place", "fields")
    )
    return exploded_df.withColumn("fields", transform_values("fields", describe_field))


def _extract_raw_fields(json_path: str) -> Column:
    """Extract the records at ``json_path`` in a readable body, each as a map of field name to variant value."""
    return try_variant_get(
        try_parse_json("body"), json_path, "array<map<string,variant>>"
    )


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the typed records to quarantine because they are missing a required value."""
    return records.filter(isnotnull("reason")).select(
        *_PAYLOAD_COLUMNS, "place", "reason", "record"
    )


def deduplicate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid record per key, with the table's columns, ``other_fields`` and the version columns."""
    columns = dict.fromkeys(
        [*feed.table.columns, OTHER_FIELDS_COLUMN, *RECORD_VERSION_COLUMNS]
    )
    return keep_latest_per_key(
        records.filter(isnull("reason")).select(*columns),
        feed.key,
        RECORD_VERSION_COLUMNS,
    )
