"""Archive every feed record with all its fields, including undeclared ones, and report schema drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode

from formcast.jobs.intake import only_payloads
from formcast.session import checkpointed, scratch_scope, materialize_scratch_table
from formcast.sources import feeds
from formcast.sources.schemas import PAYLOADS
from formcast.sources.store import StoredTable
from formcast.sources.tables import read_table

FEED_RECORDS = "feed_records"
ARCHIVED_PAYLOADS = "archived_payloads"

_SOURCE_KEYS = ["league_id", "feed"]


def archive_records(spark: SparkSession, input_dir: str, data_dir: str) -> DataFrame:
    """Append the records of all readable payloads not yet archived, and return the full archive.

    Superseded, duplicate and incomplete records are all retained. Each row has its payload's id, league, feed and
    fetch time, its position in the payload (``place``), and ``fields``, a map from field name to the value's
    ``json_type`` and ``json`` text. New fields therefore need no schema change, and the files are plain Parquet.
    """
    payloads = read_table(spark, input_dir, PAYLOADS)
    archive = StoredTable(spark, data_dir, FEED_RECORDS)
    payload_log = StoredTable(spark, data_dir, ARCHIVED_PAYLOADS)
    with scratch_scope(spark):
        new_payloads = payloads.select("league_id", "payload_id", "fetched_at")
        if payload_log.exists():
            new_payloads = checkpointed(
                payload_log.absent(new_payloads, ["payload_id"])
            )
            payloads = only_payloads(payloads, new_payloads)
        with feeds.allow_duplicate_keys(spark):
            records = feeds.parse_raw_records(
                feeds.filter_readable_payloads(feeds.check_payloads(payloads))
            )
            archive.insert_new(
                materialize_scratch_table(records) if archive.exists() else records,
                ["payload_id", "place"],
            )
        payload_log.insert_new(new_payloads, ["payload_id"])
    return archive.read()


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute counts and first/last seen times of archived records per league, feed, field and JSON type.

    ``absent_records`` counts the records in the league and feed that omit the field; a JSON null counts as present.
    A payload's records are colocated, so partial aggregation reduces them to one row per field before the shuffle.
    """
    field_keys = [*_SOURCE_KEYS, "field"]
    field_type_keys = [*_SOURCE_KEYS, "field", "json_type"]
    field_stats = (
        records.select("*", explode("fields").alias("field", "value"))
        .withColumn("json_type", col("value.json_type"))
        .groupBy(*field_type_keys)
        .agg(
            count("*").alias("records"),
            count_distinct("payload_id").alias("payloads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    records_with_field = F.sum("records").over(Window.partitionBy(*field_keys))
    return (
        field_stats.withColumn("holders", records_with_field)
        .join(records.groupBy(*_SOURCE_KEYS).count(), _SOURCE_KEYS)
        .withColumn("absent_records", col("count") - col("holders"))
        .select(
            *field_type_keys,
            "records",
            "payloads",
            "absent_records",
            "first_seen",
            "last_seen"
        )
    )
