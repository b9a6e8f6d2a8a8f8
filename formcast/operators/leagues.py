"""Per-league partitioning and lookups. A league's players, fixtures and facts are bounded, so they fit in one task.

Spark reshuffles both sides of a join unless they are partitioned by all of the join keys. Data partitioned by
league avoids that shuffle if the other side is aggregated into one map per league and joined on league alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    get,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
)

from formcast.session import get_num_task_slots

# Number of partitions and buckets that leagues are hashed into. Jobs sharing a data directory should use the same value.
NUM_BUCKETS_CONF_KEY = "spark.formcast.tableBuckets"

# With a few hundred players or fixtures per league, each hash table slot holds about ten keys.
_NUM_HASH_SLOTS = 31


def get_num_league_buckets(spark: SparkSession) -> int:
    """Return the number of league partitions and of buckets for new tables, defaulting to the cluster's task slots."""
    return int(spark.conf.get(NUM_BUCKETS_CONF_KEY, None) or get_num_task_slots(spark))


def repartition_by_league(df: DataFrame) -> DataFrame:
    """Repartition by league. No shuffle is needed if the data is already partitioned or bucketed this way."""
    return df.repartition(get_num_league_buckets(df.sparkSession), "league_id")


def repartition_by_league_for_reuse(df: DataFrame) -> DataFrame:
    """Like ``repartition_by_league``, but a DataFrame used twice in a plan is scanned and shuffled only once.

    Spark reuses an exchange only if both consumers read the same columns, so a struct is used to block column pruning.
    """
    non_key_struct = struct(*[name for name in df.columns if name != "league_id"])
    return repartition_by_league(df).select("league_id", inline(array(non_key_struct)))


def collect_as_map(key_col: str, *value_cols: str) -> Column:
    """Aggregate a group's rows into a map from ``key_col`` to a struct of ``value_cols``."""
    return map_from_entries(collect_list(struct(key_col, struct(*value_cols))))


def build_hash_tables(
    df: DataFrame, output_col: str, key_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build one hash table per league in ``output_col``, mapping an integer ``key_col`` to a struct of ``value_cols``.

    Spark map lookups are linear scans, so the table is an array of small maps and ``probe_hash_table`` scans only one.
    """

    def build_slot_map(slot: Column) -> Column:
        return map_from_entries(
            F.filter("entries", lambda entry: _hash_slot(entry[key_col]) == slot)
        )

    entries_df = df.groupBy("league_id").agg(
        collect_list(struct(key_col, struct(*value_cols))).alias("entries")
    )
    return entries_df.select(
        "league_id",
        transform(sequence(lit(0), lit(_NUM_HASH_SLOTS - 1)), build_slot_map).alias(
            output_col
        ),
    )


def probe_hash_table(table_col: str, key: Column | str) -> Column:
    """Look up ``key`` in a hash table from ``build_hash_tables``, returning null if it is missing."""
    return try_element_at(get(table_col, _hash_slot(key)), key)


def _hash_slot(key: Column | str) -> Column:
    return pmod(key, lit(_NUM_HASH_SLOTS)).cast("int")
