"""Join and aggregation helpers for skewed data, where one key (e.g. the most popular league) has many of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT_COLUMN = "_shard"

# Caps the size of the broadcast list of hot keys. Any key beyond the cap holds under 1/100,000 of the rows.
_MAX_SALTED_KEYS = 100_000


def salt_join_inputs(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    rows_per_shard: int,
    most_shards: int | None = None,
    sized_like: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join on ``keys``.

    Each hot key's rows are hashed on ``salt_by`` into shards of about ``rows_per_shard`` rows (larger if capped
    by ``most_shards``), and its ``lookup_df`` rows are replicated to every shard. Keys containing nulls are
    salted like any other. Small keys get a single shard and are not replicated.

    Key counts are computed from ``sized_like`` if given: a cheaper DataFrame, such as the source table of
    ``skewed_df``. To reuse precomputed counts, pass ``key_counts`` with the key columns and a ``count`` column.
    """
    if key_counts is None:
        key_counts = (
            (skewed_df if sized_like is None else sized_like).groupBy(*keys).count()
        )
    key_aliases = [f"_split_{key}" for key in keys]
    hot_keys_df = broadcast(
        key_counts.filter(col("count") > rows_per_shard)
        .orderBy(desc("count"), *keys)
        .limit(_MAX_SALTED_KEYS)
        .select(*keys, least(ceil(col("count") / rows_per_shard), lit(most_shards)))
        .toDF(*key_aliases, "_shards")
    )
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in zip(keys, key_aliases)
    ]
    num_shards = coalesce("_shards", lit(1))
    hashed_salt = pmod(xxhash64(*salt_by), num_shards)
    exploded_salt = explode(sequence(lit(0), num_shards - 1))
    skewed_df = (
        skewed_df.join(hot_keys_df, join_condition, "left")
        .withColumn(SALT_COLUMN, hashed_salt)
        .drop("_shards", *key_aliases)
    )
    lookup_df = (
        lookup_df.join(hot_keys_df, join_condition, "left")
        .withColumn(SALT_COLUMN, exploded_salt)
        .drop("_shards", *key_aliases)
    )
    # Re-alias the columns to avoid ambiguous self-join references when both sides derive from the same DataFrame.
    return skewed_df.toDF(*skewed_df.columns), lookup_df.toDF(*lookup_df.columns)


def rebalance_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, letting adaptive query execution (AQE) split hot keys across several tasks.

    Call this before exploding rows for an aggregation on the same keys. Partial aggregation then combines
    the exploded rows locally, so they are never shuffled.
    """
    return df.hint("rebalance", *keys)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    rows_per_shard: int = 100_000,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join on ``keys``, salting hot keys to spread them across several tasks.

    AQE's skew join optimization only applies when both inputs are plain shuffles. Salting also works when
    ``lookup_df`` was just aggregated by the same keys.
    """
    skewed_df, lookup_df = salt_join_inputs(
        skewed_df, lookup_df, keys, salt_by, rows_per_shard, sized_like=sized_like
    )
    return skewed_df.join(lookup_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)
