"""Join helpers that handle key skew and avoid shuffling document texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from formcast.operators.skew import SALT_COLUMN, salt_join_inputs
from formcast.session import get_num_task_slots

# Limits a broadcast to tens of megabytes for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 1_000_000

_ROWS_PER_SHARD = 128


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows; otherwise leave it to be shuffled.

    Expects a materialized DataFrame with a few fixed-width columns.
    """
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salt_skewed_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    key_counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key of ``skewed_df`` into at most one shard per task slot, replicating its ``lookup_df`` rows."""
    num_slots = get_num_task_slots(skewed_df.sparkSession)
    return salt_join_inputs(
        skewed_df,
        lookup_df,
        keys,
        [salt_by],
        _ROWS_PER_SHARD,
        most_shards=num_slots,
        key_counts=key_counts,
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys``, spreading each hot key of ``skewed_df`` across tasks by the ``salt_by`` column."""
    skewed_df, lookup_df = salt_skewed_keys(
        skewed_df, lookup_df, keys, salt_by, key_counts
    )
    return skewed_df.join(lookup_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def join_doc_column(
    docs: DataFrame, lookup_df: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join one column of ``lookup_df`` on ``doc_id`` under a non-conflicting name; return the result and name."""
    name = unique_column_name(docs, column)
    joined = docs.join(
        lookup_df.select("doc_id", col(column).alias(name)), "doc_id", "left"
    )
    return joined.select(docs["*"], name), name


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Append underscores to ``name``, which must be lowercase, until it matches no column of ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name
