"""Helpers for deduplicating to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def keep_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, with all its columns, ordered by the SQL sort expressions ``order_by``.

    Spark applies a window group limit before the shuffle, so a heavily duplicated key shuffles only one
    row per input partition. Unlike ``max_by`` on a struct, this allows column pruning at the scan.
    """
    row_number = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``version_columns`` per key. Exact duplicates collapse to one row."""
    return keep_first_per_key(df, keys, [f"{name} DESC" for name in version_columns])
