"""Join pre-filters that drop non-matching rows before the shuffle."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the Bloom filter, which caps its broadcast size. The false positive rate
# is about 1 in 400 with a million keys, and about 1 in 13 with ten million.
_BLOOM_FILTER_WORDS = 1 << 20

_MAX_PUSHDOWN_LEAGUES = 2000


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep all rows matching the integer columns of ``keys_df``, plus a few false positives, without shuffling ``df``."""
    key_hash = xxhash64(*[col(name).cast("bigint") for name in keys_df.columns])
    word_index = pmod(shiftright(key_hash, 12), lit(_BLOOM_FILTER_WORDS))
    bit_positions = [
        pmod(shiftright(key_hash, shift), lit(64)).cast("int") for shift in (0, 6)
    ]
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    return df.join(
        bloom_filter_df,
        (word_index == col("_word")) & (col("_bits").bitwiseAND(bitmask) == bitmask),
        "left_semi",
    )


def make_league_filter(df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters other tables to the leagues in ``df``, using predicate pushdown if there are few."""
    leagues_df = df.select("league_id").distinct()
    league_ids = [
        row.league_id for row in leagues_df.limit(_MAX_PUSHDOWN_LEAGUES + 1).collect()
    ]
    if len(league_ids) <= _MAX_PUSHDOWN_LEAGUES:
        return lambda table_df: table_df.filter(
            f"league_id IN ({', '.join(map(str, league_ids)) or 'NULL'})"
        )
    return (
        lambda table_df: apply_bloom_filter(table_df, leagues_df)
        .join(leagues_df, "league_id", "left_semi")
        .select(*table_df.columns)
    )
