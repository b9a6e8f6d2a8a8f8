"""Parse numbers and timestamps from strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    transform,
    when,
)

_DECIMAL_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ZONED_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4})-?([0-9]{2})-?([0-9]{2})T([0-9]{2}):?([0-9]{2})"
    r"(?::?([0-9]{2})(?:[.,]([0-9]+))?)?(Z|[+-][0-9]{2}(?::?[0-9]{2})?)\z"
)


def parse_decimal(text: Column) -> Column:
    """Parse a number with an optional minus sign and fractional part, ignoring leading and trailing spaces."""
    return when(rlike(text, lit(_DECIMAL_PATTERN)), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. Values without a time zone are ambiguous and become null."""
    normalized = regexp_replace(
        text, _ZONED_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_seconds = replace(normalized, lit(":."), lit(":00."))
    return when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def parse_ids(text: Column) -> Column:
    """Split a string on ASCII whitespace into 64-bit integers, with null for each invalid token."""
    tokens = regexp_extract_all(text, lit(r"\S+"), 0)
    return transform(
        tokens,
        lambda token: when(token.rlike(_INTEGER_PATTERN), token.try_cast("bigint")),
    )
