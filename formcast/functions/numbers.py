"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, pmod, when

from formcast.rules import POINT_DECIMALS


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)


def sum_or_zero(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(number), lit(0))


def array_sum(numbers: Column, data_type: str = "bigint") -> Column:
    """Sum an array from left to right, treating null elements as 0."""
    return aggregate(
        numbers, lit(0).cast(data_type), lambda acc, x: acc + coalesce(x, lit(0))
    )


def round_points(points: Column) -> Column:
    """Round predicted points to the precision used for comparisons."""
    return F.round(points, POINT_DECIMALS)


def tenths_to_millions(tenths: Column) -> Column:
    """Convert an amount from tenths of a million to millions for display."""
    return tenths / 10


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``; negative values round toward negative infinity."""
    return number - pmod(number, lit(step))
