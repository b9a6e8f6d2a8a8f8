"""Expressions over a manager's ``picks`` array: starters first, then the bench. Null picks are skipped."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    get,
    when,
)

from formcast.rules import STANDARD_RULES


def picked_ids(picks: Column) -> Column:
    """Return the picked player ids in order, including duplicates, or an empty array (never null) if there are none."""
    return coalesce(array_compact(picks["element"]), array().cast("array<bigint>"))


def starting_ids(picks: Column) -> Column:
    """Return the distinct player ids in the starting lineup."""
    return array_distinct(picked_ids(F.slice(picks, 1, STANDARD_RULES.starters)))


def first_flagged_player_id(picks: Column, flag: str) -> Column:
    """Return the id of the first picked player with ``flag`` set, such as ``is_captain``."""
    return get(
        F.filter(picks, lambda pick: pick[flag] & pick["element"].isNotNull()), 0
    )["element"]


def estimated_free_transfers(transfers_made: Column) -> Column:
    """Estimate next gameweek's free transfers: one per week, plus one carried over if none was used."""
    return when(transfers_made == 0, 2).otherwise(1).cast("bigint")
