"""Expressions over squads represented as arrays of pool entries (see ``pool_entry_struct``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    when,
)

from formcast.functions.numbers import array_sum
from formcast.rules import STANDARD_RULES, Rules


def pool_entry_struct(*extra_cols: str) -> Column:
    """Build a struct from a pool row. Rank is the first field so that entries sort best first."""
    return struct(
        "pool_rank",
        "player_id",
        "element_type",
        "team_id",
        "cost",
        "predicted_points",
        *extra_cols
    )


def sort_by_position(entries: Column) -> Column:
    """Sort pool entries by position, then by rank."""
    keyed_entries = transform(
        entries, lambda entry: struct(entry["element_type"], entry.alias("entry"))
    )
    return sort_array(keyed_entries)["entry"]


def position_label(element_type: Column, rules: Rules = STANDARD_RULES) -> Column:
    """Return the position's short name, or ``???`` for an unknown position."""
    labels = [
        when(element_type == position.element_type, position.label)
        for position in rules.positions
    ]
    return coalesce(*labels, lit("???"))


def count_occurrences(values: Column, value: Column | int) -> Column:
    """Count the occurrences of ``value`` in an array."""
    return size(values) - size(array_remove(values, value))


def meets_position_quotas(
    element_types: Column, rules: Rules = STANDARD_RULES
) -> Column:
    """Check whether an array of positions exactly matches the squad quota for each position."""
    counts = [
        count_occurrences(element_types, position.element_type)
        for position in rules.positions
    ]
    return array(*counts) == lit([position.in_squad for position in rules.positions])


def is_valid_formation(element_types: Column, rules: Rules = STANDARD_RULES) -> Column:
    """Check whether an array of positions fills every starting slot and meets each position's minimum.

    A position's maximum is enforced only when it is below the squad quota, as for goalkeepers. Starting more players
    in a position than the squad quota allows is a squad violation, not a lineup violation.
    """
    counts = {
        position: count_occurrences(element_types, position.element_type)
        for position in rules.positions
    }
    is_valid = sum(counts.values()) == rules.starters
    for position, count in counts.items():
        is_valid &= count >= position.fewest_starters
        if position.most_starters < position.in_squad:
            is_valid &= count <= position.most_starters
    return is_valid


def best_lineup(squad: Column, rules: Rules = STANDARD_RULES) -> Column:
    """Select the highest-scoring starters, best first, from a full squad sorted by position and then rank.

    Each position's minimum is filled with its top-ranked players. The remaining slots go to the best of the
    other eligible players.
    """
    required, candidates = [], []
    for position, slots in rules.slots.items():
        start = slots.start + 1
        min_starters = position.fewest_starters
        required.append(F.slice(squad, start, min_starters))
        candidates.append(
            F.slice(squad, start + min_starters, position.most_starters - min_starters)
        )
    open_slots = rules.starters - sum(
        position.fewest_starters for position in rules.positions
    )
    return sort_array(
        concat(*required, F.slice(sort_array(concat(*candidates)), 1, open_slots))
    )


def lineup_points(lineup: Column) -> Column:
    """Sum the predicted points of a lineup sorted best first, counting the captain (the first entry) twice."""
    return (
        array_sum(lineup["predicted_points"], "double") + lineup[0]["predicted_points"]
    )


def sorted_player_ids(entries: Column) -> Column:
    """Return the player ids of the pool entries in ascending order."""
    return sort_array(entries["player_id"])


def spending_limit(bank: Column, squad_value: Column) -> Column:
    """Return the bank balance plus the squad's selling value, falling back to the bank balance on overflow."""
    return coalesce(try_add(bank, squad_value), bank)


def hit_cost(
    transfers_made: Column, free_transfers: Column, rules: Rules = STANDARD_RULES
) -> Column:
    """Return the points penalty for transfers beyond the free allowance."""
    return rules.hit_points * greatest(transfers_made - free_transfers, lit(0))
