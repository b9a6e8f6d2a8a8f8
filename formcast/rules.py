"""Game rules and default planning options."""

from dataclasses import dataclass
from itertools import accumulate, product
from typing import NamedTuple

# Defaults for a squad request. Money is in tenths of a million and the horizon in gameweeks.
DEFAULT_BUDGET = 1000
DEFAULT_BANK = 0
DEFAULT_FREE_TRANSFERS = 1
DEFAULT_HORIZON = 5
DEFAULT_DISCOUNT = 0.9

# Forecast points are rounded to this many decimal places so that ties and optima are exact.
POINT_DECIMALS = 6


class Tolerance(NamedTuple):
    """Allowed optimality gap: the larger of an absolute gap (``points``) and a relative gap (``share``)."""

    points: float = 0.0
    share: float = 0.0


EXACT = Tolerance()


@dataclass(frozen=True)
class Position:
    """A playing position with its squad quota and its minimum and maximum number of starters."""

    element_type: int
    label: str
    in_squad: int
    fewest_starters: int
    most_starters: int


@dataclass(frozen=True)
class Rules:
    """Constraints on a valid squad and lineup. Positions are listed by ascending ``element_type``."""

    positions: tuple[Position, ...]
    starters: int
    club_cap: int
    hit_points: int

    @property
    def squad_size(self) -> int:
        return sum(position.in_squad for position in self.positions)

    @property
    def slots(self) -> dict[Position, range]:
        """The index range of each position in a squad sorted by position."""
        end_offsets = accumulate(position.in_squad for position in self.positions)
        return {
            position: range(end - position.in_squad, end)
            for position, end in zip(self.positions, end_offsets)
        }

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Slot weights for each formation and captain position: 2 for the captain, 1 for a starter, 0 for the bench."""
        formations = product(
            *(range(p.fewest_starters, p.most_starters + 1) for p in self.positions)
        )
        return [
            tuple(
                (slot < num_starters) + (slot == 0 and position == captain_position)
                for position, num_starters in zip(self.positions, formation)
                for slot in range(position.in_squad)
            )
            for formation in formations
            for captain_position, captain_position_starters in zip(
                self.positions, formation
            )
            if captain_position_starters and sum(formation) == self.starters
        ]

    @property
    def lines(self) -> list[tuple[int, tuple[int, ...]]]:
        """The distinct ``(position index, slot weights)`` pairs across all shapes, sorted."""
        return sorted({line for lines in self._shapes_in_lines() for line in lines})

    @property
    def lines_of_shapes(self) -> list[list[int]]:
        """The index into ``lines`` for each shape and position."""
        index_by_line = {line: index for index, line in enumerate(self.lines)}
        return [
            [index_by_line[line] for line in lines] for lines in self._shapes_in_lines()
        ]

    def _shapes_in_lines(self) -> list[list[tuple[int, tuple[int, ...]]]]:
        slot_ranges = self.slots.values()
        return [
            list(enumerate(shape[slots.start : slots.stop] for slots in slot_ranges))
            for shape in self.shapes
        ]


# Standard rules: 15 players, 11 starters, at most 3 per club and a 4-point penalty per extra transfer.
STANDARD_RULES = Rules(
    positions=(
        Position(1, "GK", in_squad=2, fewest_starters=1, most_starters=1),
        Position(2, "DEF", in_squad=5, fewest_starters=3, most_starters=5),
        Position(3, "MID", in_squad=5, fewest_starters=2, most_starters=5),
        Position(4, "FWD", in_squad=3, fewest_starters=1, most_starters=3),
    ),
    starters=11,
    club_cap=3,
    hit_points=4,
)
