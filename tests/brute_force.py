"""Slow, straightforward reference implementations of squad selection under the standard rules."""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pytest

POSITION_QUOTAS = {1: 2, 2: 5, 3: 5, 4: 3}
FORMATIONS = [
    (1, *outfield)
    for outfield in product((3, 4, 5), (2, 3, 4, 5), (1, 2, 3))
    if sum(outfield) == 10
]


class Player(NamedTuple):
    player_id: int
    element_type: int
    team_id: int
    cost: int
    predicted_points: float


def group_players_by_league(pool_rows) -> dict[int, dict[int, Player]]:
    """Index collected player pool rows by league id and player id."""
    players_by_league = {}
    for row in pool_rows:
        players_by_league.setdefault(row.league_id, {})[row.player_id] = Player(
            *[row[name] for name in Player._fields]
        )
    return players_by_league


def best_lineup_score(squad: Sequence[Player]) -> float:
    """Return a squad's best score across all formations."""
    points_by_position = [
        sorted(
            (p.predicted_points for p in squad if p.element_type == position),
            reverse=True,
        )
        for position in POSITION_QUOTAS
    ]
    lineups = [
        [
            points
            for ranked_points, n in zip(points_by_position, formation)
            for points in ranked_points[:n]
        ]
        for formation in FORMATIONS
    ]
    return round(max(sum(lineup) + max(lineup) for lineup in lineups), 6)


def brute_force_best_score(
    pool: Sequence[Player],
    budget: int,
    owned_ids: Sequence[int] = (),
    free_transfers: int = 15,
) -> float | None:
    """Return the best score net of transfer hits across all possible squads, or None if no squad is valid."""
    combos_by_position = [
        list(combinations([p for p in pool if p.element_type == position], n))
        for position, n in POSITION_QUOTAS.items()
    ]
    if not all(combos_by_position):
        return None

    def evaluate_combos(metric_fn) -> tuple[np.ndarray, ...]:
        return np.ix_(
            *[
                np.array([metric_fn(combo) for combo in combos], dtype=float)
                for combos in combos_by_position
            ]
        )

    def sum_starter_points(combo, formation) -> float:
        return sum(
            sorted((p.predicted_points for p in combo), reverse=True)[
                : formation[combo[0].element_type - 1]
            ]
        )

    is_valid = sum(evaluate_combos(lambda combo: sum(p.cost for p in combo))) <= budget
    for team_id in {p.team_id for p in pool}:
        is_valid &= (
            sum(evaluate_combos(lambda combo: sum(p.team_id == team_id for p in combo)))
            <= 3
        )
    starter_points = np.max(
        [
            sum(evaluate_combos(lambda combo: sum_starter_points(combo, formation)))
            for formation in FORMATIONS
        ],
        axis=0,
    )
    captain_points = np.max(
        np.broadcast_arrays(
            *evaluate_combos(lambda combo: max(p.predicted_points for p in combo))
        ),
        axis=0,
    )
    num_transfers = sum(
        evaluate_combos(lambda combo: sum(p.player_id not in owned_ids for p in combo))
    )
    return (
        (
            starter_points
            + captain_points
            - 4 * (num_transfers - free_transfers).clip(0)
        )[is_valid].max()
        if is_valid.any()
        else None
    )


def knapsack_upper_bound(
    pool: Sequence[Player],
    budget: int,
    owned_ids: Sequence[int] = (),
    free_transfers: int = 15,
) -> float:
    """Return the best score without the per-club limit, using dense dynamic programming (DP) tables over cost.

    A valid squad that reaches this bound is optimal. The table axes are starters, captains, transfers and total cost.
    """

    def offset_view(array: np.ndarray, *offsets: int) -> np.ndarray:
        return array[tuple(slice(offset, None) for offset in offsets)]

    dp = np.full((12, 2, 16 if owned_ids else 1, budget + 1), -np.inf)
    dp[0, 0, 0, 0] = 0
    for position, quota in POSITION_QUOTAS.items():
        starter_counts = {formation[position - 1] for formation in FORMATIONS}
        dp_by_state = {(0, 0): dp}
        for player in (player for player in pool if player.element_type == position):
            is_transfer = int(bool(owned_ids) and player.player_id not in owned_ids)
            for (num_selected, num_starters), multiplier in product(
                sorted(dp_by_state, reverse=True), (0, 1, 2)
            ):
                next_state = num_selected + 1, num_starters + bool(multiplier)
                if (
                    num_selected < quota
                    and next_state[1] <= max(starter_counts)
                    and next_state[0] - next_state[1] <= quota - min(starter_counts)
                ):
                    if next_state not in dp_by_state:
                        dp_by_state[next_state] = np.full_like(dp, -np.inf)
                    target = offset_view(
                        dp_by_state[next_state],
                        bool(multiplier),
                        multiplier // 2,
                        is_transfer,
                        player.cost,
                    )
                    source = dp_by_state[num_selected, num_starters][
                        tuple(map(slice, target.shape))
                    ]
                    np.maximum(
                        target,
                        source + multiplier * player.predicted_points,
                        out=target,
                    )
        dp = np.max(
            [dp_by_state[quota, num_starters] for num_starters in starter_counts],
            axis=0,
        )
    return max(
        best_score - 4 * max(num_transfers - free_transfers, 0)
        for num_transfers, best_score in enumerate(dp[11, 1].max(axis=1))
    )


def validate_and_score_squad(
    squad: Sequence[Player],
    budget: int,
    owned_ids: Sequence[int] = (),
    free_transfers: int = 15,
) -> float:
    """Assert that a squad is valid and return its score net of transfer hits."""
    assert len(set(squad)) == 15
    assert Counter(p.element_type for p in squad) == POSITION_QUOTAS
    assert max(Counter(p.team_id for p in squad).values()) <= 3
    assert sum(p.cost for p in squad) <= budget
    return best_lineup_score(squad) - 4 * max(
        0, sum(p.player_id not in owned_ids for p in squad) - free_transfers
    )


def assert_valid_solution(
    solution,
    pool: Mapping[int, Player],
    owned_ids: Sequence[int] | None = None,
    free_transfers: int | None = None,
):
    """Assert that a solution satisfies every constraint and that its reported totals match its players."""
    squad = [pool[id_] for id_ in solution.squad_ids]
    xi = [pool[id_] for id_ in solution.xi_ids]
    num_transfers = (
        0 if owned_ids is None else len(set(solution.squad_ids) - set(owned_ids))
    )
    assert solution.squad_ids == sorted(
        solution.squad_ids
    ) and solution.xi_ids == sorted(set(solution.xi_ids))
    assert set(xi) <= set(squad)
    assert (
        tuple(
            sum(p.element_type == position for p in xi) for position in POSITION_QUOTAS
        )
        in FORMATIONS
    )
    ranked_xi = sorted(xi, key=lambda p: (-p.predicted_points, p.player_id))
    assert [solution.captain_id, solution.vice_captain_id] == [
        p.player_id for p in ranked_xi[:2]
    ]
    assert (solution.transfers_made, solution.hit_cost) == (
        num_transfers,
        4 * max(0, num_transfers - (free_transfers or 0)),
    )
    gross_points = sum(p.predicted_points for p in (*xi, ranked_xi[0]))
    assert gross_points == pytest.approx(
        validate_and_score_squad(squad, solution.budget)
    )
    assert solution.total_predicted_points == pytest.approx(
        gross_points - solution.hit_cost
    )


def find_best_swap(squad: Sequence[Player], bank: int, pool: Sequence[Player]) -> tuple:
    """Try every single swap and return the best as (sold id, bought id, gain, lineup points, remaining bank)."""
    baseline_points = best_lineup_score(squad)
    candidates = []
    for sold, bought in product(squad, pool):
        if (
            bought.element_type == sold.element_type
            and bought not in squad
            and bought.cost <= bank + sold.cost
        ):
            new_squad = [bought if player == sold else player for player in squad]
            points = best_lineup_score(new_squad)
            if (
                sum(player.team_id == bought.team_id for player in new_squad) <= 3
                and points > baseline_points
            ):
                gain = round(points - baseline_points, 6)
                candidates.append(
                    (
                        sold.player_id,
                        bought.player_id,
                        gain,
                        points,
                        bank + sold.cost - bought.cost,
                    )
                )
    return min(
        candidates,
        key=lambda swap: (-swap[2], swap[0], swap[1]),
        default=(None, None, 0.0, baseline_points, bank),
    )
