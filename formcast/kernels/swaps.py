"""Vectorized planning of the best single swap per gameweek for the managers of one league."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formcast.rules import POINT_DECIMALS, Rules

SWAP_COLUMNS = {
    **dict.fromkeys(
        ["league_id", "entry_id", "gameweek", "sold_id", "bought_id"], "bigint"
    ),
    "gain": "double",
    "lineup_points": "double",
    "bank_after": "bigint",
}
_SCHEMA = pa.schema(
    {
        name: pa.float64() if dtype == "double" else pa.int64()
        for name, dtype in SWAP_COLUMNS.items()
    }
)

_UNITS_PER_POINT = 10**POINT_DECIMALS
_MANAGER_BATCH_SIZE = 1000


def plan_swaps(managers: pa.Table, pool: pa.Table, rules: Rules) -> pa.Table:
    """Return one row per manager and gameweek in the pool's ``weekly_points``, carrying squad and bank forward.

    Each manager's ``squad_ids`` must be a full squad from the pool, ordered by position. Points are compared
    as integers, so ties are exact; they are broken by lowest sold id, then lowest bought id.
    """
    if not managers.num_rows:
        return _SCHEMA.empty_table()
    pool = pool.sort_by("player_id")
    player_ids = pool["player_id"].to_numpy()
    cost = pool["cost"].to_numpy()
    weekly_points = np.rint(
        _to_matrix(pool["weekly_points"]).T * _UNITS_PER_POINT
    ).astype(np.int64)

    gameweek_tables = []
    for batch in managers.to_batches(_MANAGER_BATCH_SIZE):
        squads = np.searchsorted(player_ids, _to_matrix(batch["squad_ids"]))
        bank = batch["bank"].to_numpy()
        row_idx = np.arange(batch.num_rows)
        for gameweek, points in enumerate(
            weekly_points, start=pool["first_gameweek"][0].as_py()
        ):
            replacements = _find_best_replacements(squads, bank, points, pool, rules)
            base_points = _lineup_points(points[squads], rules)
            swapped_squads = np.where(
                np.eye(rules.squad_size, dtype=bool),
                replacements[:, None, :],
                squads[:, None, :],
            )
            gains = np.maximum(
                _lineup_points(points[swapped_squads], rules) - base_points[:, None], 0
            )
            best_slot = np.lexsort((squads, -gains))[:, 0]
            gain, sold = gains[row_idx, best_slot], squads[row_idx, best_slot]
            bought = squads[row_idx, best_slot] = np.where(
                gain > 0, replacements[row_idx, best_slot], sold
            )
            bank = bank + cost[sold] - cost[bought]
            swap_ids = [
                pa.array(player_ids[player], mask=gain == 0)
                for player in (sold, bought)
            ]
            scores = [gain / _UNITS_PER_POINT, (base_points + gain) / _UNITS_PER_POINT]
            columns = [
                batch["league_id"],
                batch["entry_id"],
                np.full(batch.num_rows, gameweek),
                *swap_ids,
                *scores,
                bank,
            ]
            gameweek_tables.append(pa.table(columns, schema=_SCHEMA))
    return pa.concat_tables(gameweek_tables)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _find_best_replacements(
    squads: np.ndarray,
    bank: np.ndarray,
    points: np.ndarray,
    pool: pa.Table,
    rules: Rules,
) -> np.ndarray:
    """Return the highest-scoring valid replacement for each owned player, or the same player if there is none.

    A higher-scoring replacement never lowers the lineup's points, so no other candidate needs to be evaluated.
    """
    cost = pool["cost"].to_numpy()
    element_type = pool["element_type"].to_numpy()
    club = np.unique(pool["team_id"].to_numpy(), return_inverse=True)[1]
    ranked_players = np.argsort(-points, kind="stable")
    replacements = squads.copy()
    for position, slots in rules.slots.items():
        candidates = ranked_players[
            element_type[ranked_players] == position.element_type
        ]
        sold = squads[:, slots, None]
        is_unowned = (squads[:, :, None] != candidates).all(axis=1, keepdims=True)
        club_counts = (club[squads][:, :, None] == club[candidates]).sum(
            axis=1, keepdims=True
        )
        within_club_cap = (
            club_counts - (club[sold] == club[candidates]) < rules.club_cap
        )
        is_valid = (
            is_unowned
            & within_club_cap
            & (cost[candidates] - cost[sold] <= bank[:, None, None])
        )
        replacements[:, slots] = np.where(
            is_valid.any(axis=2), candidates[is_valid.argmax(axis=2)], squads[:, slots]
        )
    return replacements


def _lineup_points(squad_points: np.ndarray, rules: Rules) -> np.ndarray:
    """Return the best lineup's points, including the captain bonus. The last axis holds each squad's players."""
    required_starters, optional_starters = [], []
    for position, slots in rules.slots.items():
        ranked = -np.sort(-squad_points[..., slots])
        required_starters.append(ranked[..., : position.fewest_starters])
        optional_starters.append(
            ranked[..., position.fewest_starters : position.most_starters]
        )
    lineup = np.concatenate(
        [*required_starters, -np.sort(-np.concatenate(optional_starters, axis=-1))],
        axis=-1,
    )[..., : rules.starters]
    return lineup.sum(axis=-1) + lineup.max(axis=-1)
