"""Random squad optimization problems for testing the search kernel without Spark.

A problem is a tuple of (player pool, budget, owned player IDs, free transfers).
"""

import numpy as np
import pyarrow as pa
from tests.brute_force import POSITION_QUOTAS, Player

# Generate a player's points from cost and club. All but the first produce many ties or other edge cases.
POINTS_GENERATORS = {
    "noisy": lambda rng, cost, club: cost / 8 + rng.normal(0, 4),
    "whole": lambda rng, cost, club: rng.integers(-1, 7),
    "proportional": lambda rng, cost, club: cost * 0.137,
    "sevenths": lambda rng, cost, club: cost / 7,
    "by_club": lambda rng, cost, club: 1.234567 * club**1.5,
    "stepped": lambda rng, cost, club: cost // 15 * 3.141593,
    "negative": lambda rng, cost, club: -9 * rng.random(),
    "mostly_zero": lambda rng, cost, club: 20 * rng.random() * (rng.random() < 0.2),
    "last_decimal": lambda rng, cost, club: 5 + rng.integers(0, 4) / 1e6,
}


def random_problem(rng, generator_name, position_counts=(3, 7, 8, 5), num_clubs=None):
    num_clubs = num_clubs or rng.integers(5, 9)
    element_types = np.repeat(list(POSITION_QUOTAS), position_counts).tolist()
    costs = rng.integers(40, 110, len(element_types)).tolist()
    clubs = (rng.permutation(len(element_types)) % num_clubs).tolist()
    pool = [
        Player(
            player_id,
            element_type,
            club,
            cost,
            round(float(POINTS_GENERATORS[generator_name](rng, cost, club)), 6),
        )
        for player_id, (element_type, cost, club) in enumerate(
            zip(element_types, costs, clubs)
        )
    ]
    owned_ids = rng.permutation(len(pool))[: rng.choice([0, 0, 9, 15, 15])].tolist()
    return (
        pool,
        int(rng.integers(900, 1250)),
        owned_ids,
        int(rng.choice([0, 1, 2, 6])) if owned_ids else 15,
    )
