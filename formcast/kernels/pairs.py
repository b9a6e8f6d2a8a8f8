"""Co-occurrence counts for pairs of players in the same squad."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PAIR_COUNTS_SCHEMA = (
    "league_id bigint, player_a bigint, player_b bigint, together bigint"
)

_SQUAD_BATCH_SIZE = 10_000


def count_pairs(key: tuple, squads: pa.Table, popular_players: pa.Table) -> pa.Table:
    """Count the squads in one shard of a league that contain each pair of the league's ``popular_ids``."""
    player_ids = pc.list_flatten(popular_players["popular_ids"].combine_chunks())
    pair_counts = np.zeros((len(player_ids), len(player_ids)), dtype=np.int64)
    for batch in squads.to_batches(_SQUAD_BATCH_SIZE):
        col_indices = pc.index_in(pc.list_flatten(batch["held_ids"]), player_ids)
        row_indices = pc.list_parent_indices(batch["held_ids"]).filter(
            col_indices.is_valid()
        )
        ownership_matrix = np.zeros((batch.num_rows, len(player_ids)), dtype=np.float32)
        ownership_matrix[row_indices.to_numpy(), col_indices.drop_null().to_numpy()] = 1
        pair_counts += (ownership_matrix.T @ ownership_matrix).astype(np.int64)
    a_indices, b_indices = np.triu(pair_counts, 1).nonzero()
    return pa.table(
        {
            "league_id": pa.repeat(key[0], len(a_indices)),
            "player_a": player_ids.take(a_indices),
            "player_b": player_ids.take(b_indices),
            "together": pair_counts[a_indices, b_indices],
        }
    )
