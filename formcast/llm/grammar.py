"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard of token ids."""

from typing import NamedTuple

import numpy as np

from formcast.llm.batches import lengths_to_offsets

# Store the uncompressed offset of every Nth symbol, so that random access can start near the requested position.
SAMPLE_STRIDE = 512

# A rule stores two symbols and a length, so replacing a pair with fewer occurrences saves no space.
_MIN_PAIR_COUNT = 5

# Each pass replaces the pairs that are at least 1/_FREQUENCY_BAND_RATIO as frequent as the most frequent one.
_FREQUENCY_BAND_RATIO = 8
_MIN_SAVING_RATIO = 0.005
_SLOT_BITS = 18
_UNSELECTED_RANK = np.iinfo(np.int32).max


class Grammar(NamedTuple):
    """A compressed sequence of token ids.

    Symbol ``s`` decodes to ``terminals[s]`` if ``s < len(terminals)``, and otherwise expands to the
    symbol pair ``rules[s - len(terminals)]``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    """Number of token ids that each rule expands to."""
    symbols: np.ndarray
    samples: np.ndarray
    """Uncompressed offset of every ``SAMPLE_STRIDE``-th symbol."""

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``start:stop``, expanding only the rules that overlap that range."""
        start_sample = max(np.searchsorted(self.samples, start, side="right") - 1, 0)
        stop_sample = np.searchsorted(self.samples, stop)
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.rule_lengths])
        left_children, right_children = np.concatenate(
            [np.zeros((n_terminals, 2), np.int64), self.rules]
        ).T.copy()
        nodes = self.symbols[
            start_sample * SAMPLE_STRIDE : stop_sample * SAMPLE_STRIDE
        ].astype(np.int64)
        positions = lengths_to_offsets(lengths[nodes])[:-1] + (
            int(self.samples[start_sample]) - start
        )
        leaves = np.empty(stop - start, np.int64)
        while len(nodes):
            if positions.min() >= 0 and positions.max() < len(leaves):
                leaves[positions] = nodes
            else:
                overlaps_range = (positions < len(leaves)) & (
                    positions + lengths[nodes] > 0
                )
                nodes = nodes[overlaps_range]
                positions = positions[overlaps_range]
                leaves[positions[positions >= 0]] = nodes[positions >= 0]
            # Each nonterminal is overwritten by its left child in the next iteration, until only terminals remain.
            nonterminal_idx = np.flatnonzero(nodes >= n_terminals)
            nodes = nodes[nonterminal_idx]
            positions = positions[nonterminal_idx]
            left = left_children[nodes]
            nodes = np.concatenate([left, right_children[nodes]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return self.terminals[leaves]


def symbol_dtype(n_symbols: int) -> np.dtype:
    """Return uint16 if it can represent all terminals and rules, otherwise uint32."""
    return np.dtype("<u2" if n_symbols <= 1 << 16 else "<u4")


def compress(token_ids: np.ndarray) -> Grammar:
    """Iteratively replace frequent pairs of adjacent symbols with new symbols until the savings are negligible."""
    is_present = np.bincount(token_ids) > 0
    terminals = np.flatnonzero(is_present).astype("<u4")
    dtype = symbol_dtype(len(terminals))
    symbols = (np.cumsum(is_present) - 1).astype(dtype).take(token_ids)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(terminals), np.int64)
    count_threshold = len(symbols)
    while len(symbols) > _MIN_PAIR_COUNT:
        pairs = _encode_pairs(symbols)
        frequent_pairs, counts = _find_frequent_pairs(pairs)
        count_threshold = (
            min(count_threshold, counts.max(initial=0)) // _FREQUENCY_BAND_RATIO
        )
        selected_pairs = frequent_pairs[counts >= count_threshold]
        positions, ranks = _remove_overlaps(*_find_occurrences(pairs, selected_pairs))
        meets_min_count = (
            np.bincount(ranks, minlength=len(selected_pairs)) >= _MIN_PAIR_COUNT
        )
        positions = positions[meets_min_count[ranks]]
        ranks = ranks[meets_min_count[ranks]]
        new_rules = selected_pairs[meets_min_count].view(dtype).reshape(-1, 2)
        dtype = symbol_dtype(len(lengths) + len(new_rules))
        symbols = symbols.astype(dtype, copy=False)
        symbols[positions] = (len(lengths) + np.cumsum(meets_min_count) - 1)[ranks]
        symbols = np.delete(symbols, positions + 1)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        if count_threshold <= _MIN_PAIR_COUNT and len(
            positions
        ) <= _MIN_SAVING_RATIO * len(symbols):
            break
    samples = lengths_to_offsets(lengths.take(symbols))[:-1:SAMPLE_STRIDE]
    rule_lengths = lengths[len(terminals) :].astype("<u4")
    return Grammar(
        terminals, rules.astype(dtype), rule_lengths, symbols, samples.astype("<u4")
    )


def _encode_pairs(symbols: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into one double-width integer, with the first symbol in the low bits."""
    widened = symbols.astype(f"<u{2 * symbols.itemsize}")
    return widened[:-1] | (widened[1:] << (8 * symbols.itemsize))


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least ``_MIN_PAIR_COUNT`` times and their counts, most frequent first."""
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    frequent_idx = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    order = frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")]
    return unique_pairs[order], counts[order]


def _find_occurrences(
    pairs: np.ndarray, selected_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and frequency rank of each occurrence of the selected pairs.

    On a hash collision, the less frequent pair is deferred to a later pass.
    """

    def hash_to_slots(codes: np.ndarray) -> np.ndarray:
        bits = 8 * codes.itemsize
        return (codes * codes.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))) >> (
            bits - _SLOT_BITS
        )

    rank_by_slot = np.full(1 << _SLOT_BITS, _UNSELECTED_RANK, np.int32)
    np.minimum.at(
        rank_by_slot,
        hash_to_slots(selected_pairs),
        np.arange(len(selected_pairs), dtype=np.int32),
    )
    ranks = rank_by_slot.take(hash_to_slots(pairs).astype(np.int64))
    positions = np.flatnonzero(ranks != _UNSELECTED_RANK)
    positions = positions[selected_pairs.take(ranks[positions]) == pairs[positions]]
    return positions, ranks[positions].astype(np.int64)


def _remove_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Resolve overlaps by keeping the more frequent pair, or every other occurrence in a run of one symbol."""
    overlaps_next = np.diff(positions) == 1
    keep_mask = np.ones(len(positions), bool)
    keep_mask[1:] &= ~(overlaps_next & (ranks[:-1] < ranks[1:]))
    keep_mask[:-1] &= ~(overlaps_next & (ranks[1:] < ranks[:-1]))
    run_idx = np.flatnonzero(overlaps_next & (ranks[1:] == ranks[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(run_idx, prepend=-1) > 1, run_idx - 1, 0)
    )
    keep_mask[run_idx[(run_idx - run_starts) % 2 == 1]] = False
    keep_idx = np.flatnonzero(keep_mask)
    return positions[keep_idx], ranks[keep_idx]
