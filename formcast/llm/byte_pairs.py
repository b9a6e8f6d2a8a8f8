"""Byte-level BPE encoding and decoding. Encoding runs in linear time by backtracking from longest matches.

Two tokens are compatible if running BPE merges on their concatenated bytes yields the same two tokens. A token
sequence equals the BPE output if and only if all adjacent pairs are compatible, because the first merge across a
boundary would also occur in that pair alone. Each piece (pre-token) is therefore encoded by taking the longest token
compatible with the previous one, and backtracking to a shorter previous token if there is none. Only one such
sequence ends at any byte, so no byte is reached twice and the cost is linear in the length of the piece.

Bytes are represented as Latin-1 characters throughout, since the Aho-Corasick automaton matches strings.
"""

import base64
import math
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Regex, normalizers

from formcast.llm.batches import (
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
    slice_batches,
)
from formcast.llm.documents import select_texts
from formcast.llm.tokenizing import ChunkEncoder

# Standard pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum entries in each per-worker cache. When full, the piece and pair caches together use about 150 MB.
_MOST_REMEMBERED = 600_000
_MAX_CACHED_PIECE_LENGTH = 32

# Sentinel for the empty token, which precedes every piece and is shorter than any other token.
_NO_TOKEN = -1

# A code point that no version of Unicode will ever assign.
_NONCHARACTER = "\uffff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64 token and its rank per line. A token's rank is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if len(set(ranks.values())) < len(ranks) or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"{path} must hold all 256 single bytes and give each token a rank of its own."
        )
    return ranks


@cache
def newer_characters() -> str:
    """Return the characters assigned in ``regex`` but not in the older Unicode tables of tokenizer libraries."""
    code_points = "".join(map(chr, range(sys.maxunicode + 1)))
    assigned = regex.sub(r"[\p{Cn}\p{Co}\p{Cs}]+", "", code_points)
    return normalizers.Replace(Regex(r"\P{Cn}+"), "").normalize_str(assigned)


def encode_texts(
    docs_df: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    unassigned: str | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full text, encoding each ``pattern`` match separately.

    A match that is already in the vocabulary becomes that token, and ties between merges go to the leftmost. There
    are no special tokens. Null or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently without a shuffle, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored, and empty input returns an empty DataFrame.

    The pattern treats the ``unassigned`` characters as neither letters nor digits. They default to
    ``newer_characters``, so that the ids match those a tokenizer library would produce at inference time.
    """
    if regex.compile(pattern).groups:
        raise ValueError(
            "The split pattern may only have groups that do not capture, as in (?:...)."
        )
    unassigned = newer_characters() if unassigned is None else unassigned
    get_encoder = cache_per_worker(
        docs_df.sparkSession, BacktrackingEncoder, ranks, pattern, unassigned
    )

    def encode_by_backtracking(batch: pa.RecordBatch) -> dict:
        ids, offsets = get_encoder().encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "token_ids": pa.ListArray.from_arrays(offsets, ids),
        }

    return map_slices(
        select_texts(docs_df),
        encode_by_backtracking,
        "doc_id long, token_ids array<int>",
    )


def decode_tokens(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Replace ``token_ids`` with a ``decoded`` column of the bytes they represent, keeping all other columns.

    The result is binary because a truncated sequence may end mid-character. An empty list decodes to empty bytes.
    A null list, or one with a null or unknown id, decodes to null. An existing ``decoded`` column is overwritten.
    """
    get_decode_table = cache_per_worker(df.sparkSession, _build_decode_table, ranks)
    df = df.drop("decoded").withColumn("token_ids", col("token_ids").cast("array<int>"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, by="token_ids", size=1 << 20):
            id_lists = batch["token_ids"]
            unknown_id = len(get_decode_table()) - 1
            ids = np.minimum(
                id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
                unknown_id,
            )
            offsets = lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            tokens = pa.ListArray.from_arrays(
                offsets, get_decode_table().take(ids), mask=id_lists.is_null()
            )
            yield batch.append_column(
                "decoded", pc.binary_join(tokens, b"")
            ).drop_columns("token_ids")

    return df.mapInArrow(
        decode,
        StructType(list(df.drop("token_ids").schema)).add("decoded", BinaryType()),
    )


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table, with nulls for unused ids and a trailing null for out-of-range ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


class _BoundedCache(dict):
    """Memoizes a single-argument function, clearing all entries when the cache is full."""

    def __init__(self, compute: Callable, should_cache: Callable = lambda _: True):
        self._compute = compute
        self._worth_keeping = should_cache

    def __missing__(self, key):
        result = self._compute(key)
        if len(self) >= _MOST_REMEMBERED:
            self.clear()
        if self._worth_keeping(key):
            self[key] = result
        return result


class BacktrackingEncoder(ChunkEncoder):
    """Per-worker BPE encoder that holds the automaton and caches encoded pieces and token-pair compatibility.

    No match of the default pattern spans two chunks, so with that pattern only uncached chunks need to be split.
    """

    def __init__(
        self,
        ranks: dict[bytes, int],
        pattern: str = SPLIT_PATTERN,
        unassigned: str = "",
    ):
        super().__init__(np.dtype(np.int32), by_chunk=pattern == SPLIT_PATTERN)
        self._pattern = regex.compile(pattern)
        self._unassigned = frozenset(unassigned)
        self._stand_ins = dict.fromkeys(map(ord, unassigned), _NONCHARACTER)
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._spellings = {
            _NO_TOKEN: "",
            **{rank: token for token, rank in self._ranks.items()},
        }
        self._lengths = {rank: len(token) for rank, token in self._spellings.items()}
        self._shorter = {
            rank: self._longest_token_within(token)
            for token, rank in self._ranks.items()
        }
        # Matching reversed tokens against the reversed piece reports them by start position, longest first.
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token[::-1], rank)
        self._automaton.make_automaton()
        self._compatible, self._histories = _BoundedCache(
            self._stays_apart
        ), _BoundedCache(self._merge_alone)
        self._pieces = _BoundedCache(
            self._encode_piece, lambda piece: len(piece) <= _MAX_CACHED_PIECE_LENGTH
        )

    def _ask(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._pieces.__getitem__, self._split(text))), np.int32
        )

    def _ask_each(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        packed = [
            b"".join(map(self._encode_piece, self._split(chunk.decode())))
            for chunk in chunks
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return ids, np.cumsum(list(map(len, packed))) // ids.itemsize

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._unassigned.isdisjoint(text):
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._stand_ins))
        ]

    def _encode_piece(self, text: str) -> bytes:
        piece = text.encode().decode("latin-1")
        return array(
            "i",
            [self._ranks[piece]] if piece in self._ranks else self._backtrack(piece),
        ).tobytes()

    def _backtrack(self, piece: str) -> list[int]:
        compatible = self._compatible
        lengths = self._lengths
        longest_prefix = self._shorter
        # Positions are counted from the end of the piece, so its last byte is at 0.
        longest_match = dict(reversed(list(self._automaton.iter(piece[::-1]))))
        position, tokens = len(piece) - 1, [_NO_TOKEN]
        candidate = longest_match.get(position)
        while position >= 0:
            if candidate == _NO_TOKEN:
                last_token = tokens.pop()
                position += lengths[last_token]
                candidate = longest_prefix[last_token]
            elif compatible[tokens[-1] << 32 | candidate]:
                tokens.append(candidate)
                position -= lengths[candidate]
                candidate = longest_match.get(position)
            else:
                candidate = longest_prefix[candidate]
        return tokens[1:]

    def _longest_token_within(self, token: str) -> int:
        """Return the id of the longest token that is a proper prefix of ``token``."""
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks),
            _NO_TOKEN,
        )

    def _merge_alone(self, token_id: int) -> list[tuple[float, str, str]] | None:
        """Run BPE on a token's own bytes, recording each merge's rank and the first and last parts before it.

        Return None if the bytes do not merge into a single token.
        """
        parts = list(self._spellings[token_id])
        ranks = self._ranks
        history = []
        while merges := [
            (ranks[x + y], idx)
            for idx, (x, y) in enumerate(pairwise(parts))
            if x + y in ranks
        ]:
            rank, idx = min(merges)
            history.append((rank, parts[0], parts[-1]))
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return [*history, (math.inf, *parts, *parts)] if len(parts) == 1 else None

    def _stays_apart(self, pair: int) -> bool:
        """Return whether both tokens' internal merges, in rank order, all precede any merge across their boundary."""
        left, right = divmod(pair, 1 << 32)
        right_history = self._histories[right]
        if left == _NO_TOKEN or not right_history:
            return bool(right_history)
        left_history = self._histories[left]
        left_idx = 0
        right_idx = 0
        while left_history:
            (left_rank, _, last), (right_rank, first, _) = (
                left_history[left_idx],
                right_history[right_idx],
            )
            boundary_rank = self._ranks.get(last + first, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            left_idx = left_idx + (left_rank <= right_rank)
            right_idx = right_idx + (left_rank > right_rank)
        return False
