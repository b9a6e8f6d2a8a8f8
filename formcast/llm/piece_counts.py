"""Greedy WordPiece token counting in one pass per word, without building the tokens (Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from formcast.llm.batches import (
    to_object_array,
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
)
from formcast.llm.documents import select_texts

CONTINUATION_PREFIX = "##"

# WordPiece tokenizers split on whitespace and treat each punctuation mark and ASCII symbol as a separate word.
_PUNCTUATION_CHARS = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(
    rf"[{_PUNCTUATION_CHARS}]|[^\p{{White_Space}}{_PUNCTUATION_CHARS}]+"
)

_WORD_START, _INSIDE_WORD = 0, 1
_WORD_CACHE_SIZE = 1 << 17


class PieceAutomaton:
    """A vocabulary trie with failure links, with one root for word-initial pieces and one for continuations.

    When a state has no edge for the next character, longest-match-first would emit ``pops[state]`` pieces
    from the characters matched so far, and the remaining suffix leads to ``failure[state]``. This avoids
    backtracking, so each character is read once.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(piece) for piece in vocabulary if piece}
        self.failure: list[int | None] = [None] * len(self.edges)
        self.pops = [0] * len(self.edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, state in self.edges[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self.failure[state], self.pops[state] = _INSIDE_WORD, 1
                    continue
                fallback = self.failure[parent]
                num_pops = self.pops[parent]
                while fallback is not None and character not in self.edges[fallback]:
                    fallback, num_pops = (
                        self.failure[fallback],
                        num_pops + self.pops[fallback],
                    )
                if fallback is not None:
                    self.failure[state], self.pops[state] = (
                        self.edges[fallback][character],
                        num_pops,
                    )

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        state = _INSIDE_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            state = self.edges[state].setdefault(character, len(self.edges))
            if state == len(self.edges):
                self.edges.append({})
        return state

    def count(self, word: str) -> int | None:
        """Return the number of pieces in a non-empty word, or None if the vocabulary cannot tokenize it."""
        edges = self.edges
        failure = self.failure
        pops = self.pops
        state, num_pieces = _WORD_START, 0
        for character in word:
            while (next_state := edges[state].get(character)) is None:
                state, num_pieces = failure[state], num_pieces + pops[state]
                if state is None:
                    return None
            state = next_state
        while state is not None and state != _INSIDE_WORD:
            state, num_pieces = failure[state], num_pieces + pops[state]
        return None if state is None else num_pieces


def read_vocabulary(path: str) -> list[str]:
    """Read a WordPiece vocabulary from a text file with one piece per line, or convert a SentencePiece ``.model``.

    Model pieces that begin with the whitespace marker become word-initial pieces, and the others become
    continuations. Single-character pieces may also start a word.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = SentencePieceProcessor(model_file=path)
    regular_ids = [
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    pieces = [
        piece for piece in map(model.id_to_piece, regular_ids) if piece.strip("▁")
    ]
    word_pieces = [
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
    ]
    return list(
        dict.fromkeys(word_pieces + [piece for piece in pieces if len(piece) == 1])
    )


def count_word_pieces(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return each row's ``doc_id`` and the ``n_words``, ``n_tokens`` and ``n_unknown`` counts for its full text.

    A word that the vocabulary cannot tokenize counts as one unknown token, and there is no maximum word length.
    Null or empty text has zero counts. Rows are counted independently, including duplicates and rows with a null
    ``doc_id``. Other columns are ignored, and empty input yields empty output. No shuffle is required.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _build_piece_counter, list(vocabulary)
    )

    def count_pieces(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        distinct_word_counts = np.array(
            list(map(get_counter(), to_object_array(words.spellings))), np.int64
        ).reshape(-1, 3)
        totals = [
            np.diff(lengths_to_offsets(counts[words.codes])[words.offsets])
            for counts in distinct_word_counts.T
        ]
        return {"doc_id": batch["doc_id"]} | dict(
            zip(["n_words", "n_tokens", "n_unknown"], totals)
        )

    return map_slices(
        select_texts(docs),
        count_pieces,
        "doc_id long, n_words long, n_tokens long, n_unknown long",
    )


def _build_piece_counter(vocabulary: list[str]):
    automaton = PieceAutomaton(vocabulary)

    def count(raw_word: str) -> tuple[int, int, int]:
        piece_counts = [
            automaton.count(word)
            for word in (
                [raw_word] if raw_word.isalpha() else _WORD_PATTERN.findall(raw_word)
            )
        ]
        num_unknown = piece_counts.count(None)
        return (
            len(piece_counts),
            sum(filter(None, piece_counts)) + num_unknown,
            num_unknown,
        )

    cached_count = lru_cache(_WORD_CACHE_SIZE)(count)
    return lambda raw_word: (
        cached_count(raw_word) if len(raw_word) <= 32 else count(raw_word)
    )
