"""Text encoding with a ``tokenizers`` file, cached so that each distinct word is tokenized only once."""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from formcast.llm.batches import (
    to_object_array,
    runs_to_binary_array,
    to_byte_buffer,
    is_ascii_whitespace,
    lengths_to_offsets,
    cache_per_worker,
    take_runs,
)

# Split pattern of end-of-word BPE tokenizers. Like byte-level ones, they never merge across our chunk boundaries.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Matches a single word of Latin-1 letters, which the pattern above does not split and NFC does not change.
_PLAIN_WORD_PATTERN = r"^[ \t\r\n]*[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Delimits chunks batched into one tokenizer call. It spans a chunk boundary, so no chunk can contain it.
_SEPARATOR = "~ \0"
_CHUNKS_PER_CALL = 128

# A worker's chunk cache is cleared once it exceeds this many token ids (about 100 MB).
_MAX_CACHED_IDS = 10_000_000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int | None
) -> tuple[Callable[[], "Encoder"], np.dtype]:
    """Return a getter for the per-worker encoder, and the smallest unsigned dtype that fits its token ids."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_id = max(end_id or 0, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
    return (
        cache_per_worker(
            spark,
            Encoder,
            tokenizer_json,
            end_id,
            id_type,
            _supports_chunked_encoding(tokenizer_json),
        ),
        id_type,
    )


def _supports_chunked_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding chunk by chunk is known to give the same ids as encoding the full text."""
    config = json.loads(tokenizer_json)
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {"type": None}
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
    if config["model"].get("dropout") or not all(
        token["special"] for token in config["added_tokens"]
    ):
        return False
    if not all(
        step in safe_normalizers for step in normalizer.get("normalizers", [normalizer])
    ):
        return False
    match pre_tokenizer.get("pretokenizers", [pre_tokenizer]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {"behavior": "Removed", "invert": True} as split,
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return split["pattern"] == {"Regex": _WORD_END_PATTERN}
    return False


class ChunkEncoder(ABC):
    """Base text encoder. With ``by_chunk``, it splits texts near word ends and caches each chunk's token ids."""

    def __init__(self, id_type: np.dtype, by_chunk: bool):
        self._id_type, self._by_chunk = id_type, by_chunk
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_chunk:
            data, text_starts = to_byte_buffer(texts)
            boundaries = self._cuts(data, text_starts)
            dict_encoded = runs_to_binary_array(data, boundaries).dictionary_encode()
            entries = self._entries(to_object_array(dict_encoded.dictionary))
            cache_positions, entry_offsets = take_runs(self._offsets, entries)
            positions, chunk_offsets = take_runs(
                entry_offsets, dict_encoded.indices.to_numpy()
            )
            ids, offsets = (
                self._ids[cache_positions][positions],
                chunk_offsets[np.searchsorted(boundaries, text_starts)],
            )
        else:
            ids_per_text = [self._ask(text) for text in to_object_array(texts)]
            ids, offsets = np.concatenate(ids_per_text).astype(
                self._id_type
            ), lengths_to_offsets([len(ids) for ids in ids_per_text])
        return ids, offsets

    @abstractmethod
    def _ask(self, text: str) -> np.ndarray:
        """Return the token ids of one full text."""

    @abstractmethod
    def _ask_each(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 chunks and each chunk's end offset."""

    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        return _find_chunk_boundaries(data, text_starts)

    def _forget(self) -> None:
        self._sorted_keys, self._entry_of_key = np.empty(0, np.uint64), np.empty(
            0, np.int32
        )
        self._checks, self._offsets, self._ids = (
            np.empty(0, np.uint64),
            lengths_to_offsets([]),
            np.empty(0, self._id_type),
        )

    def _entries(self, chunks: np.ndarray) -> np.ndarray:
        """Look up the cache index of each distinct chunk by 128-bit digest, encoding and caching any misses."""
        if len(self._ids) + len(self._checks) > _MAX_CACHED_IDS:
            self._forget()
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, chunks)), np.uint64
        ).reshape(-1, 2)
        order = np.argsort(digests[:, 0])
        keys, checksums = digests[order].T
        insertion_points = np.searchsorted(self._sorted_keys, keys)
        sorted_entries = np.full(len(chunks), -1)
        if len(self._checks):
            candidates = self._entry_of_key.take(insertion_points, mode="clip")
            is_hit = (self._sorted_keys.take(insertion_points, mode="clip") == keys) & (
                self._checks[candidates] == checksums
            )
            sorted_entries[is_hit] = candidates[is_hit]
        misses = np.flatnonzero(sorted_entries < 0)
        if len(misses):
            sorted_entries[misses] = len(self._checks) + np.arange(len(misses))
            self._sorted_keys = np.insert(
                self._sorted_keys, insertion_points[misses], keys[misses]
            )
            self._entry_of_key = np.insert(
                self._entry_of_key, insertion_points[misses], sorted_entries[misses]
            )
            self._checks = np.concatenate([self._checks, checksums[misses]])
            self._learn(chunks[order[misses]])
        entries = np.empty_like(sorted_entries)
        entries[order] = sorted_entries
        return entries

    def _learn(self, chunks: np.ndarray) -> None:
        ids, ends = self._ask_each(chunks)
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids.astype(self._id_type)])


class Encoder(ChunkEncoder):
    """Encoder backed by a ``tokenizers`` file.

    Appends ``end_id``, if set, to each text. Special tokens in the input are encoded as plain text.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int | None, id_type: np.dtype, by_chunk: bool
    ):
        super().__init__(id_type, by_chunk)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._words = end_id, None
        if by_chunk:
            self._words = _WordEncoder.of(self._tokenizer)
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = super().encode(texts)
        if self._end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ask(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _ask_each(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self._words is None:
            return self._ask_separated(chunks)
        is_plain = to_object_array(
            pc.match_substring_regex(
                pa.array(chunks, pa.large_string()), _PLAIN_WORD_PATTERN
            )
        )
        word_ids, word_ends = self._words.ask_each(chunks[is_plain])
        # A word gets no end-of-word token if its last letter is out of vocabulary, so fall back to separators.
        if len(word_ends) != is_plain.sum():
            return self._ask_separated(chunks)
        other_ids, other_ends = self._ask_separated(chunks[~is_plain])
        run_indices = (
            np.where(is_plain, is_plain.cumsum(), len(word_ends) + (~is_plain).cumsum())
            - 1
        )
        positions, offsets = take_runs(
            np.r_[0, word_ends, len(word_ids) + other_ends], run_indices
        )
        return np.concatenate([word_ids, other_ids])[positions], offsets[1:]

    def _ask_separated(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = _encode_chunks(self._tokenizer, chunks, _SEPARATOR.encode())
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        return ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(chunks))


class _WordEncoder:
    """Fast path that passes plain words directly to an end-of-word tokenizer's model.

    Normalization and pre-tokenization cost more than the BPE merges themselves.
    """

    def __init__(self, whole: Tokenizer):
        self._tokenizer = Tokenizer(whole.model)
        suffix = whole.model.end_of_word_suffix
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._lowers = (
            whole.normalizer is not None and whole.normalizer.normalize_str("A") == "a"
        )
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [id_ for token, id_ in vocabulary.items() if token.endswith(suffix)]
        ] = True

    @classmethod
    def of(cls, whole: Tokenizer) -> "_WordEncoder | None":
        """Return a word encoder if the tokenizer drops whitespace and has an end-of-word suffix, otherwise None."""
        drops_spaces = [
            word for word, _ in whole.pre_tokenizer.pre_tokenize_str(" a")
        ] == ["a"]
        return (
            cls(whole)
            if drops_spaces and getattr(whole.model, "end_of_word_suffix", None)
            else None
        )

    def ask_each(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and end offsets of chunks that match ``_PLAIN_WORD_PATTERN``."""
        ids = _encode_chunks(self._tokenizer, words, b" ", self._lowers)
        return ids, np.flatnonzero(self._ends_word[ids]) + 1


def _encode_chunks(
    tokenizer: Tokenizer, chunks: np.ndarray, separator: bytes, lowercase: bool = False
) -> np.ndarray:
    """Encode UTF-8 chunks in batches, appending ``separator`` to each chunk, and return the concatenated ids."""
    id_batches = [np.empty(0, np.uint32)]
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        text = (
            separator.join(chunks[start : start + _CHUNKS_PER_CALL]) + separator
        ).decode()
        (encoding,) = tokenizer.encode_batch_fast(
            [text.lower() if lowercase else text], add_special_tokens=False
        )
        id_batches.append(np.array(encoding.ids, np.uint32))
    return np.concatenate(id_batches)


def _find_chunk_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split a UTF-8 buffer into chunks.

    Boundaries fall between texts, between a visible character and whitespace, and between a-z and a period or
    comma. Characters with lead byte C2 or E0 to E3 may be whitespace themselves, so no split is made after them.
    """
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ends_visible_char[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & is_ascii_whitespace(next_bytes)
    is_boundary[1:-1] |= (
        (prev_bytes >= ord("a"))
        & (prev_bytes <= ord("z"))
        & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)
