"""Load tokenizers along with the bytes of each token id, so that tokens can be mapped to offsets in a text."""

from collections.abc import Callable
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from formcast.llm.batches import cache_per_worker
from formcast.llm.tokenizing import ChunkEncoder, broadcast_encoder

# Byte-level vocabularies map these printable bytes to themselves, and the rest to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_SPACE_MARKER = "▁"

# Appending this protobuf message to a model disables the normalizer's dummy prefix and whitespace collapsing.
_PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a04 1800 2000")


class SharedTokenizer(NamedTuple):
    """Accessors for the per-worker encoder and for a binary array of token bytes indexed by id."""

    encoder: Callable[[], ChunkEncoder]
    spellings: Callable[[], pa.Array]
    size: int


def load_tokenizer(spark: SparkSession, path: str) -> SharedTokenizer:
    """Broadcast a byte-level ``tokenizers`` file (``.json``) or a SentencePiece model to the executors.

    Neither adds a prefix space or special tokens, and special token strings in the input are encoded as plain text.
    """
    if path.endswith(".json"):
        encoder = broadcast_encoder(spark, path, end_id=None)[0]
        token_bytes = _byte_level_token_bytes(path)
    else:
        model = Path(path).read_bytes() + _PRESERVE_WHITESPACE_SPEC
        encoder = cache_per_worker(spark, _SentencePieceEncoder, model)
        token_bytes = _sentencepiece_token_bytes(
            SentencePieceProcessor(model_proto=model)
        )
    return SharedTokenizer(
        encoder,
        cache_per_worker(spark, pa.array, token_bytes, pa.large_binary()),
        len(token_bytes),
    )


def _byte_level_token_bytes(path: str) -> list[bytes]:
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    tokens = {
        id_: token for token, id_ in Tokenizer.from_file(path).get_vocab().items()
    }
    return [
        tokens.get(id_, "").translate(char_to_byte).encode("latin-1", "ignore")
        for id_ in range(max(tokens) + 1)
    ]


def _sentencepiece_token_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    def id_to_bytes(id_: int) -> bytes:
        piece = processor.id_to_piece(id_)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(id_)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )

    return list(map(id_to_bytes, range(len(processor))))


class _SentencePieceEncoder(ChunkEncoder):
    """A SentencePiece encoder. Splits only between bytes never adjacent in a piece, so no merge spans two chunks."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        super().__init__(np.min_scalar_type(len(self._processor)), by_chunk=True)
        self._joined = np.zeros((256, 256), bool)
        for pair in {
            pair
            for piece in _sentencepiece_token_bytes(self._processor)
            for pair in pairwise(piece)
        }:
            self._joined[pair] = True

    def _cuts(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        boundaries = super()._cuts(data, text_starts)
        is_safe = ~self._joined[
            data.take(boundaries - 1, mode="clip"), data.take(boundaries, mode="clip")
        ]
        is_safe[np.searchsorted(boundaries, text_starts)] = True
        return boundaries[is_safe]

    def _ask(self, text: str) -> np.ndarray:
        return np.array(self._processor.encode(text), np.uint32)

    def _ask_each(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._processor.encode(list(chunks), num_threads=1)
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.cumsum(
            [len(ids) for ids in encoded]
        )
