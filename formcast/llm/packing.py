"""Sequence packing that keeps similar documents adjacent in the training data.

Each document's hashed token counts are projected to a few dimensions. Documents are sorted by the Hilbert
curve index of that point, concatenated in that order, and split at every multiple of the sequence length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from formcast.llm.batches import (
    runs_to_binary_array,
    to_byte_buffer,
    map_slices,
    lengths_to_offsets,
    offsets_to_run_indices,
    mix64,
)
from formcast.llm.documents import select_texts
from formcast.llm.ordering import with_exclusive_prefix_sum
from formcast.llm.tokenizing import broadcast_encoder
from formcast.session import materialize_scratch_table

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "curve_key long, token_ids binary"
)

_BUCKET_BITS = 10


def pack_along_curve(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    dimensions: int = 6,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the tokens into pieces that fill sequences.

    A piece holds tokens ``start:start + length`` of its document's ``doc_tokens``, as little-endian unsigned
    32-bit integers in ``token_ids``, and starts at ``offset`` in sequence ``sequence_id``. Every sequence
    but the last is full, and the result does not depend on how the input is partitioned.

    Every row is packed, including duplicates and rows with a null ``doc_id``. Null or empty text yields only
    ``end_id``, and very long text spans multiple sequences. Curve key ties are broken by ``doc_id``, which also
    avoids skew from large groups of duplicates. Other columns are ignored, and empty input yields empty output.
    """
    get_encoder, id_dtype = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def encode_with_curve_keys(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = get_encoder().encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "curve_key": compute_curve_keys(token_ids, offsets, dimensions),
            "doc_tokens": np.diff(offsets),
            "ids": runs_to_binary_array(token_ids, offsets),
        }

    def split_into_pieces(batch: pa.RecordBatch) -> dict:
        doc_starts = batch["position"].to_numpy()
        doc_lengths = batch["doc_tokens"].to_numpy()
        first_sequence_ids = doc_starts // sequence_length
        piece_offsets = lengths_to_offsets(
            (doc_starts + doc_lengths - 1) // sequence_length - first_sequence_ids + 1
        )
        doc_indices = offsets_to_run_indices(piece_offsets)
        sequence_ids = (
            first_sequence_ids[doc_indices]
            + np.arange(len(doc_indices))
            - piece_offsets[doc_indices]
        )
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        piece_lengths = (
            np.minimum(
                (doc_starts + doc_lengths)[doc_indices],
                (sequence_ids + 1) * sequence_length,
            )
            - piece_starts
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": batch["curve_key"].take(doc_indices),
            "token_ids": runs_to_binary_array(
                to_byte_buffer(batch["ids"])[0].view(id_dtype).astype("<u4"),
                lengths_to_offsets(piece_lengths),
            ),
        }

    hashed = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    encoded_schema = (
        "doc_id long, text_hash long, curve_key long, doc_tokens long, ids binary"
    )
    encoded = materialize_scratch_table(
        map_slices(hashed, encode_with_curve_keys, encoded_schema)
    )
    with_positions = with_exclusive_prefix_sum(
        encoded, ["curve_key", "doc_id", "text_hash"], col("doc_tokens"), "position"
    )
    return map_slices(with_positions, split_into_pieces, PIECE_SCHEMA, by="ids")


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence with padded ``token_ids``, unpadded ``n_tokens``, and document IDs and offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(
            concatenated_ids, 4 * sequence_length, lit(pad_id.to_bytes(4, "little"))
        ).alias("token_ids"),
    )


def compute_curve_keys(
    token_ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the Hilbert curve key of each document, given flat ``token_ids`` delimited by ``offsets``."""
    num_buckets = 1 << _BUCKET_BITS
    bits_per_axis = min(63 // dimensions, 30)
    flat_indices = np.repeat(
        np.arange(len(offsets) - 1) * num_buckets, np.diff(offsets)
    )
    flat_indices += (token_ids * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * num_buckets
    ).reshape(-1, num_buckets)
    # Square roots of relative frequencies form a unit vector, so each random sign projection has about unit variance.
    vectors = np.sqrt(counts / np.diff(offsets)[:, None])
    signs = 1.0 - 2.0 * (
        mix64(np.arange(1, dimensions * num_buckets + 1, dtype=np.uint64)) >> 63
    )
    projections = np.stack(
        [
            (vectors * axis).sum(axis=1)
            for axis in signs.reshape(dimensions, num_buckets)
        ]
    )
    return compute_hilbert_keys(
        (((1 << bits_per_axis) - 1) / (1 + np.exp(-1.7 * projections))).astype(
            np.int64
        ),
        bits_per_axis,
    )


def compute_hilbert_keys(coordinates: np.ndarray, bits_per_axis: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one row of ``coordinates`` per axis (Skilling, 2004)."""
    axes = coordinates.copy()
    for bit in range(bits_per_axis - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_reflected = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
    # The interleaved coordinate bits are the Gray code of the Hilbert index.
    keys = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits_per_axis - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> bit)) & 1)
    return keys
