"""Compute shingle sets and pigeonhole signatures for a set similarity join from ``doc_id, text`` DataFrames.

The shingle hash space is split into segments, with more segments for larger sets. If two sets differ in at most
``d`` shingles, and each segment is allocated 0, 1 or 2 units for a total of ``d + 1``, then some segment has fewer
differences than units. A segment with one unit therefore probes for exact matches within that segment, and one
with two units also probes for matches with one shingle inserted or deleted (Deng et al., 2015).
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from formcast.llm.batches import to_object_array, map_slices, mix64, split_words

# Minimum number of bits in a wide bitmap for each shingle by which two matching sets may differ.
_BITS_PER_DIFFERENCE = 8


class SizeBand(NamedTuple):
    """A set's candidate search parameters for pairs whose smaller set has at most ``top`` shingles."""

    top: int
    segments: int
    units: int
    """The maximum number of shingles by which the set can differ from a match in this band, plus one."""


class SimilarityConfig(NamedTuple):
    """Two texts match when their ``shingle_words``-word shingle sets have at least ``percent`` Jaccard similarity.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than one shingle uses its full
    word sequence as its only shingle. A text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def bands(self, size: int) -> Iterator[SizeBand]:
        """Yield the size bands that contain a set of this size or any smaller set it could match."""
        prev_top = 0
        top = 4
        distance_percent = 100 - self.percent
        while prev_top < size:
            if 100 * top >= self.percent * size:
                max_match_size = top if top < size else 100 * size // self.percent
                max_units = distance_percent * top // self.percent + 1
                # Extra segments let each set skip those that are empty or contain only very common shingles.
                segments = max_units + max_units // 8 + 2
                yield SizeBand(
                    top,
                    segments,
                    distance_percent * (size + max_match_size) // (100 + self.percent)
                    + 1,
                )
            prev_top, top = top, top + top // 2

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct 64-bit shingle hashes of each text in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = to_object_array(words.spellings.cast(pa.large_binary()))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        # Zero-pad each text so that windows never cross into the next text and a short text still fills one window.
        padding = self.shingle_words - 1
        hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
        window_hashes = np.zeros(len(hashes) - padding, np.uint64)
        for shift in range(self.shingle_words):
            window_hashes = mix64(
                window_hashes + hashes[shift : shift + len(window_hashes)]
            )
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        for start, n_words in zip(starts.tolist(), np.diff(words.offsets).tolist()):
            doc_hashes = np.sort(
                window_hashes[start : start + max(n_words - padding, min(n_words, 1))]
            )
            yield np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the text's unhashed shingles as tuples of words."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )


def compute_set_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's shingle count, shingle set digest and size bands. Equal sets have equal digests."""

    def profile_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = list(similarity.hashed_sets(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "size": [len(hashes) for hashes in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ],
            "bands": [
                [(band.top, band.units) for band in similarity.bands(len(hashes))]
                for hashes in shingle_sets
            ],
        }

    schema = "doc_id long, size long, digest binary, bands array<struct<band: int, units: int>>"
    return map_slices(docs, profile_batch, schema)


def explode_shingles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document and distinct shingle hash."""

    def explode_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = list(similarity.hashed_sets(batch["text"]))
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
        )
        return {"doc_id": doc_ids, "key": np.concatenate(shingle_sets).view(np.int64)}

    return map_slices(docs, explode_batch, "doc_id long, key long")


def compute_signatures(
    docs: DataFrame, similarity: SimilarityConfig, deletions: bool
) -> DataFrame:
    """Return a signature ``key`` per document, band and segment, plus one-deletion keys if ``deletions`` is set.

    ``spare`` is the total unit capacity of the band's segments minus the units the set must allocate.
    """

    def build_signatures(batch: pa.RecordBatch) -> dict:
        keys = [np.empty(0, np.uint64)]
        segments = [np.empty(0, np.int32)]
        run_metadata = []
        get_layout = lru_cache(_segment_layout)
        for doc_id, hashes in zip(
            batch["doc_id"].to_pylist(), similarity.hashed_sets(batch["text"])
        ):
            prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
            for band in similarity.bands(len(hashes)):
                segment_ids, lower_bounds, salts = get_layout(band.top, band.segments)
                offsets = np.append(hashes.searchsorted(lower_bounds), len(hashes))
                segment_keys = (
                    prefix_sums[offsets[1:]] - prefix_sums[offsets[:-1]] + salts
                )
                spare = (2 if deletions else 1) * band.segments - band.units
                keys.append(segment_keys)
                segments.append(segment_ids)
                run_metadata.append((len(segment_keys), doc_id, band.top, spare, False))
                if deletions:
                    segments.append(np.repeat(segment_ids, np.diff(offsets)))
                    keys.append(segment_keys[segments[-1]] - hashes)
                    run_metadata.append((len(hashes), doc_id, band.top, spare, True))
        run_lengths, *run_values = np.array(run_metadata, np.int64).reshape(-1, 5).T
        doc_id, band, spare, deleted = (
            np.repeat(values, run_lengths) for values in run_values
        )
        signature_cols = {
            "key": np.concatenate(keys).view(np.int64),
            "segment": np.concatenate(segments),
        }
        return signature_cols | {
            "doc_id": doc_id,
            "band": band,
            "spare": spare,
            "deleted": deleted.astype(bool),
        }

    return map_slices(
        docs,
        build_signatures,
        "key long, deleted boolean, doc_id long, band int, segment int, spare int",
    )


def compute_wide_bitmaps(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each set's parity ``bitmaps``, with one bit per hash bucket and sized so near misses don't saturate them.

    The Hamming distance between two bitmaps of equal width is a lower bound on the sets' symmetric difference.
    ``width``, in 64-bit words, is a power of two that grows with set size. ``bitmaps`` has an entry for that width
    and for the width of every smaller set that could match.
    """
    percent = similarity.percent

    def bitmap_width(size: int) -> int:
        max_differences = 2 * size * (100 - percent) // (100 + percent)
        return 1 << (_BITS_PER_DIFFERENCE * max_differences // 64).bit_length()

    def iter_bitmaps(hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        width = bitmap_width(len(hashes) * percent // 100)
        while width <= bitmap_width(len(hashes)):
            counts = np.bincount(
                hashes.view(np.int64) & (64 * width - 1), minlength=64 * width
            )
            yield width, np.packbits(counts & 1).view(np.int64)
            width *= 2

    def build_bitmaps(batch: pa.RecordBatch) -> dict:
        bitmaps = [
            list(iter_bitmaps(hashes))
            for hashes in similarity.hashed_sets(batch["text"])
        ]
        return {
            "doc_id": batch["doc_id"],
            "width": [entries[-1][0] for entries in bitmaps],
            "bitmaps": bitmaps,
        }

    return map_slices(
        docs, build_bitmaps, "doc_id long, width int, bitmaps map<int, array<long>>"
    )


def verified(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``doc_id, other_id`` pairs whose ``text`` and ``other_text`` match on exact, unhashed shingles."""

    def verify_pairs(batch: pa.RecordBatch) -> dict:
        get_shingles = lru_cache(8)(similarity.shingles)
        sides = [
            map(get_shingles, to_object_array(batch[name].cast(pa.large_binary())))
            for name in ("text", "other_text")
        ]
        overlap, total_size = np.array(
            [(len(left & right), len(left) + len(right)) for left, right in zip(*sides)]
        ).T
        is_match = 100 * overlap >= similarity.percent * (total_size - overlap)
        return {
            "doc_id": batch["doc_id"].filter(is_match),
            "other_id": batch["other_id"].filter(is_match),
            "jaccard": (overlap / (total_size - overlap))[is_match],
        }

    return map_slices(pairs, verify_pairs, "doc_id long, other_id long, jaccard double")


def _segment_layout(
    top: int, segments: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a band's segment ids, their lower hash bounds, and salts that avoid key collisions across segments."""
    ids = np.arange(segments, dtype=np.uint64)
    return (
        ids.astype(np.int32),
        ids * np.uint64((1 << 64) // segments),
        mix64(ids + (top << 32)),
    )
