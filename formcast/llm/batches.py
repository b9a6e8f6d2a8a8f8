"""Array helpers for the steps that run inside tasks on Arrow batches of texts."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A step sees this much at a time, or one longer row, so its memory does not depend on session settings.
_SLICE_BYTES = 3 << 20
_MAX_SLICE_ROWS = 2048


def map_slices(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], dict],
    schema: str,
    by: str = "text",
    size: int | None = None,
) -> DataFrame:
    """Run ``step`` on slices of rows whose column ``by`` has a bounded size. It returns its columns by name."""
    columns = to_arrow_schema(StructType.fromDDL(schema))

    def each_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, by, size):
            yield pa.RecordBatch.from_pydict(step(batch), schema=columns)

    each_slice.__name__ = step.__name__
    return rows.mapInArrow(each_slice, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices of a bounded ``size``, in bytes of a text or in items of a list."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[by].type)
            else pc.binary_length
        )
        ends = lengths_to_offsets(length(batch[by]).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            fitting = (
                int(
                    np.searchsorted(
                        ends, ends[start] + (size or _SLICE_BYTES), side="right"
                    )
                )
                - 1
                - start
            )
            count = min(max(fitting, 1), _MAX_SLICE_ROWS)
            yield batch.slice(start, count)
            start += count
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Workers outlive their tasks, and would otherwise hold on to the most that any earlier step needed."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def cache_per_worker[Built](
    spark: SparkSession, build: Callable[..., Built], *arguments
) -> Callable[[], Built]:
    """Broadcast plain ``arguments`` of a bounded size; each Python worker calls ``build`` once for all its tasks."""
    shared = spark.sparkContext.broadcast({"arguments": arguments})

    def built():
        state = shared.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return built


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_indices(offsets: np.ndarray) -> np.ndarray:
    """For each item of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_runs(offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of all items of the ``chosen`` runs, in that order, and those runs' new offsets."""
    starts = offsets[chosen]
    lengths = offsets[1:][chosen] - starts
    taken = lengths_to_offsets(lengths)
    positions = np.repeat(starts - taken[:-1], lengths)
    positions += np.arange(len(positions))
    return positions, taken


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs_to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array whose values are the raw bytes of runs of ``items``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_object_array(values: pa.Array) -> np.ndarray:
    """The values of an array as Python objects."""
    return values.to_numpy(zero_copy_only=False)


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_object_array(values.cast(pa.large_binary()))),
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit numbers, with the constants of the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of several texts, coded so that work on a spelling is done once however often it occurs."""

    data: np.ndarray
    """The bytes of all texts, each followed by a line break."""
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Text ``i`` has the words ``offsets[i]:offsets[i + 1]``."""
    codes: np.ndarray
    """Each word's place in ``spellings``."""
    spellings: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space."""
    nothing = pa.scalar("", texts.type)
    line_break = pa.scalar("\n", texts.type)
    data, text_starts = to_byte_buffer(
        pc.binary_join_element_wise(texts, nothing, line_break)
    )
    in_word = ~is_ascii_whitespace(data)
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    coded = (
        runs_to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
        .view(pa.large_string())
        .dictionary_encode()
    )
    offsets = np.searchsorted(starts, text_starts)
    return Words(
        data,
        text_starts,
        starts,
        ends,
        offsets,
        coded.indices.to_numpy(),
        coded.dictionary,
    )


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def extract_letter_runs(spellings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased runs of letters in some strings, and the string that each comes from."""
    lowered = pc.utf8_lower(spellings)
    plain = pc.utf8_is_alpha(lowered).to_numpy(zero_copy_only=False)
    mixed = np.flatnonzero(~plain)
    parts = pc.split_pattern_regex(lowered.take(mixed), r"[^\pL\pM]+")
    runs = pa.concat_arrays([lowered.filter(plain), parts.flatten()])
    sources = np.concatenate(
        [np.flatnonzero(plain), mixed[pc.list_parent_indices(parts).to_numpy()]]
    )
    filled = np.flatnonzero(pc.binary_length(runs).to_numpy())
    in_order = filled[np.argsort(sources[filled], kind="stable")]
    return runs.take(in_order), sources[in_order]
