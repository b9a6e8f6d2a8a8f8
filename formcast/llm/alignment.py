"""Align two tokenizations of the same texts, for distilling or transferring a model across vocabularies.

Tokenizers A and B split the same bytes. An as-of join matches each token's start offset to the other side's token
that covers it, and joining in both directions yields every pair of tokens that *overlap*. An overlap whose tokens
end at the same byte closes a *group*. Every A token in a group is *linked* to every B token in that group.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    inline,
    shiftright,
    when,
)

from formcast.llm.batches import (
    runs_to_binary_array,
    to_byte_buffer,
    map_slices,
    lengths_to_offsets,
    offsets_to_run_indices,
    take_runs,
)
from formcast.llm.documents import select_texts, deduplicate_by_doc_id
from formcast.llm.joins import MAX_BROADCAST_ROWS
from formcast.llm.spelled_tokens import SharedTokenizer
from formcast.session import materialize_scratch_table

# Output columns supported by ``align_tokens``. Token positions are zero-based within each document.
OUTPUT_COLUMNS = {
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int>>",
    "groups": "array<struct<a_end: int, b_end: int, byte_end: long>>",
    "notation": "string",
    "links": "array<struct<pair: long, times: long>>",
}

# An id pair is packed into one integer: the B id takes this many low bits and the A id the bits above them.
_ID_BITS = 20
_ID_MASK = (1 << _ID_BITS) - 1

# Alignment needs a few dozen bytes of working memory per byte of text.
_SLICE_BYTES = 1 << 20


def align_tokens(
    docs_df: DataFrame,
    a: SharedTokenizer,
    b: SharedTokenizer,
    outputs: Sequence[str] = tuple(OUTPUT_COLUMNS),
) -> DataFrame:
    """Encode each full text, prefixed with a space, with both tokenizers; return ``doc_id`` and the ``outputs``.

    ``overlaps`` lists the positions of all token pairs that share a byte, in order. ``groups`` gives each group's
    end offsets in tokens and bytes, and ``notation`` formats their ids as ``a1,a2|b1;a3|b2,b3``. ``links`` lists each
    distinct linked id ``pair`` with its count in ``times``, which keeps long runs of one character compact.

    A text has no tokens if it is null or empty, or if it does not round-trip exactly through both tokenizers.
    Rows with a null ``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if max(a.size, b.size) > 1 << _ID_BITS:
        raise ValueError(f"A vocabulary may have at most {1 << _ID_BITS} ids.")

    def align(batch: pa.RecordBatch) -> dict:
        alignment = _Alignment(*_tokenize(batch["text"], a, b))
        return {
            "doc_id": batch["doc_id"],
            **{name: getattr(alignment, name)() for name in outputs},
        }

    schema = ", ".join(
        ["doc_id long", *(f"`{name}` {OUTPUT_COLUMNS[name]}" for name in outputs)]
    )
    return map_slices(
        deduplicate_by_doc_id(select_texts(docs_df)), align, schema, size=_SLICE_BYTES
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return one row per linked ``pair`` with its ``a_id``, ``b_id``, number of ``documents`` and ``is_best`` flag.

    A pair is best if no pair with the same A id has a higher document frequency. The result is materialized
    on shared storage.
    """
    pair = col("pair")
    counts_df = (
        aligned_df.select(explode("links.pair").alias("pair"))
        .groupBy("pair")
        .agg(count("*").alias("documents"))
    )
    id_columns = {
        "a_id": shiftright(pair, _ID_BITS).cast("int"),
        "b_id": pair.bitwiseAND(_ID_MASK).cast("int"),
    }
    counts_df = materialize_scratch_table(counts_df.withColumns(id_columns))
    # Safe to broadcast: there is at most one row per vocabulary id.
    max_counts_df = broadcast(
        counts_df.groupBy("a_id").agg(F.max("documents").alias("highest"))
    )
    is_best = (col("documents") == col("highest")).alias("is_best")
    return materialize_scratch_table(
        counts_df.join(max_counts_df, "a_id").select(
            "pair", "a_id", "b_id", "documents", is_best
        )
    )


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Replace the ``links`` of materialized alignments with scores of how typical they are given ``counts_df``.

    ``n_links`` counts all links, ``n_best`` counts those of a best pair, and ``count_sum`` sums their pairs' document
    frequencies; a pair missing from ``counts_df`` contributes zero. The ``max_broadcast_pairs`` most frequent pairs,
    which include all hot keys, use a broadcast join. Only the links of rarer pairs are shuffled.
    """
    links_df = aligned_df.select("doc_id", inline("links"))
    counts_df = counts_df.select("pair", "documents", "is_best")
    if counts_df.count() <= max_broadcast_pairs:
        joined_df = links_df.join(broadcast(counts_df), "pair", "left")
    else:
        frequent_pairs_df = broadcast(
            materialize_scratch_table(
                counts_df.orderBy(desc("documents"), "pair").limit(max_broadcast_pairs)
            )
        )
        rare_links_df = links_df.join(frequent_pairs_df, "pair", "left_anti").join(
            counts_df, "pair", "left"
        )
        joined_df = links_df.join(frequent_pairs_df, "pair").unionByName(rare_links_df)
    times = col("times")
    sum_exprs: dict[str, Column] = {
        "n_links": times,
        "n_best": when(col("is_best"), times),
        "count_sum": times * col("documents"),
    }
    scores_df = joined_df.groupBy("doc_id").agg(
        *[F.sum(expr).alias(name) for name, expr in sum_exprs.items()]
    )
    return (
        aligned_df.drop("links", *sum_exprs)
        .join(scores_df, "doc_id", "left")
        .fillna(0, list(sum_exprs))
    )


class _TokenBatch(NamedTuple):
    """One tokenizer's output for a batch of texts. Byte offsets are cumulative across texts."""

    ids: np.ndarray
    offsets: np.ndarray
    """Text ``i`` spans tokens ``offsets[i]:offsets[i + 1]``."""
    edges: np.ndarray
    """Token ``i`` spans bytes ``edges[i]:edges[i + 1]``."""

    def starts(self) -> pd.DataFrame:
        return pd.DataFrame(
            {
                "document": offsets_to_run_indices(self.offsets),
                "start": self.edges[:-1],
            },
            copy=False,
        )


def _tokenize(texts: pa.Array, *tokenizers: SharedTokenizer) -> list[_TokenBatch]:
    """Encode the space-prefixed texts with each tokenizer. Texts that are empty or do not round-trip get no tokens."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    prefixed_texts = pc.binary_join_element_wise(space, texts, empty)
    is_valid, token_batches = pc.binary_length(texts).to_numpy() > 0, []
    for tokenizer in tokenizers:
        ids, offsets = tokenizer.encoder().encode(prefixed_texts)
        decoded, byte_offsets = to_byte_buffer(tokenizer.spellings().take(ids))
        round_trips = pc.equal(
            runs_to_binary_array(decoded, byte_offsets[offsets]),
            prefixed_texts.cast(pa.large_binary()),
        )
        is_valid &= round_trips.to_numpy(zero_copy_only=False)
        token_batches.append(_TokenBatch(ids, offsets, byte_offsets))
    return (
        token_batches
        if is_valid.all()
        else [_filter_documents(tokens, is_valid) for tokens in token_batches]
    )


def _filter_documents(tokens: _TokenBatch, doc_mask: np.ndarray) -> _TokenBatch:
    counts = np.diff(tokens.offsets)
    token_mask = np.repeat(doc_mask, counts)
    return _TokenBatch(
        tokens.ids[token_mask],
        lengths_to_offsets(counts * doc_mask),
        lengths_to_offsets(np.diff(tokens.edges)[token_mask]),
    )


def _find_covering_tokens(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """For each start in ``left``, return the same document's last token in ``right`` that starts at or before it."""
    return pd.merge_asof(
        left, right.reset_index(names="token"), on="start", by="document"
    )["token"].to_numpy()


def _to_struct_list_array(offsets: np.ndarray, **fields: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


class _Alignment:
    """Token overlaps and groups for a slice of documents. Each public method computes the output column of the same name."""

    def __init__(self, a: _TokenBatch, b: _TokenBatch):
        self._a, self._b = a, b
        a_starts, b_starts = a.starts(), b.starts()
        a_to_b = _find_covering_tokens(a_starts, b_starts)
        b_to_a = _find_covering_tokens(b_starts, a_starts)
        # One or both positions increase between consecutive overlaps, so their sum orders the union without a sort.
        a_by_sum = np.full(len(a.ids) + len(b.ids), -1)
        a_by_sum[np.arange(len(a.ids)) + a_to_b] = np.arange(len(a.ids))
        a_by_sum[b_to_a + np.arange(len(b.ids))] = b_to_a
        position_sums = np.flatnonzero(a_by_sum >= 0)
        self._overlap_a = a_by_sum[position_sums]
        self._overlap_b = position_sums - self._overlap_a
        group_end_idx = np.flatnonzero(
            a.edges[1:][self._overlap_a] == b.edges[1:][self._overlap_b]
        )
        # Group ``i`` spans tokens ``cuts[i]:cuts[i + 1]`` on each side.
        self._a_cuts = np.append(0, self._overlap_a[group_end_idx] + 1)
        self._b_cuts = np.append(0, self._overlap_b[group_end_idx] + 1)
        self._group_offsets = np.searchsorted(self._a_cuts, a.offsets)

    def n_a(self) -> np.ndarray:
        return np.diff(self._a.offsets)

    def n_b(self) -> np.ndarray:
        return np.diff(self._b.offsets)

    def n_groups(self) -> np.ndarray:
        return np.diff(self._group_offsets)

    def a_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._a.offsets, self._a.ids)

    def b_ids(self) -> pa.Array:
        return pa.ListArray.from_arrays(self._b.offsets, self._b.ids)

    def overlaps(self) -> pa.Array:
        offsets = np.searchsorted(self._overlap_a, self._a.offsets)
        doc_idx = offsets_to_run_indices(offsets)
        return _to_struct_list_array(
            offsets,
            a=self._overlap_a - self._a.offsets[doc_idx],
            b=self._overlap_b - self._b.offsets[doc_idx],
        )

    def groups(self) -> pa.Array:
        doc_idx = offsets_to_run_indices(self._group_offsets)
        a_ends = self._a_cuts[1:]
        return _to_struct_list_array(
            self._group_offsets,
            a_end=a_ends - self._a.offsets[doc_idx],
            b_end=self._b_cuts[1:] - self._b.offsets[doc_idx],
            byte_end=self._a.edges[a_ends] - self._a.edges[self._a.offsets[doc_idx]],
        )

    def notation(self) -> pa.Array:
        a = self._a
        b = self._b
        a_cuts = self._a_cuts
        b_cuts = self._b_cuts
        ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        ids[np.arange(len(a.ids)) + np.repeat(b_cuts[:-1], np.diff(a_cuts))] = a.ids
        ids[np.arange(len(b.ids)) + np.repeat(a_cuts[1:], np.diff(b_cuts))] = b.ids
        id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
        buffer, ends = to_byte_buffer(
            pc.binary_join_element_wise(id_strings, "", ",").take(ids)
        )
        buffer = buffer.copy()
        buffer[ends[a_cuts[1:] + b_cuts[:-1]] - 1] = ord("|")
        buffer[ends[a_cuts[1:] + b_cuts[1:]] - 1] = ord(";")
        return pc.binary_slice(
            runs_to_binary_array(buffer, ends[a.offsets + b.offsets]), 0, -1
        ).view(pa.large_string())

    def links(self) -> pa.Array:
        # Deduplicate ids within each group first, then multiply their counts instead of enumerating every token pair.
        (a_keys, a_counts), (b_keys, b_counts) = (
            np.unique(
                offsets_to_run_indices(cuts) << _ID_BITS | tokens.ids,
                return_counts=True,
            )
            for tokens, cuts in ((self._a, self._a_cuts), (self._b, self._b_cuts))
        )
        group_idx = a_keys >> _ID_BITS
        match_idx, match_offsets = take_runs(
            lengths_to_offsets(np.bincount(b_keys >> _ID_BITS)), group_idx
        )
        match_counts = np.diff(match_offsets)
        doc_a_keys = (
            offsets_to_run_indices(self._group_offsets)[group_idx] << _ID_BITS
            | a_keys & _ID_MASK
        )
        link_keys = (
            np.repeat(doc_a_keys << _ID_BITS, match_counts)
            | b_keys[match_idx] & _ID_MASK
        )
        unique_keys, link_counts = np.unique(link_keys, return_counts=True)
        occurrences = np.repeat(a_counts, match_counts) * b_counts[match_idx]
        repeated_idx = np.flatnonzero(occurrences > 1)
        np.add.at(
            link_counts,
            np.searchsorted(unique_keys, link_keys[repeated_idx]),
            occurrences[repeated_idx] - 1,
        )
        offsets = np.searchsorted(
            unique_keys, np.arange(len(self._a.offsets)) << 2 * _ID_BITS
        )
        return _to_struct_list_array(
            offsets, pair=unique_keys & (1 << 2 * _ID_BITS) - 1, times=link_counts
        )
