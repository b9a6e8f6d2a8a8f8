"""Build a trie of conversation prefixes to measure the savings from prefix caching or tree-structured batching.

Each turn is hashed to a short id, and each conversation is split into fixed-width *blocks* of turns, with one row
per block and one id column per position. ``ROLLUP`` over those columns aggregates all prefixes at once, and
``grouping_id`` gives the prefix length. Each later block is keyed by the node where the previous block ends. Node
ids are 128-bit prefix hashes, so that key can be precomputed and one aggregation covers conversations of any length.

Texts are hashed at scan time and never shuffled. To handle skew, frequent prefixes are partially aggregated before
the shuffle, the parent join is salted for high-fanout nodes, and very long conversations are processed in buckets.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_count,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    lpad,
    md5,
    octet_length,
    posexplode,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from formcast.llm.joins import salted_join
from formcast.session import materialize_scratch_table

NODE_COLUMNS = (
    "node_id parent_id conv_id depth parent_conv_id n_convs n_ends n_children n_leaves tokens saved_tokens"
).split()

_HASH_HALVES = ("high", "low")

# Log2 of the bucket size: the most consecutive turns, blocks or conversation ids per window partition or list.
_STRETCH_BITS = 10
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """The trie's nodes, and a ``conv_id, node_id`` mapping from each conversation to its terminal node."""

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_width: int = 8,
) -> PrefixTrie:
    """Build a trie with one node per distinct conversation prefix from ``conv_id, turn, role, text`` rows.

    For each node, ``n_convs`` counts the conversations with that prefix, ``conv_id`` is their minimum id, and
    ``n_ends`` counts those that end there. The node's last turn is turn number ``depth`` of conversation ``conv_id``,
    and ``tokens`` is that turn's size, by default the UTF-8 byte length of its text. Over the node's subtree,
    including itself, ``n_leaves`` counts the leaves and ``saved_tokens`` sums ``(n_convs - 1) * tokens``. The root
    has depth 0, no tokens and a null parent. If ``conversations`` is given, exactly its ``conv_id`` values are
    included, and a conversation with no turns ends at the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by content hash. Duplicate rows count as separate
    turns. A null role or text is treated as empty, and texts are never truncated. Rows with a null ``conv_id`` are
    dropped and other columns are ignored. With no conversations the trie is empty and has no root.
    """
    blocks = materialize_scratch_table(
        _build_blocks(_compute_turn_ids(turns, conversations, tokens), block_width)
    )
    turn_ids = col("turn_ids")
    level = col("level")
    sizes = array(lit(0), *[F.max(get("sizes", i)) for i in range(block_width)])
    ends = array(
        *[
            count_if(col("is_last") & (F.size("sizes") == length))
            for length in range(block_width + 1)
        ]
    )
    prefixes = _aggregate_by_node(
        blocks,
        block_width,
        conv_id=F.min("conv_id"),
        n_convs=count("*"),
        sizes=sizes,
        ends=ends,
    )
    nodes = materialize_scratch_table(
        prefixes.select(
            "node_id",
            when(level > 0, _node_id(F.slice(turn_ids, 1, level - 1))).alias(
                "parent_id"
            ),
            "conv_id",
            (col("block") * block_width + level).alias("depth"),
            "n_convs",
            get("ends", level).alias("n_ends"),
            get("sizes", level).alias("tokens"),
        )
    )
    endings = blocks.filter("is_last").select(
        "conv_id", _node_id(turn_ids).alias("node_id")
    )
    enriched_nodes = _with_parent_and_child_count(
        _with_subtree_totals(nodes, blocks, block_width), nodes
    )
    return PrefixTrie(enriched_nodes.select(*NODE_COLUMNS), endings)


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the SHA-256 of the sorted, comma-joined conversation ids ending at each.

    The digest identifies a group of exact duplicates. SHA-256 cannot be partially aggregated, so the ids are
    serialized in bounded buckets and streamed through the hash in order. A group's full id list is never in memory.
    """
    joined_ids = array_join(
        sort_array(collect_list("conv_id")).cast("array<string>"), ","
    )
    bucket = shiftright("conv_id", _STRETCH_BITS).alias("run")
    buckets = trie.endings.groupBy("node_id", bucket).agg(joined_ids.alias("ids"))
    sorted_buckets = (
        buckets.repartition("node_id")
        .sortWithinPartitions("node_id", "run")
        .drop("run")
    )
    digests = sorted_buckets.mapInArrow(
        _hash_sorted_groups, "node_id string, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node_id", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def number_turns(turns: DataFrame, tiebreakers: Sequence[str]) -> DataFrame:
    """Add a zero-based ``position`` per conversation, ordered by ``turn`` (nulls first), then ``tiebreakers``."""
    return _with_preceding_aggregate(
        turns, ["turn", *tiebreakers], F.sum, add, position=lit(1)
    )


def _compute_turn_ids(
    turns: DataFrame, conversations: DataFrame | None, tokens: Column | None
) -> DataFrame:
    """Return ``conv_id, position, turn_id, size`` per turn, plus a null-``turn_id`` row per requested conversation."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    conv_id = col("conv_id").cast("long").alias("conv_id")
    content = concat(octet_length(role).cast("string"), lit(":"), role, text)
    size = coalesce(
        (octet_length(text) if tokens is None else tokens).cast("long"), lit(0)
    )
    hashed = turns.select(conv_id, col("turn").cast("long"), unhex(md5(content)), size)
    hashed = hashed.toDF("conv_id", "turn", "turn_id", "size").filter(
        "conv_id IS NOT NULL"
    )
    if conversations is None:
        return number_turns(materialize_scratch_table(hashed), ["turn_id"])
    requested = (
        conversations.select(conv_id, lit(0).alias("position")).dropna().distinct()
    )
    numbered = number_turns(materialize_scratch_table(hashed), ["turn_id"]).join(
        requested.select("conv_id"), "conv_id"
    )
    return numbered.unionByName(requested, allowMissingColumns=True)


def _build_blocks(numbered_turns: DataFrame, width: int) -> DataFrame:
    """Return one row per conversation and block, with ``turn_ids``, ``sizes`` and the preceding node's hash halves.

    The first turn of each block is also emitted to the previous block, to mark that block as not the last.
    """
    position = col("position")
    block = expr(f"position DIV {width}")
    block_ids = when(
        (position > 0) & (position % width == 0), array(block, block - 1)
    ).otherwise(array(block))
    block_turn = when(
        (col("ahead") == 0) & isnotnull("turn_id"),
        struct("position", "turn_id", "size"),
    )
    blocks = (
        numbered_turns.select("*", posexplode(block_ids).alias("ahead", "block"))
        .groupBy("conv_id", "block")
        .agg(
            sort_array(collect_list(block_turn)).alias("turns"),
            (F.max("ahead") == 0).alias("is_last"),
        )
        .selectExpr(
            "conv_id",
            "block",
            "is_last",
            "turns.turn_id AS turn_ids",
            "turns.size AS sizes",
        )
    )
    masks = {half: _prefix_xor_mask(half, col("turn_ids")) for half in _HASH_HALVES}
    return _with_preceding_aggregate(
        materialize_scratch_table(blocks),
        ["block"],
        bit_xor,
        lambda x, y: x.bitwiseXOR(y),
        **masks,
    )


def _prefix_xor_mask(half: str, turn_ids: Column) -> Column:
    """Return the XOR mask that a block prefix applies to one half of the preceding node's id."""
    return when(F.size(turn_ids) > 0, xxhash64(lit(half), "block", turn_ids)).otherwise(
        0
    )


def _node_id(turn_ids: Column) -> Column:
    return concat(
        *[
            lpad(F.hex(col(half).bitwiseXOR(_prefix_xor_mask(half, turn_ids))), 16, "0")
            for half in _HASH_HALVES
        ]
    )


def _aggregate_by_node(
    blocks: DataFrame, width: int, **aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` over each node's conversations, with ``node_id, block, level, turn_ids``."""
    prior_node_cols = ["block", *_HASH_HALVES]
    turn_cols = [f"turn_{i}" for i in range(width)]
    level = width - bit_count(grouping_id())
    prefixes = (
        blocks.withColumns(
            {name: get("turn_ids", i) for i, name in enumerate(turn_cols)}
        )
        .withColumn("prior_node", struct(*prior_node_cols))
        .rollup("prior_node", *turn_cols)
        .agg(
            level.alias("level"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
        .select(
            "prior_node.*",
            "level",
            array_compact(array(*turn_cols)).alias("turn_ids"),
            *aggregates,
        )
    )
    # Drop null-padded prefixes, and empty prefixes of later blocks, which duplicate a node of the previous block.
    is_node = (F.size("turn_ids") == col("level")) & (
        (col("level") > 0) | (col("block") == 0)
    )
    return prefixes.filter(is_node).withColumn("node_id", _node_id(col("turn_ids")))


def _with_subtree_totals(nodes: DataFrame, blocks: DataFrame, width: int) -> DataFrame:
    """Add ``n_leaves`` and ``saved_tokens`` without traversing the tree.

    Each node is attributed to its minimum ``conv_id``. A second rollup sums these totals over a node's conversations,
    which covers exactly its subtree plus the ancestors with the same ``conv_id``. Those ancestors are then subtracted.
    """
    saved_tokens = (col("n_convs") - 1) * col("tokens")
    is_leaf = col("n_ends") == col("n_convs")
    conv_totals = nodes.groupBy("conv_id").agg(
        F.sum(saved_tokens).alias("saved"), count_if(is_leaf).alias("leaves")
    )
    node_totals = _aggregate_by_node(
        blocks.join(conv_totals, "conv_id"),
        width,
        credited=F.sum("saved"),
        n_leaves=F.sum("leaves"),
    )
    return (
        _with_preceding_aggregate(nodes, ["depth"], F.sum, add, above=saved_tokens)
        .join(node_totals.select("node_id", "credited", "n_leaves"), "node_id")
        .withColumn("saved_tokens", col("credited") - col("above"))
    )


def _with_parent_and_child_count(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``n_children`` and ``parent_conv_id``."""
    child_counts = materialize_scratch_table(nodes.groupBy("parent_id").count())
    df = df.join(child_counts.toDF("node_id", "n_children"), "node_id", "left").fillna(
        {"n_children": 0}
    )
    parents = nodes.selectExpr("node_id AS parent_id", "conv_id AS parent_conv_id")
    return salted_join(
        df, parents, ["parent_id"], "node_id", "left", key_counts=child_counts
    )


def _with_preceding_aggregate(
    df: DataFrame,
    order: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    **values: Column,
) -> DataFrame:
    """Add an exclusive running ``aggregate`` of each of ``values`` per conversation, by ``order``, starting at 0.

    Windows are partitioned into buckets of the first ``order`` column, and only one total per bucket carries forward.
    """

    def aggregate_preceding(value: Column, window: Window) -> Column:
        return aggregate(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucket_keys = ["conv_id", "stretch"]
    df = df.withColumn(
        "stretch", coalesce(shiftright(order[0], _STRETCH_BITS), lit(-(1 << 63)))
    )
    totals = df.groupBy(*bucket_keys).agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    conv_window = Window.partitionBy("conv_id").orderBy("stretch")
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order)
    offsets = totals.select(
        *bucket_keys,
        *[aggregate_preceding(col(name), conv_window).alias(name) for name in values],
    ).dropna()
    running_totals = {
        name: combine(
            coalesce(name, lit(0)),
            coalesce(aggregate_preceding(value, bucket_window), lit(0)),
        )
        for name, value in values.items()
    }
    return (
        df.join(offsets, bucket_keys, "left")
        .withColumns(running_totals)
        .drop("stretch")
    )


def _hash_sorted_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[str, str]]:
        buckets = (
            row
            for batch in batches
            for row in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
        )
        for node_id, node_buckets in groupby(buckets, itemgetter(0)):
            digest = hashlib.sha256(next(node_buckets)[1].encode())
            for _, ids in node_buckets:
                digest.update(f",{ids}".encode())
            yield node_id, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)],
            names=["node_id", "ends_sha256"],
        )
