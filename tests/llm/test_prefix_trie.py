"""Test the prefix trie against a reference built by enumerating every prefix. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from formcast.llm import prefix_trie
from formcast.llm.prefix_trie import build_prefix_trie, with_ending_digests

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
COMPARED_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURN_SCHEMA.names, row)) for row in rows], TURN_SCHEMA
        )
    )


def to_shuffled_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    rows = [
        (conv_id, 3 * i - 7, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return random.Random(0).sample(rows, len(rows))


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, children = ids_by_prefix[prefix], children_by_prefix[prefix]
        n_leaves = sum(child_leaves for child_leaves, _ in children) or 1
        saved_tokens = sum(child_saved for _, child_saved in children) + (
            len(conv_ids) - 1
        ) * (len(prefix[-1][1].encode()) if prefix else 0)
        ending_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        nodes.append(
            (
                conv_ids[0],
                len(prefix),
                parent_conv_id,
                len(conv_ids),
                len(children),
                n_leaves,
                saved_tokens,
                digest,
            )
        )
        children_by_prefix[prefix[:-1]].append((n_leaves, saved_tokens))
    return sorted(nodes)


def collect_trie_nodes(trie) -> list[tuple]:
    return sorted(
        map(tuple, with_ending_digests(trie).select(*COMPARED_COLUMNS).collect())
    )


def make_branching_conversations(count: int, seed: int) -> dict[int, list[tuple]]:
    """Generate conversations that each extend a prefix of an earlier one, using a small vocabulary so that turns recur."""
    rng, conversations = random.Random(seed), [[]]
    for _ in range(count):
        prefix = rng.choice(conversations)[: rng.choice([0, 2, 3, 7, 8, 9, 16, 99])]
        n_new_turns = rng.choice([0, 0, 1, 2, 8, 13])
        conversations.append(
            prefix
            + [
                (rng.choice(["user", "bot"]), rng.choice(["", "yes", "né"]))
                for _ in range(n_new_turns)
            ]
        )
    return dict(zip(rng.sample(range(-300, 3000), len(conversations)), conversations))


@pytest.mark.parametrize("block_width", [1, 3, 8])
def test_nodes_match_brute_force_for_any_block_width_and_stretch_bits(
    spark, monkeypatch, block_width
):
    monkeypatch.setattr(prefix_trie, "_STRETCH_BITS", block_width)
    conversations = make_branching_conversations(150, seed=block_width)
    conv_ids_df = make_turns_df(spark, [(conv_id,) for conv_id in conversations])
    turns_df = make_turns_df(
        spark, [*to_shuffled_turn_rows(conversations), (9999, 0, "user", "not listed")]
    )
    trie = build_prefix_trie(turns_df, conv_ids_df, block_width=block_width)
    assert collect_trie_nodes(trie) == reference_trie(conversations)
    end_depths = (
        trie.endings.join(trie.nodes.select("node_id", "depth"), "node_id")
        .select("conv_id", "depth")
        .collect()
    )
    assert dict(end_depths) == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }


def test_handles_skewed_prefix_duplicates_and_long_conversations(spark):
    system_prompt = [("system", "Be brief.")]
    long_conv = [("user", str(n % 5)) for n in range(1500)]
    conversations = {
        n: system_prompt + [("user", "hi" if n % 3 else str(n))] for n in range(6000)
    }
    conversations |= {
        -1: long_conv,
        -2: long_conv[:1201] + system_prompt,
        7000: system_prompt + long_conv[1:],
    }
    assert collect_trie_nodes(
        build_prefix_trie(make_turns_df(spark, to_shuffled_turn_rows(conversations)))
    ) == reference_trie(conversations)


def test_handles_edge_cases_and_empty_input(spark):
    long_text = "long " * 200_000
    int64_min = -(2**63)
    int64_max = 2**63 - 1
    rows = [
        *[
            (1, int64_max, "user", long_text),
            (1, int64_min, "a", "bc"),
            (1, None, None, None),
        ],
        *[(2, 0, "", ""), (2, 1, "a", "bc"), (2, 2, "user", long_text + "!")],
        *[
            (int64_max, 0, "", None),
            (int64_max, 1, "ab", "c"),
            (int64_max, 1, "ab", "c"),
        ],
        *[(int64_min, None, None, ""), (None, 0, "user", "lost")],
    ]
    internal_columns = "position stretch block size sizes turn_id turn_ids level high node_id depth tokens ahead".split()
    turns_df = make_turns_df(spark, rows).withColumns(
        dict.fromkeys(internal_columns, lit("untouched"))
    )
    assert collect_trie_nodes(build_prefix_trie(turns_df, turns_df)) == reference_trie(
        {
            1: [("", ""), ("a", "bc"), ("user", long_text)],
            2: [("", ""), ("a", "bc"), ("user", long_text + "!")],
            int64_max: [("", ""), ("ab", "c"), ("ab", "c")],
            int64_min: [("", "")],
        }
    )
    assert collect_trie_nodes(build_prefix_trie(make_turns_df(spark, []))) == []


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counts(spark):
    turns_df = make_turns_df(
        spark,
        [
            (1, 0, "user", "a"),
            (1, 0, "user", "b"),
            (2, 5, "user", "b"),
            (2, 5, "user", "a"),
        ],
    )
    nodes = build_prefix_trie(turns_df, tokens=lit(10)).nodes.orderBy("depth").collect()
    assert [(node.n_convs, node.n_ends, node.saved_tokens) for node in nodes] == [
        (2, 0, 20),
        (2, 0, 20),
        (2, 2, 10),
    ]
    assert [node.parent_id for node in nodes] == [
        None,
        nodes[0].node_id,
        nodes[1].node_id,
    ]
