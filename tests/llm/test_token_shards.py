import zlib

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import queries
from formcast.llm.grammar import compress
from formcast.llm.token_shards import (
    grammar_from_shard,
    read_token_shards,
    write_token_shards,
)
from formcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    make_edge_case_df,
)
from tests.llm.plain_tokens import WORD_LEVEL, token_ids_to_bytes, reference_token_ids

RUNS_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 4), min_size=1, max_size=5), st.integers(1, 200)),
    min_size=1,
)


@settings(max_examples=200, deadline=None, database=None)
@given(RUNS_STRATEGY, st.data())
def test_any_span_decodes_to_original_ids(runs, data):
    ids = np.array(
        [token_id for pattern, repeats in runs for token_id in pattern * repeats]
    )
    grammar = compress(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.extract(0, len(ids)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[start:stop].tolist()


def test_nested_rules_store_expanded_lengths():
    ids = np.tile(np.random.default_rng(0).integers(0, 1000, 100), 300)
    grammar = compress(ids)
    symbol_lengths = np.concatenate(
        [np.ones(len(grammar.terminals)), grammar.rule_lengths]
    )
    assert (symbol_lengths[grammar.rules].sum(axis=1) == grammar.rule_lengths).all()
    assert grammar.rule_lengths.max() >= 100
    assert len(grammar.symbols) + grammar.rules.size < len(ids) / 50


def test_large_alphabet_uses_32_bit_symbols():
    ids = np.concatenate(
        [
            np.random.default_rng(1).permutation(70_000) * 3,
            np.tile([5, 200_000, 7], 500),
        ]
    )
    grammar = compress(ids)
    assert grammar.symbols.itemsize == 4 and len(grammar.rules)
    for start, stop in [(0, len(ids)), (511, 513), (69_990, 70_700)]:
        assert (grammar.extract(start, stop) == ids[start:stop]).all()


def test_widens_symbol_dtype_on_16_bit_overflow():
    rng = np.random.default_rng(2)
    ids = np.tile(np.concatenate([rng.permutation(30_000) for _ in range(2)]), 6)
    grammar = compress(ids)
    assert (
        len(grammar.terminals) + len(grammar.rules) > 80_000
        and len(grammar.symbols) < 1000
    )
    deserialized = grammar_from_shard(
        {name: values.tobytes() for name, values in grammar._asdict().items()}
    )
    assert (deserialized.extract(0, len(ids)) == ids).all()


def test_edge_cases_round_trip_in_order_and_support_range_reads(spark, tmp_path):
    path = str(tmp_path / "shards")
    write_token_shards(
        make_edge_case_df(spark),
        path,
        resolve_tokenizer_path(WORD_LEVEL),
        end_id=2,
        shard_tokens=100,
    )
    expected = {
        doc_id: reference_token_ids(WORD_LEVEL, EDGE_CASE_TEXTS[doc_id], 2)
        for doc_id in sorted(EDGE_CASE_TEXTS)
    }
    token_stream = [token_id for ids in expected.values() for token_id in ids]

    shards = pq.read_table(path).to_pylist()
    assert len(shards) > 3
    assert [
        token_id
        for shard in shards
        for token_id in grammar_from_shard(shard).extract(0, shard["n_tokens"])
    ] == token_stream
    rows = read_token_shards(spark, path).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in rows] == [
        (doc_id, token_ids_to_bytes(ids)) for doc_id, ids in expected.items()
    ]

    span_rows = (
        read_token_shards(spark, path, start=20, stop=5000).orderBy("start").collect()
    )
    assert span_rows[0].start == 20 and b"".join(
        row.token_ids for row in span_rows
    ) == token_ids_to_bytes(token_stream[20:5000])


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_token_shards(
        make_documents_df(spark, []),
        str(tmp_path / "shards"),
        resolve_tokenizer_path(WORD_LEVEL),
        end_id=2,
    )
    assert read_token_shards(spark, str(tmp_path / "shards")).count() == 0


def test_query_matches_reference_encoding(spark, small_dir):
    actual = index_by_doc_id(queries.grammar_compressed_tokens(spark, small_dir))
    start = 0
    for doc in queries.read_corpus_table(spark, small_dir).orderBy("doc_id").collect():
        ids = reference_token_ids(WORD_LEVEL, doc.text, 2)
        assert actual.pop(doc.doc_id) == (
            doc.doc_id,
            start,
            len(ids),
            zlib.crc32(token_ids_to_bytes(ids)),
        )
        start += len(ids)
    assert not actual
