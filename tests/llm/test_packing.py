import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from formcast.llm import queries
from formcast.llm.packing import (
    assemble_sequences,
    compute_hilbert_keys,
    pack_along_curve,
)
from formcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_df,
    random_words,
)
from tests.llm.plain_tokens import BYTE_LEVEL, token_ids_to_bytes, reference_token_ids


def pack_documents(docs, sequence_length):
    return pack_along_curve(
        docs,
        resolve_tokenizer_path(BYTE_LEVEL),
        end_id=1,
        sequence_length=sequence_length,
    )


def collect_sorted_pieces(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, keys.argsort()])).sum(axis=0) == 1).all()


def test_packs_edge_cases_without_gaps_or_token_loss(spark):
    packed_df = pack_documents(make_edge_case_df(spark), 256)
    documents, position = [], 0
    for piece in collect_sorted_pieces(packed_df):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 256
        ) and piece.offset + piece.length <= 256
        if piece.start == 0:
            documents.append([piece.doc_id, b""])
        assert 4 * piece.start == len(documents[-1][1])
        documents[-1][1] += piece.token_ids
        position += piece.length
    expected = [
        (doc_id, token_ids_to_bytes(reference_token_ids(BYTE_LEVEL, text, 1)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert Counter(map(tuple, documents)) == Counter(expected)

    sequences = (
        assemble_sequences(packed_df, pad_id=9, sequence_length=256)
        .orderBy("sequence_id")
        .collect()
    )
    padding = token_ids_to_bytes([9] * (-position % 256))
    assert (
        b"".join(row.token_ids for row in sequences)
        == b"".join(ids for _, ids in documents) + padding
    )


def test_same_topic_documents_are_adjacent_regardless_of_partitioning(spark):
    topics = [random_words(30, topic) for topic in range(4)]
    docs = make_documents_df(
        spark,
        [
            (n, " ".join(random.Random(n).choices(topics[n % 4], k=200)))
            for n in range(200)
        ],
    )
    pieces = collect_sorted_pieces(pack_documents(docs, 512))
    doc_order = [piece.doc_id for piece in pieces if piece.start == 0]
    assert sum(
        first % 4 == second % 4 for first, second in pairwise(doc_order)
    ) > 0.85 * len(doc_order)
    assert all(
        first.curve_key <= second.curve_key for first, second in pairwise(pieces)
    )
    assert collect_sorted_pieces(pack_documents(docs.repartition(3), 512)) == pieces


def test_empty_input_produces_no_pieces(spark):
    assert pack_documents(make_documents_df(spark, []), 8).count() == 0


def test_query_packs_each_token_exactly_once(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir).collect()
    ids_by_doc = {
        doc.doc_id: reference_token_ids(BYTE_LEVEL, doc.text, 1) for doc in docs
    }
    packed_counts = Counter()
    for piece in collect_sorted_pieces(queries.curve_packed_pieces(spark, small_dir)):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert (piece.sequence_id, piece.offset) == divmod(packed_counts.total(), 2048)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids_to_bytes(token_ids[piece.start : piece.start + piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
