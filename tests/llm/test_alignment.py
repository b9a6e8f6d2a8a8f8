"""Test token alignment against a brute-force comparison of byte ranges. All texts are synthetic."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from formcast.llm import queries
from formcast.llm.alignment import align_tokens, count_links, score_links
from formcast.llm.spelled_tokens import load_tokenizer
from formcast.llm.tokenizing import resolve_tokenizer_path
from formcast.session import materialize_scratch_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    make_documents_df,
    make_edge_case_df,
)

A_FILE = resolve_tokenizer_path("byte_bpe_50k.json")
B_FILE = resolve_tokenizer_path("piece_bpe_32k.model")
A = Tokenizer.from_file(A_FILE)
B = SentencePieceProcessor(model_file=B_FILE)
A.encode_special_tokens = True

TEXT_FRAGMENTS = [
    *"ae. ,'\n\t\r0\0\xa0é漢😀",
    "  ",
    "the",
    " tion",
    "'ll",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
]
TEXT_FRAGMENTS.append("<|endoftext|>")
SHORT_TEXTS = dict(
    enumerate(
        [
            "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 30))
            for n in range(400)
        ]
        + ["a▁b"]
    )
)


@pytest.fixture(scope="module")
def tokenizers(spark):
    return load_tokenizer(spark, A_FILE), load_tokenizer(spark, B_FILE)


@cache
def plain_tokens(text: str) -> tuple[list[int], list[int], list[int], list[int]]:
    """Encode the full text with each tokenizer library and return (a_ids, b_ids, a_offsets, b_offsets), with offsets in bytes."""
    if not text or "▁" in text:
        return [], [], [0], [0]
    a_encoding = A.encode(f" {text}", add_special_tokens=False)
    b_ids = B.encode(text)
    b_lengths = [
        1 if B.is_byte(id_) else len(B.id_to_piece(id_).replace("▁", " ").encode())
        for id_ in b_ids
    ]
    return (
        a_encoding.ids,
        b_ids,
        list(accumulate(map(len, a_encoding.tokens), initial=0)),
        list(accumulate(b_lengths, initial=0)),
    )


def reference_boundaries(text: str) -> list[tuple[int, int, int]]:
    *_, a_offsets, b_offsets = plain_tokens(text)
    b_index_by_offset = {offset: index for index, offset in enumerate(b_offsets)}
    return [
        (index, b_index_by_offset[offset], offset)
        for index, offset in enumerate(a_offsets)
        if offset in b_index_by_offset
    ]


def reference_groups(text: str) -> list[tuple[list[int], list[int]]]:
    a_ids, b_ids, *_ = plain_tokens(text)
    return [
        (a_ids[start[0] : end[0]], b_ids[start[1] : end[1]])
        for start, end in pairwise(reference_boundaries(text))
    ]


def reference_notation(text: str) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group)
        for group in reference_groups(text)
    )


def reference_links(text: str) -> Counter:
    links = Counter()
    for a_ids, b_ids in reference_groups(text):
        for (a_id, a_count), (b_id, b_count) in product(
            Counter(a_ids).items(), Counter(b_ids).items()
        ):
            links[a_id, b_id] += a_count * b_count
    return links


def reference_scores(corpus: dict[int, str]) -> tuple[dict, dict]:
    """Return (document frequency, is_best) per token pair and (links, best links, summed frequency) per document."""
    links_by_doc = {doc_id: reference_links(text) for doc_id, text in corpus.items()}
    doc_counts = Counter(pair for links in links_by_doc.values() for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    pair_stats = {
        pair: (count, count == max_counts[pair[0]])
        for pair, count in doc_counts.items()
    }
    return pair_stats, {
        doc_id: (
            links.total(),
            *(
                sum(
                    n_links * pair_stats[pair][field] for pair, n_links in links.items()
                )
                for field in (1, 0)
            ),
        )
        for doc_id, links in links_by_doc.items()
    }


def test_overlaps_and_groups_match_brute_force(spark, tokenizers):
    actual = index_by_doc_id(
        align_tokens(make_documents_df(spark, list(SHORT_TEXTS.items())), *tokenizers)
    )
    for doc_id, text in SHORT_TEXTS.items():
        row, (a_ids, b_ids, a_offsets, b_offsets) = actual[doc_id], plain_tokens(text)
        assert (row.a_ids, row.b_ids, row.n_a, row.n_b) == (
            a_ids,
            b_ids,
            len(a_ids),
            len(b_ids),
        )
        assert list(map(tuple, row.overlaps)) == [
            (a, b)
            for a, b in product(range(len(a_ids)), range(len(b_ids)))
            if a_offsets[a] < b_offsets[b + 1] and b_offsets[b] < a_offsets[a + 1]
        ]
        assert list(map(tuple, row.groups)) == reference_boundaries(text)[
            1:
        ] and row.n_groups == len(row.groups)
        assert row.notation == reference_notation(text)


@pytest.mark.parametrize("broadcast_pairs", [0, 20, 1_000_000])
def test_counts_and_scores_are_independent_of_broadcast_limit(
    spark, tokenizers, broadcast_pairs
):
    docs = make_documents_df(spark, list(SHORT_TEXTS.items())).repartition(3)
    aligned_df = materialize_scratch_table(align_tokens(docs, *tokenizers, ["links"]))
    counts_df, (expected_pairs, expected_scores) = count_links(
        aligned_df
    ), reference_scores(SHORT_TEXTS)
    assert {
        (row.a_id, row.b_id): (row.documents, row.is_best)
        for row in counts_df.collect()
    } == expected_pairs
    assert {
        row[0]: row[1:]
        for row in score_links(aligned_df, counts_df, broadcast_pairs).collect()
    } == expected_scores


def test_handles_edge_cases_and_empty_input(spark, tokenizers):
    aligned_df = materialize_scratch_table(
        align_tokens(make_edge_case_df(spark), *tokenizers, ["notation", "links"])
    )
    actual, (_, expected_scores) = index_by_doc_id(
        score_links(aligned_df, count_links(aligned_df))
    ), reference_scores(EDGE_CASE_TEXTS)
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: (reference_notation(text), *expected_scores[doc_id])
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    empty_df = materialize_scratch_table(
        align_tokens(make_documents_df(spark, []), *tokenizers)
    )
    assert score_links(empty_df, count_links(empty_df)).collect() == []


def test_handles_batch_with_no_tokens(spark, tokenizers):
    rows = align_tokens(
        make_documents_df(spark, [(1, None), (2, ""), (3, "▁")]), *tokenizers
    ).collect()
    assert [row[1:] for row in rows] == [(0, 0, 0, [], [], [], [], "", [])] * 3


def test_aggregates_links_of_large_group_into_few_entries(spark, tokenizers):
    repetitive_texts = [
        prefix + char * 50_000 for prefix in ("", "a", "ab ") for char in "x=-.*_"
    ]
    worst_case_text = max(
        repetitive_texts, key=lambda text: reference_links(text).total()
    )
    (row,) = align_tokens(
        make_documents_df(spark, [(1, worst_case_text)]), *tokenizers, ["links"]
    ).collect()
    assert (
        sum(link.times for link in row.links)
        == reference_links(worst_case_text).total()
        > 1_000_000
        and len(row.links) < 30
    )


def test_query_matches_brute_force(spark, small_dir):
    corpus = {
        doc.doc_id: doc.text or ""
        for doc in queries.read_corpus_table(spark, small_dir).collect()
    }
    actual, (_, expected_scores) = index_by_doc_id(
        queries.cross_tokenizer_alignment(spark, small_dir)
    ), reference_scores(corpus)
    assert actual.keys() == corpus.keys()
    for doc_id, text in corpus.items():
        (a_ids, b_ids, *_), notation = plain_tokens(text), reference_notation(text)
        digest = notation and hashlib.sha256(notation.encode()).hexdigest()
        assert actual[doc_id][1:] == (
            len(a_ids),
            len(b_ids),
            len(reference_groups(text)),
            *expected_scores[doc_id],
            digest,
        )
