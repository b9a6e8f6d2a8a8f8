"""Test that the backtracking BPE encoder matches tiktoken and that decoding round-trips. All texts are synthetic."""

import hashlib
import random
import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from formcast.llm import byte_pairs, queries
from formcast.llm.byte_pairs import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from formcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_doc_id,
    make_documents_df,
    make_edge_case_df,
    random_text,
)

RANKS = read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def make_backtracking_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    encoder = BacktrackingEncoder(ranks, pattern, byte_pairs.newer_characters())
    return lambda text: encoder.encode(pa.array([text]))[0].tolist()


MERGED = make_tiktoken_encoder(RANKS)
BACKTRACKED = make_backtracking_encoder(RANKS)


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("aeinst'dlm AB01.,=-\n\r\t\0\x1c\x85\xa0  ́ÿéßж漢語😀²", max_size=60))
def test_token_ids_match_tiktoken(text):
    assert BACKTRACKED(text) == MERGED(text)


@pytest.mark.parametrize("seed", range(40))
def test_supports_arbitrary_ranks_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abé", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + 2 * rank for rank, token in enumerate([*tokens, "é".encode()])
    }
    tiktoken_encode = make_tiktoken_encoder(ranks, r"\S+")
    backtracking_encode = make_backtracking_encoder(ranks, r"\S+")
    for length in range(1, 60):
        text = "".join(rng.choices("abé", [5, 3, 1], k=length))
        assert backtracking_encode(text) == tiktoken_encode(text)


def test_pretokenization_matches_tiktoken_for_every_character():
    # With these ranks, a character's first byte merges with the preceding byte if and only if both are in the same pre-token.
    pairs = [
        bytes([prev_byte, first_byte])
        for prev_byte in b"a1!"
        for first_byte in range(256)
    ]
    ranks = SINGLE_BYTE_RANKS | {pair: 256 + rank for rank, pair in enumerate(pairs)}
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    text = "".join(f"a{character}1{character}!{character}" for character in characters)
    assert make_backtracking_encoder(ranks)(text) == make_tiktoken_encoder(ranks)(text)


def test_treating_newer_unicode_letters_as_letters_is_opt_in(spark):
    letters = regex.findall(r"\p{L}", byte_pairs.newer_characters())[::500]
    docs = spark.createDataFrame(
        [(1, "".join(f"{letter}'s" for letter in letters))], "doc_id long, text string"
    )
    assert encode_texts(docs, RANKS).first().token_ids == MERGED(docs.first().text)
    ids_as_letters = [
        token for letter in letters for token in MERGED(letter) + MERGED("'s")
    ]
    assert encode_texts(docs, RANKS, unassigned="").first().token_ids == ids_as_letters


def test_encodes_long_pretoken_in_linear_time():
    class CountingCache(byte_pairs._BoundedCache):
        asked = 0

        def __getitem__(self, pair):
            self.asked += 1
            return super().__getitem__(pair)

    for pretoken in (
        "a" * 40_001,
        "=" * 40_001,
        random_text(6000, 1).replace(" ", ""),
        "漢字語" * 4000,
    ):
        encoder = BacktrackingEncoder(RANKS)
        encoder._compatible = CountingCache(encoder._stays_apart)
        assert encoder.encode(pa.array([pretoken]))[0].tolist() == MERGED(pretoken)
        assert encoder._compatible.asked < 4 * len(pretoken.encode())


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(byte_pairs, "_MOST_REMEMBERED", 5)
    text = random_text(300, 2) * 2
    assert make_backtracking_encoder(RANKS)(text) == MERGED(text)


def test_edge_cases_and_empty_input_round_trip(spark):
    encoded_df = encode_texts(make_edge_case_df(spark), RANKS)
    rows = decode_tokens(
        encoded_df.withColumn("ids", encoded_df.token_ids), RANKS
    ).collect()
    assert [tuple(row) for row in rows] == [
        (doc_id, MERGED(text or ""), (text or "").encode())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), RANKS), RANKS
        ).collect()
        == []
    )


def test_decode_preserves_partial_utf8_and_returns_null_for_unknown_ids(spark):
    id_lists = [[RANKS[b"\xc3"]], [], None, [1, None], [-1], [len(RANKS)], [2**31 - 1]]
    df = spark.createDataFrame(
        [(ids, "old") for ids in id_lists], "token_ids array<int>, decoded string"
    )
    assert [row.asDict() for row in decode_tokens(df, RANKS).collect()] == [
        {"decoded": decoded} for decoded in (b"\xc3", b"", None, None, None, None, None)
    ]


def test_rejects_invalid_ranks_and_patterns(spark, tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 single bytes"):
        read_ranks(str(tmp_path / "few.tiktoken"))
    with pytest.raises(ValueError, match="capture"):
        encode_texts(make_documents_df(spark, []), RANKS, r"(\w)+")


def test_query_matches_tiktoken_without_shuffle(spark, sample_dir):
    result_df = queries.byte_pair_round_trip(spark, sample_dir)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    actual = index_by_doc_id(result_df)
    docs = queries.read_corpus_table(spark, sample_dir).collect()
    assert len(actual) == len(docs)
    for doc in docs:
        ids = MERGED(doc.text)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        ]
        assert tuple(actual[doc.doc_id]) == (doc.doc_id, len(ids), *digests)
