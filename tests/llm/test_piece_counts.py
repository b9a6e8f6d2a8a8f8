from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.pre_tokenizers import BertPreTokenizer

from formcast.llm import queries
from formcast.llm.piece_counts import PieceAutomaton, count_word_pieces, read_vocabulary
from formcast.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_edge_case_df

VOCABULARY_STRATEGY = st.sets(
    st.from_regex("(##)?[abc]{1,4}", fullmatch=True), max_size=40
)


def count_pieces_greedily(word: str, vocabulary: set[str]) -> int | None:
    start = n_pieces = 0
    while start < len(word):
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if "##" * bool(start) + word[start:end] in vocabulary
        ]
        if not match_ends:
            return None
        start, n_pieces = max(match_ends), n_pieces + 1
    return n_pieces


def reference_counts(rows, vocabulary: list[str]) -> Counter:
    piece_to_id = {piece: i for i, piece in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(WordPiece(piece_to_id, max_input_chars_per_word=999))
    tokenizer.pre_tokenizer = BertPreTokenizer()
    encodings = [(doc_id, tokenizer.encode(text or "")) for doc_id, text, *_ in rows]
    return Counter(
        (doc_id, len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for doc_id, encoding in encodings
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    VOCABULARY_STRATEGY,
    st.sets(st.sampled_from(["a", "b", "c", "##a", "##b", "##c"])),
    st.lists(st.text("abc", min_size=1)),
)
def test_counts_match_greedy_longest_match_first(pieces, letters, words):
    automaton = PieceAutomaton(pieces | letters)
    assert [automaton.count(word) for word in words] == [
        count_pieces_greedily(w, pieces | letters) for w in words
    ]


def test_avoids_quadratic_matching_on_pathological_word():
    automaton = PieceAutomaton(["a", "##a", "##" + "a" * 5000 + "b"])
    assert automaton.count("a" * 300_000) == 300_000


def test_counts_edge_cases_per_row(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))
    actual = count_word_pieces(
        make_edge_case_df(spark).filter("doc_id IS DISTINCT FROM 8"), vocabulary
    ).collect()
    assert Counter(map(tuple, actual)) == reference_counts(
        [row for row in EDGE_CASE_ROWS if row[0] != 8], vocabulary
    )
    assert count_word_pieces(
        make_edge_case_df(spark).filter("doc_id = 8"), ["xx", "##xx"]
    ).first() == (8, 1, 15_000, 0)
    assert count_word_pieces(make_documents_df(spark, []), vocabulary).count() == 0


def test_reads_vocabulary_file_with_one_piece_per_line(tmp_path):
    (tmp_path / "pieces.txt").write_text("un\n##able\n")
    assert read_vocabulary(str(tmp_path / "pieces.txt")) == ["un", "##able"]


def test_query_matches_tokenizers_library(spark, small_dir):
    docs = queries.read_corpus_table(spark, small_dir)
    vocabulary = read_vocabulary(resolve_tokenizer_path("piece_bpe_32k.model"))
    actual = queries.word_piece_counts(spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == reference_counts(docs.collect(), vocabulary)
