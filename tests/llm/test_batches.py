import numpy as np
import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from formcast.llm import batches, language, toxicity
from formcast.llm.batches import extract_letter_runs, slice_batches, split_words
from formcast.llm.segments import SimilarityConfig

TEXTS_STRATEGY = st.lists(
    st.text("abB .,1\n\t\x0b\x1c\xa0é漢😀"), min_size=1, max_size=5
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
@example([""])
@example([" ", "12"])
def test_vectorized_ops_match_python_splitting_including_texts_without_words(texts):
    text_array = pa.array(["skipped", *texts]).slice(1)
    words = split_words(text_array)
    expected = [text.encode().split() for text in texts]
    actual = [word.encode() for word in words.spellings.take(words.codes).to_pylist()]
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == expected

    runs, parent_indices = extract_letter_runs(words.spellings)
    expected_runs = [
        regex.findall(r"\p{L}+", word.lower()) for word in words.spellings.to_pylist()
    ]
    assert list(zip(parent_indices, runs.to_pylist())) == [
        (i, run) for i, word_runs in enumerate(expected_runs) for run in word_runs
    ]

    for config in (SimilarityConfig(1), SimilarityConfig(3)):
        shingle_counts = [len(config.shingles(text.encode())) for text in texts]
        assert [
            len(hashes) for hashes in config.hashed_sets(text_array)
        ] == shingle_counts

    batch = pa.record_batch(
        {"text": text_array, "lang": ["xa"] * len(texts), "toxic": [True] * len(texts)}
    )
    assert language._count_words(batch)["count"].sum() == len(
        regex.findall(r"\p{L}+", " ".join(texts))
    )
    gains = {"ab": 1.0, "b": 2.0}
    words_per_doc = [regex.findall(r"\p{L}+", text.lower()) for text in texts]
    common_features = pa.table(
        {"feature": list(gains), "lang": ["xa", "xa"], "gain": list(gains.values())}
    )
    scores = language._Scorer(["xa"], common_features).score_texts(text_array)
    assert [sums[0] for sums in scores["sums"]] == [
        sum(gains.get(word, 0) for word in doc_words) for doc_words in words_per_doc
    ]
    assert scores["other_words"].to_pylist() == [
        [word for word in doc_words if word not in gains] for doc_words in words_per_doc
    ]
    assert not toxicity._count_features(batch)["clean"].any()
    sentence_offsets = toxicity._sentence_offsets(words)
    assert set(words.offsets) <= set(sentence_offsets)
    assert (
        len(
            toxicity._sentence_features(words, sentence_offsets, np.ones(1, np.uint64))[
                0
            ]
        )
        == 0
    )


def test_slices_respect_byte_limit_except_for_single_oversized_row(monkeypatch):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 4)
    batch = pa.record_batch({"text": ["ab", "cd", "e", "too long", None, "f"]})
    assert [
        len(batch_slice) for batch_slice in slice_batches([batch, batch.slice(0, 0)])
    ] == [2, 1, 1, 2]
