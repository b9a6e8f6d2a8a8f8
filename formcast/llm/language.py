"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in training is scored by its log frequency in each language. An out-of-vocabulary word backs off to
the longest n-gram length with any known n-gram, and is scored by the mean log frequency of those n-grams. A word
or n-gram missing from a language gets a fixed low frequency there. The predicted language is the one with the
highest total score over all words of the text.

The model is a table of every word and n-gram seen in training. Common words are also broadcast, so that only
the remaining words of a text need to be joined to that table.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    rint,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from formcast.llm.batches import (
    hash_strings,
    extract_letter_runs,
    map_slices,
    lengths_to_offsets,
    offsets_to_run_indices,
    cache_per_worker,
    split_words,
    take_runs,
)
from formcast.llm.documents import select_texts
from formcast.llm.joins import salted_join
from formcast.session import materialize_scratch_table

UNDETERMINED = "und"

# Sentinel n-gram length for whole-word features.
_WHOLE_WORD = 0

# Gains are rounded to multiples of this power of two, so that floating-point sums do not depend on row order.
_GAIN_UNIT = 2.0**-26


class LanguageModel(NamedTuple):
    """A fitted language identification model, valid only within the Spark application that fitted it."""

    languages: list[str]
    """Sorted by number of training documents, descending."""
    longest_ngram: int
    features: DataFrame
    """``length, feature, gains``. A gain is the log ratio of the frequency in a ``lang`` to the fallback frequency."""
    common_words: pa.Table
    """``feature, lang, gain`` of the words to broadcast, including all languages of each word."""


def fit_language_model(
    docs: DataFrame,
    longest_ngram: int = 4,
    min_frequency: float = 1e-6,
    max_features: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on the word and n-gram counts of all documents with a ``lang``. No features are pruned.

    Words are lowercased runs of letters, padded with a space on each side for n-grams. Rows are not deduplicated.
    A word is common if it reaches ``min_frequency`` in any language. Up to ``max_features`` common-word entries
    are broadcast, which affects performance only. A feature missing from a language falls back to half of
    ``min_frequency``, or to half an occurrence in the largest language if that is lower, so that an observed
    feature always has a positive gain.
    """
    labelled = select_texts(docs, col("lang").cast("string").alias("lang")).where(
        col("lang").isNotNull()
    )
    partial_counts = map_slices(
        labelled.drop("doc_id"), _count_words, "lang string, feature string, count long"
    )
    word_counts = materialize_scratch_table(
        partial_counts.groupBy("lang", "feature").agg(F.sum("count").alias("count"))
    )

    padded, length = col("padded"), col("length")
    ngram_counts = (
        word_counts.select(
            "lang", "count", concat(lit(" "), "feature", lit(" ")).alias("padded")
        )
        .withColumn(
            "length",
            explode(sequence(lit(1), least(lit(longest_ngram), F.length(padded)))),
        )
        .withColumn("start", explode(sequence(lit(1), F.length(padded) - length + 1)))
        .groupBy("lang", "length", padded.substr(col("start"), length).alias("feature"))
        .agg(F.sum("count").alias("count"))
    )
    counts = word_counts.withColumn("length", lit(_WHOLE_WORD)).unionByName(
        materialize_scratch_table(ngram_counts)
    )
    totals = materialize_scratch_table(
        counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    )
    fallback_frequencies = totals.groupBy("length").agg(
        (least(1 / F.max("total"), lit(min_frequency)) / 2).alias("missing")
    )
    frequency = col("count") / col("total")
    gains = collect_list(_gain_struct(col("lang"), log(frequency / col("missing"))))
    features = materialize_scratch_table(
        counts.join(
            broadcast(totals.join(fallback_frequencies, "length")), ["lang", "length"]
        )
        .groupBy("length", "feature")
        .agg(gains.alias("gains"), F.max(frequency).alias("frequency"))
    )
    languages = [
        row.lang
        for row in labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .collect()
    ]
    return LanguageModel(
        languages,
        longest_ngram,
        features,
        _collect_frequent_words(features, min_frequency, max_features),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text. Return ``doc_id, lang_pred`` and a 0 to 1 confidence ``score``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties, such as for a script unseen in training, resolve to the language with the most training documents.
    Rows are scored independently, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored, and empty input gives empty output. Neither texts nor common words are shuffled.
    """
    languages = model.languages or [UNDETERMINED]
    get_scorer = cache_per_worker(
        docs.sparkSession, _Scorer, languages, model.common_words
    )

    def score_common_words(batch: pa.RecordBatch) -> dict:
        has_letter = pc.match_substring_regex(batch["text"], r"\pL")
        return {
            "doc_id": batch["doc_id"],
            "has_letter": has_letter,
            **get_scorer().score_texts(batch["text"]),
        }

    schema = "doc_id long, has_letter boolean, n_words long, sums array<double>, other_words array<string>"
    common_scores = map_slices(select_texts(docs), score_common_words, schema)
    common_scores = materialize_scratch_table(
        common_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_occurrences = common_scores.select("row", explode("other_words").alias("word"))
    rare_words = materialize_scratch_table(
        rare_occurrences.groupBy("word")
        .count()
        .withColumn("word_id", monotonically_increasing_id())
    )
    rare_scores = _sum_gains(
        salted_join(
            rare_occurrences,
            _compute_word_gains(rare_words, model),
            ["word"],
            "row",
            key_counts=rare_words,
        ),
        "row",
    )

    def compute_logit(lang: Column, common_gain: Column) -> Column:
        rare_gain = coalesce(try_element_at("gains", lang), lit(0.0))
        return (common_gain + rare_gain) / sqrt(greatest("n_words", lit(1)))

    is_classifiable = col("has_letter") & lit(bool(model.languages))
    max_logit = col("best")
    predicted_lang = element_at(
        lit(languages), array_position("evidence", max_logit).cast("int")
    )
    softmax_denominator = aggregate(
        "evidence", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
    )
    return (
        common_scores.join(
            rare_scores.select("row", map_from_entries("gains").alias("gains")),
            "row",
            "left",
        )
        .withColumn("evidence", zip_with(lit(languages), "sums", compute_logit))
        .withColumn("best", array_max("evidence"))
        .select(
            "doc_id",
            when(is_classifiable, predicted_lang)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            when(is_classifiable, 1 / softmax_denominator)
            .otherwise(0.0)
            .alias("score"),
        )
    )


def _gain_struct(lang: Column, value: Column) -> Column:
    return struct(
        lang.alias("lang"), (rint(value / _GAIN_UNIT) * _GAIN_UNIT).alias("gain")
    )


def _collect_frequent_words(
    features: DataFrame, min_frequency: float, max_entries: int
) -> pa.Table:
    """Collect the entries of the most frequent words. A word whose entries do not all fit falls back to the join."""
    entries = (
        features.where(
            (col("length") == _WHOLE_WORD) & (col("frequency") >= min_frequency)
        )
        .select("frequency", "feature", inline("gains"))
        .orderBy(desc("frequency"), "feature")
        .limit(max_entries + 1)
        .drop("frequency")
        .toArrow()
    )
    return (
        entries.filter(pc.field("feature") != entries["feature"][-1])
        if len(entries) > max_entries
        else entries
    )


def _compute_word_gains(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up the ``gains`` of each ``word``, backing off to the mean over its longest known n-grams."""
    padded = concat(lit(" "), "word", lit(" "))
    unmatched_words = words
    gain_dfs = []
    mean_gains = transform(
        "gains", lambda entry: _gain_struct(entry.lang, entry.gain / col("n_rows"))
    )
    for length in (_WHOLE_WORD, *range(model.longest_ngram, 0, -1)):
        ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{length}}}))."), 1)
        word_features = unmatched_words.select(
            "word_id", explode(ngrams if length else array("word")).alias("feature")
        )
        matched_features = salted_join(
            word_features,
            model.features.where(col("length") == length),
            ["feature"],
            "word_id",
        )
        gain_dfs.append(
            materialize_scratch_table(
                _sum_gains(matched_features, "word_id").select(
                    "word_id", mean_gains.alias("gains")
                )
            )
        )
        unmatched_words = materialize_scratch_table(
            unmatched_words.join(gain_dfs[-1], "word_id", "left_anti")
        )
        if unmatched_words.isEmpty():
            break
    return words.join(reduce(DataFrame.unionByName, gain_dfs), "word_id").select(
        "word", "gains"
    )


def _sum_gains(df: DataFrame, key: str) -> DataFrame:
    """Sum ``gains`` by language for each ``key``, and count its input rows as ``n_rows``."""
    return (
        df.select(key, posexplode("gains").alias("place", "entry"))
        .groupBy(key, "entry.lang")
        .agg(
            F.sum("entry.gain").alias("gain"),
            count_if(col("place") == 0).alias("n_rows"),
        )
        .groupBy(key)
        .agg(
            collect_list(struct("lang", "gain")).alias("gains"),
            F.sum("n_rows").alias("n_rows"),
        )
    )


def _count_words(batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    n_languages = len(languages.dictionary)
    word_lang_ids = np.repeat(languages.indices.to_numpy(), np.diff(words.offsets))
    word_lang_keys, counts = np.unique(
        words.codes.astype(np.int64) * n_languages + word_lang_ids, return_counts=True
    )
    letter_runs, source_idx = extract_letter_runs(words.spellings)
    run_idx, offsets = take_runs(
        np.searchsorted(source_idx, np.arange(len(words.spellings) + 1)),
        word_lang_keys // n_languages,
    )
    key_idx = offsets_to_run_indices(offsets)
    return {
        "lang": languages.dictionary.take(word_lang_keys[key_idx] % n_languages),
        "feature": letter_runs.take(run_idx),
        "count": counts[key_idx],
    }


class _Scorer:
    """Vectorized lookup of the per-language gains of common words."""

    def __init__(self, languages: list[str], entries: pa.Table):
        hashes = hash_strings(entries["feature"].combine_chunks())
        lang_ids = pc.index_in(
            entries["lang"], pa.array(languages, entries["lang"].type)
        ).to_numpy()
        order = np.argsort(hashes, kind="stable")
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        self._index = pd.Index(unique_hashes)
        self._offsets = lengths_to_offsets(counts)
        self._n_languages = len(languages)
        self._languages = lang_ids[order]
        self._gains = entries["gain"].to_numpy()[order]

    def score_texts(self, texts: pa.Array) -> dict:
        """Return each text's ``n_words``, per-language ``sums`` of common-word gains, and unscored ``other_words``."""
        words = split_words(texts)
        letter_runs, source_idx = extract_letter_runs(words.spellings)
        vocab_idx = self._index.get_indexer(hash_strings(letter_runs))
        text_idx = offsets_to_run_indices(words.offsets)
        sums = [
            np.bincount(
                text_idx,
                np.bincount(source_idx, scores, len(words.spellings))[words.codes],
                len(texts),
            )
            for scores in self._score_words(vocab_idx).T
        ]
        rare_idx = np.flatnonzero(vocab_idx < 0)
        occurrence_idx, offsets = take_runs(
            np.searchsorted(source_idx[rare_idx], np.arange(len(words.spellings) + 1)),
            words.codes,
        )
        return {
            "n_words": np.diff(words.offsets),
            "sums": list(np.stack(sums, axis=1, dtype=float)),
            "other_words": pa.LargeListArray.from_arrays(
                offsets[words.offsets], letter_runs.take(rare_idx[occurrence_idx])
            ),
        }

    def _score_words(self, vocab_idx: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(vocab_idx), self._n_languages))
        common_idx = np.flatnonzero(vocab_idx >= 0)
        entry_idx, offsets = take_runs(self._offsets, vocab_idx[common_idx])
        scores[
            common_idx[offsets_to_run_indices(offsets)], self._languages[entry_idx]
        ] = self._gains[entry_idx]
        return scores
